import random
from datetime import timedelta

import pytest

from dewline import schemas
from dewline.operators.enrichment import build_name_lookup
from dewline.operators.lookup import Lookup
from dewline.operators.lookup_cache import (
    CACHE_TTL,
    find_cache_misses,
    enrich_through_cache,
)
from dewline.session import settings_in
from tests.rows import at, create_df, collect_sorted

LOOKUPS_SCHEMA = "reading_id BIGINT, type_id BIGINT, proc_time TIMESTAMP_NTZ"


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(None, None), (1, "one"), (1, "one"), (2, None)]),
        ("inner", [(1, "one"), (1, "one")]),
        ("left_semi", [(1,), (1,)]),
        ("left_anti", [(None,), (2,)]),
    ],
)
def test_broadcast_and_salted_joins_return_same_rows(spark, any_scale, how, expected):
    lookup = Lookup.of(
        create_df(spark, "id INT, name STRING", [(1, "one"), (3, "three")]), "id"
    )
    assert (
        collect_sorted(
            lookup.join(create_df(spark, "id INT", [(1,), (1,), (2,), (None,)]), how)
        )
        == expected
    )


def test_lookup_size_includes_nested_strings(spark):
    df = create_df(
        spark, "id INT, about STRUCT<text: STRING>", [(1, {"text": "é" * 5000})]
    )
    assert 10_000 < Lookup.of_stored(df, "id").size_bytes < 10_100


def test_cached_name_expires_ten_minutes_after_load(spark):
    readings = [
        (0, 1, at(0)),
        (1, 1, at(300)),
        (2, 1, at(599.999)),
        (3, 1, at(600)),
        (4, 2, at(0)),
        (5, 2, at(400)),
        (6, None, at(0)),
    ]
    changes = [(0, 0, at(300), 1, "New"), (1, 0, at(300), 2, "Registered")]
    enriched = enrich_through_cache(
        create_df(spark, LOOKUPS_SCHEMA, readings),
        build_name_lookup(create_df(spark, schemas.DEVICE_TYPE_SCHEMA, [(1, "Old")])),
        create_df(spark, schemas.DEVICE_TYPE_CHANGE_SCHEMA, changes),
    )
    assert collect_sorted(enriched) == [
        (0, 1, at(0), "Old", False),
        (1, 1, at(0), "Old", True),
        (2, 1, at(0), "Old", True),
        (3, 1, at(600), "New", False),
        (4, 2, at(0), None, False),
        (5, 2, at(0), None, True),
        (6, None, None, None, False),
    ]


def test_parallel_cache_miss_detection_matches_sequential_scan(spark):
    rng = random.Random(7)
    interval_samplers = {
        1: lambda: rng.expovariate(1 / 7),
        2: lambda: rng.expovariate(1 / 900),
        3: lambda: 60,
        4: lambda: rng.choice([0, 0.001, 599.999, 600, 3600, 86_400]),
    }
    readings, expected = [], []
    for type_id, sample_interval in interval_samplers.items():
        now, loaded_at = (
            at(days=-20_178),
            None,
        )  # 1969-12-31, just before the Unix epoch
        for _ in range(3000):
            now += timedelta(seconds=sample_interval())
            readings.append((len(readings), type_id, now))
            if loaded_at is None or now >= loaded_at + CACHE_TTL:
                loaded_at = now
                expected.append((type_id, now))
    with settings_in(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        assert (
            collect_sorted(
                find_cache_misses(create_df(spark, LOOKUPS_SCHEMA, readings))
            )
            == expected
        )
