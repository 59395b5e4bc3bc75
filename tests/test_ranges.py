import random

import pytest
from pyspark.sql.functions import col, count_if, floor, least, lit, spark_partition_id

from dewline.operators.ranges import (
    TableStats,
    join_as_of,
    max_before,
    min_after,
    position,
    with_running_aggregates,
)
from dewline.session import settings_in
from dewline.sources.tables import read_table
from tests.rows import create_df, collect_sorted

KEYS = ["hot"] * 5 + ["a", "b", "z", None]


def test_running_aggregates_match_python_reference(spark, any_scale):
    rng = random.Random(5)
    steps = [None, *sorted(rng.sample(range(-(10**15), 10**15), 1500))]
    rows = [
        (step, rng.choice(KEYS), rng.choice([None] * 60 + [i]))
        for i, step in enumerate(steps)
    ]
    expected = []
    for index, (step, key, value) in enumerate(rows):
        preceding = [row[2] for row in rows[:index] if row[1] == key]
        following = [row[2] for row in rows[index + 1 :] if row[1] == key]
        preceding_max = max((x for x in preceding if x is not None), default=None)
        following_min = min((x for x in following if x is not None), default=None)
        expected.append(
            (step, key, value, preceding_max, following_min, len(preceding) + 1)
        )

    unordered_df = create_df(
        spark, "step BIGINT, key STRING, x INT", rng.sample(rows, len(rows))
    )
    aggregates = {
        "greatest": max_before("x"),
        "least": min_after("x"),
        "place": position(),
    }
    assert (
        collect_sorted(
            with_running_aggregates(
                unordered_df, aggregates, keys=["key"], order=["step"]
            )
        )
        == expected
    )

    stats = TableStats(col("step"), len(rows), steps[1], steps[-1], len(set(KEYS)))
    assert (
        collect_sorted(
            with_running_aggregates(unordered_df, aggregates, ["step"], ["key"], stats)
        )
        == expected
    )


@pytest.mark.parametrize(("last", "is_sampled"), [(19_999, False), (2**63 - 1, True)])
def test_table_with_stats_is_sampled_only_when_skewed(
    spark, large_scale, capsys, last, is_sampled
):
    df = spark.range(19_999).union(create_df(spark, "id BIGINT", [(last,)]))
    stats = TableStats(col("id"), 20_000, 0, last)
    with settings_in(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_running_aggregates(
            df, {"place": position()}, ["id"], extent=stats
        )
        is_correct = col("place") == least("id", lit(19_999)) + 1
        partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(is_correct)
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 3
    numbered_df.explain()
    assert ("Subquery" in capsys.readouterr().out) == is_sampled


def test_hot_key_is_spread_across_partitions(spark, large_scale):
    df = spark.range(20_000).select(
        lit("hot").alias("key"), (col("id") ** 3).alias("step")
    )
    with settings_in(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_running_aggregates(
            df, {"place": position()}, keys=["key"], order=["step"]
        )
        partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(col("place") > 0)
        )
        assert max(size for _, size in partition_counts_df.collect()) < 20_000 / 3


@pytest.mark.parametrize("keys", [1, 2000])
def test_large_table_uses_more_tasks_than_configured_shuffle_partitions(spark, keys):
    df = spark.range(20_000).withColumn("key", col("id") % keys)
    with settings_in(
        spark, {"spark.sql.shuffle.partitions": "2", "spark.dewline.taskRows": "500"}
    ):
        numbered_df = with_running_aggregates(
            df, {"place": position()}, keys=["key"], order=["id"]
        )
        is_correct = col("place") == floor(col("id") / keys) + 1
        partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(is_correct)
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 1500


def test_range_boundaries_can_be_planned_for_many_partitions(
    spark, data_root, large_scale
):
    readings_df = read_table(spark, str(data_root / "sf0.001"), "iot_readings").select(
        "reading_id"
    )
    with settings_in(spark, {"spark.sql.shuffle.partitions": "10000"}):
        numbered_rows = collect_sorted(
            with_running_aggregates(
                readings_df, {"place": position()}, order=["reading_id"]
            )
        )
    assert [row_number for _, row_number in numbered_rows] == list(
        range(1, readings_df.count() + 1)
    )


def test_as_of_join_selects_latest_version_at_or_before_each_row(spark, any_scale):
    rng = random.Random(6)
    times = [rng.choice([50, rng.randrange(100)]) for _ in range(1500)]
    rows = [(row_id, rng.choice(KEYS), time) for row_id, time in enumerate(times)]
    version_keys = {
        ("hot", 50),
        *((rng.choice(KEYS[:-2]), rng.randrange(100)) for _ in range(30)),
    }
    versions = [(key, time, f"{key} since {time}") for key, time in version_keys]
    expected = [
        (
            row_id,
            max(
                (v[1:] for v in versions if v[0] == key and v[1] <= time), default=None
            ),
        )
        for row_id, key, time in rows
    ]
    joined_df = join_as_of(
        create_df(spark, "row_id INT, key STRING, time INT", rows),
        {"version": create_df(spark, "key STRING, time INT, label STRING", versions)},
        key="key",
        time="time",
        row_id="row_id",
    )
    assert collect_sorted(joined_df, "row_id", "version") == expected
