from pathlib import Path

import pytest

from dewline.plans.catalog import QUERIES
from tests import odd_fleet

# These queries eagerly compute statistics, sample or iterate, and must handle empty input.
DATA_DEPENDENT_QUERIES = [
    "stream_restart_minute_aggregates",
    "stream_resubmit_minute_aggregates",
    "stream_follow_topics",
    "redrive_quarantined_records",
    "replay_partitioned_topic",
    "compact_reading_archive",
    "load_device_types",
    "enrich_with_lookup_cache",
    "backfill_minute_aggregates",
    "arrival_delay_percentiles",
    "sigma_clipped_profiles",
    "climate_clusters",
    "forecast_hourly_temperature",
    "stream_humidity_alerts",
]


@pytest.mark.parametrize("name", DATA_DEPENDENT_QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    data_dir = odd_fleet.write(
        tmp_path, {table: [] for table in odd_fleet.generate_tables()}
    )
    assert QUERIES[name](spark, data_dir).collect() == []


def test_all_queries_are_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"### {name}\n\n{query.__doc__.splitlines()[0]}" in documentation
