"""Compare every deterministic catalog query against its reference SQL."""

import pytest

from dewline.plans.catalog import QUERIES
from tests import odd_fleet
from tests.comparison import assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# The other streaming jobs run against the edge-case dataset in their restart tests.
REPLAY_QUERIES = [
    "stream_restart_minute_aggregates",
    "stream_resubmit_minute_aggregates",
    "stream_sql_insert",
    "stream_follow_topics",
    "stream_dimension_refresh",
    "stream_late_side_output",
]
EDGE_CASE_QUERIES = [
    name for name in QUERIES_WITH_SQL if not name.startswith("stream_")
] + REPLAY_QUERIES


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return odd_fleet.write(tmp_path_factory.mktemp("odd"), odd_fleet.generate_tables())


def assert_matches_sql(spark, name, data_dir):
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    assert_matches_sql(spark, name, str(data_root / "sf0.001"))


@pytest.mark.usefixtures("large_scale", "berlin_time")
@pytest.mark.parametrize("name", EDGE_CASE_QUERIES)
def test_matches_sql_on_edge_cases_with_large_scale_plans_in_non_utc_zone(
    spark, odd_dir, name
):
    assert assert_matches_sql(spark, name, odd_dir) > 0
