"""Test that stored tables match a full recomputation after corrections are applied."""

import pytest

from dewline.plans import corrections
from dewline.plans.inputs_sql import (
    CHANGES_CTE,
    STAT_EXPRS,
    MINUTE_RESULTS_CTE,
    ENRICHED_CTE,
)
from tests import odd_fleet
from tests.comparison import assert_same_rows, run_sql

WITH_LATE_READINGS_SQL = f"WITH {MINUTE_RESULTS_CTE} SELECT * FROM minute_results"

WITH_UPDATED_NAMES_SQL = f"""WITH {ENRICHED_CTE}, {CHANGES_CTE}
SELECT window_start, coalesce(upserted.type_name, 'UNKNOWN') AS type_name,
    count(*) AS readings, {STAT_EXPRS}
FROM timed LEFT JOIN upserted ON type_id = id GROUP BY 1, 2"""


@pytest.fixture
def data_dir(spark, tmp_path):
    return odd_fleet.write(tmp_path / "data", odd_fleet.generate_tables())


def test_late_readings_are_merged_idempotently(spark, data_dir, tmp_path):
    table = corrections.get_results_table(spark, str(tmp_path / "results"))
    for _ in range(2):
        corrections.merge_late_corrections(spark, data_dir, folder=table.path)
        assert_same_rows(
            table.read().toArrow(), run_sql(WITH_LATE_READINGS_SQL, data_dir)
        )


def test_restated_aggregates_use_updated_type_names(spark, data_dir, tmp_path):
    table = corrections.get_results_table(spark, str(tmp_path / "results"))
    changes = corrections.restate_aggregates_after_upsert(
        spark, data_dir, folder=table.path
    )
    assert {row.merge_action for row in changes.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_same_rows(table.read().toArrow(), run_sql(WITH_UPDATED_NAMES_SQL, data_dir))
