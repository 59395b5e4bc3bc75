"""Queries that apply corrections to a stored table of minute aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.operators import corrections
from dewline.operators.aggregation import compute_stats_from_totals, with_window_start
from dewline.operators.closings import flag_late
from dewline.operators.dimension import upsert
from dewline.plans.inputs import load_enriched_readings, load_valid_changes
from dewline.schemas import RESULT_KEYS, UNROUNDED_RESULT_SCHEMA
from dewline.sources.files import materialize, new_work_dir
from dewline.sources.stored import VersionedTable
from dewline.sources.tables import read_table


def get_results_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of unrounded minute aggregates that these queries write to ``folder``."""
    return VersionedTable(spark, folder, UNROUNDED_RESULT_SCHEMA, keys=RESULT_KEYS)


def merge_late_corrections(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the on-time minute aggregates, merge in late readings, and return the corrections.

    This restores the completeness that streaming trades for latency. Only windows with late
    readings are recomputed; those with no on-time readings are inserts. Readers of the table never
    see the aggregates without their corrections.
    """
    table = get_results_table(spark, folder or new_work_dir(spark, "corrected-results"))
    flagged = flag_late(with_window_start(load_enriched_readings(spark, data_dir)))
    totals = corrections.materialize_minute_totals(flagged, "type_name", "is_late")
    on_time = compute_stats_from_totals(totals.filter("NOT is_late"), RESULT_KEYS)
    late_corrections = materialize(
        corrections.compute_late_corrections(totals, on_time)
    )
    table.merge(late_corrections, onto=table.draft(on_time))
    return late_corrections


def restate_aggregates_after_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the minute aggregates, restate them under the upserted names, and return changed rows.

    After types are registered or renamed, groups split and merge, so relabelling stored rows is not
    enough. Only the groups that gain or lose readings are recomputed.
    """
    table = get_results_table(spark, folder or new_work_dir(spark, "restated-results"))
    windowed = with_window_start(read_table(spark, data_dir, "iot_readings"))
    old_types = read_table(spark, data_dir, "device_types")
    totals = corrections.materialize_minute_totals(windowed, "type_id")
    old_stats = compute_stats_from_totals(
        corrections.enrich_totals(totals, old_types), RESULT_KEYS
    )
    new_types = materialize(upsert(old_types, load_valid_changes(spark, data_dir)))
    changes = materialize(
        corrections.compute_restatements(totals, old_types, new_types, old_stats)
    )
    table.merge(changes, col("merge_action") == "delete", onto=table.draft(old_stats))
    return changes
