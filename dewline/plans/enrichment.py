"""Queries that enrich readings with type names from a static or slowly changing dimension."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators.aggregation import format_window_results, compute_window_stats
from dewline.operators.enrichment import enrich_as_of
from dewline.operators.lookup_cache import enrich_through_cache
from dewline.plans.inputs import load_type_lookup, load_valid_changes
from dewline.schemas import STAT_COLUMNS, RESULT_KEYS
from dewline.sources.tables import read_table


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each typed reading with its type name, or null for an unknown type.

    Runs only the main job's lookup join, for row-level analysis. No reading is dropped, duplicated
    or cleaned.
    """
    enriched = load_type_lookup(spark, data_dir).join(
        read_table(spark, data_dir, "iot_readings")
    )
    return enriched.select(
        "reading_id", "event_time", "type_id", "type_name", "temperature", "humidity"
    )


def enrich_as_of_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its type name as of processing time (a point-in-time join).

    Unlike a join with the current dimension, the result is unaffected by later renames.
    ``change_id`` identifies the change that set the name.
    """
    enriched = _load_readings_as_of_proc_time(spark, data_dir)
    return enriched.select(
        "reading_id", "type_id", "proc_time", "type_name", "change_id"
    )


def enrich_with_lookup_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading through a lookup cache with a ten-minute TTL and flag stale names.

    Measures the accuracy lost by caching lookups. Each entry, including a negative lookup, expires
    ten minutes after it is loaded; reads do not extend the TTL.
    """
    readings = read_table(spark, data_dir, "iot_readings")
    initial = load_type_lookup(spark, data_dir)
    changes = load_valid_changes(spark, data_dir)
    return enrich_through_cache(readings, initial, changes)


def minute_aggregates_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute aggregates with a changing dimension; a mid-window rename splits the group.

    Use it to explain results that a streaming job published under names that have since changed.
    Each reading is grouped by its type name as of processing time.
    """
    results = format_window_results(
        compute_window_stats(_load_readings_as_of_proc_time(spark, data_dir))
    )
    return results.select(*RESULT_KEYS, "readings", *STAT_COLUMNS)


def _load_readings_as_of_proc_time(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "iot_readings")
    return enrich_as_of(
        readings, load_type_lookup(spark, data_dir), load_valid_changes(spark, data_dir)
    )
