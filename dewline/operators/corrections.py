"""Compute incremental changes to a stored table of window results.

Changes are derived from the output of ``materialize_minute_totals`` to avoid rescanning the
readings, and only affected groups are recomputed. Groups are keyed by window start and type name,
because the ``HH:mm`` label repeats daily.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from dewline.functions.numbers import finite
from dewline.operators.aggregation import compute_stats_from_totals, humidity_total_aggs
from dewline.operators.enrichment import build_name_lookup, name_or_unknown
from dewline.operators.lookup import Lookup
from dewline.schemas import STAT_COLUMNS, RESULT_KEYS, UNKNOWN
from dewline.sources.files import materialize_to_parquet


def materialize_minute_totals(windowed: DataFrame, *keys: str) -> DataFrame:
    """Materialize ``humidity_total_aggs`` grouped by window start, ``keys`` and humidity."""
    cleaned = windowed.withColumns(
        {name: finite(name) for name in ("temperature", "humidity")}
    )
    totals = cleaned.groupBy("window_start", *keys, "humidity").agg(
        *humidity_total_aggs()
    )
    return materialize_to_parquet(totals, "totals")


def enrich_totals(totals: DataFrame, device_types: DataFrame) -> DataFrame:
    """Add the ``type_name`` grouping column to totals keyed by ``type_id``."""
    return (
        build_name_lookup(device_types)
        .join(totals)
        .withColumn("type_name", name_or_unknown())
    )


def compute_late_corrections(totals: DataFrame, stored_results: DataFrame) -> DataFrame:
    """Return recomputed and stored statistics for each group with ``is_late`` totals."""
    late_readings = F.sum("readings").alias("late_readings")
    late_counts = totals.filter("is_late").groupBy(*RESULT_KEYS).agg(late_readings)
    affected_totals = Lookup.of(late_counts, *RESULT_KEYS).join(totals, "inner")
    old_stat_names = {stat: f"old_{stat}" for stat in STAT_COLUMNS}
    old_stats = stored_results.select(*RESULT_KEYS, *STAT_COLUMNS).withColumnsRenamed(
        old_stat_names
    )
    merge_action = when(col("late_readings") == col("readings"), "insert").otherwise(
        "update"
    )
    return (
        compute_stats_from_totals(affected_totals, [*RESULT_KEYS, "late_readings"])
        .join(old_stats, list(RESULT_KEYS), "left")
        .withColumn("merge_action", merge_action)
        .select(
            *RESULT_KEYS,
            "merge_action",
            "readings",
            "late_readings",
            *STAT_COLUMNS,
            *old_stat_names.values(),
        )
    )


def compute_restatements(
    totals: DataFrame,
    old_types: DataFrame,
    new_types: DataFrame,
    stored_results: DataFrame,
) -> DataFrame:
    """Compute the inserts, updates and deletes that apply type renames to ``stored_results``.

    Renaming an id moves its readings from one group to another; all other groups are unaffected.
    """
    renames = (
        old_types.withColumnRenamed("type_name", "old_name")
        .join(new_types.withColumnRenamed("type_name", "new_name"), "id", "full")
        .fillna(UNKNOWN)
        .filter(col("old_name") != col("new_name"))
        .withColumnRenamed("id", "type_id")
    )
    renamed_totals = Lookup.of(renames, "type_id").join(totals, "inner")
    affected_name = explode(array("old_name", "new_name")).alias("type_name")
    affected_groups = Lookup.of(
        renamed_totals.select("window_start", affected_name).distinct(), *RESULT_KEYS
    )
    affected_totals = affected_groups.join(
        enrich_totals(totals, new_types), "left_semi"
    )
    merge_action = (
        when(isnull("readings"), "delete")
        .when(col("is_stored"), "update")
        .otherwise("insert")
    )
    keys = list(RESULT_KEYS)
    return (
        affected_groups.rows.join(
            compute_stats_from_totals(affected_totals, keys), keys, "left"
        )
        .join(stored_results.select(*keys, lit(True).alias("is_stored")), keys, "left")
        .select(*keys, merge_action.alias("merge_action"), "readings", *STAT_COLUMNS)
        .fillna(0, ["readings"])
    )
