"""Running aggregates maintained as materialized views.

They have no watermark, so no data is dropped as late and results do not depend on micro-batch
boundaries. Every state row has a fixed size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.numbers import normalize_negative_zero
from dewline.functions.times import HOUR, to_utc_date, floor_time
from dewline.operators.aggregation import compute_stats_from_totals, humidity_total_aggs
from dewline.operators.enrichment import normalize_readings
from dewline.operators.events import parse_events
from dewline.operators.lookup import Lookup
from dewline.sources.stored import VersionedTable
from dewline.streaming.runs import RunConfig

_DAY_KEYS = ("event_date", "type_name")
_DAILY_COUNTS_SCHEMA = "event_date DATE, type_name STRING, readings BIGINT"


def ingest_health(records_df: DataFrame, type_lookup: Lookup) -> DataFrame:
    """Count received, rejected, unmatched and incomplete records per arrival hour."""
    is_parsed = isnotnull("event_time")
    is_incomplete = isnull("temperature") | isnull("humidity")
    return (
        type_lookup.join(parse_events(records_df))
        .withColumn("hour_start", floor_time("appended_at", HOUR))
        .groupBy("hour_start")
        .agg(
            count("*").alias("records"),
            count_if(~is_parsed).alias("rejected"),
            count_if(is_parsed & isnull("type_name")).alias("unmatched"),
            count_if(is_parsed & is_incomplete).alias("incomplete"),
        )
    )


def latest_readings(readings_df: DataFrame, type_lookup: Lookup) -> DataFrame:
    """Return the latest reading per type id by event time, breaking ties by latest arrival."""
    latest_reading = F.max(
        struct("event_time", "reading_id", "temperature", "humidity")
    )
    latest_df = (
        readings_df.filter(isnotnull("type_id") & isnotnull("event_time"))
        .groupBy("type_id")
        .agg(latest_reading.alias("newest"))
        .select("type_id", "newest.*")
    )
    return normalize_readings(type_lookup.join(latest_df)).select(
        "type_id", "type_name", "reading_id", "event_time", "temperature", "humidity"
    )


class DailyAggregates:
    """Maintains the reading count, mean temperature and exact median humidity per day and type name.

    The stream aggregates totals per distinct humidity and upserts the changed rows into a table.
    Statistics are recomputed from that table for the groups affected by each micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        stats_schema = (
            f"{_DAILY_COUNTS_SCHEMA}, avg_temperature DOUBLE, median_humidity DOUBLE"
        )
        totals_schema = f"{_DAILY_COUNTS_SCHEMA}, humidity DOUBLE, temperature_values BIGINT, temperature_sum DOUBLE"
        self.table = VersionedTable(spark, f"{folder}/table", stats_schema, _DAY_KEYS)
        self._totals = VersionedTable(
            spark, f"{folder}/totals", totals_schema, [*_DAY_KEYS, "humidity"]
        )

    def start(self, enriched_df: DataFrame, run: RunConfig) -> StreamingQuery:
        """Start or resume the query that updates the table."""
        run.claim(self.table.spark, self.table.path)
        totals_df = (
            enriched_df.filter(isnotnull("event_time"))
            .withColumns(
                {
                    "event_date": to_utc_date("event_time"),
                    "humidity": normalize_negative_zero("humidity"),
                }
            )
            .groupBy(*self._totals.keys)
            .agg(*humidity_total_aggs())
        )
        return run.for_each_release(totals_df, self._update, "update")

    def _update(self, updates_df: DataFrame, _batch_id: int) -> None:
        self._totals.merge(updates_df)
        # Collect the few affected dates: a literal filter lets the scan skip files for other dates.
        affected_dates = updates_df.agg(collect_set("event_date")).first()[0]
        affected_keys = Lookup.of(updates_df.select(*_DAY_KEYS).distinct(), *_DAY_KEYS)
        totals_df = affected_keys.join(
            self._totals.read().filter(col("event_date").isin(affected_dates)), "semi"
        )
        self.table.merge(compute_stats_from_totals(totals_df, _DAY_KEYS))
