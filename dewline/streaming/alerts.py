"""Alerts on sustained high humidity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import MINUTE, intervals_between
from dewline.sources.stored import VersionedTable
from dewline.streaming.runs import RunConfig
from dewline.streaming.windows import start_exact_figures

_ALERT_INTERVALS_SCHEMA = "type_name STRING, alert_start TIMESTAMP_NTZ, alert_end TIMESTAMP_NTZ, peak_humidity DOUBLE"


class HumidityAlerts:
    """Stores one row per interval of consecutive closed minutes with a median above ``threshold``.

    Intervals too short for an alert are also stored, since the next micro-batch may extend them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float = 70.0,
        min_minutes: int = 3,
    ) -> None:
        self._spells = VersionedTable(
            spark, path, _ALERT_INTERVALS_SCHEMA, keys=["type_name", "alert_start"]
        )
        self._threshold = threshold
        self._min_minutes = min_minutes

    def start(
        self, enriched_readings: DataFrame, run_config: RunConfig
    ) -> StreamingQuery:
        """Start or resume the alerting query on a stream of readings."""
        run_config.claim(self._spells.spark, self._spells.path)
        return start_exact_figures(enriched_readings, self._extend, run_config)

    def read(self) -> DataFrame:
        """Return all alerts, including ongoing ones up to their latest closed window."""
        return (
            self._spells.read()
            .withColumn(
                "damp_minutes", intervals_between("alert_start", "alert_end", MINUTE)
            )
            .filter(col("damp_minutes") >= self._min_minutes)
            .select(
                "type_name", "alert_start", "alert_end", "damp_minutes", "peak_humidity"
            )
        )

    def _extend(self, aggregates: DataFrame, _batch_id: int) -> None:
        new_intervals = aggregates.filter(
            col("median_humidity") > self._threshold
        ).select(
            "type_name",
            col("window_start").alias("alert_start"),
            col("window_end").alias("alert_end"),
            col("median_humidity").alias("peak_humidity"),
        )
        if new_intervals.isEmpty():
            return
        earliest_start = new_intervals.agg(F.min("alert_start")).scalar()
        recent_intervals = self._spells.read().filter(
            col("alert_end") >= earliest_start
        )
        self._spells.merge(
            merge_alert_intervals(recent_intervals.unionByName(new_intervals))
        )


def merge_alert_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals per type name, which makes replays idempotent."""
    window_spec = Window.partitionBy("type_name").orderBy("alert_start", "alert_end")
    max_previous_end = F.max("alert_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("alert_start")
    return (
        intervals.withColumn(
            "opens", when(start <= max_previous_end, None).otherwise(start)
        )
        .withColumn("alert_start", F.max("opens").over(window_spec))
        .groupBy("type_name", "alert_start")
        .agg(
            F.max("alert_end").alias("alert_end"),
            F.max("peak_humidity").alias("peak_humidity"),
        )
    )
