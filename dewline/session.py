"""Spark session defaults and library-specific configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running jobs rely on Spark deleting checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sets the minimum split size for scans; 512 KB of compressed JSON is enough to justify a task.
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With an isolated class loader, every restarted stream would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


class SizeThreshold(NamedTuple):
    """The maximum size for which an operator uses its cheaper plan. Never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the threshold configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Lookup tables above this size use a salted join instead of a broadcast join.
BROADCAST_BYTES = SizeThreshold("spark.dewline.broadcastBytes", 64 * 1024 * 1024)
# Keys with at most this many rows are never split into ranges for a running aggregate.
MAX_UNSPLIT_ROWS = SizeThreshold("spark.dewline.uncutRows", 10_000)
# Sorts use more tasks when shuffle partitions would exceed this many rows.
MAX_TASK_ROWS = SizeThreshold("spark.dewline.taskRows", 500_000)
# Windows with more humidity values than this are never collected into one array for the median.
MAX_SORTED_VALUES = SizeThreshold("spark.dewline.sortedValues", 100_000)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def settings_in(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, taking master and resources from ``options`` or spark-submit.

    This helper is optional: results are the same in any session, regardless of its time zone.
    """
    settings = {**SESSION_DEFAULTS, **(options or {})}
    return SparkSession.builder.appName("dewline").config(map=settings).getOrCreate()
