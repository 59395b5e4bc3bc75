"""Queries that compute exact or sketch-based descriptive statistics of the measurements."""

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import HOUR
from dewline.operators import profiles, sketches
from dewline.operators.aggregation import with_window_start
from dewline.operators.sigma_clipping import sigma_clip
from dewline.plans.inputs import load_enriched_readings
from dewline.sources.files import new_work_dir
from dewline.sources.stored import VersionedTable
from dewline.windowing import Windowing

_SKETCH_SCHEMA = (
    "window_start TIMESTAMP_NTZ, type_name STRING, temperature_values BIGINT, "
    "sketch BINARY, event_date DATE"
)


def type_climate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and correlation of temperature and humidity per type.

    Gives an initial profile of each type's measurements. Outliers are included; use
    ``sigma_clipped_profiles`` to exclude them.
    """
    return profiles.compute_climate_profiles(load_enriched_readings(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature outliers by their deviation from the type's daily median.

    A single outlier can distort a minute's mean. The score is the modified z-score, which is
    robust to outliers. Days with fewer than ten readings or zero MAD are skipped.
    """
    return profiles.find_daily_outliers(load_enriched_readings(spark, data_dir))


def sigma_clipped_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type's temperature statistics after sigma clipping to convergence.

    Provides an outlier-resistant baseline for thresholds. Each iteration removes values more than
    three standard deviations from the mean of the remaining values.
    """
    return sigma_clip(load_enriched_readings(spark, data_dir))


def approx_daily_quantiles(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Store hourly temperature sketches per type and estimate daily quantiles from them alone.

    Sketches stay small regardless of input volume and can be retained after the readings expire.
    The 5th, 50th and 95th percentiles each have a rank error of at most two percentage points.
    """
    folder = folder or new_work_dir(spark, "temperature-sketches")
    table = VersionedTable(spark, folder, _SKETCH_SCHEMA, partition_by=["event_date"])
    table.replace(sketches.temperature_sketches(_load_hourly_readings(spark, data_dir)))
    return sketches.estimate_daily_quantiles(table.read())


def approx_window_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct values an exact streaming median keeps in state per hourly window.

    Helps choose the main job's ``median`` setting before state size becomes a problem.
    """
    return sketches.estimate_median_state_size(_load_hourly_readings(spark, data_dir))


def _load_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_window_start(load_enriched_readings(spark, data_dir), Windowing(HOUR))
