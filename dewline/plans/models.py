"""Queries that fit models to the readings."""

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import HOUR
from dewline.models import clustering, forecast, imputation, type_inference
from dewline.operators.aggregation import compute_window_stats
from dewline.plans.inputs import load_enriched_readings, load_type_lookup
from dewline.sources.tables import read_table
from dewline.windowing import Windowing


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the hourly aggregates of all device types into five climate regimes.

    Shows which types operate in similar conditions and when one leaves its usual regime. Regimes
    are k-means clusters of mean temperature and median humidity, numbered from coldest to warmest.
    """
    hourly_stats = compute_window_stats(
        load_enriched_readings(spark, data_dir), Windowing(HOUR)
    )
    return clustering.cluster_climate_regimes(
        hourly_stats.select(
            "window_start", "type_name", "avg_temperature", "median_humidity"
        )
    )


def infer_unknown_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely registered type for each reading with an unregistered type.

    Predictions are a hint for identifying these devices. Each registered type is modelled by its
    temperature and humidity distributions. Out-of-range readings are excluded.
    """
    readings = read_table(spark, data_dir, "iot_readings")
    type_lookup = load_type_lookup(spark, data_dir)
    class_distributions = type_inference.fit_class_distributions(readings, type_lookup)
    return type_inference.predict_device_types(
        readings, type_lookup, class_distributions
    )


def impute_missing_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity values using a per-type linear regression on temperature.

    Intended for consumers that cannot handle missing values. ``training_rows`` indicates how
    reliable an estimate is. Types that never report humidity get no estimate.
    """
    readings = read_table(spark, data_dir, "iot_readings")
    return imputation.estimate_humidity(
        readings, imputation.fit_humidity_lines(readings)
    )


def forecast_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily-seasonality forecast against each type's hourly mean temperature.

    The last six hours are held out from training and returned with their forecasts to evaluate
    accuracy. The baseline is the type's mean over the training period.
    """
    readings = read_table(spark, data_dir, "iot_readings")
    return forecast.backtest(readings, load_type_lookup(spark, data_dir))
