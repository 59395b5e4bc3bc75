import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline import schemas
from dewline.models import clustering, forecast, imputation, type_inference
from dewline.operators.enrichment import build_name_lookup
from dewline.plans import models
from tests.rows import at, create_df, collect_sorted

POINTS_SCHEMA = "avg_temperature DOUBLE, median_humidity DOUBLE"


def readings(spark, rows):
    """Build readings from (type ID, time, temperature, humidity) tuples, with no arrival delay."""
    return create_df(
        spark, schemas.READING_SCHEMA, [(n, *row, row[1]) for n, row in enumerate(rows)]
    )


def registered(spark, *type_ids):
    return build_name_lookup(
        create_df(
            spark, schemas.DEVICE_TYPE_SCHEMA, [(n, f"type {n}") for n in type_ids]
        )
    )


def assert_converged(clustered_df, clusters):
    pdf = clustered_df.toPandas()
    points = pdf[list(schemas.STAT_COLUMNS)].to_numpy()
    scale = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1)
    centers = pdf.groupby("cluster_id")[
        ["center_temperature", "center_humidity"]
    ].first()
    assert list(centers.index) == list(range(clusters))
    assert centers.to_numpy().tolist() == sorted(centers.to_numpy().tolist())
    distances = np.linalg.norm((points[:, None] - centers.to_numpy()) / scale, axis=2)
    assert np.allclose(distances[pdf.index, pdf.cluster_id], distances.min(axis=1))
    means = pdf.groupby("cluster_id")[list(schemas.STAT_COLUMNS)].mean().to_numpy()
    assert np.linalg.norm((means - centers.to_numpy()) / scale, axis=1).max() < 0.01


def test_hours_are_assigned_to_nearest_cluster_and_centers_are_means(spark, data_root):
    assert_converged(
        models.climate_clusters(spark, str(data_root / "sf0.01")), clusters=5
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_no_cluster_is_empty_when_most_points_are_identical(spark, distinct):
    points = [(0.0, 50.0)] * 500 + [(n * n * 1.0, 50.0) for n in range(distinct)]
    assert_converged(
        clustering.cluster_climate_regimes(create_df(spark, POINTS_SCHEMA, points)),
        min(distinct, 5),
    )


def test_forecast_outperforms_mean_baseline_on_holdout(spark, data_root):
    hourly_pdf = models.forecast_hourly_temperature(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    mae = (
        (hourly_pdf.forecast_temperature - hourly_pdf.actual_temperature)
        .abs()
        .mean(skipna=False)
    )
    assert len(hourly_pdf) >= 100
    assert (
        mae
        < 0.8
        * (hourly_pdf.baseline_temperature - hourly_pdf.actual_temperature).abs().mean()
    )


def test_forecast_recovers_daily_seasonality_without_holdout_leakage(spark):
    def daily_sinusoid(hour):
        return 20 + 5 * math.sin((hour - 3) * math.tau / 24)

    training_rows = [
        (1, at(hours=hour), daily_sinusoid(hour), None) for hour in range(42)
    ] * 20
    invalid_rows = [
        (1, at(), -127.0, None),
        (1, at(), math.nan, None),
        (9, at(hours=43), 1.0, None),
    ]
    holdout_rows = [(1, at(hours=hour), 0.0, None) for hour in range(42, 49)]
    backtest_df = forecast.backtest(
        readings(spark, training_rows + invalid_rows + holdout_rows),
        registered(spark, 1),
    )
    forecasts = dict(
        collect_sorted(backtest_df, "window_start", "forecast_temperature")
    )
    assert forecasts == pytest.approx(
        {at(hours=n): daily_sinusoid(n) for n in range(42, 49)}, abs=0.001
    )


def test_imputation_uses_clamped_linear_fit_or_falls_back_to_mean(spark):
    linear_rows = [(1, at(), float(n), 10.0 + 2 * n) for n in range(10)]
    small_sample_rows = [(2, at(), float(n), 10.0 * n) for n in range(3)]
    constant_temperature_rows = [(3, at(), 5.0, float(n)) for n in range(11)]
    missing_humidity_rows = [
        (1, at(), 70.0, math.nan),
        *((type_id, at(), 20.0, None) for type_id in range(1, 5)),
    ]
    readings_df = readings(
        spark,
        linear_rows
        + small_sample_rows
        + constant_temperature_rows
        + missing_humidity_rows,
    )
    estimates_df = imputation.estimate_humidity(
        readings_df, imputation.fit_humidity_lines(readings_df)
    )
    rounded_df = estimates_df.select("type_id", F.round("estimated_humidity", 9))
    assert collect_sorted(rounded_df) == [
        (1, 50.0),
        (1, 100.0),
        (2, 10.0),
        (3, 5.0),
        (4, None),
    ]


@pytest.mark.parametrize("classes_per_pass", [1, 100])
def test_inference_breaks_ties_by_id_regardless_of_pass_count(spark, classes_per_pass):
    labeled_rows = [
        (1, at(), 0.0, 10.0),
        (2, at(), 30.0, 90.0),
        (3, at(), 30.0, 90.0),
    ] * 10
    readings_df = readings(
        spark, [*labeled_rows, (None, at(), 1.0, 11.0), (9, at(), 29.0, 89.0)]
    )
    name_lookup = registered(spark, 1, 2, 3)
    distributions = type_inference.fit_class_distributions(readings_df, name_lookup)
    predictions_df = type_inference.predict_device_types(
        readings_df, name_lookup, distributions, classes_per_pass
    )
    assert collect_sorted(
        predictions_df, "type_id", "predicted_name", "probability"
    ) == [
        (None, "type 1", 1.0),
        (9, "type 2", 0.5),
    ]


def test_prediction_is_null_without_fitted_classes(spark):
    readings_df = readings(spark, [(9, at(), 1.0, 1.0)])
    name_lookup = registered(spark, 1)
    predictions_df = type_inference.predict_device_types(
        readings_df,
        name_lookup,
        type_inference.fit_class_distributions(readings_df, name_lookup),
    )
    assert collect_sorted(predictions_df) == [(0, 9, None, None, None)]
