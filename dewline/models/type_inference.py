"""Predict a registered device type for readings of unknown type with Gaussian naive Bayes."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pandas_udf,
    struct,
    try_divide,
    var_pop,
    when,
)

from dewline.models.training_data import (
    MIN_TRAINING_ROWS,
    has_valid_humidity,
    has_plausible_temperature,
)
from dewline.operators.lookup import Lookup
from dewline.sources.files import materialize_to_parquet

# Smoothing term added to every variance, so a stuck sensor does not produce zero variance.
VARIANCE_FLOOR = 0.01
# Maximum classes sent to the tasks per pass (a few megabytes). Larger models take multiple passes.
CLASSES_PER_PASS = 50_000


def fit_class_distributions(readings: DataFrame, type_lookup: Lookup) -> DataFrame:
    """Compute the count, feature means and variances per registered id with enough readings."""
    return (
        type_lookup.join(_filter_valid_readings(readings), "left_semi")
        .groupBy("type_id")
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("temperature_mean"),
            (var_pop("temperature") + VARIANCE_FLOOR).alias("temperature_variance"),
            avg("humidity").alias("humidity_mean"),
            (var_pop("humidity") + VARIANCE_FLOOR).alias("humidity_variance"),
        )
        .where(col("readings") >= MIN_TRAINING_ROWS)
    )


def predict_device_types(
    readings: DataFrame,
    type_lookup: Lookup,
    classes: DataFrame,
    classes_per_pass: int = CLASSES_PER_PASS,
) -> DataFrame:
    """Predict the most likely class of each unregistered reading, with its posterior probability.

    Ties are broken by the lowest type id.
    """
    initial_best = struct(
        lit(0).cast("long").alias("class_id"),
        lit(-np.inf).alias("score"),
        lit(0.0).alias("mass"),
    )
    scored = type_lookup.join(_filter_valid_readings(readings), "left_anti").select(
        "reading_id", "type_id", "temperature", "humidity", initial_best.alias("best")
    )
    class_batches = batched(
        classes.orderBy("type_id").toLocalIterator(), classes_per_pass
    )
    for batch_index, class_batch in enumerate(class_batches):
        if batch_index:
            scored = materialize_to_parquet(scored, "scored-readings")
        scored = scored.withColumn("best", _update_best_class(class_batch))
    predictions = scored.select(
        "reading_id",
        col("type_id").alias("own_id"),
        when(col("best.mass") > 0, col("best.class_id")).alias("type_id"),
        try_divide(lit(1), "best.mass").alias("probability"),
    )
    return type_lookup.join(predictions).select(
        "reading_id",
        col("own_id").alias("type_id"),
        col("type_id").alias("predicted_type_id"),
        col("type_name").alias("predicted_name"),
        "probability",
    )


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.where(has_plausible_temperature() & has_valid_humidity())


def _update_best_class(classes: Sequence[Row]) -> Column:
    """Score ``classes`` and update ``best``, which holds the top class and its log score.

    ``best.mass`` is the online softmax normalizer: total probability relative to the top class.
    """

    @pandas_udf("class_id BIGINT, score DOUBLE, mass DOUBLE")
    def update(
        temperature: pd.Series, humidity: pd.Series, best: pd.DataFrame
    ) -> pd.DataFrame:
        temperatures = temperature.to_numpy()
        humidities = humidity.to_numpy()
        best_id, best_score, mass = (
            best[name].to_numpy() for name in ("class_id", "score", "mass")
        )
        for model in classes:
            score = np.log(model.readings) - 0.5 * (
                np.log(model.temperature_variance * model.humidity_variance)
                + (temperatures - model.temperature_mean) ** 2
                / model.temperature_variance
                + (humidities - model.humidity_mean) ** 2 / model.humidity_variance
            )
            is_better = score > best_score
            ratio = np.exp(-np.abs(score - best_score))
            best_id = np.where(is_better, model.type_id, best_id)
            mass = np.where(is_better, mass * ratio + 1, mass + ratio)
            best_score = np.maximum(best_score, score)
        return pd.DataFrame({"class_id": best_id, "score": best_score, "mass": mass})

    return update("temperature", "humidity", "best")
