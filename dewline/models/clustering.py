"""Cluster window results into climate regimes with k-means."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    hypot,
    lit,
    stddev_pop,
    struct,
    when,
)

from dewline.schemas import STAT_COLUMNS

# Convergence threshold: maximum distance from a center to its cluster mean, in standard deviations.
TOLERANCE = 0.005
MAX_ITERATIONS = 300


class _ClimatePoint(NamedTuple):
    temperature: float
    humidity: float


def cluster_climate_regimes(stats: DataFrame, k: int = 5) -> DataFrame:
    """Assign each row with both statistics to its nearest center, numbered coldest first.

    Both features are scaled by their standard deviation. Clusters are never empty, so there are
    fewer than ``k`` only if there are fewer than ``k`` distinct points. ``stats`` is scanned
    several times and should be materialized.
    """
    points = stats.dropna(subset=list(STAT_COLUMNS))
    std_aggs = (
        when(F.min(c) < F.max(c), stddev_pop(c)).otherwise(1.0) for c in STAT_COLUMNS
    )
    num_points, *stddevs = points.agg(count("*"), *std_aggs).first()
    scale = _ClimatePoint(*stddevs)
    if num_points == 0:
        return _assign_clusters(points, [_ClimatePoint(0.0, 0.0)], scale)
    centers = _refine_centers(points, _fit_kmeans(points, k, scale), k, scale)
    return _assign_clusters(points, centers, scale)


def _fit_kmeans(points: DataFrame, k: int, scale: _ClimatePoint) -> list[_ClimatePoint]:
    scaled = array(*(col(name) / stddev for name, stddev in zip(STAT_COLUMNS, scale)))
    kmeans = KMeans(k=k, seed=0, tol=TOLERANCE, maxIter=MAX_ITERATIONS)
    model = kmeans.fit(points.select(array_to_vector(scaled).alias("features")))
    return [
        _ClimatePoint(*(center * scale).tolist()) for center in model.clusterCenters()
    ]


def _refine_centers(
    points: DataFrame, centers: list[_ClimatePoint], k: int, scale: _ClimatePoint
) -> list[_ClimatePoint]:
    """Refine the fitted centers, since k-means may leave clusters empty or fail to converge."""
    cluster_aggs = (
        struct(*map(avg, STAT_COLUMNS)).alias("mean"),
        F.min(struct(*STAT_COLUMNS)).alias("lowest"),
        F.max(struct(*STAT_COLUMNS)).alias("highest"),
    )
    for _ in range(MAX_ITERATIONS):
        centers = sorted(centers)
        clusters = (
            _assign_clusters(points, centers, scale)
            .groupBy("cluster_id")
            .agg(*cluster_aggs)
            .collect()
        )
        widest = max(
            clusters,
            key=lambda cluster: _distance(cluster.lowest, cluster.highest, scale),
        )
        max_shift = max(
            _distance(c.mean, centers[c.cluster_id], scale) for c in clusters
        )
        if len(clusters) < k and widest.lowest != widest.highest:
            other_means = [
                cluster.mean for cluster in clusters if cluster is not widest
            ]
            centers = [
                _ClimatePoint(*center)
                for center in (*other_means, widest.lowest, widest.highest)
            ]
        elif len(clusters) < len(centers) or max_shift > TOLERANCE:
            centers = [_ClimatePoint(*cluster.mean) for cluster in clusters]
        else:
            return centers
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} iterations")


def _distance(
    left: Sequence[float], right: Sequence[float], scale: _ClimatePoint
) -> float:
    return math.hypot(*((a - b) / stddev for a, b, stddev in zip(left, right, scale)))


def _assign_clusters(
    points: DataFrame, centers: Sequence[_ClimatePoint], scale: _ClimatePoint
) -> DataFrame:
    candidates = (
        struct(
            hypot(
                (col("avg_temperature") - center.temperature) / scale.temperature,
                (col("median_humidity") - center.humidity) / scale.humidity,
            ).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
            lit(center.temperature).alias("center_temperature"),
            lit(center.humidity).alias("center_humidity"),
        )
        for cluster_id, center in enumerate(centers)
    )
    nearest = points.withColumn("nearest", array_min(array(*candidates)))
    return nearest.select(*points.columns, "nearest.*").drop("distance")
