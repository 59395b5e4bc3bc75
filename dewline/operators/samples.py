"""Statistics over raw measurements, before they are clamped and rounded for publishing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from dewline.operators.aggregation import FeedConfig, compute_window_stats
from dewline.operators.events import normalize_samples
from dewline.schemas import STAT_COLUMNS, RESULT_KEYS
from dewline.windowing import Windowing

SAMPLE_FEED = FeedConfig(event_time="sampled_at")


def compute_publishing_distortion(
    enriched_samples_df: DataFrame, windowing: Windowing
) -> DataFrame:
    """Compute raw statistics per window and type name, and how much publishing shifts each one."""
    raw_df = compute_window_stats(enriched_samples_df, windowing, SAMPLE_FEED)
    published_df = compute_window_stats(
        normalize_samples(enriched_samples_df), windowing, SAMPLE_FEED
    ).select(*RESULT_KEYS, struct(*STAT_COLUMNS).alias("sent"))
    shifts = (
        (col("sent")[name] - col(name)).alias(f"{name}_shift") for name in STAT_COLUMNS
    )
    return raw_df.join(published_df, list(RESULT_KEYS)).select(
        *RESULT_KEYS, "readings", *STAT_COLUMNS, *shifts
    )
