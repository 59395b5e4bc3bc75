"""Exact medians and percentiles for groups of any size.

Spark's ``percentile`` pre-aggregates on the map side, but ultimately holds all distinct values of a
group in one task's memory. That is safe for two-decimal sensor values, which have low cardinality,
so ``compute_medians`` uses it only for those. Groups with higher-precision values fall back to
``compute_order_statistics``, where no task holds more than a histogram.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log,
    map_from_arrays,
    percentile,
    rint,
    signum,
    struct,
    when,
    zeroifnull,
)

from dewline.functions import ColumnOrName, as_column
from dewline.operators.lookup import Lookup
from dewline.sources.files import materialize

# Maximum absolute value of a two-decimal sensor reading.
COARSE_LIMIT = 1000.0

# The initial histogram uses log-scale bins with 0.1% relative width; 3 million cover all doubles.
_CELLS_PER_LOG_UNIT = 1000
# Just below the natural logarithm of the smallest positive double.
_LEAST_LOGARITHM = -746
# Number of sub-bins a bin is split into on each refinement pass.
_FINER_CELLS = 1_000_000


def is_low_precision(number: ColumnOrName) -> Column:
    """Check whether the number is one of the 200,001 two-decimal values from -1,000 to 1,000."""
    number = as_column(number)
    return (F.abs(number) <= COARSE_LIMIT) & (rint(number * 100) / 100 == number)


def compute_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    *extra_aggs: Column,
    weight: str | None = None,
    coarse: Column | None = None,
) -> DataFrame:
    """Compute ``median`` (the mean of the two middle values) and ``extra_aggs`` for each group.

    Runs eagerly and returns a materialized result. Takes one pass if all values are low precision.

    :param value: column of finite numbers; nulls are ignored.
    :param weight: name of the column holding each row's frequency.
    :param coarse: condition marking rows whose values have low cardinality within their group;
        defaults to ``is_low_precision``.
    """
    value = as_column(value)
    coarse = is_low_precision(value) if coarse is None else coarse
    summary_df = materialize(
        rows.groupBy(*keys).agg(
            *extra_aggs,
            percentile(when(coarse, value), 0.5, _row_weight(weight)).alias("median"),
            bool_or(~coarse).alias("_has_fine_values"),
        )
    )
    group_key = struct(*keys).alias("_group")  # A struct key makes the joins null-safe.
    fallback_groups = Lookup.of_stored(
        summary_df.filter("_has_fine_values").select(group_key), "_group"
    )
    summary_df = summary_df.drop("_has_fine_values")
    if fallback_groups.is_empty:
        return summary_df
    # The search takes several passes, so pre-aggregate the rows to a count per value.
    fallback_df = fallback_groups.join(rows.select("*", group_key), "left_semi")
    value_counts = fallback_df.groupBy("_group", value.alias("value"))
    value_counts = materialize(
        value_counts.agg(F.sum(_row_weight(weight)).alias("copies"))
    )
    return (
        summary_df.select("*", group_key)
        .join(_search_medians(value_counts), "_group", "left")
        .withColumn("median", coalesce("_searched", "median"))
        .select(summary_df.columns)
    )


def nearest_rank(percent: int) -> Callable[[Column], Column]:
    """Return a function mapping group size to the rank ``ceil(size * percent / 100)``."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    ranks: Mapping[str, Callable[[Column], Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return the value at each rank, one column per rank, for each group with non-null values.

    ``ranks`` maps each output column to a function from the group's value count to a 1-based rank
    in ascending order.

    Values are counted in histogram bins, which distributes a skewed group across the cluster. Each
    search then narrows to the bin containing its rank until a single value remains. This usually
    takes two passes over ``rows``.
    """
    values_df = rows.select(
        struct(*keys).alias("group"),
        as_column(value).alias("value"),
        _row_weight(weight).alias("copies"),
    ).dropna(subset="value")
    value, low, high, size = (col(name) for name in ("value", "low", "high", "size"))
    magnitude = floor((log(F.abs(value)) - _LEAST_LOGARITHM) * _CELLS_PER_LOG_UNIT)
    initial_bin = zeroifnull(signum(value) * magnitude).cast("long")
    refined_bin = floor((value - low) / (high - low) * _FINER_CELLS)
    rank_positions = map_from_arrays(
        lit(list(ranks)), array(*(rank_fn(size) for rank_fn in ranks.values()))
    )

    bounds_df = _narrow_search_bounds(
        _build_histogram(values_df, ["group"], initial_bin)
        .withColumn("size", F.sum("copies").over(Window.partitionBy("group")))
        .select("*", explode(rank_positions).alias("rank", "place"))
    )
    pass_results = [bounds_df]
    while not (
        unresolved := Lookup.of_stored(bounds_df.filter(low < high), "group")
    ).is_empty:
        candidates_df = unresolved.join(values_df, "inner").filter(
            value.between(low, high)
        )
        bounds_df = _narrow_search_bounds(
            _build_histogram(candidates_df, ["group", "rank", "place"], refined_bin)
        )
        pass_results.append(bounds_df)
    pivot_aggs = (F.max(when(col("rank") == name, low)).alias(name) for name in ranks)
    resolved_df = reduce(DataFrame.union, pass_results).filter(low == high)
    return resolved_df.groupBy("group").agg(*pivot_aggs).select("group.*", *ranks)


def _search_medians(value_counts_df: DataFrame) -> DataFrame:
    lower_rank = nearest_rank(50)
    ranks = {"lower": lower_rank, "upper": lambda size: size + 1 - lower_rank(size)}
    lower, upper = col("lower"), col("upper")
    midpoint = when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
    middle_values_df = compute_order_statistics(
        value_counts_df, ["_group"], "value", ranks, "copies"
    )
    return middle_values_df.select("_group", midpoint.alias("_searched"))


def _row_weight(weight: str | None) -> Column:
    return col(weight) if weight else lit(1)


def _build_histogram(
    values_df: DataFrame, by: Sequence[str], cell: Column
) -> DataFrame:
    """Compute each bin's count, min and max, and the cumulative count of the bins ``below`` it."""
    bins_df = values_df.groupBy(*by, cell.alias("cell")).agg(
        F.sum("copies").alias("copies"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_count = F.sum("copies").over(Window.partitionBy(*by).orderBy("cell"))
    return bins_df.withColumn("below", cumulative_count - col("copies"))


def _narrow_search_bounds(bins_df: DataFrame) -> DataFrame:
    """Find the bin containing each rank and return the value bounds and rank within that bin."""
    rank_in_bin = col("place") - col("below")
    bin_count = col("copies")
    low, high = col("low"), col("high")
    return materialize(
        bins_df.filter(rank_in_bin.between(1, bin_count)).select(
            "group",
            "rank",
            rank_in_bin.alias("place"),
            when(rank_in_bin == bin_count, high).otherwise(low).alias("low"),
            when(rank_in_bin == 1, low).otherwise(high).alias("high"),
        )
    )
