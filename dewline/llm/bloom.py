"""Size-bounded Bloom filters that prune most non-matching rows before a join."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    explode,
    expr,
    get,
    getbit,
    shiftright,
    xxhash64,
)

from dewline.llm.arrays import to_list_array, to_numpy

# Filters use 1 to 32 MB. Exceeding capacity only sends more false positives to the join.
_SIZE_EXPONENTS = range(23, 29)
_BITS_PER_VALUE = 64
_PROBE_SHIFTS = (0, 32)


def broadcast_bloom_filter(df: DataFrame, hashes: Column) -> Broadcast:
    """Build and broadcast a Bloom filter of 64-bit hashes for use with ``might_contain``."""
    return df.sparkSession.sparkContext.broadcast(_build_bitset(df, hashes))


def might_contain(bloom: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed hashes that might be in the filter."""
    bitset = bloom.value
    mask = np.ones(len(hashes), bool)
    for shift in _PROBE_SHIFTS:
        positions = (hashes[mask] >> shift) & (64 * len(bitset) - 1)
        mask[mask] = (bitset[positions >> 6] >> (positions & 63)) & 1
    return mask


def bloom_join(large_df: DataFrame, small_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join, pruning ``large_df`` with a Bloom filter of ``small_df`` to reduce shuffle."""
    hashes = xxhash64(join_key)
    bitset = _build_bitset(small_df, hashes)
    bitset_table = pa.table(
        {"words": to_list_array(bitset, np.array([0, len(bitset)]))}
    )
    bitset_subquery = large_df.sparkSession.createDataFrame(bitset_table).scalar()
    for position in _bit_positions(hashes, 64 * len(bitset)):
        word = get(bitset_subquery, shiftright(position, 6).cast("int"))
        large_df = large_df.filter(getbit(word, position % 64) == 1)
    return large_df.join(small_df, join_key)


def _build_bitset(df: DataFrame, hashes: Column) -> np.ndarray:
    """Build the bitset as 64-bit words, aggregating in Spark to avoid collecting the hashes."""
    target_exponent = (df.count() * _BITS_PER_VALUE).bit_length()
    num_bits = 1 << min(max(target_exponent, _SIZE_EXPONENTS[0]), _SIZE_EXPONENTS[-1])
    nonzero_words = (
        df.select(explode(array(*_bit_positions(hashes, num_bits))).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[to_numpy(nonzero_words["word"])] = to_numpy(nonzero_words["bits"])
    return bitset


def _bit_positions(hashes: Column, num_bits: int) -> list[Column]:
    return [
        shiftright(hashes, shift).bitwiseAND(num_bits - 1) for shift in _PROBE_SHIFTS
    ]
