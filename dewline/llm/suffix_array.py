"""Build suffix arrays by prefix doubling, sorting only to the requested depth."""

import math
from typing import NamedTuple

import numpy as np

from dewline.llm.arrays import run_start_mask


class SuffixArray(NamedTuple):
    """Suffix start positions in sorted ``order``, and their ``ranks`` indexed by position.

    Ranks are 1-based. Two suffixes share a rank if and only if they are equal up to the sort depth.
    """

    order: np.ndarray
    ranks: np.ndarray


def build_suffix_array(symbols: np.ndarray, depth: int) -> SuffixArray:
    """Sort the suffixes of a sequence of non-negative integers by their first ``depth`` symbols."""
    size = len(symbols)
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_length = 1
    while True:
        # Pack as many ranks as fit into each sort key, which is often more than two.
        rank_bits = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = min(63 // rank_bits, math.ceil(depth / prefix_length))
        keys = np.zeros(size, np.int64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[min(i * prefix_length, depth - prefix_length) :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return SuffixArray(order, ranks)
