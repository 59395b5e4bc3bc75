"""Iterate over the groups of a sorted partition inside ``mapInArrow``.

Slicing large batches costs microseconds per group, whereas ``applyInPandas`` serializes each group
separately. Columns are NumPy arrays, with timestamps as ``datetime64`` and numeric nulls as NaN.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, np.ndarray]


def iter_group_slices(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[Columns]]]:
    """Yield each group's key and its non-key columns in slices of bounded size.

    The ``keys`` columns must not contain nulls.
    """
    for key, slices in groupby(_iter_slices(batches, keys), key=itemgetter(0)):
        yield key, map(itemgetter(1), slices)


def concatenate_slices(slices: Iterable[Columns]) -> Columns:
    """Concatenate a group's slices into one array per column."""
    first, *rest = slices
    if not rest:
        return first
    return {
        name: np.concatenate([chunk[name] for chunk in (first, *rest)])
        for name in first
    }


def _iter_slices(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Columns]]:
    for batch in batches:
        is_group_start = np.arange(batch.num_rows) == 0
        for key in keys:
            key_changed = pc.not_equal(batch[key][1:], batch[key][:-1])
            is_group_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
        start_indices = np.flatnonzero(is_group_start)
        group_keys = zip(*(batch[key].take(start_indices).to_pylist() for key in keys))
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
            if name not in keys
        }
        for key, (start, end) in zip(
            group_keys, pairwise([*start_indices.tolist(), batch.num_rows])
        ):
            yield key, {name: values[start:end] for name, values in columns.items()}
