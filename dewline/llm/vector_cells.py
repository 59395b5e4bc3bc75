"""Partition vectors into cells by LSH signature prefix, and find the cells to probe for a query.

A vector's signature holds the signs of its random hyperplane projections. If a unit query projects
to z, the projection of a vector with cosine similarity c is normal with mean cz and variance
1 - c^2. This gives the probability that such a vector falls in each cell, as in multi-probe LSH
(Lv et al., 2007).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

from dewline.llm.arrays import to_numpy
from dewline.llm.frames import arrow_udf_columns, map_partitions

_SIGNATURE_BITS = 32
_PLANE_SEED = 20_250_330
_MIN_DEVIATION = 1e-7
_PROBES_PER_BATCH = 100_000


def lsh_signature(embedding: Column) -> Column:
    """Return the LSH signature of a finite, nonzero vector as an integer."""
    return arrow_udf_columns(lambda: _compute_signatures, embedding, "address BIGINT")[
        "address"
    ]


def signature_to_cell(signature: Column, bits: int) -> Column:
    """Return the cell id, given by the leading ``bits`` bits of the signature."""
    return shiftright(signature, _SIGNATURE_BITS - bits)


def find_probe_cells(queries: DataFrame, bits: int, recall: float) -> DataFrame:
    """Return (``vec_id``, ``cell``) rows for each query's ``likely_cells`` at similarity ``floor``."""
    query_df = queries.select("vec_id", "embedding", "floor")
    return map_partitions(
        query_df, partial(_generate_probes, bits, recall), "vec_id BIGINT, cell BIGINT"
    )


def likely_cells(projections: np.ndarray, cosine: float, recall: float) -> np.ndarray:
    """Return the cells to probe to find a vector of similarity ``cosine`` with probability ``recall``.

    Prefixes are extended one bit at a time, and each step prunes the least likely ones using an
    equal share of the allowed recall loss. If ``cosine`` is not positive, all cells are returned.
    """
    if cosine <= 0:
        return np.arange(2 ** len(projections))
    stddev = math.sqrt(max(1 - cosine**2, _MIN_DEVIATION**2))
    cells, probs = np.zeros(1, np.int64), np.ones(1)
    for prefix_length, projection in enumerate(projections, 1):
        prob_negative = math.erfc(cosine * projection / (stddev * math.sqrt(2))) / 2
        cells = np.append(2 * cells, 2 * cells + 1)
        probs = np.append(probs * prob_negative, probs * (1 - prob_negative))
        order = np.argsort(-probs, kind="stable")
        target_recall = 1 - (1 - recall) * prefix_length / len(projections)
        top_indices = order[: probs[order].cumsum().searchsorted(target_recall) + 1]
        cells = cells[top_indices]
        probs = probs[top_indices]
    return cells


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling rows so squaring cannot overflow."""
    values = to_numpy(embeddings.flatten()).astype(float).reshape(len(embeddings), -1)
    # Scaling by a power of two preserves cosine similarity.
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _project_embeddings(embeddings: pa.Array) -> np.ndarray:
    dims = to_numpy(embeddings.value_lengths())
    projections = np.empty((len(embeddings), _SIGNATURE_BITS))
    for dim in np.unique(dims):
        vectors = as_matrix(embeddings.filter(dims == dim))
        hyperplanes = np.random.RandomState(_PLANE_SEED).standard_normal(
            (dim, _SIGNATURE_BITS)
        )
        projections[dims == dim] = (
            vectors @ hyperplanes / np.linalg.norm(vectors, axis=1)[:, None]
        )
    return projections


def _compute_signatures(embeddings: pa.Array) -> dict:
    sign_bits = np.packbits(_project_embeddings(embeddings) > 0, axis=1)
    return {"address": sign_bits.view(">u4")[:, 0].astype(np.int64)}


def _generate_probes(
    bits: int, recall: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    # Limit the output batch size even when queries probe every cell.
    chunk_size = max(1, _PROBES_PER_BATCH >> bits)
    for batch in batches:
        projections = _project_embeddings(batch["embedding"])[:, :bits]
        thresholds = to_numpy(batch["floor"])
        for start in range(0, len(batch), chunk_size):
            chunk = slice(start, start + chunk_size)
            cells = list(
                map(
                    partial(likely_cells, recall=recall),
                    projections[chunk],
                    thresholds[chunk],
                )
            )
            ids = np.repeat(to_numpy(batch["vec_id"][chunk]), list(map(len, cells)))
            yield {"vec_id": ids, "cell": np.concatenate(cells)}
