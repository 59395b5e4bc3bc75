"""Approximate cosine nearest-neighbour search with an LSH forest (Bawa et al., 2005).

Each tree hashes vectors to long signatures of random projection signs, stored as a sorted array.
A query starts at its longest matching prefix, then shortens the prefix in all trees at once and
scores the new candidates. It stops once a vector as similar as its k-th best would have been found
with the target probability (Aumüller et al., 2019), so neither the depth nor the candidate count
needs tuning to the data.

The prefix of an additional signature partitions the vectors into cells. Large cells are
hash-partitioned by id into shards of bounded size, which avoids skew even if a third of the vectors
are identical. Each task indexes one shard and processes one block of queries. A query searches its
own cell first. The k-th best similarity there becomes its lower bound (``floor``), which determines
which other cells to probe and how far to shorten the prefix.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    zeroifnull,
)

from dewline.llm.arrays import concat_ranges, to_numpy
from dewline.llm.frames import hash_bucket, map_cogroups, step
from dewline.llm.vector_cells import (
    lsh_signature,
    as_matrix,
    signature_to_cell,
    find_probe_cells,
)
from dewline.operators.lookup import Lookup

# A key stores the tree index in the bits above the signature, so all trees share one sorted array.
_HASH_BITS = 56
_MAX_TREES = 2 ** (64 - _HASH_BITS)
_PLANE_SEED = 20_250_329

_CELL_KEY_COLUMNS = ["dimensions", "cell"]
# Fraction of the allowed recall loss allocated to cell routing. The rest goes to the forest search.
_ROUTING_SHARE = 0.2


class ForestConfig(NamedTuple):
    """Search settings. More ``trees`` use more memory but score fewer vectors at equal recall."""

    trees: int = 128
    recall: float = 0.95
    shard_vectors: int = 32_768
    block_queries: int = 8_192


class Vectors(NamedTuple):
    """Double-precision vectors with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def cosines(self, members: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        """Return exact cosine similarities of ``members`` to ``query``; equal vectors always tie."""
        dot_products = np.einsum("ij,j->i", self.values[members], query)
        return dot_products / (self.norms[members] * math.sqrt(query @ query))


class PrefixForest:
    """LSH forest index over a single shard."""

    def __init__(self, forest: ForestConfig, vectors: Vectors) -> None:
        self.forest, self.vectors = forest, vectors
        shape = (vectors.values.shape[1], forest.trees * _HASH_BITS)
        self.planes = (
            np.random.RandomState(_PLANE_SEED).standard_normal(shape).astype(np.float32)
        )
        chunks = np.array_split(vectors.values, math.ceil(len(vectors.ids) / 512))
        keys = np.concatenate([self._keys(chunk) for chunk in chunks]).T.copy()
        self.members = np.concatenate(
            [tree.argsort().astype(np.int32) for tree in keys]
        )
        keys.sort()
        self.keys = keys.ravel()

    def __call__(
        self, query: np.ndarray, skipped: np.ndarray, k: int, floor: float = -math.inf
    ) -> tuple[np.ndarray, ...]:
        """Return candidate indices and their cosine similarities, excluding ``skipped`` vectors.

        The search is not widened to find vectors with a similarity below ``floor``.
        """
        keys = self._keys(query[None])[0]
        low = high = np.searchsorted(self.keys, keys)
        seen = skipped.copy()
        candidates = np.empty(0, int)
        cosines = np.empty(0)
        depth = self._longest_prefix(keys, low)
        while True:
            suffix_mask = np.uint64((1 << (_HASH_BITS - depth)) - 1)
            next_low = np.searchsorted(self.keys, keys & ~suffix_mask)
            next_high = np.searchsorted(self.keys, keys | suffix_mask, "right")
            in_range = np.zeros_like(seen)
            in_range[self.members[concat_ranges(next_low, low - next_low)]] = True
            in_range[self.members[concat_ranges(high, next_high - high)]] = True
            unseen = np.flatnonzero(in_range & ~seen)
            seen[unseen], low, high = True, next_low, next_high
            candidates = np.append(candidates, unseen)
            cosines = np.append(cosines, self.vectors.cosines(unseen, query))
            if len(candidates) >= k:
                floor = max(floor, np.partition(cosines, -k)[-k])
            if depth == 0 or self._suffices(depth, floor):
                return candidates, cosines
            depth -= 1

    def _keys(self, values: np.ndarray) -> np.ndarray:
        signs = np.packbits(values.astype(np.float32) @ self.planes > 0, axis=1)
        keys = np.empty((len(values), self.forest.trees, 8), np.uint8)
        keys[:, :, 0] = np.arange(self.forest.trees)
        keys[:, :, 1:] = signs.reshape(len(values), self.forest.trees, -1)
        return keys.view(">u8")[:, :, 0].astype(np.uint64)

    def _longest_prefix(self, keys: np.ndarray, positions: np.ndarray) -> int:
        adjacent_keys = self.keys.take([positions - 1, positions], mode="clip")
        return _HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length()

    def _suffices(self, depth: int, cosine: float) -> bool:
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (
            1 - (1 - collision_prob**depth) ** self.forest.trees >= self.forest.recall
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    cosine similarity, with ties broken by the smaller id. A query never matches its own id, and
    returns all candidates if there are fewer than ``k``. Rows with a null id are dropped, as are
    vectors that are null, zero, or contain a null or non-finite component. Rows are deduplicated by
    id, keeping the vector that sorts first, and only vectors of the same dimension are compared.
    If either input is empty, so is the result.
    """
    if not 1 <= forest.trees <= _MAX_TREES:
        raise ValueError(f"a forest has 1 to {_MAX_TREES} trees")
    if not 0 < forest.recall <= 1:
        raise ValueError("the recall must be in (0, 1]")
    routing_recall = forest.recall**_ROUTING_SHARE
    index = partial(
        PrefixForest, forest._replace(recall=forest.recall / routing_recall)
    )
    queries = step(_prepare_vectors(queries), "queries")
    vectors = step(_prepare_vectors(vectors), "vectors")
    cell_bits = (vectors.count() // forest.shard_vectors).bit_length()
    primary_cell = signature_to_cell(col("address"), cell_bits)
    search = _ShardedSearch(vectors.withColumn("cell", primary_cell), k, forest, index)

    primary_matches = search(
        queries.withColumns({"cell": primary_cell, "floor": lit(-math.inf)})
    )
    primary_matches = step(_rank_top_k(primary_matches, k), "at-home")
    kth_scores = (
        primary_matches.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    queries = step(
        queries.join(kth_scores, "vec_id", "left").fillna({"floor": -math.inf}),
        "floors",
    )
    probes = queries.join(
        step(find_probe_cells(queries, cell_bits, routing_recall), "visits"), "vec_id"
    )
    probe_matches = search(probes.filter(col("cell") != primary_cell))
    return _rank_top_k(primary_matches.drop("rank").unionByName(probe_matches), k)


def measure_recall(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> float:
    """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
    query_df, vector_df = (
        step(_prepare_vectors(df), "vectors").withColumn("cell", lit(0))
        for df in (queries, vectors)
    )
    scan = _ShardedSearch(
        vector_df, k, forest, lambda shard: partial(_brute_force_scan, shard)
    )
    exact = _rank_top_k(scan(query_df.withColumn("floor", lit(-math.inf))), k)
    approximate = nearest_neighbours(queries, vectors, k, forest)
    approximate = approximate.select("query_id", "vec_id", lit(1).alias("found"))
    recall = coalesce(avg(zeroifnull("found")), lit(1.0))
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left").agg(recall).first()[0]
    )


class _ShardedSearch:
    """Fans each query out to all shards of its ``cell`` and returns the top ``k`` per shard."""

    def __init__(
        self, vectors: DataFrame, k: int, forest: ForestConfig, index: Callable
    ) -> None:
        if k < 1:
            raise ValueError("k must be positive")
        self.vectors = vectors
        self.block_queries = forest.block_queries
        self.shards = step(_parts(vectors, forest.shard_vectors, "shard"), "shards")
        self.answer = partial(_search_query_block, index, k)

    def __call__(self, probes: DataFrame) -> DataFrame:
        block_counts = _parts(probes, self.block_queries, "block")
        partition_counts = Lookup.of(
            block_counts.join(self.shards, _CELL_KEY_COLUMNS), *_CELL_KEY_COLUMNS
        )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted = partition_counts.join(df, "inner").withColumn(
                salt_col, hash_bucket(col(salt_col), "vec_id")
            )
            return salted.withColumn(
                replica_col, explode(sequence(lit(0), col(replica_col) - 1))
            )

        return map_cogroups(
            salt_and_replicate(probes, "block", "shard"),
            salt_and_replicate(self.vectors, "shard", "block"),
            [*_CELL_KEY_COLUMNS, "block", "shard"],
            self.answer,
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )


def _parts(df: DataFrame, target_size: int, output_col: str) -> DataFrame:
    """Count the partitions of ``target_size`` rows needed for each cell."""
    return df.groupBy(*_CELL_KEY_COLUMNS).agg(
        ceil(count("*") / target_size).alias(output_col)
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    # NaN sorts above infinity in Spark, and a null component makes the whole predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    by_id = df.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    routing_cols = {
        "dimensions": size("embedding"),
        "address": lsh_signature(col("embedding")),
    }
    return by_id.agg(F.min("embedding").alias("embedding")).withColumns(routing_cols)


def _batch_to_vectors(batch: pa.RecordBatch) -> Vectors:
    values = as_matrix(batch["embedding"])
    return Vectors(to_numpy(batch["vec_id"]), values, np.linalg.norm(values, axis=1))


def _brute_force_scan(
    shard: Vectors, query: np.ndarray, skipped: np.ndarray, *_
) -> tuple[np.ndarray, ...]:
    return np.flatnonzero(~skipped), shard.cosines(slice(None), query)[~skipped]


def _search_query_block(
    index: Callable, k: int, block: pa.RecordBatch, members: pa.RecordBatch
) -> list[tuple]:
    queries = _batch_to_vectors(block)
    min_scores = to_numpy(block["floor"])
    shard = _batch_to_vectors(members)
    search = index(shard)
    results = []
    for query_id, query, min_score in zip(
        queries.ids, queries.values, min_scores, strict=True
    ):
        candidates, cosines = search(query, shard.ids == query_id, k, min_score)
        top_k = np.flatnonzero(
            cosines >= np.maximum(np.sort(cosines)[-k:][:1], min_score)
        )
        top_k = top_k[np.lexsort((shard.ids[candidates[top_k]], -cosines[top_k]))[:k]]
        results += [(query_id, shard.ids[candidates[i]], cosines[i]) for i in top_k]
    return results
