"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute each document's digest and band hashes in one scan, and collapse exact duplicates.
2. Shuffle on the band hashes to find buckets that contain more than one text.
3. Pack those texts into blocks of bounded size, co-locating texts that collide. Two blocks that
   share a bucket form a tile, so a skewed bucket is split across many tasks.
4. Verify each tile's candidate pairs against the full n-gram sets. A tile returns link counts and a
   spanning forest instead of the pairs, and the forests are merged into clusters.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dewline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix,
    run_start_mask,
    to_numpy,
)
from dewline.llm.bloom import bloom_join
from dewline.llm.components import connected_components
from dewline.llm.frames import (
    KEY_TYPE,
    join_results,
    hash_bucket,
    select_keyed_texts,
    map_groups,
    map_slices,
    step,
    exclude_keys,
)
from dewline.llm.words import Words

# Target number of n-grams per block. Each text counts as at least _MIN_GRAMS n-grams.
BLOCK_GRAMS = 400_000
_MIN_GRAMS = 400

_PERMUTATION_SEED = 20_250_329
_TILE_KEY_COLUMNS = ["left", "right"]


class LshBanding(NamedTuple):
    """LSH parameters: two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their ``gram_words``-gram sets is at least
    ``threshold``. A pair at the threshold is found with probability ``recall``; more similar pairs
    are missed far less often.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    @property
    def banding(self) -> LshBanding:
        """The band and row counts that achieve the target recall."""
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_grams: int = BLOCK_GRAMS,
) -> DataFrame:
    """Add each document's ``class_id``, link count ``n_links`` and top similarity ``max_jaccard``.

    A cluster is a connected component of linked documents, and its ``class_id`` is its smallest
    ``doc_id``. Text is split on whitespace and lowercased. A text shorter than one n-gram is linked
    only to its exact duplicates. A row with no words or a null id has no links: its ``class_id`` is
    its own id, and its ``max_jaccard`` is null. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are separate documents.
    Existing columns with the output names are replaced, and empty input yields empty output.

    Exact duplicates need no comparisons, however many there are. Counting the links among n
    distinct, mutually similar texts takes n^2/2 comparisons, distributed across the tiles.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "class_id": coalesce(result["root"]["doc_id"], col("doc_id")),
            "n_links": coalesce(result["n_links"], lit(0)),
            "max_jaccard": result["max_jaccard"],
        }

    linked = _find_linked_documents(
        docs, _CandidateVerifier.all_links, similarity, block_grams
    )
    return join_results(docs, linked, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_grams: int = BLOCK_GRAMS,
) -> DataFrame:
    """Keep the first document of each ``jaccard_join`` cluster and drop duplicate rows.

    Links are not counted, so the cost for a large cluster of near-duplicates is linear in its size.
    """
    linked = _find_linked_documents(
        docs, _CandidateVerifier.enough_links, similarity, block_grams
    )
    return exclude_keys(docs, linked.filter(col("key") != col("root")), each_once=True)


def _find_linked_documents(
    docs: DataFrame, verify: Callable, similarity: SimilarityConfig, block_grams: int
) -> DataFrame:
    """Return ``key``, ``root``, ``n_links`` and ``max_jaccard`` for documents that have links."""
    keyed_texts = select_keyed_texts(docs.filter(col("doc_id").isNotNull()))
    schema = f"key {KEY_TYPE}, digest BINARY, n_grams BIGINT, bands ARRAY<BIGINT>"
    compute_sketches = partial(
        _compute_minhash_sketches, similarity.gram_words, similarity.banding
    )
    sketches = step(map_slices(keyed_texts, compute_sketches, schema), "sketches")
    doc_digests = sketches.select("key", "digest").distinct()
    distinct_texts = doc_digests.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    distinct_texts = step(
        distinct_texts.join(sketches.drop("key").dropDuplicates(["digest"]), "digest"),
        "texts",
    )

    verified = verify(
        _CandidateVerifier(keyed_texts, distinct_texts, similarity, block_grams)
    )
    roots = connected_components(verified.select("key", "leader")).withColumnRenamed(
        "node", "key"
    )
    link_stats = verified.groupBy("key").agg(
        F.sum("links").alias("links"), F.max("best").alias("best")
    )
    clusters = (
        distinct_texts.join(link_stats, "key", "left")
        .join(roots, "key", "left")
        .select(
            "digest",
            coalesce("root", "key").alias("root"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            when(col("copies") > 1, 1.0).otherwise(col("best")).alias("max_jaccard"),
        )
    )
    clusters = step(clusters.filter(col("n_links") > 0), "classes")
    return step(doc_digests.join(clusters, "digest").drop("digest"), "linked")


class _CandidateVerifier:
    """Verifies candidate pairs of distinct texts that share an LSH bucket.

    Results have one row per tile and linked text, with its link count (``links``), highest
    similarity (``best``), and root in the tile's spanning forest (``leader``).
    """

    def __init__(
        self,
        rows: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        block_grams: int,
    ) -> None:
        self.similarity = similarity
        self.block_grams = block_grams
        texts = texts.withColumn("id", xxhash64("key"))
        bucket_entries = texts.select("id", "n_grams", explode("bands").alias("bucket"))
        bucket_sizes = bucket_entries.groupBy("bucket").agg(count("*").alias("size"))
        shared_buckets = step(bucket_sizes.filter(col("size") > 1), "buckets")
        self.colliding = step(
            bucket_entries.join(shared_buckets, "bucket"), "colliding"
        )
        primary_buckets = _assign_primary_buckets(self.colliding)
        assigned = step(
            texts.select("key", "id", "copies", "bands").join(primary_buckets, "id"),
            "placed",
        )
        self.members = step(
            bloom_join(rows, assigned, "key").dropDuplicates(["key"]), "members"
        )

    def all_links(self) -> DataFrame:
        """Verify every candidate pair exactly once."""
        blocks = self._blocks(self.members).withColumn("group", col("block"))
        return self._verified(
            blocks, _build_tiles(_map_buckets_to_blocks(self.colliding, blocks))
        )

    def enough_links(self) -> DataFrame:
        """Verify enough candidate pairs to produce the same clusters as ``all_links``.

        The first pass compares each block only with itself and the first block of each of its
        buckets, which connects most of a large cluster. The remaining pairs matter only if they
        span different clusters.
        """
        blocks = self._blocks(self.members).withColumn("group", col("block"))
        bucket_blocks = _map_buckets_to_blocks(self.colliding, blocks)
        aggregations = F.min("block").alias("left"), count("*").alias("blocks")
        bucket_stats = step(
            bucket_blocks.groupBy("bucket").agg(*aggregations), "firsts"
        )
        first_block_tiles = bucket_blocks.join(bucket_stats, "bucket").select(
            "left", col("block").alias("right")
        )
        verified = self._verified(
            blocks, first_block_tiles.union(bucket_blocks.select("block", "group"))
        )
        hot_buckets = bucket_stats.filter(col("blocks") > 2)
        if hot_buckets.isEmpty():
            return verified

        roots = connected_components(verified.select("key", "leader")).toDF(
            "key", "root"
        )
        with_root = self.members.join(roots, "key", "left")
        cluster_sizes = with_root.groupBy("root").agg(F.sum("weight").alias("size"))
        large_clusters = cluster_sizes.filter(
            isnotnull("root") & (col("size") > self.block_grams)
        )
        large_clusters = step(
            large_clusters.select("root", xxhash64("root", lit(0)).alias("class")),
            "large",
        )
        partition_key = coalesce("class", "home")
        regrouped = with_root.join(large_clusters, "root", "left").withColumn(
            "home", partition_key
        )
        blocks = self._blocks(step(regrouped, "regrouped"))
        blocks = blocks.withColumn("group", coalesce("class", "block"))
        bucket_blocks = _map_buckets_to_blocks(
            self.colliding.join(hot_buckets, "bucket", "semi"), blocks
        )
        return verified.union(self._verified(blocks, _build_tiles(bucket_blocks)))

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Add a ``block`` id by salting each ``home`` key in proportion to its total weight."""
        n_blocks = ceil(F.sum("weight") / self.block_grams).alias("parts")
        with_block_count = members.join(
            step(members.groupBy("home").agg(n_blocks), "parts"), "home"
        )
        return with_block_count.withColumn(
            "block", xxhash64("home", hash_bucket(col("parts"), "id"))
        )

    def _verified(self, blocks: DataFrame, tiles: DataFrame) -> DataFrame:
        tile_blocks = tiles.distinct().withColumn(
            "block", explode(array_distinct(array(*_TILE_KEY_COLUMNS)))
        )
        members = blocks.select("key", "text", "copies", "bands", "block").join(
            tile_blocks, "block"
        )
        schema = f"key {KEY_TYPE}, leader {KEY_TYPE}, links BIGINT, best DOUBLE"
        verify = partial(_verify_tile, self.similarity)
        return step(map_groups(members, _TILE_KEY_COLUMNS, verify, schema), "verified")


def _assign_primary_buckets(collisions: DataFrame) -> DataFrame:
    """Return each text's ``weight`` and primary bucket (``home``).

    The primary bucket is the largest bucket of any text it collides with. A large cluster has a
    large bucket in every band. Including the buckets of one-hop neighbors gives all its members the
    same primary bucket, so they fill a few blocks instead of leaving many half empty.
    """
    largest_by_text = collisions.groupBy("id").agg(
        F.max(struct("size", "bucket")).alias("home")
    )
    largest_by_bucket = (
        collisions.join(largest_by_text, "id")
        .groupBy("bucket")
        .agg(F.max("home").alias("home"))
    )
    weight = greatest(F.max("n_grams"), lit(_MIN_GRAMS)).alias("weight")
    grouped_by_text = collisions.join(
        step(largest_by_bucket, "homes"), "bucket"
    ).groupBy("id")
    return grouped_by_text.agg(F.max("home")["bucket"].alias("home"), weight)


def _map_buckets_to_blocks(collisions: DataFrame, blocks: DataFrame) -> DataFrame:
    bucket_blocks = collisions.join(blocks, "id").select("bucket", "group", "block")
    return step(bucket_blocks.distinct(), "present")


def _build_tiles(bucket_blocks: DataFrame) -> DataFrame:
    """Return block pairs that share a bucket, excluding pairs within a multi-block ``group``."""
    groups = bucket_blocks.select("bucket", "group").distinct().toDF("bucket", "later")
    cross_group_pairs = (
        bucket_blocks.join(groups, "bucket")
        .filter(col("group") < col("later"))
        .join(bucket_blocks.toDF("bucket", "later", "right"), ["bucket", "later"])
    )
    self_pairs = bucket_blocks.filter(col("group") == col("block")).select(
        "block", "group"
    )
    return (
        cross_group_pairs.select("block", "right")
        .union(self_pairs)
        .toDF(*_TILE_KEY_COLUMNS)
    )


def _compute_minhash_sketches(
    gram_words: int, banding: LshBanding, batch: pa.RecordBatch
) -> dict:
    words = Words.split(batch["text"]).lowered()
    hashes = words.hashes()
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(words.bounds)
    ]
    grams = words.grams(gram_words, hashes)
    n_grams = np.bincount(grams.rows, minlength=len(batch))
    bands = _band_hashes(
        grams.values, np.flatnonzero(run_start_mask(grams.rows)), banding
    )
    columns = {
        "key": batch["key"],
        "digest": pa.array(digests, pa.binary()),
        "n_grams": pa.array(n_grams),
        "bands": to_list_array(
            bands.ravel(), lengths_to_offsets((n_grams > 0) * banding.bands)
        ),
    }
    return {name: column.filter(words.counts > 0) for name, column in columns.items()}


def _band_hashes(
    gram_hashes: np.ndarray, offsets: np.ndarray, banding: LshBanding
) -> np.ndarray:
    """Return one row of band hashes per text; ``offsets`` marks where each text's n-grams start."""
    values = gram_hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        np.random.RandomState(_PERMUTATION_SEED).randint(0, 2**32, banding, np.uint32)
        | 1
    )
    hashes = np.empty((len(offsets), banding.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        combined = np.full(len(offsets), band + 1, np.uint64)
        for multiplier in band_multipliers:
            np.multiply(values, multiplier, out=permuted)
            combined = mix(combined, np.minimum.reduceat(permuted, offsets))
        hashes[:, band] = combined
    return hashes.view(np.int64)


def _verify_tile(similarity: SimilarityConfig, tile: pa.RecordBatch) -> dict:
    tile = tile.sort_by("key")
    doc_counts = to_numpy(tile["copies"])
    set_sizes, bitsets = _build_ngram_sets(tile["text"], similarity.gram_words)
    link_counts = np.zeros_like(doc_counts)
    max_jaccard = np.zeros(len(tile))
    roots = np.arange(len(tile))
    for row, candidates in _iter_candidate_pairs(tile):
        nonzero_columns = np.flatnonzero(bitsets[row])
        intersection_sizes = np.bitwise_count(
            bitsets[np.ix_(candidates, nonzero_columns)] & bitsets[row, nonzero_columns]
        ).sum(axis=1)
        jaccard = intersection_sizes / (
            set_sizes[row] + set_sizes[candidates] - intersection_sizes
        )
        is_match = jaccard >= similarity.threshold
        if is_match.any():
            candidates = candidates[is_match]
            jaccard = jaccard[is_match]
            link_counts[row] += doc_counts[candidates].sum()
            link_counts[candidates] += doc_counts[row]
            max_jaccard[row] = max(max_jaccard[row], jaccard.max())
            max_jaccard[candidates] = np.maximum(max_jaccard[candidates], jaccard)
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[candidates]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    linked_rows = np.flatnonzero(link_counts)
    return {
        "key": tile["key"].take(linked_rows),
        "leader": tile["key"].take(roots[linked_rows]),
        "links": link_counts[linked_rows],
        "best": max_jaccard[linked_rows],
    }


def _iter_candidate_pairs(tile: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with later rows sharing a band, skipping pairs owned by other tiles."""
    bands = to_numpy(tile["bands"].flatten()).reshape(len(tile), -1)
    blocks = to_numpy(tile["block"])
    is_single_block = tile["left"][0] == tile["right"][0]
    for row in range(len(tile) - 1):
        is_candidate = (bands[row + 1 :] == bands[row]).any(axis=1)
        is_candidate &= is_single_block | (blocks[row + 1 :] != blocks[row])
        yield row, row + 1 + np.flatnonzero(is_candidate)


def _build_ngram_sets(
    texts: pa.Array, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count and a bitset of n-grams shared with other texts."""
    grams = Words.split(texts).lowered().grams(gram_words)
    order = np.argsort(grams.values, kind="stable")
    values = grams.values[order]
    rows = grams.rows[order]
    is_distinct = run_start_mask(values, rows)
    values = values[is_distinct]
    rows = rows[is_distinct]
    set_sizes = np.bincount(rows, minlength=len(texts))

    is_first = run_start_mask(values)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    bit_indices = np.cumsum(is_first[is_shared]) - 1
    bitsets = np.zeros(
        (len(texts), math.ceil(is_first[is_shared].sum() / 64)), np.uint64
    )
    masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    np.bitwise_or.at(bitsets, (rows[is_shared], bit_indices // 64), masks)
    return set_sizes, bitsets
