"""Assign passages to reference shards and route candidate duplicates to the shards they may match.

Matching every document against every shard would be quadratic. Two fingerprinting stages prune
comparisons that cannot produce a long match, with no false negatives:

1. Identical windows have the same anchor, the minimum hash of their word n-grams. Consecutive
   windows usually share an anchor, so a corpus has far fewer anchors than words.
2. Windows whose anchor occurs in multiple documents are hashed individually. The first document
   with a given hash adds the window to a shard, and all later ones are routed to that shard.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    floor,
    min_by,
    struct,
)

from dewline.llm.arrays import (
    mix,
    concat_ranges,
    run_start_mask,
    rolling_reduce,
    to_numpy,
)
from dewline.llm.bloom import bloom_join
from dewline.llm.frames import KEY_TYPE, hash_bucket, map_slices, step
from dewline.llm.words import Words

# Documents are routed in sections of this many windows, so long documents span several shards.
SECTION_WINDOWS = 2048


def route_passages(
    texts: DataFrame, window: int, shard_words: int, task_words: int
) -> DataFrame:
    """Extract passages from keyed texts, with their ``words``, ``start`` word offset and ``shard``.

    Passages flagged ``is_reference`` form shards of about ``shard_words`` words. The rest are to be
    matched against their shard. That work is split into ``lanes`` buckets of about ``task_words``
    words each, and ``lane`` identifies the passage's bucket.
    """
    texts = texts.withColumn("doc_id", col("key.doc_id"))
    candidates = bloom_join(texts, _find_shared_anchor_spans(texts, window), "doc_id")
    candidates = step(candidates.dropDuplicates(["doc_id", "key"]), "suspects")
    repeated_spans = step(_find_repeated_spans(candidates, window), "repeats")

    word_count = col("last") - col("first") + window
    is_reference = col("doc_id") == col("owner")
    reference_words = (
        repeated_spans.filter(is_reference).agg(F.sum(word_count)).first()[0] or 1
    )
    shard = hash_bucket(
        math.ceil(reference_words / shard_words), "owner", "owner_section"
    )
    routes = repeated_spans.withColumns({"shard": shard, "is_reference": is_reference})
    bucket_counts = routes.groupBy("shard").agg(
        ceil(F.sum(word_count) / task_words).alias("lanes")
    )
    route = struct("shard", "lanes", "is_reference", "first", "last")
    routes_by_doc = (
        routes.join(step(bucket_counts, "lanes"), "shard")
        .groupBy("doc_id")
        .agg(collect_list(route).alias("routes"))
    )
    passages = map_slices(
        candidates.join(routes_by_doc, "doc_id").select("key", "text", "routes"),
        partial(_extract_passages, window),
        f"key {KEY_TYPE}, shard BIGINT, lanes BIGINT, is_reference BOOLEAN, start INT, "
        "words BINARY, n_words BIGINT, n_bytes BIGINT",
    )
    return step(
        passages.withColumn("lane", hash_bucket(col("lanes"), "key", "start")),
        "passages",
    )


def _find_shared_anchor_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's window spans (``stretches``) that share an anchor with another doc."""
    schema = "hash BIGINT, doc_id BIGINT, first INT, count INT"
    anchors = map_slices(
        texts.select("doc_id", "text"), partial(_compute_anchors, window), schema
    )
    anchors = step(anchors, "anchors")
    shared_anchors = anchors.join(_find_shared_hashes(anchors), "hash", "semi")
    spans = collect_set(struct("first", "count")).alias("stretches")
    return step(shared_anchors.groupBy("doc_id").agg(spans), "stretches")


def _find_repeated_spans(candidates: DataFrame, window: int) -> DataFrame:
    """Return the ``first`` and ``last`` shared window positions in each document section.

    Windows are grouped by where they first occur (``owner`` and ``owner_section``).
    """
    schema = "hash BIGINT, doc_id BIGINT, position INT"
    windows = map_slices(
        candidates.drop("key"), partial(_window_hashes, window), schema
    )
    section = floor(col("position") / SECTION_WINDOWS).cast("int")
    owners = _find_shared_hashes(
        windows, min_by(section, "doc_id").alias("owner_section")
    )
    return (
        windows.join(owners, "hash")
        .groupBy("doc_id", section.alias("section"), "owner", "owner_section")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )


def _find_shared_hashes(hashes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each ``hash`` found in multiple documents, with the lowest ``doc_id`` as ``owner``."""
    doc_id_ranges = hashes.groupBy("hash").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"), *extra_aggs
    )
    return step(
        doc_id_ranges.filter(col("owner") < col("latest")).drop("latest"), "owners"
    )


def _compute_anchors(window: int, batch: pa.RecordBatch) -> dict:
    # Shorter n-grams would produce fewer anchors, but more false positives.
    ngram_size = max(1, 2 * window // 5)
    words = Words.split(batch["text"])
    min_hashes = rolling_reduce(
        rolling_reduce(words.hashes(), ngram_size, mix),
        window - ngram_size + 1,
        np.minimum,
    )
    anchors = words.within_texts(min_hashes, window)
    starts = np.flatnonzero(run_start_mask(anchors.values, anchors.rows))
    return {
        "hash": anchors.values[starts].view(np.int64),
        "doc_id": batch["doc_id"].take(anchors.rows[starts]),
        "first": anchors.positions[starts],
        "count": np.diff(starts, append=len(anchors.values)),
    }


def _window_hashes(window: int, batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"])
    spans = batch["stretches"].flatten()
    rows = np.repeat(
        np.arange(len(batch)), to_numpy(pc.list_value_length(batch["stretches"]))
    )
    starts = to_numpy(spans.field("first"))
    # With duplicate ids, a span may come from a longer text, so clip it to this one.
    max_counts = np.maximum(words.counts[rows] - window + 1 - starts, 0)
    counts = np.minimum(to_numpy(spans.field("count")), max_counts)
    rows = np.repeat(rows, counts)
    positions = concat_ranges(starts, counts)
    hashes = rolling_reduce(words.hashes(), window, mix)[words.bounds[rows] + positions]
    doc_ids = batch["doc_id"].take(rows)
    return {"hash": hashes.view(np.int64), "doc_id": doc_ids, "position": positions}


def _extract_passages(window: int, batch: pa.RecordBatch) -> list[tuple]:
    passages = []
    for row in batch.to_pylist():
        words = row["text"].encode().split()
        for route in row["routes"]:
            *destination, first, last = route.values()
            span = words[first : last + window]
            passage = b" ".join(span)
            passages.append(
                (row["key"], *destination, first, passage, len(span), len(passage))
            )
    return passages
