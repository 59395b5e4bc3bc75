"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

1. Scan documents for short word n-grams (seeds) that pass a Bloom filter built from the benchmark.
2. Join document positions to item positions on the seed to locate candidate passages. Frequent
   seeds are kept, because an item that leaks into many documents makes its own seeds frequent.
3. Score each passage against its item with Smith-Waterman alignment. Only documents with candidate
   passages are shuffled.

Text is tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and
layout.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from dewline.llm.alignment import AlignmentScoring
from dewline.llm.arrays import to_list_array
from dewline.llm.bloom import broadcast_bloom_filter, bloom_join, might_contain
from dewline.llm.frames import (
    KEY_TYPE,
    join_results,
    select_keyed_texts,
    map_slices,
    step,
    sanitize_text,
    exclude_keys,
)
from dewline.llm.words import Words, letters_and_digits


class ContaminationConfig(NamedTuple):
    """Thresholds for matching a passage to a benchmark item.

    An alignment must reach ``min_similarity`` times the score of an exact match. This threshold is
    at least the score of ``min_words`` matching words (or the whole item, if shorter) and is capped
    at the score of ``enough_words`` matching words. A match also requires ``seed_words``
    consecutive words of the item. Each document's result is independent of other documents.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 25
    scoring: AlignmentScoring = AlignmentScoring()

    def needed_score(self, item_word_count: int) -> int:
        """Return the minimum alignment score required to match an item of the given length."""
        required_words = max(
            self.min_similarity * item_word_count, min(self.min_words, item_word_count)
        )
        return math.ceil(self.scoring.match * min(required_words, self.enough_words))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find the best match for each ``benchmark`` item (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` as a fraction of the
    exact-match score, and the matched word range from ``start`` to ``end`` (exclusive). Ties go to
    the first match. See ``flag_contamination`` for other edge cases.
    """
    return _find_matches(docs, benchmark, rule).select(
        "key.doc_id", "item_id", "score", "similarity", "start", "end"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the max ``similarity`` (or 0).

    Documents and items that are null, empty or shorter than a seed never match, and an empty
    benchmark flags no documents. Rows with null ids are still searched, but a null ``item_id`` is
    omitted from ``item_ids``. Items are deduplicated, and duplicate documents get the same result.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    summary = (
        _find_matches(docs, benchmark, rule)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "item_ids": coalesce(result["item_ids"], array()),
            "similarity": coalesce(result["similarity"], lit(0.0)),
        }

    return join_results(docs, step(summary, "contaminated"), build_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag, leaving the rest unchanged."""
    return exclude_keys(
        docs, step(_find_matches(docs, benchmark, rule).select("key"), "contaminated")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    texts = select_keyed_texts(docs)
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    items = items.withColumn("item", xxhash64("item_id", "text"))
    schema = "item BIGINT, item_id BIGINT, words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
    items = step(
        map_slices(items, partial(_tokenize_items, rule.seed_words), schema), "items"
    )
    seeds = items.select(
        "item",
        size("words").alias("length"),
        posexplode("seeds").alias("offset", "seed"),
    )

    bloom = broadcast_bloom_filter(seeds, col("seed"))
    schema = f"key {KEY_TYPE}, position BIGINT, seed BIGINT"
    hits = step(
        map_slices(texts, partial(_find_seed_hits, bloom, rule.seed_words), schema),
        "hits",
    )
    passages = step(
        _find_candidate_passages(hits.join(step(seeds, "seeds"), "seed"), items),
        "passages",
    )

    schema = f"key {KEY_TYPE}, item_id BIGINT, score BIGINT, similarity DOUBLE, start BIGINT, end BIGINT"
    return map_slices(
        bloom_join(texts, passages, "key"), partial(_align_batch, rule), schema
    ).distinct()


def _find_candidate_passages(seed_matches: DataFrame, items: DataFrame) -> DataFrame:
    """Group seed matches into passages per document, padded by the item length on each side."""
    item_start = col("position") - col("offset")
    item_length = col("length")
    spans = seed_matches.groupBy(
        "key", "item", "length", floor(item_start / item_length)
    ).agg(
        greatest(F.min(item_start) - item_length, lit(0)).alias("start"),
        (F.max(item_start) + 2 * item_length).alias("end"),
    )
    passage = struct("start", "end", "item_id", "words")
    passages = sort_array(collect_list(passage)).alias("passages")
    return spans.join(items, "item").groupBy("key").agg(passages)


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(texts).rewritten(letters_and_digits)


def _tokenize_items(seed_words: int, items: pa.RecordBatch) -> dict:
    words = _tokenize(items["text"])
    hashes = words.hashes()
    seeds = words.grams(seed_words, hashes)
    seed_offsets = np.searchsorted(seeds.rows, np.arange(len(items) + 1))
    return {
        "item": items["item"],
        "item_id": items["item_id"],
        "words": to_list_array(hashes.view(np.int64), words.bounds),
        "seeds": to_list_array(seeds.values.view(np.int64), seed_offsets),
    }


def _find_seed_hits(bloom: Broadcast, seed_words: int, batch: pa.RecordBatch) -> dict:
    words = _tokenize(batch["text"])
    ngrams = words.grams(seed_words, words.hashes())
    hit_indices = np.flatnonzero(might_contain(bloom, ngrams.values.view(np.int64)))
    seeds, row_indices, positions = (column[hit_indices] for column in ngrams)
    return {
        "key": batch["key"].take(row_indices),
        "position": positions,
        "seed": seeds.view(np.int64),
    }


def _align_batch(rule: ContaminationConfig, batch: pa.RecordBatch) -> list[tuple]:
    words = _tokenize(batch["text"])
    hashes_per_doc = np.split(words.hashes().view(np.int64), words.bounds[1:-1])
    rows = zip(
        batch["key"].to_pylist(),
        hashes_per_doc,
        batch["passages"].to_pylist(),
        strict=True,
    )
    return [
        (key, item_id, *best_match)
        for key, word_hashes, passages in rows
        for item_id, best_match in _find_best_matches(
            rule, word_hashes, passages
        ).items()
    ]


def _find_best_matches(
    rule: ContaminationConfig, text: np.ndarray, passages: list[dict]
) -> dict:
    """Return (score, similarity, start, end) for each item's best match in one document."""
    best_matches = {}
    for passage_start, passage_end, item_id, item_words in map(dict.values, passages):
        min_score = (
            best_matches[item_id][0] + 1
            if item_id in best_matches
            else rule.needed_score(len(item_words))
        )
        passage = text[passage_start:passage_end]
        passage_words = set(passage.tolist())
        if (
            rule.scoring.match * sum(word in passage_words for word in item_words)
            < min_score
        ):
            continue
        score, start, end = rule.scoring.align(np.array(item_words), passage)
        if score >= min_score:
            similarity = score / (rule.scoring.match * len(item_words))
            best_matches[item_id] = (
                score,
                similarity,
                passage_start + start,
                passage_start + end,
            )
    return best_matches
