"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lowercased words padded with a space on each side. A batch's counts are
therefore the product of two sparse matrices, document-word and word-bucket, and each distinct
word's n-grams are hashed once per batch. Neither training nor scoring shuffles any text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dewline.llm.arrays import (
    lengths_to_offsets,
    code_points,
    mix,
    lengths_to_row_indices,
    to_numpy,
    utf8_bytes,
)
from dewline.llm.frames import arrow_udf_columns, split_batch, sanitize_text
from dewline.llm.words import Words

UNDETERMINED = "und"

# Size limit for the collected and broadcast model: 128 MB of float32 values.
MAX_MODEL_CELLS = 2**25
# Vocabulary chunk size. N-grams use about 70 times as much memory as the words themselves.
_VOCABULARY_BYTES = 256 * 1024


class CharNgramConfig(NamedTuple):
    """Feature settings: character n-grams of length 1 to ``max_order``, hashed into ``buckets``."""

    max_order: int = 4
    buckets: int = 2**17

    def of(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse word-bucket matrix as a word index and a bucket index per n-gram."""
        padded = pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
        characters = code_points(utf8_bytes(padded)[0]).astype(np.uint64)
        char_to_word = lengths_to_row_indices(to_numpy(pc.utf8_length(padded))).astype(
            np.int32
        )
        hashes = np.zeros(len(characters) + 1, np.uint64)
        word_ids, bucket_ids = [], []
        for offset in range(self.max_order):
            hashes = mix(hashes[:-1], characters[offset:])
            within_word = char_to_word[: len(hashes)] == char_to_word[offset:]
            word_ids.append(char_to_word[offset:][within_word])
            bucket_ids.append(
                hashes[within_word].astype(np.uint32) % np.uint32(self.buckets)
            )
        return np.concatenate(word_ids), np.concatenate(bucket_ids)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of bucket log probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    grams: CharNgramConfig


def train_language_model(
    docs: DataFrame, grams: CharNgramConfig = CharNgramConfig(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the n-gram counts of the full ``text`` of rows with a non-null ``lang``.

    Duplicate rows are counted each time. With no labeled rows, the model has no languages. Raises
    ValueError if the model would exceed ``MAX_MODEL_CELLS``; use fewer buckets in that case.
    """
    labeled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    max_languages = MAX_MODEL_CELLS // grams.buckets
    docs_per_language = dict(
        labeled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"a model with {grams.buckets} buckets holds at most {max_languages} languages"
        )
    languages = tuple(docs_per_language)

    count_ngrams = partial(_count_ngrams, languages, grams)
    partial_counts = labeled.mapInArrow(count_ngrams, "cell BIGINT, count DOUBLE")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), grams.buckets))
    counts.flat[to_numpy(totals["cell"])] = to_numpy(totals["count"])

    # N-grams never seen in training do not contribute to any language's score.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, grams
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and its probability ``score``.

    Text that is null, empty or has no letters gets ``und`` with a score of 0, as does all text if
    the model has no languages. Ties go to the language that sorts first. Rows are scored
    independently, so duplicate rows, null ids and empty input need no special handling. Existing
    columns with the output names are replaced.
    """
    return docs.withColumns(_prediction_columns(docs, model))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose top language probability exceeds ``min_score``, adding no columns."""
    return docs.filter(_prediction_columns(docs, model)["score"] > min_score)


def _prediction_columns(docs: DataFrame, model: LanguageModel) -> dict[str, Column]:
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    predict = partial(_predict, model.languages, model.log_priors, model.grams)
    schema = "lang_pred STRING, score DOUBLE"
    return arrow_udf_columns(
        lambda: partial(predict, broadcast_matrix.value), sanitize_text(), schema
    )


def _iter_vocabulary_chunks(texts: pa.Array) -> Iterator[Words]:
    """Yield all tokenized texts once per vocabulary chunk, filtered to that chunk's words."""
    words = Words.split(texts).rewritten(
        lambda tokens: pc.replace_substring_regex(
            pc.utf8_lower(tokens), r"[^\pL\pM]+", " "
        )
    )
    offset = 0
    for chunk in split_batch(words.vocabulary, _VOCABULARY_BYTES):
        in_chunk = (words.codes >= offset) & (words.codes < offset + len(chunk))
        yield Words(
            chunk,
            words.codes[in_chunk] - offset,
            lengths_to_offsets(in_chunk)[words.bounds],
        )
        offset += len(chunk)


def _count_ngrams(
    languages: tuple[str, ...],
    grams: CharNgramConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate one partition's n-gram counts, emitting one row per nonzero matrix cell."""
    counts = defaultdict(lambda: np.zeros(grams.buckets))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for words in chain.from_iterable(
                map(_iter_vocabulary_chunks, split_batch(texts))
            ):
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                word_ids, bucket_ids = grams.of(words.vocabulary)
                counts[language] += np.bincount(
                    bucket_ids, word_counts[word_ids], grams.buckets
                )
    for language, row in counts.items():
        nonzero_buckets = np.flatnonzero(row)
        row_offset = languages.index(language) * grams.buckets
        yield pa.record_batch(
            {"cell": row_offset + nonzero_buckets, "count": row[nonzero_buckets]}
        )


def _predict(
    languages: tuple[str, ...],
    log_priors: np.ndarray,
    grams: CharNgramConfig,
    matrix: np.ndarray,
    texts: pa.Array,
) -> dict:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    log_likelihoods = np.zeros((len(texts), len(languages)))
    for words in _iter_vocabulary_chunks(texts):
        word_ids, bucket_ids = (
            indices.astype(np.intp) for indices in grams.of(words.vocabulary)
        )
        log_likelihoods += np.column_stack(
            [
                words.totals(
                    np.bincount(word_ids, row[bucket_ids], len(words.vocabulary))
                )
                for row in matrix
            ]
        )
    # All n-gram orders cover the same characters, so average their log likelihoods.
    log_joint = log_priors + log_likelihoods / grams.max_order
    score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = to_numpy(pc.match_substring_regex(texts, r"\pL"))
    label_ids = np.where(has_letter, log_joint.argmax(axis=1), len(languages))
    labels = pa.array([*languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(label_ids),
        "score": np.where(has_letter, score, 0.0),
    }
