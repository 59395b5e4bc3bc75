"""Score toxicity using gradient-boosted trees on dense features, with isotonic calibration.

No fixed word list covers every language, so training also learns a lexicon of words and stems that
are far more frequent in toxic examples. Each example is featurized with an out-of-fold lexicon,
so the trees learn how the lexicon performs on unseen text.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    isnotnull,
    length,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from dewline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_row_indices,
    reduce_rows,
    run_start_mask,
    to_numpy,
)
from dewline.llm.frames import (
    hash_bucket,
    arrow_udf_columns,
    map_slices,
    step,
    sanitize_text,
)
from dewline.llm.toxicity_features import Lexicon, extract_terms, extract_text_features
from dewline.llm.words import Words

_FOLDS = 5
_NEAR_DUPLICATE_NGRAM_SIZE = 8
_MAX_TERM_LENGTH = 64
# Weight of the uncalibrated probability in the score. Preserves ranking when calibrated values tie.
_UNCALIBRATED_SHARE = 0.01


class TrainingConfig(NamedTuple):
    """Training limits and hyperparameters.

    At most ``max_examples`` labels are sampled by id hash. A term enters the lexicon if it is more
    than ``min_lift`` times as frequent in toxic examples as in others, with a likelihood-ratio
    statistic of at least ``min_evidence``. The top ``max_terms`` terms are kept.
    """

    max_examples: int = 20_000
    max_terms: int = 20_000
    min_lift: float = 12.0
    min_evidence: float = 8.0
    trees: int = 20
    depth: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Unless trained on both classes, it has no trees and predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of the documents listed in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels other than 0 or 1 are ignored. If an id has several labels, the maximum is
    used. Duplicate rows, duplicate texts and most near-duplicates count once. With no examples,
    the base rate is 0.
    """
    examples = step(
        _build_training_examples(docs, labels, config.max_examples), "examples"
    )
    example_counts, word_form_counts = np.zeros((2, _FOLDS, 2))
    totals = examples.groupBy("fold", "label").agg(F.count("*"), F.sum("forms"))
    for fold, label, *counts in totals.collect():
        example_counts[fold, label], word_form_counts[fold, label] = counts
    base_rate = float(example_counts[:, 1].sum() / max(example_counts.sum(), 1))
    if not 0 < base_rate < 1:
        return ToxicityModel(base_rate)

    lexicon, *fold_lexicons = _learn_lexicons(examples, word_form_counts, config)
    schema = "fold BIGINT, label INT, features ARRAY<DOUBLE>"
    features_df = map_slices(
        examples, partial(_featurize_examples, fold_lexicons), schema
    )
    # The sample is bounded and its rows are small, so more tasks would only add overhead.
    features_df = step(features_df, "features").coalesce(
        1 + int(example_counts.sum()) // 10_000
    )
    features_df = features_df.withColumn("features", array_to_vector("features"))

    # Hold out one fold for calibration, unless either split would be missing a class.
    can_hold_out = bool(
        example_counts[0].all() and example_counts[1:].sum(axis=0).all()
    )
    train_df = features_df.filter(col("fold") != 0) if can_hold_out else features_df
    calibration_df = (
        features_df.filter(col("fold") == 0) if can_hold_out else features_df
    )
    classifier = GBTClassifier(
        maxIter=config.trees, maxDepth=config.depth, maxBins=128, seed=1
    )
    gbt_model = (
        classifier.setStepSize(0.2).setMinWeightFractionPerNode(0.002).fit(train_df)
    )
    isotonic = IsotonicRegression(
        featuresCol="uncalibrated", predictionCol="calibrated"
    )
    return ToxicityModel(
        base_rate,
        lexicon,
        gbt_model,
        isotonic.fit(_predict_uncalibrated(calibration_df, gbt_model)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite ``score``, the probability that ``text`` is toxic.

    Null or empty text is scored with all-zero features. Rows are scored independently without a
    shuffle, so duplicate rows, null ids and empty DataFrames need no special handling.
    """
    if model.trees is None:
        return docs.withColumn("score", lit(model.base_rate))
    lexicon = model.lexicon
    features = arrow_udf_columns(
        lambda: partial(_featurize_texts, lexicon),
        sanitize_text(),
        "features ARRAY<DOUBLE>",
    )
    # Nest the input columns in a struct to avoid name collisions with the models' output columns.
    features_df = docs.select(
        struct("*").alias("row"),
        array_to_vector(features["features"]).alias("features"),
    )
    scored_df = model.calibration.transform(
        _predict_uncalibrated(features_df, model.trees)
    )
    calibrated = col("calibrated")
    score = calibrated + _UNCALIBRATED_SHARE * (col("uncalibrated") - calibrated)
    input_cols = [col("row")[name].alias(name) for name in docs.drop("score").columns]
    return scored_df.select(*input_cols, score.alias("score"))


def _predict_uncalibrated(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "uncalibrated", vector_to_array("probability")[1]
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``forms``, ``text``, ``label`` and ``fold``, one row per near-duplicate group and label."""
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("toxic").cast("long").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    fingerprint_cols = arrow_udf_columns(
        lambda: _fingerprint_texts, col("text"), "family BIGINT, forms BIGINT"
    )
    representative = F.min(struct("forms", "text")).alias("first")
    deduplicated_df = (
        texts.withColumns(fingerprint_cols)
        .groupBy("family", "label")
        .agg(representative)
    )
    return deduplicated_df.select(
        "first.*", "label", hash_bucket(_FOLDS, "family").alias("fold")
    )


def _learn_lexicons(
    examples: DataFrame, word_form_counts: np.ndarray, config: TrainingConfig
) -> list[Lexicon]:
    """Return the lexicon learned from all examples, followed by one out-of-fold lexicon per fold."""
    cells = [f"fold{fold}_label{label}" for fold in range(_FOLDS) for label in (0, 1)]
    schema = ", ".join(["term STRING", *(f"{cell} BIGINT" for cell in cells)])
    counts = map_slices(examples, partial(_count_terms, cells), schema)
    counts = counts.groupBy("term").agg(*(F.sum(cell).alias(cell) for cell in cells))

    def score_terms(held_out_fold: int | None) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        clean_count, toxic_count = (
            sum(col(cells[2 * fold + label]) for fold in folds) for label in (0, 1)
        )
        return _g_statistic(
            clean_count,
            toxic_count,
            *np.maximum(word_form_counts[folds].sum(axis=0), 1).tolist(),
            config,
        )

    term_scores = array(*map(score_terms, [None, *range(_FOLDS)])).alias("evidences")
    top_terms = (
        counts.filter(length("term") <= _MAX_TERM_LENGTH)
        .select("term", term_scores)
        .orderBy(array_max("evidences").desc(), "term")
        .limit(config.max_terms)
        .toArrow()
    )
    score_matrix = (
        np.array(top_terms["evidences"].to_pylist()).reshape(-1, _FOLDS + 1).T
    )
    return [
        Lexicon(top_terms["term"].filter(row > 0).to_pylist(), row[row > 0])
        for row in score_matrix
    ]


def _g_statistic(
    clean_count: Column,
    toxic_count: Column,
    clean_total: float,
    toxic_total: float,
    config: TrainingConfig,
) -> Column:
    """Return the G-test statistic of a term's counts by label, or 0 if it fails either threshold."""
    pooled_rate = (clean_count + toxic_count) / (clean_total + toxic_total)
    statistic = sum(
        when(count > 0, 2 * count * log(count / (pooled_rate * total))).otherwise(0)
        for count, total in ((clean_count, clean_total), (toxic_count, toxic_total))
    )
    exceeds_min_lift = (
        toxic_count / toxic_total > config.min_lift * clean_count / clean_total
    )
    return when(
        exceeds_min_lift & (statistic >= config.min_evidence), statistic
    ).otherwise(0.0)


def _fingerprint_texts(texts: pa.Array) -> dict:
    """Return each text's n-gram MinHash (usually shared by near-duplicates) and distinct word count."""
    words = Words.split(texts)
    hashes = words.hashes()
    ngrams = words.grams(_NEAR_DUPLICATE_NGRAM_SIZE, hashes)
    ngram_counts = np.bincount(ngrams.rows, minlength=len(texts))
    min_hashes = reduce_rows(
        ngrams.values, lengths_to_offsets(ngram_counts), np.minimum
    )
    fingerprints = np.where(
        ngram_counts > 0, min_hashes, reduce_rows(hashes, words.bounds)
    )
    word_form_counts = np.bincount(_word_forms(words)[1], minlength=len(texts))
    return {"family": fingerprints.view(np.int64), "forms": word_form_counts}


def _word_forms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary code and row index of each distinct word in each text."""
    pairs = np.sort(
        words.codes.astype(np.int64) * len(words.counts)
        + lengths_to_row_indices(words.counts)
    )
    return np.divmod(pairs[run_start_mask(pairs)], len(words.counts))


def _count_terms(cells: list[str], examples: pa.RecordBatch) -> dict:
    """Count term occurrences by fold and label, counting each distinct word once per example."""
    words = Words.split(examples["text"])
    word_codes, row_indices = _word_forms(words)
    term_variants = extract_terms(words.vocabulary)
    terms = pa.concat_arrays(term_variants).dictionary_encode()
    term_indices = to_numpy(terms.indices.fill_null(-1)).reshape(
        len(term_variants), -1
    )[:, word_codes]
    cell_indices = (2 * to_numpy(examples["fold"]) + to_numpy(examples["label"]))[
        row_indices
    ]
    occurrences = (term_indices.astype(np.int64) * len(cells) + cell_indices)[
        term_indices >= 0
    ]
    counts = np.bincount(occurrences, minlength=len(terms.dictionary) * len(cells))
    columns = zip(cells, counts.reshape(-1, len(cells)).T, strict=True)
    return {"term": terms.dictionary, **dict(columns)}


def _featurize_texts(lexicon: Lexicon, texts: pa.Array) -> dict:
    matrix = np.column_stack(list(extract_text_features(texts, lexicon).values()))
    return {
        "features": to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )
    }


def _featurize_examples(lexicons: list[Lexicon], examples: pa.RecordBatch) -> dict:
    examples = examples.sort_by("fold")
    folds = to_numpy(examples["fold"])
    features = [
        _featurize_texts(lexicons[fold], examples["text"].filter(folds == fold))[
            "features"
        ]
        for fold in np.unique(folds)
    ]
    return {
        "fold": folds,
        "label": examples["label"],
        "features": pa.concat_arrays(features),
    }
