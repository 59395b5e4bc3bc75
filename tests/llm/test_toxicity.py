"""Tests for toxicity scoring. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dewline.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from dewline.llm.toxicity_features import Lexicon, extract_text_features
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)
from tests.rows import create_df

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def text_of(seed):
    """Generate a text. Every fourth seed adds two "grumb" words with suffixes that rarely repeat."""
    insults = (
        [f"grumb{suffix}" for suffix in words(2, -seed - 1)] if seed % 4 == 0 else []
    )
    return " ".join(
        random.Random(seed).sample(words(40, seed) + insults, 40 + len(insults))
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
    ]
    docs_df = documents(spark, [*map(text_of, range(198)), None, ""])
    return train_toxicity_model(
        docs_df.union(docs_df),
        create_df(spark, LABELS_SCHEMA, labels),
        TrainingConfig(trees=4),
    )


def test_extracts_features_from_short_texts():
    texts = pa.array(["YOU stup1d fool!! go now grumbler, ok then", "you", "idiot", ""])
    features = extract_text_features(texts, Lexicon(["grumb*"], np.array([25.0])))
    assert {name: values[0] for name, values in features.items() if values[0]} == {
        "learned_density": 1 / 8,
        "strong_density": 1 / 8,
        "evidence_density": 5 / 8,
        "highest_evidence": 25,
        "insult_density": 2 / 8,
        "second_person_proximity": 1 + 1 / 2,
        "capitals_rate": 1 / 8,
        "exclamation_rate": 1 / 8,
        "punctuation_run_rate": 1 / 8,
        "obfuscation_rate": 1 / 8,
        "obfuscated_abuse_rate": 1 / 8,
    }
    assert features["second_person_proximity"][2] == 0
    assert not any(values[3] for values in features.values())


def test_classifies_held_out_texts_by_learned_stem(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, map(text_of, range(400, 500))), model), "score"
    )
    assert [score >= 0.5 for score in scores] == [n % 4 == 0 for n in range(100)]
    assert np.mean(scores) == pytest.approx(0.25, abs=0.02)
    assert "grumb*" in model.lexicon.terms


def test_handles_edge_case_rows(spark, model):
    trailing_abuse_text = f"{generate_text(50_000, 1)} {'grumbka ' * 3000}"
    rows = [
        (None, text_of(400)),
        (1, None),
        (2, ""),
        (3, trailing_abuse_text),
        *[(4, text_of(401))] * 2,
    ]
    conflicting_columns = {
        name: lit("own") for name in ("features", "prediction", "row", "a.b", "score")
    }
    docs_df = create_df(spark, DOCS_SCHEMA, rows).withColumns(conflicting_columns)
    scored_df = score_toxicity(docs_df, model)
    scores = collect_by_doc_id(scored_df, "score")
    assert [round(score) for score in scores] == [1, 0, 0, 1, 0, 0]
    assert (scores[1], scores[4]) == (scores[2], scores[5])
    assert scored_df.dtypes == [*docs_df.dtypes[:-1], ("score", "double")]
    assert score_toxicity(docs_df.filter("false"), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0.5)]
)
def test_predicts_base_rate_when_labels_are_uninformative(spark, labels, score):
    docs_df = documents(spark, ["one", "two"])
    trained_model = train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), TrainingConfig(trees=1)
    )
    assert collect_by_doc_id(
        score_toxicity(docs_df, trained_model), "score"
    ) == pytest.approx([score, score])
