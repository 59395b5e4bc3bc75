import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dewline.llm.language_id import (
    MAX_MODEL_CELLS,
    CharNgramConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.rows import create_df, collect_sorted

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(80, seed, lang), lang) for lang in SYLLABLES for seed in range(5)
    ]
    edge_case_rows = [(None, "aa"), ("", "bb"), (generate_text(500, 0, "cc"), None)]
    return train_language_model(
        create_df(spark, LABELLED_SCHEMA, rows + edge_case_rows).repartition(3)
    )


def test_identifies_language_of_unseen_texts_using_all_words(spark, model):
    languages = list(SYLLABLES) * 10
    texts = [
        generate_text(5, 100 + seed, lang).upper()
        for seed, lang in enumerate(languages)
    ]
    mostly_bb_text = (
        f"{generate_text(20_000, 1, 'aa')} {generate_text(60_000, 1, 'bb')}"
    )
    predictions_df = identify_languages(
        documents(spark, [*texts, mostly_bb_text]), model
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == [*languages, "bb"]


def test_score_matches_naive_bayes_posterior(spark):
    def count_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        return Counter(
            w[i : i + n] for w in padded for n in (1, 2) for i in range(len(w) - n + 1)
        )

    counts = {"x": count_ngrams("ab abc ab"), "y": count_ngrams("bc cb")}
    vocabulary = counts["x"].keys() | counts["y"].keys()
    joint = {}
    for lang, prior in (("x", 2 / 3), ("y", 1 / 3)):
        total = counts[lang].total() + len(vocabulary)
        likelihoods = [
            (counts[lang][ngram] + 1) / total
            for ngram in count_ngrams("cab z").elements()
            if ngram in vocabulary
        ]
        joint[lang] = prior * math.sqrt(math.prod(likelihoods))
    labelled_df = create_df(
        spark, LABELLED_SCHEMA, [("ab abc", "x"), ("AB!", "x"), ("bc cb", "y")]
    )
    trained_model = train_language_model(
        labelled_df, CharNgramConfig(max_order=2), smoothing=1
    )
    (score,) = collect_by_doc_id(
        identify_languages(documents(spark, ["cab z"]), trained_model), "score"
    )
    assert score == pytest.approx(max(joint.values()) / sum(joint.values()))


def test_large_vocabulary_counts_are_independent_of_partitioning(spark):
    texts = [generate_text(10_000, seed, "cc") for seed in range(8)]
    single_doc_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, [(" ".join(texts), "cc")])
    )
    partitioned_df = create_df(
        spark, LABELLED_SCHEMA, [(text, "cc") for text in texts]
    ).repartitionByRange(8, "text")
    assert (
        single_doc_model.log_probabilities
        == train_language_model(partitioned_df).log_probabilities
    ).all()


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, "мирсто"),
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, "kalomi"),
        (4, "kalomi"),
    ]
    docs_df = create_df(spark, DOCS_SCHEMA, rows).withColumn("score", lit("stale"))
    predictions_df = identify_languages(docs_df, model)
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        "cc",
        "und",
        "und",
        "und",
        "aa",
        "aa",
    ]
    assert collect_by_doc_id(predictions_df.filter("lang_pred = 'und'"), "score") == [
        0,
        0,
        0,
    ]
    assert (
        collect_by_doc_id(drop_unidentified(docs_df, model), "score") == ["stale"] * 3
    )
    assert identify_languages(docs_df.filter("false"), model).collect() == []


def test_tie_picks_first_language_and_empty_model_returns_undetermined(spark):
    labelled_df = create_df(spark, LABELLED_SCHEMA, [("same", "y"), ("same", "x")])
    for training_df, expected in (
        (labelled_df, ("x", 0.5)),
        (labelled_df.filter("false"), ("und", 0)),
    ):
        predictions_df = identify_languages(
            documents(spark, ["same"]), train_language_model(training_df)
        )
        assert collect_sorted(predictions_df, "lang_pred", "score") == [expected]


def test_rejects_model_too_large_to_broadcast(spark):
    labelled_df = create_df(spark, LABELLED_SCHEMA, [("a", "x"), ("b", "y")])
    with pytest.raises(ValueError, match="at most 1 languages"):
        train_language_model(labelled_df, CharNgramConfig(buckets=MAX_MODEL_CELLS))
