"""Tests for the built-in corpus queries, run against the sample tables."""

import html
import re

import pytest
from pyspark.sql.functions import avg, expr

from dewline.llm import queries
from dewline.llm.neighbours import measure_recall
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.rows import collect_sorted


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def table(spark, data_dir):
    return lambda name: queries.read_corpus_table(spark, data_dir, name)


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.repeated_passage_removal]
)
def test_query_matches_brute_force_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(get_reference_sql(query), data_dir)
    )


def test_flags_contamination_iff_document_contains_benchmark_item(
    spark, data_dir, table
):
    benchmark_items = [row.text for row in table("benchmark").collect()]
    docs = collect_sorted(table("documents"), "doc_id", "text")
    expected = [
        (doc_id, any(item in text for item in benchmark_items)) for doc_id, text in docs
    ]
    assert (
        collect_sorted(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_main_text_matches_article_element(spark, data_dir, table):
    expected = []
    for page_id, page_html in collect_sorted(table("pages"), "page_id", "html"):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert (
        collect_sorted(
            queries.page_main_text(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_language_accuracy_on_held_out_documents(spark, data_dir, table):
    predictions_df = queries.document_languages(spark, data_dir).join(
        table("documents"), "doc_id"
    )
    assert (
        fraction_matching(predictions_df.filter("held_out"), "lang_pred = lang") > 0.98
    )


def test_toxicity_recall_and_specificity_on_held_out_documents(spark, data_dir, table):
    predictions_df = (
        queries.document_toxicity(spark, data_dir)
        .join(table("labels"), "doc_id")
        .filter("held_out")
    )
    assert fraction_matching(predictions_df.filter("toxic = 1"), "predicted = 1") > 0.7
    assert fraction_matching(predictions_df.filter("toxic = 0"), "predicted = 0") > 0.97


def test_embedding_neighbours_count_and_recall(spark, data_dir, table):
    vectors_df = table("embeddings")
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert (
        queries.embedding_neighbours(spark, data_dir).count() == 5 * queries_df.count()
    )
    assert measure_recall(queries_df, vectors_df) >= 0.9


def test_tokenization_round_trips_every_document(spark, data_dir):
    assert (
        fraction_matching(queries.document_pieces(spark, data_dir), "round_trip") == 1
    )


def test_detects_license_iff_document_contains_notice(spark, data_dir, table):
    licenses_df = queries.document_licenses(spark, data_dir).join(
        table("documents"), "doc_id"
    )
    assert (
        fraction_matching(
            licenses_df,
            "(size(licenses) > 0) = (text RLIKE '(?i)license|rights reserved')",
        )
        == 1
    )
