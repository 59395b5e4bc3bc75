import random

import pytest
from pyspark.sql.functions import lit

from dewline.llm.substring_dedup import (
    SubstringDedupConfig,
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import DOCS_SCHEMA, collect_by_doc_id, documents, generate_text
from tests.rows import create_df, collect_sorted


def brute_force_dedup(texts, ngram_size):
    seen, deduplicated = set(), []
    for tokens in map(str.split, texts):
        ngrams = [
            tuple(tokens[i : i + ngram_size])
            for i in range(len(tokens) - ngram_size + 1)
        ]
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(ngram_size)
        }
        deduplicated.append(
            [token for i, token in enumerate(tokens) if i not in removed_positions]
        )
        seen.update(ngrams)
    return deduplicated


@pytest.mark.usefixtures("any_scale")
def test_overlapping_repeats_match_brute_force_across_shards_and_tasks(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(80)]
    texts += [texts[3]] * 40
    config = SubstringDedupConfig(min_words=8, shard_words=300, task_words=500)
    cleaned_texts = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), config), "text"
    )
    assert [text.split() for text in cleaned_texts] == brute_force_dedup(texts, 8)


def test_removes_only_repeats_of_at_least_fifty_words_at_any_offset(spark):
    passage = generate_text(50, 0)
    long_text = generate_text(30_000, 1)
    texts = [
        f"{long_text} {passage} and again {passage}",
        "First\nline " + passage.replace(" ", "\t\n") + " last",
        generate_text(49, 0),
        passage.upper(),
        f"own {long_text}",
    ]
    cleaned_df = remove_repeated_passages(documents(spark, texts))
    assert collect_by_doc_id(
        cleaned_df, "text", "n_words", "n_removed", "removed_spans"
    ) == [
        (texts[0], 30_102, 0, []),
        ("First\nline last", 53, 50, [(2, 52)]),
        (texts[2], 49, 0, []),
        (texts[3], 50, 0, []),
        ("own ", 30_001, 30_000, [(1, 30_001)]),
    ]


@pytest.fixture
def odd_docs(spark):
    rows = [
        (None, "a b c"),
        (1, None),
        (2, ""),
        (3, "a b c"),
        (3, "a b c"),
        (3, "a b c d"),
    ]
    rows += [(4, "a b c"), (5, "x b c d"), (5, "y")]
    return create_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"result": lit(7), "n_removed": lit("stale")}
    )


def test_handles_edge_case_rows(odd_docs):
    cleaned_df = remove_repeated_passages(odd_docs, SubstringDedupConfig(min_words=3))
    assert collect_sorted(
        cleaned_df.filter("n_removed > 0"), "doc_id", "text", "result"
    ) == [(4, "", 7), (5, "x ", 7)]
    unchanged_texts = ["a b c", None, "", "a b c", "a b c", "a b c d", "y"]
    assert (
        collect_by_doc_id(cleaned_df.filter("n_removed = 0"), "text") == unchanged_texts
    )


def test_drops_only_documents_with_all_words_removed(odd_docs):
    deduplicated_df = drop_repeated_passages(
        odd_docs, SubstringDedupConfig(min_words=3)
    )
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_by_doc_id(deduplicated_df, "doc_id") == [None, 1, 2, 3, 3, 3, 5, 5]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
