import random

import pytest
from pyspark.sql.functions import lit

from dewline.llm.jaccard_join import (
    LshBanding,
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from dewline.session import settings_in
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)
from tests.rows import create_df, collect_sorted


def brute_force_jaccard_join(texts):
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)), strict=False))
        for text in texts
    ]
    links = [
        {
            j: jaccard
            for j, right in enumerate(shingle_sets)
            if j != i and (jaccard := len(left & right) / len(left | right)) >= 0.8
        }
        for i, left in enumerate(shingle_sets)
    ]
    class_ids = list(range(len(texts)))
    for _ in texts:
        class_ids = [
            min(class_ids[j] for j in (i, *links[i])) for i in range(len(texts))
        ]
    return [
        (class_id, len(doc_links), max(doc_links.values(), default=None))
        for class_id, doc_links in zip(class_ids, links, strict=True)
    ]


def apply_random_edits(tokens, rng, num_edits):
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**6)}"
    return edited


def test_picks_most_selective_banding_that_meets_target_recall():
    banding = SimilarityConfig().banding
    assert banding == LshBanding(bands=31, rows=6)
    assert LshBanding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, max_hashes=8)


def test_links_and_classes_match_brute_force_when_skewed_group_spans_many_tiles(spark):
    rng = random.Random(3)
    skewed_group = [
        apply_random_edits(words(120, 0), rng, rng.randrange(4)) for _ in range(60)
    ]
    chain = [words(100, 1)]
    while len(chain) < 15:
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts = [
        " ".join(tokens)
        for tokens in (*skewed_group, *chain, *(words(50, n) for n in range(2, 30)))
    ]
    rng.shuffle(texts)
    joined_df = jaccard_join(documents(spark, texts), block_grams=3000)
    expected = brute_force_jaccard_join(texts)
    assert (
        collect_by_doc_id(joined_df, "class_id", "n_links", "max_jaccard") == expected
    )
    deduplicated_df = drop_near_duplicates(documents(spark, texts), block_grams=800)
    assert collect_by_doc_id(deduplicated_df, "doc_id") == sorted(
        {class_id for class_id, _, _ in expected}
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_doc = words(60_000, 2)
    texts = [
        generate_text(104, 0),
        generate_text(84, 0),
        generate_text(104, 1),
        generate_text(83, 1),
    ]
    texts += [
        " ".join(tokens)
        for tokens in (long_doc, long_doc[100:], long_doc[:40_000] + words(20_000, 3))
    ]
    assert collect_by_doc_id(jaccard_join(documents(spark, texts)), "class_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


@pytest.fixture
def odd_docs(spark):
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a b"),
        (4, "a b"),
        (5, "A  b"),
    ]
    rows += [(5, "other"), (6, "a b c")]
    return create_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"key": lit("own"), "N_LINKS": lit("stale")}
    )


def test_handles_edge_case_rows(odd_docs):
    assert collect_sorted(
        jaccard_join(odd_docs), "doc_id", "class_id", "n_links", "key"
    ) == [
        (None, None, 0, "own"),
        *[(unmatched_id, unmatched_id, 0, "own") for unmatched_id in (1, 2, 3)],
        *[(duplicate_id, 4, 1, "own") for duplicate_id in (4, 4, 5)],
        *[(unmatched_id, unmatched_id, 0, "own") for unmatched_id in (5, 6)],
    ]


def test_deduplication_keeps_one_document_per_class(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_by_doc_id(deduplicated_df, "text") == [
        "a b",
        None,
        "",
        " ",
        "a b",
        "other",
        "a b c",
    ]


def test_deduplication_shuffles_documents_once(spark, odd_docs, capsys):
    with settings_in(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(odd_docs).explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2
    )  # One for the documents, one for the keys to drop


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
