"""Test decontamination with synthetic benchmark items and contaminated documents."""

import pytest
from pyspark.sql.functions import lit

from dewline.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)
from tests.rows import create_df, collect_sorted

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
ITEM = words(40, 0)


def embed_passage(passage, seed, before=30):
    return " ".join([*words(before, seed), *passage, *words(30, -seed - 1000)])


def test_verbatim_and_edited_copies_are_scored_and_located(spark):
    edited = ["other" if i % 4 == 0 and i else word for i, word in enumerate(ITEM)]
    texts = [
        embed_passage(ITEM, 1, before=50_000),
        embed_passage([f"{word.upper()}," for word in ITEM], 2),
        embed_passage(edited, 3),
        embed_passage([*ITEM[:10], "two", "more", *ITEM[10:20], *ITEM[23:]], 4),
        embed_passage(ITEM[:19], 5),
        embed_passage(sorted(ITEM), 6),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), create_df(spark, ITEMS_SCHEMA, [(7, " ".join(ITEM))])
    )
    assert collect_sorted(matches_df) == [
        (0, 7, 80, 1.0, 50_000, 50_040),
        (1, 7, 80, 1.0, 30, 70),
        (2, 7, 2 * 31 - 9, 53 / 80, 30, 70),
        (3, 7, 2 * 37 - 5, 69 / 80, 30, 69),
    ]


def test_detects_widespread_contamination_but_ignores_common_phrase(spark):
    common_phrase = "which of the following statements is true".split()
    edited = [word if i % 8 < 6 else "other" for i, word in enumerate(ITEM)]
    contaminated = [embed_passage(edited, seed) for seed in range(1, 101)]
    clean = [embed_passage(common_phrase, seed) for seed in range(101, 301)]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, " ".join(common_phrase + ITEM))])
    assert (
        collect_by_doc_id(
            drop_contaminated(documents(spark, contaminated + clean), benchmark_df),
            "text",
        )
        == clean
    )


@pytest.mark.parametrize(
    ("places", "score"),
    [(range(4, 40, 4), 2 * 31 - 9), ([*range(2, 36, 3), 39], 2 * 27 - 12)],
    ids=["eleven seeds left", "one seed left"],
)
def test_detects_widespread_contamination_with_unique_substitutions_per_copy(
    spark, places, score
):
    def make_contaminated_text(copy_id):
        edited = [
            f"other{copy_id}x{i}" if i in places else word
            for i, word in enumerate(ITEM)
        ]
        return embed_passage(edited, copy_id + 1)

    docs_df = documents(spark, map(make_contaminated_text, range(100)))
    matches_df = find_benchmark_matches(
        docs_df, create_df(spark, ITEMS_SCHEMA, [(7, " ".join(ITEM))])
    )
    assert collect_sorted(matches_df, "doc_id", "item_id", "score") == [
        (n, 7, score) for n in range(100)
    ]


def test_handles_null_empty_and_duplicate_rows(spark):
    first = generate_text(20, 1)
    second = generate_text(20, 2)
    items = [
        (1, first),
        (1, first),
        (2, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "two words"),
    ]
    rows = [
        (None, first),
        (1, None),
        (2, ""),
        (3, second),
        (3, second),
        (3, "two words"),
    ]
    docs_df = create_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"key": lit(7), "similarity": lit("stale")}
    )
    flagged_df = flag_contamination(docs_df, create_df(spark, ITEMS_SCHEMA, items))
    assert collect_sorted(
        flagged_df, "doc_id", "contaminated", "item_ids", "similarity", "key"
    ) == [
        (None, True, [1, 2], 1.0, 7),
        *[(doc_id, False, [], 0.0, 7) for doc_id in (1, 2, 3)],
        *[(3, True, [], 1.0, 7)] * 2,
    ]


def test_tied_matches_return_first_occurrence(spark):
    docs_df = documents(spark, [" ".join([*ITEM, *words(200, 1), *ITEM])])
    matches_df = find_benchmark_matches(
        docs_df, create_df(spark, ITEMS_SCHEMA, [(1, " ".join(ITEM))])
    )
    assert collect_sorted(matches_df, "start", "end") == [(0, 40)]


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, generate_text(20, 1))])
    assert flag_contamination(documents(spark, []), benchmark_df).collect() == []
    flagged_df = flag_contamination(
        documents(spark, [generate_text(20, 1)]), benchmark_df.filter("false")
    )
    assert collect_by_doc_id(flagged_df, "contaminated") == [False]
