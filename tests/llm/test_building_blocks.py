"""Test the core data structures and algorithms against naive reference implementations."""

from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.alignment import AlignmentScoring
from dewline.llm.bloom import bloom_join
from dewline.llm.components import connected_components
from dewline.llm.frames import split_batch
from dewline.llm.suffix_array import build_suffix_array
from dewline.llm.suffix_automaton import MAX_BYTES_PER_WORD, SuffixAutomaton
from dewline.llm.words import Words, letters_and_digits
from tests.rows import create_df, collect_sorted

SEQUENCES = st.lists(st.integers(0, 2), max_size=25)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def decode_words(words: Words) -> list[list[str]]:
    codes_per_text = np.split(words.codes, words.bounds[1:-1])
    return [words.vocabulary.take(codes).to_pylist() for codes in codes_per_text]


@deterministic_settings
@given(st.lists(st.text("ab é\xa0\t\n\x0b\x0c\r\x1c"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert decode_words(Words.split(pa.array(["skipped", *texts])[1:])) == expected


def test_normalization_can_drop_and_split_words():
    words = Words.split(pa.array(["It's -- É2!", "", "..."])).rewritten(
        letters_and_digits
    )
    assert decode_words(words) == [["it", "s", "é2"], [], []]


def test_ngram_hashes_are_order_sensitive_and_stable_across_batches():
    first = Words.split(pa.array(["a b c a b", "c", "b a"])).grams(2)
    second = Words.split(pa.array(["x a b"])).grams(2)
    assert (first.rows.tolist(), first.positions.tolist()) == (
        [0, 0, 0, 0, 2],
        [0, 1, 2, 3, 0],
    )
    assert first.values[0] == first.values[3] == second.values[1] != first.values[4]


def test_split_batch_preserves_rows_and_keeps_oversized_row_intact():
    texts = ["x" * 500, *["short"] * 40]
    chunks = list(split_batch(pa.array(texts), limit=100))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


@deterministic_settings
@given(
    st.lists(st.integers(0, 2) | st.integers(0, 900), min_size=1), st.integers(1, 70)
)
def test_suffix_array_sorts_and_ranks_up_to_depth(symbols, depth):
    order, ranks = build_suffix_array(np.array(symbols * 3), depth)
    prefixes = [tuple((symbols * 3)[i : i + depth]) for i in range(len(order))]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 3), st.text("abc"))),
    st.text("abcd"),
    st.integers(0, 4),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, doc_id):
    packed = SuffixAutomaton.build(
        (source_id, " ".join(passage).encode()) for source_id, passage in passages
    ).pack()
    earlier_text = "|".join(
        passage for source_id, passage in passages if source_id < doc_id
    )
    expected = [
        max(
            length
            for length in range(end + 1)
            if text[end - length : end] in earlier_text
        )
        for end in range(1, len(text) + 1)
    ]
    actual = SuffixAutomaton.unpack(packed).matching_statistics(
        map(str.encode, text), doc_id
    )
    assert list(actual) == expected


def test_worst_case_automata_stay_within_size_bound():
    random_words = np.random.default_rng(0).choice([b"a", b"b"], 50_000).tolist()
    for words in (
        [b"a", *[b"b"] * 50_000, b"c"],
        [b"a", *[b"b"] * 50_000],
        random_words,
    ):
        packed = SuffixAutomaton.build([(2**62, b" ".join(words))]).pack()
        assert len(packed) <= MAX_BYTES_PER_WORD * len(words)


def reference_alignment_score(item, passage, scoring):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in product(range(len(item)), range(len(passage))):
        diagonal = scores[i, j] + (
            scoring.match if item[i] == passage[j] else -scoring.mismatch
        )
        scores[i + 1, j + 1] = max(
            0, diagonal, max(scores[i, j + 1], scores[i + 1, j]) - scoring.gap
        )
    return scores.max()


@deterministic_settings
@given(
    SEQUENCES,
    SEQUENCES,
    st.sampled_from([AlignmentScoring(), AlignmentScoring(3, 4, 2)]),
)
def test_alignment_returns_optimal_score_and_span(item, passage, scoring):
    score, start, end = scoring.align(np.array(item), np.array(passage))
    assert score == reference_alignment_score(item, passage, scoring)
    assert score == reference_alignment_score(item, passage[start:end], scoring)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = np.random.default_rng(1).permutation(12).tolist()
    star = [(150, leaf) for leaf in range(100, 140)]
    edges_df = create_df(
        spark, "a INT, b INT", [*zip(chain, chain[1:], strict=False), *star, (99, 99)]
    )
    expected = [(node, 0) for node in range(1, 12)] + [
        (n, 100) for n in (*range(101, 140), 150)
    ]
    assert collect_sorted(connected_components(edges_df)) == expected


def test_bloom_join_prefilters_with_few_false_positives(spark):
    large_df = spark.range(100_000)
    small_df = spark.range(0, 100_000, 100)
    assert bloom_join(large_df, small_df, "id").count() == 1000
    with mock.patch.object(type(large_df), "join", lambda filtered_df, *_: filtered_df):
        assert bloom_join(large_df, small_df, "id").count() < 1010
