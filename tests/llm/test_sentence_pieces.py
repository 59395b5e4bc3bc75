import random
import struct

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from dewline.llm.queries import piece_model_file
from dewline.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import DOCS_SCHEMA, collect_by_doc_id, documents, generate_text
from tests.rows import create_df, collect_sorted

PARTS = [
    "a",
    "b",
    "the",
    "ing",
    " ",
    " ",
    "\n",
    "\t",
    "\0",
    "é",
    "ﬁ",
    "😀",
    "梦",
    "=",
    "-",
    "<s>",
    "7",
]


def generate_random_texts(parts, count):
    rng = random.Random(4)
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(path, scores, piece_types=None):
    """Write a synthetic unigram model with the given pieces in SentencePiece's protobuf format."""
    serialized_pieces = b""
    for piece, score in {"<unk>": 0, **scores}.items():
        piece_type = {"<unk>": 2, **(piece_types or {})}.get(piece, 1)
        serialized_pieces += field(
            1,
            field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
    path.write_bytes(serialized_pieces + field(3, field(1, b"identity")))
    return str(path)


def test_bpe_ids_match_sentencepiece_and_round_trip(spark):
    model_path = piece_model_file()
    texts = [
        *generate_random_texts(PARTS, 500),
        " " * 100,
        "=" * 333,
        "ha" * 2000,
        generate_text(50_000, 1, "bb"),
    ]
    encoded_df = encode_pieces(documents(spark, texts), model_path)
    actual = collect_by_doc_id(
        decode_pieces(encoded_df, model_path), "text", "piece_ids"
    )
    assert actual == list(
        zip(texts, SentencePieceProcessor(model_path).encode(texts), strict=True)
    )


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.5,
        "ab": -4.25,
        "ba": -5.125,
        "▁a": -4.75,
        "aba": -6.0625,
    }
    model_path = write_unigram_model(tmp_path / "unigram.model", scores | {"bb": -7})
    texts = [*generate_random_texts(["a", "b", "ab", " ", "?"], 300), "bb"]
    encoded_df = encode_pieces(documents(spark, texts), model_path)
    assert collect_by_doc_id(encoded_df, "piece_ids") == SentencePieceProcessor(
        model_path
    ).encode(texts)


def test_rejects_model_with_user_defined_pieces(spark, tmp_path):
    model_path = write_unigram_model(
        tmp_path / "special.model", {"a": -1, "<sep>": 0}, {"<sep>": 4}
    )
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(documents(spark, ["a"]), model_path)


def test_handles_edge_case_rows(spark):
    model_path = piece_model_file()
    docs_df = create_df(
        spark, DOCS_SCHEMA, [(None, "the"), (1, None), (2, ""), (3, "the"), (3, "the")]
    )
    encoded_df = encode_pieces(
        docs_df.withColumns({"piece_ids": lit(0), "ids": lit(7)}), model_path
    )
    (word_id,) = SentencePieceProcessor(model_path).encode("the")
    assert collect_by_doc_id(encoded_df, "piece_ids", "ids") == [
        ([word_id], 7),
        ([], 7),
        ([], 7),
        ([word_id], 7),
        ([word_id], 7),
    ]
    assert encode_pieces(docs_df.filter("false"), model_path).collect() == []

    lead_byte_id = SentencePieceProcessor(model_path).piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [None],
        [-1],
        [10**6],
        [lead_byte_id],
    ]
    decoded_df = decode_pieces(
        create_df(spark, "doc_id INT, piece_ids ARRAY<INT>", enumerate(id_sequences)),
        model_path,
    )
    expected = ["", "", "the the", " ⁇ ", " ⁇ ", " ⁇ ", "�"]
    assert collect_sorted(decoded_df, "doc_id", "text") == list(enumerate(expected))
