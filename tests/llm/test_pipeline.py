"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dewline.llm.queries import piece_model_file
from tests.llm.corpus import collect_by_doc_id, generate_text
from tests.rows import append_parquet_file

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING"
PASSAGE = generate_text(60, 100)
ITEM = generate_text(30, 101)
TEXTS = [
    f"{generate_text(100, 0)} {PASSAGE}",
    generate_text(100, 1, "bb"),
    None,
    "12345 ...",
    generate_text(100, 1, "bb"),
    generate_text(99, 1, "bb"),
    f"{PASSAGE} {generate_text(100, 6)}",
    PASSAGE,
    f"{generate_text(100, 8)} {ITEM}",
    generate_text(20_000, 9),
]


def write_tables(data_dir, texts):
    rows = [
        (doc_id, text, "bb" if "ö" in (text or "") else "aa", None, None, "own")
        for doc_id, text in enumerate(texts)
    ]
    append_parquet_file(data_dir / "documents.parquet", DOCS_SCHEMA, rows + rows[:1])
    append_parquet_file(
        data_dir / "benchmark.parquet", "item_id BIGINT, text STRING", [(0, ITEM)]
    )
    return str(data_dir)


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, TEXTS)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        doc_ids_by_stage[name] = collect_by_doc_id(docs_df, "doc_id")
    assert doc_ids_by_stage == {
        "language_id": [0, 0, 1, 4, 5, 6, 7, 8, 9],
        "near_duplicates": [0, 1, 6, 7, 8, 9],
        "substring_dedup": [0, 1, 6, 8, 9],
        "decontamination": [0, 1, 6, 9],
        "sentencepiece": [0, 1, 6, 9],
    }
    decoded = SentencePieceProcessor(piece_model_file()).decode(
        collect_by_doc_id(docs_df, "piece_ids")
    )
    assert decoded == [TEXTS[0], TEXTS[1], generate_text(100, 6), TEXTS[9]]
    assert all(collect_by_doc_id(docs_df, "round_trip"))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
