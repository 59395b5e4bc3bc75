"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from dewline.llm.decontamination import flag_contamination
from dewline.llm.html_extraction import extract_main_text
from dewline.llm.jaccard_join import jaccard_join
from dewline.llm.language_id import identify_languages, train_language_model
from dewline.llm.licenses import scan_licenses
from dewline.llm.neighbours import nearest_neighbours
from dewline.llm.sentence_pieces import encode_and_verify
from dewline.llm.substring_dedup import remove_repeated_passages
from dewline.llm.toxicity import score_toxicity, train_toxicity_model
from dewline.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def piece_model_file(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}")
    return os.path.join(model_dir, PIECE_MODEL)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing verbatim or edited benchmark items, and list the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    flagged = flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "item_ids", "similarity")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, without site boilerplate, and its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (5-gram Jaccard >= 0.8)."""
    joined = jaccard_join(read_corpus_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "class_id", "n_links", "max_jaccard")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document and return word counts per document.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    # Most separators are already a single space, and replacing only the rest is several times faster.
    irregular_whitespace = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized = trim(
        regexp_replace(coalesce("text", lit("")), irregular_whitespace, " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces_with_round_trip(read_corpus_table(spark, data_dir, "documents"))


def pieces_with_round_trip(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` and return ``doc_id``, ``n_pieces``, ``piece_ids`` and ``round_trip``."""
    encoded = encode_and_verify(
        docs.select("doc_id", "text"), piece_model_file(tokenizer_dir)
    )
    n_pieces = size("piece_ids").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "piece_ids", "round_trip")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding labels of the ``held_out`` fifth from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(
        docs.select("doc_id", "text"), train_toxicity_model(docs, labels)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences and notices detected in each document, with their categories."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "categories")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
