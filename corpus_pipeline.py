"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, including extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dewline.llm.decontamination import drop_contaminated
from dewline.llm.frames import step
from dewline.llm.jaccard_join import drop_near_duplicates
from dewline.llm.language_id import drop_unidentified, train_language_model
from dewline.llm.queries import pieces_with_round_trip, read_corpus_table
from dewline.llm.substring_dedup import drop_repeated_passages


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on all labelled documents and keep the documents it identifies.

    Drops null texts, empty texts and texts with no letters. If no document has a ``lang`` label,
    all documents are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document of each exact or near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, and drop documents left with no words."""
    deduplicated_df = drop_repeated_passages(docs)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and flag whether they decode back to its text."""
    return pieces_with_round_trip(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_substrings),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to shared storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = step(stage(spark, docs, data_dir), name)
    return docs
