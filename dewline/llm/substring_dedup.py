"""Deduplicate long word sequences across documents using suffix automata.

The first occurrences of candidate duplicate passages are partitioned into reference shards, and
tasks build a suffix automaton per shard. Later passages are streamed through the automata to
compute matching statistics, and every maximal match that meets the length threshold is removed.
The automata compare actual words, so hash collisions never cause a removal.

The automata are broadcast if an upper bound on their size fits in ``spark.dewline.broadcastBytes``.
Otherwise, each shard is replicated only to the tasks whose passages are routed to it. It is then
shuffled as raw words, a sixth of the automaton's size, and the receiving task builds the automaton.
"""

import re
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    zeroifnull,
)

from dewline.llm.frames import (
    KEY_TYPE,
    join_results,
    arrow_udf_columns,
    select_keyed_texts,
    map_cogroups,
    map_groups,
    map_slices,
    step,
    sanitize_text,
)
from dewline.llm.passage_routes import route_passages
from dewline.llm.suffix_automaton import MAX_BYTES_PER_WORD, SuffixAutomaton
from dewline.session import BROADCAST_BYTES

WORD = r"[^\x20\x09-\x0D]+"

_WORD_WITH_SPACE = re.compile(r"\s*\S+\s*", re.ASCII)
_MATCH_SCHEMA = f"key {KEY_TYPE}, start INT, end INT"


class SubstringDedupConfig(NamedTuple):
    """Minimum match length, automaton shard size and streamed input per task, all in words."""

    min_words: int = 50
    shard_words: int = 50_000
    task_words: int = 500_000


def remove_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` words also found under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original
    input, so the first document keeps a passage even if it repeats it internally. Retained words
    keep their trailing whitespace. Adds ``n_words`` (the input word count), ``n_removed`` and
    ``removed_spans`` (half-open ``[start, end)`` ranges of word indices).

    Text without a match, including null or empty text, is unchanged. Rows with a null id are
    excluded from matching. Rows that share an id are not matched against each other, so duplicate
    rows get the same result. Existing columns with the output names are overwritten, and empty
    input produces empty output.
    """
    return join_results(docs, _find_repeated_spans(docs, config), _span_removal_columns)


def drop_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop fully duplicated documents."""

    def build_columns(found: Column) -> dict[str, Column]:
        text = _span_removal_columns(found)["text"]
        # Use explode rather than a filter, which would make Spark run the span removal twice.
        return {"text": explode(when(found.isNull() | (text != ""), array(text)))}

    return join_results(docs, _find_repeated_spans(docs, config), build_columns)


def _find_repeated_spans(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    min_words, shard_words, task_words = config
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_keyed_texts(docs.filter(col("doc_id").isNotNull()))
    passages = route_passages(texts, min_words, shard_words, task_words)
    matches = _stream_passages(passages, min_words)
    spans = matches.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return step(spans, "spans")


def _stream_passages(passages: DataFrame, min_words: int) -> DataFrame:
    spark = passages.sparkSession
    reference_df = passages.filter("is_reference")
    streamed_df = passages.filter("NOT is_reference")
    max_bytes = F.sum(MAX_BYTES_PER_WORD * (col("n_words") + 1) + col("n_bytes"))
    can_broadcast = reference_df.agg(zeroifnull(max_bytes)).first()[
        0
    ] <= BROADCAST_BYTES.of(spark)
    shards = reference_df.select("shard", "lanes", "key.doc_id", "words").distinct()
    if can_broadcast:
        automata = map_groups(
            shards, ["shard"], _build_packed_automaton, "shard BIGINT, packed BINARY"
        )
        broadcast = spark.sparkContext.broadcast(dict(automata.collect()))
        sorted_df = streamed_df.sortWithinPartitions("shard")
        return map_slices(
            sorted_df, partial(_match_any_shard, broadcast, min_words), _MATCH_SCHEMA
        )

    def match_cogroup(
        shard: pa.RecordBatch, streamed_batch: pa.RecordBatch
    ) -> list[tuple]:
        return _find_maximal_matches(_build_automaton(shard), streamed_batch, min_words)

    replicated_shards = shards.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    return map_cogroups(
        replicated_shards, streamed_df, ["shard", "lane"], match_cogroup, _MATCH_SCHEMA
    )


def _build_automaton(shard: pa.RecordBatch) -> SuffixAutomaton:
    doc_ids = shard["doc_id"].to_pylist()
    passages = shard["words"].to_pylist()
    return SuffixAutomaton.build(zip(doc_ids, passages, strict=True))


def _build_packed_automaton(shard: pa.RecordBatch) -> list[tuple]:
    return [(shard["shard"][0].as_py(), _build_automaton(shard).pack())]


def _match_any_shard(
    automata: Broadcast, min_words: int, passages: pa.RecordBatch
) -> list[tuple]:
    matches = []
    for shard in pc.unique(passages["shard"]).to_pylist():
        shard_passages = passages.filter(pc.equal(passages["shard"], shard))
        automaton = SuffixAutomaton.unpack(automata.value[shard])
        matches += _find_maximal_matches(automaton, shard_passages, min_words)
    return matches


def _find_maximal_matches(
    automaton: SuffixAutomaton, passages: pa.RecordBatch, min_words: int
) -> list[tuple]:
    matches = []
    for row in passages.select(["key", "start", "words"]).to_pylist():
        key, start, words = row.values()
        lengths = np.fromiter(
            automaton.matching_statistics(words.split(), key["doc_id"]), int
        )
        is_maximal = (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
        for last_index in np.flatnonzero(is_maximal):
            end = start + last_index + 1
            matches.append((key, end - lengths[last_index], end))
    return matches


def _span_removal_columns(found: Column) -> dict[str, Column]:
    """Build the output columns. Only texts with spans to remove are sent to Python."""
    affected = struct(
        when(found.isNotNull(), sanitize_text()).alias("text"), found["spans"]
    )
    schema = "text STRING, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: INT, end: INT>>"
    result = arrow_udf_columns(lambda: _remove_spans_batch, affected, schema)
    return {
        "text": coalesce(result["text"], col("text")),
        "n_words": regexp_count(sanitize_text(), lit(WORD)).cast("long"),
        "n_removed": result["n_removed"],
        "removed_spans": result["removed_spans"],
    }


def _remove_spans_batch(affected: pa.StructArray) -> list[tuple]:
    return [_remove_spans(*row.values()) for row in affected.to_pylist()]


def _remove_spans(text: str | None, spans: list[dict] | None) -> tuple:
    if text is None:
        return None, 0, []
    words = _WORD_WITH_SPACE.findall(text)
    keep_mask = np.ones(len(words), bool)
    for span in spans:
        keep_mask[span["start"] : span["end"]] = False
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=True, append=True)).tolist()
    merged_spans = list(zip(boundaries[::2], boundaries[1::2], strict=True))
    return (
        "".join(compress(words, keep_mask.tolist())),
        len(words) - keep_mask.sum(),
        merged_spans,
    )
