"""Detect licences by joining digests of canonicalized text against a catalog of known digests.

Canonicalization lowercases the text, strips copyright lines, list markers, punctuation, whitespace
and "the", normalizes spelling variants, and removes holder names from the clauses that have them.
Each text is hashed in full. Licences are often embedded in other content, so each comment block,
paragraph and line is also hashed, as are the lines between a known licence's opening and closing
phrases. Matching is exact per segment: changing a single word leaves the licence undetected.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    isnull,
    lit,
    lower,
    sort_array,
    try_to_binary,
    when,
)

from dewline.llm.arrays import (
    lengths_to_row_indices,
    run_start_mask,
    to_string_array,
    to_numpy,
    utf8_bytes,
)
from dewline.llm.frames import (
    KEY_TYPE,
    join_results,
    arrow_udf_columns,
    select_keyed_texts,
    map_slices,
    step,
    sanitize_text,
)
from dewline.llm.known_licenses import license_delimiters, known_licenses
from dewline.llm.words import Words
from dewline.operators.lookup import Lookup

# Spellings that the SPDX matching guidelines treat as equivalent, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "offence": "offense",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Canonicalized clauses of short licences that contain the holder's name, mapped to a generic form.
_HOLDER_CLAUSES = {
    "neithernames?.{1,120}?maybeusedtoendorse": "namemaynotbeusedtoendorse",
    "names?of.{1,120}?maynotbeusedtoendorse": "namemaynotbeusedtoendorse",
    "softwareisprovidedby.{1,120}?asisand": "softwareisprovidedasisand",
    "asisand.{1,120}?disclaims?allwarranties": "asisanddisclaimsallwarranties",
    "innoeventshall.{1,120}?beliable": "innoeventshallbeliable",
}

_COPYRIGHT_LINE = (
    r"(?i)^[^\pL\pN]*(?:copyright\W*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*\d{4})"
)
_RIGHTS_RESERVED_LINE = r"(?i)^\W*all rights reserved\W*$"
_LIST_MARKER = r"^[^\pL\pN]*(?:\d{1,2}[.)]|[a-z]\))[ \t]+"
_COMMENT_LINE = r"^\s*(?:#|//|/\*|\*|--|;)"


def license_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog: ``license``, ``category`` and ``text`` (``digest`` if long).

    Add entries with ``unionByName(custom, allowMissingColumns=True)``. ``digest`` is the
    hex-encoded SHA-256 of the canonical form, and can be omitted if every entry has a ``text``.
    """
    columns = list(zip(*known_licenses(), strict=True))
    return spark.createDataFrame(
        pa.table(columns, ["license", "category", "text", "digest"])
    )


def find_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return one row per document segment that matches a catalog entry.

    The columns are ``doc_id``, the segment's 1-based ``first_line`` and ``last_line``, its
    ``license`` and ``category``, and the SHA-256 ``digest`` of its canonical form. Edge cases are
    handled as in ``scan_licenses``.
    """
    matches = _match_licenses(docs, catalog).distinct()
    digest = lower(F.hex("digest")).alias("digest")
    return matches.select(
        "key.doc_id", "first_line", "last_line", "license", "category", digest
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add sorted ``licenses`` and ``categories`` arrays to each document.

    Both are empty if nothing matches, including for null or empty text. Text that the catalog
    lists under several licences matches all of them, and an empty catalog text never matches. Rows
    with null ids are scanned normally, and duplicate rows get the same result. Existing columns
    with the output names are overwritten, and empty input produces empty output.
    """
    summary = (
        _match_licenses(docs, catalog)
        .groupBy("key")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            sort_array(collect_set("category")).alias("categories"),
        )
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            name: coalesce(result[name], array()) for name in ("licenses", "categories")
        }

    return join_results(docs, step(summary, "licensed"), build_output_columns)


def _match_licenses(docs: DataFrame, catalog: DataFrame | None) -> DataFrame:
    catalog = license_catalog(docs.sparkSession) if catalog is None else catalog
    digest = arrow_udf_columns(lambda: _text_digests, sanitize_text(), "digest BINARY")[
        "digest"
    ]
    if dict(catalog.dtypes).get("digest") == "string":
        precomputed_digest = try_to_binary("digest", lit("hex"))
        digest = when(isnull("text"), precomputed_digest).otherwise(digest)
    catalog_digests = catalog.select(
        digest.alias("digest"), "license", "category"
    ).distinct()
    schema = f"key {KEY_TYPE}, first_line BIGINT, last_line BIGINT, digest BINARY"
    segments = map_slices(select_keyed_texts(docs), _unit_digests, schema)
    return Lookup.of(catalog_digests, "digest").join(segments, "inner")


def _canonicalize_lines(
    lines: pa.Array, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Canonicalize lines, except for spelling, and return their bytes and line offsets."""
    is_copyright = to_numpy(pc.match_substring_regex(lines, _COPYRIGHT_LINE))
    # "All rights reserved" directly after a copyright line is part of it, not a separate notice.
    follows_copyright = np.roll(is_copyright, 1) & ~run_start_mask(rows)
    is_rights_reserved = to_numpy(
        pc.match_substring_regex(lines, _RIGHTS_RESERVED_LINE)
    )
    lines = pc.if_else(is_copyright | follows_copyright & is_rights_reserved, "", lines)
    has_list_marker = pc.match_substring_regex(lines, _LIST_MARKER)
    stripped_lines = pc.replace_substring_regex(
        lines.filter(has_list_marker), _LIST_MARKER, ""
    )
    words = Words.split(pc.replace_with_mask(lines, has_list_marker, stripped_lines))
    vocab = pc.replace_substring(pc.utf8_lower(words.vocabulary), "&", "and")
    vocab = pc.replace_substring_regex(vocab, r"[^\pL\pN]+", "")
    data, word_bounds = utf8_bytes(
        pc.if_else(pc.equal(vocab, "the"), "", vocab).take(words.codes)
    )
    return data, word_bounds[words.bounds]


def _digests(segments: pa.Array) -> list[bytes]:
    rewrites = EQUIVALENT_SPELLINGS | _HOLDER_CLAUSES
    needs_rewrite = pc.match_substring_regex(segments, "|".join(rewrites))
    rewritten = segments.filter(needs_rewrite)
    for pattern, replacement in rewrites.items():
        rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
    segments = pc.replace_with_mask(segments, needs_rewrite, rewritten)
    return [hashlib.sha256(segment).digest() for segment in to_numpy(segments)]


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    return line_lists.flatten(), to_numpy(line_lists.offsets)


def _text_digests(texts: pa.Array) -> dict:
    lines, bounds = _split_lines(texts)
    data, line_bounds = _canonicalize_lines(
        lines, lengths_to_row_indices(np.diff(bounds))
    )
    return {"digest": _digests(to_string_array(data, line_bounds[bounds]))}


def _canonical_pattern(phrase: str) -> str:
    words = re.findall("[a-z0-9]+", phrase.lower())
    return "".join(word for word in words if word != "the").replace(
        "license", "licen[cs]e"
    )


_DELIMITERS = sorted(
    {tuple(map(_canonical_pattern, pair)) for pair in license_delimiters()}
)


def _delimited_spans(
    data: np.ndarray, text_bounds: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield canonical byte ranges from a licence's opening to its closing phrase, within each text.

    Each search stops at the next opening of the same licence, which keeps the runtime linear.
    """
    any_opening = "|".join(opening for opening, _ in _DELIMITERS)
    has_opening = to_numpy(
        pc.match_substring_regex(to_string_array(data, text_bounds), any_opening)
    )
    patterns = [
        [re.compile(phrase.encode()) for phrase in pair] for pair in _DELIMITERS
    ]
    for begin, end in zip(
        text_bounds[:-1][has_opening], text_bounds[1:][has_opening], strict=True
    ):
        for opening, closing in patterns:
            starts = [match.start() for match in opening.finditer(data, begin, end)]
            for start, limit in pairwise([*starts, end]):
                if match := closing.search(data, start, limit):
                    yield start, match.end()


def _unit_digests(batch: pa.RecordBatch) -> dict:
    lines, bounds = _split_lines(batch["text"])
    rows = lengths_to_row_indices(np.diff(bounds))
    data, line_bounds = _canonicalize_lines(lines, rows)
    is_comment = to_numpy(pc.match_substring_regex(lines, _COMMENT_LINE))
    is_blank = np.diff(line_bounds) == 0

    segments = set()
    for split_keys in ((), (is_comment,), (is_blank,), (np.arange(len(lines)),)):
        segments.update(
            pairwise(
                [
                    *np.flatnonzero(run_start_mask(rows, *split_keys)).tolist(),
                    len(lines),
                ]
            )
        )
    for start, stop in _delimited_spans(data, line_bounds[bounds]):
        segments.add(
            (
                line_bounds.searchsorted(start, "right") - 1,
                line_bounds.searchsorted(stop),
            )
        )
    first, end = np.array(sorted(segments)).T
    is_nonempty = line_bounds[first] < line_bounds[end]
    first = first[is_nonempty]
    end = end[is_nonempty]
    canonical = data.tobytes()
    spans = zip(line_bounds[first].tolist(), line_bounds[end].tolist(), strict=True)
    return {
        "key": batch["key"].take(rows[first]),
        "first_line": first - bounds[rows[first]] + 1,
        "last_line": end - bounds[rows[first]],
        "digest": _digests(
            pa.array([canonical[start:stop] for start, stop in spans], pa.binary())
        ),
    }
