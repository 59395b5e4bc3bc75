"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated and indexed with a suffix array to find long
substrings shared by distinct pages. Blocks covered by these substrings are treated as boilerplate,
and unique text is kept.

Repetition alone cannot distinguish a user comment from an article, or clean a single-page host, so
markup that identifies menus, ads, comments or the article itself is also used.
"""

from collections import Counter
from enum import Enum, auto
from functools import partial
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sequence,
    when,
)

from dewline.llm.arrays import to_numpy
from dewline.llm.frames import (
    hash_bucket,
    map_cogroups,
    map_groups,
    map_slices,
    sanitize_text,
)
from dewline.llm.host_repeats import INTERVAL_SCHEMA, HostRepeats
from dewline.llm.html_blocks import BLOCK_TYPE, Block, parse_blocks
from dewline.operators.lookup import Lookup

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\d*\.|m\.)?([^/?#:]*)"
_SHARD_KEY_COLUMNS = ["host", "shard"]
# Weight given to text that also appears on another page when locating a page's body.
_RECURRING_WEIGHT = 0.25
# Prevents floating-point error in summed fractions from excluding a substring at the threshold.
_TOLERANCE = 1e-6


class BoilerplateConfig(NamedTuple):
    """Boilerplate detection thresholds and shard size limits.

    A block is repeated if most of its words lie in repeated substrings of ``min_tokens`` words and
    tags. Appearing on two pages is enough to remove a block, except for article prose. Pages may
    quote or syndicate one another, so prose is removed only if it is part of the site template,
    meaning it appears on at least ``template_share`` of the host's pages. If the markup identifies
    the article, the prose must also appear on at least ``template_pages`` pages.

    A host that exceeds ``shard_pages`` or ``shard_bytes`` of HTML is split into shards of that
    size, each with its own suffix array, and their results are merged. These two limits do not
    affect the output.
    """

    min_tokens: int = 5
    template_share: float = 0.9
    template_pages: int = 5
    shard_pages: int = 500
    shard_bytes: int = 8 * 1024 * 1024


class _BlockRole(Enum):
    """Classification of a block based on the page's markup."""

    RULED_OUT = auto()
    DECLARED_PROSE = auto()
    LOOSE = auto()


def extract_main_text(
    pages: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the main ``text`` from each row of ``page_id``, ``url`` and ``html``.

    Retained blocks are joined with a single space in page order. The result also includes the total
    block count ``n_blocks`` and the retained count ``n_kept``. The text is parsed and shuffled only
    once.

    Null or empty HTML yields an empty string. A page whose URL has no host is cleaned using only
    its markup. Pages with the same content count as one, so duplicate pages and rows keep their
    text. Null ids pass through, other columns are dropped, and empty input yields empty output.
    """
    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1)
    with_host = pages.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("html")
    )
    weight = greatest(
        octet_length("html") / rule.shard_bytes, lit(1 / rule.shard_pages)
    )
    shard_counts = with_host.groupBy("host").agg(
        ceil(F.round(F.sum(weight), 6)).alias("shards")
    )
    sharded = (
        Lookup.of(shard_counts.filter(col("shards") > 1), "host")
        .join(with_host)
        .fillna({"shards": 1})
    )
    sharded = sharded.withColumn(
        "shard", hash_bucket(col("shards"), "page_id", "url", "html")
    )

    page_schema = (
        f"page_id {pages.schema['page_id'].dataType.simpleString()}, url STRING"
    )
    shard_schema = "host STRING, shard BIGINT"
    content_schema = f"content BIGINT, blocks ARRAY<{BLOCK_TYPE}>"
    parsed = map_slices(
        sharded,
        _parse_pages,
        f"{page_schema}, {shard_schema}, shards BIGINT, copies INT, {content_schema}",
    )
    shard_stats = _compute_shard_stats(
        map_groups(
            parsed,
            _SHARD_KEY_COLUMNS,
            _list_content_digests,
            f"{shard_schema}, content BIGINT",
        ),
        rule,
    )
    schema = "host STRING, substring BIGINT, surplus DOUBLE"
    frequent = map_cogroups(
        parsed,
        shard_stats,
        _SHARD_KEY_COLUMNS,
        partial(_find_frequent_substrings, rule),
        schema,
    )
    count_requests = shard_stats.unionByName(
        _find_template_candidates(frequent, shard_stats), allowMissingColumns=True
    )
    schema = f"{shard_schema}, {INTERVAL_SCHEMA}"
    intervals = map_cogroups(
        parsed,
        count_requests,
        _SHARD_KEY_COLUMNS,
        partial(_compute_shard_intervals, rule),
        schema,
    )
    schema = f"{page_schema}, text STRING, n_blocks INT, n_kept INT, copies INT"
    extracted = map_cogroups(
        parsed,
        _merge_interval_counts(intervals),
        _SHARD_KEY_COLUMNS,
        partial(_extract_shard_text, rule),
        schema,
    )
    duplicate_index = explode(sequence(lit(1), "copies"))
    return extracted.withColumn("copies", duplicate_index).drop("copies")


def _compute_shard_stats(digests: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    """Compute each shard's cross-shard digests (``scattered``) and support threshold (``quota``).

    A shard always reports substrings that appear on at least ``quota`` of its pages. A host's
    quotas sum to half its template page threshold, because each digest's weight is split evenly
    among the shards that contain it.
    """
    shard_count = col("holders")
    with_shard_count = digests.withColumn(
        "holders", F.count("*").over(Window.partitionBy("host", "content"))
    )
    return with_shard_count.groupBy(*_SHARD_KEY_COLUMNS).agg(
        collect_list(when(shard_count > 1, col("content"))).alias("scattered"),
        (F.sum(1 / shard_count) * rule.template_share / 2).alias("quota"),
    )


def _find_template_candidates(frequent: DataFrame, census: DataFrame) -> DataFrame:
    """Return substrings that need an exact count, for each shard that might otherwise omit them.

    A substring can reach twice the host's total quota only if its summed surplus over the per-shard
    quotas is at least that total.
    """
    host_quotas = census.groupBy(col("host").alias("asked_host")).agg(
        F.sum("quota").alias("quota"),
        collect_list(when(col("quota") > 1 - _TOLERANCE, col("shard"))).alias("shards"),
    )
    totals = frequent.groupBy("host", "substring").agg(
        F.sum("surplus").alias("surplus")
    )
    joined = totals.join(host_quotas, col("host").eqNullSafe(col("asked_host")))
    candidates = joined.filter(col("surplus") >= col("quota") * (1 - _TOLERANCE))
    return candidates.select("host", explode("shards").alias("shard"), "substring")


def _merge_interval_counts(intervals: DataFrame) -> DataFrame:
    """Aggregate substring counts per host, returning the totals once per reporting shard.

    A page duplicated across shards is reported by its content digest, so it is counted once.
    """
    totals = intervals.groupBy("host", "substring").agg(
        (F.sum("pages") + count_distinct("content")).alias("pages"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        collect_set("shard").alias("shard"),
    )
    return totals.withColumn("shard", explode("shard"))


def _parse_pages(batch: pa.RecordBatch) -> list[tuple]:
    """Deduplicate and parse a batch of pages to avoid shuffling markup and duplicate rows."""
    columns = (
        batch[name].to_pylist()
        for name in ("page_id", "url", *_SHARD_KEY_COLUMNS, "shards", "html")
    )
    row_counts = Counter(zip(*columns, strict=True))
    parsed = (
        (row, count, parse_blocks(html)) for (*row, html), count in row_counts.items()
    )
    return [
        (*row, count, _content_digest(blocks), blocks) for row, count, blocks in parsed
    ]


def _is_independent_shard(shard: pa.RecordBatch) -> bool:
    """Return whether the shard can be processed without counts from other shards."""
    return shard["shards"][0].as_py() == 1 or not shard["host"][0].as_py()


def _get_shard_key(shard: pa.RecordBatch) -> list:
    return [shard[name][0].as_py() for name in _SHARD_KEY_COLUMNS]


def _list_content_digests(shard: pa.RecordBatch) -> list[tuple]:
    key = _get_shard_key(shard)
    digests = shard["content"].unique().to_pylist()
    # An independent shard needs only one row, so that it has a matching group in the cogroup.
    return [
        (*key, digest)
        for digest in (digests[:1] if _is_independent_shard(shard) else digests)
    ]


def _find_frequent_substrings(
    rule: BoilerplateConfig, shard: pa.RecordBatch, census: pa.RecordBatch
) -> dict | list[tuple]:
    if _is_independent_shard(shard):
        return []
    min_support = census["quota"][0].as_py()
    substrings, page_counts = _index_shard(rule, shard)[2].frequent(min_support)
    hosts = pa.repeat(shard["host"][0], len(page_counts))
    return {
        "host": hosts,
        "substring": substrings,
        "surplus": page_counts - min_support,
    }


def _compute_shard_intervals(
    rule: BoilerplateConfig, shard: pa.RecordBatch, asked: pa.RecordBatch
) -> dict | list[tuple]:
    if _is_independent_shard(shard):
        # Emit a placeholder row so that the shard still has a matching group in the next cogroup.
        return [(*_get_shard_key(shard), None, None, None, None, None)]
    intervals = _index_shard(rule, shard)[2].intervals(
        asked["quota"].drop_null()[0].as_py(),
        to_numpy(asked["substring"].drop_null()),
        to_numpy(asked["scattered"].flatten()),
    )
    return intervals | {
        name: pa.repeat(shard[name][0], len(intervals["pages"]))
        for name in _SHARD_KEY_COLUMNS
    }


def _extract_shard_text(
    rule: BoilerplateConfig, shard: pa.RecordBatch, merged: pa.RecordBatch
) -> dict:
    pages, roles, repeats = _index_shard(rule, shard)
    if not _is_independent_shard(shard):
        repeats.adopt(merged)
    block_stats = zip(
        repeats.block_pages().tolist(), repeats.block_recurs().tolist(), strict=True
    )
    columns = {"text": [], "n_blocks": [], "n_kept": []}
    for page, page_roles in zip(pages, roles, strict=True):
        annotated_blocks = zip(
            page, page_roles, islice(block_stats, len(page)), strict=True
        )
        keep_mask = _main_block_mask(
            [(*block_and_role, *stats) for *block_and_role, stats in annotated_blocks],
            repeats.pages[0],
            rule,
        )
        columns["text"].append(
            " ".join(block.text for block in compress(page, keep_mask))
        )
        columns["n_blocks"].append(len(page))
        columns["n_kept"].append(sum(keep_mask))
    return columns | {name: shard[name] for name in ("page_id", "url", "copies")}


def _index_shard(
    rule: BoilerplateConfig, shard: pa.RecordBatch
) -> tuple[list[list[Block]], list[list[_BlockRole]], HostRepeats]:
    """Return a shard's pages, their block roles, and a suffix array index over them."""
    fields = shard["blocks"].flatten().flatten()
    blocks = map(Block, *(to_numpy(field).tolist() for field in fields))
    pages = [
        list(islice(blocks, size))
        for size in shard["blocks"].value_lengths().to_pylist()
    ]
    roles = [_classify_blocks(page) for page in pages]
    # Pages without a host all get the same digest, so no text counts as repeated.
    digests = np.zeros(len(pages), np.int64)
    if shard["host"][0].as_py():
        digests[:] = to_numpy(shard["content"])
    loose_mask = np.array(
        [role is _BlockRole.LOOSE for page_roles in roles for role in page_roles], bool
    )
    return pages, roles, HostRepeats(pages, digests, loose_mask, rule.min_tokens)


def _classify_blocks(blocks: list[Block]) -> list[_BlockRole]:
    article_chars = Counter()
    for block in blocks:
        if block.in_article and not block.in_furniture:
            article_chars[block.kind] += len(block.text)
    dominant_kind = max(article_chars, key=article_chars.get, default=None)

    def classify(block: Block) -> _BlockRole:
        if block.in_furniture or article_chars and not block.in_article:
            return _BlockRole.RULED_OUT
        is_prose = block.is_prose or block.kind == dominant_kind
        return (
            _BlockRole.DECLARED_PROSE
            if article_chars and is_prose and not block.is_links
            else _BlockRole.LOOSE
        )

    return [classify(block) for block in blocks]


def _content_digest(blocks: list[Block]) -> int:
    """Return a signed 64-bit hash of a page's text, ignoring blocks excluded by the markup."""
    content = compress(
        blocks, (role is not _BlockRole.RULED_OUT for role in _classify_blocks(blocks))
    )
    return (
        xxhash.xxh3_64_intdigest("\n".join(block.text for block in content).encode())
        - 2**63
    )


def _main_block_mask(
    annotated_blocks: list[tuple[Block, _BlockRole, int, bool]],
    host_page_count: int,
    rule: BoilerplateConfig,
) -> list[bool]:
    """Return whether to keep each block, based on its role, page count and repetition flag."""
    template_threshold = max(2, rule.template_share * int(host_page_count))
    body_scores = Counter()
    for block, role, page_count, is_repeated in annotated_blocks:
        if (
            role is _BlockRole.LOOSE
            and page_count < template_threshold
            and not (block.is_links or block.in_article)
        ):
            weight = _RECURRING_WEIGHT if is_repeated else 1
            body_scores[block.parent, block.kind] += weight * len(block.text)
    body_parent, body_kind = max(body_scores, key=body_scores.get, default=(None, None))

    def should_keep(
        block: Block, role: _BlockRole, page_count: int, is_repeated: bool
    ) -> bool:
        if role is not _BlockRole.LOOSE:
            return role is _BlockRole.DECLARED_PROSE and page_count < max(
                template_threshold, rule.template_pages
            )
        if block.is_links:
            return block.in_article and not is_repeated
        if block.parent == body_parent and (block.is_prose or block.kind == body_kind):
            return page_count < template_threshold
        return not is_repeated

    return [should_keep(*annotated_block) for annotated_block in annotated_blocks]
