"""Audit two replicas of a web archive with Merkle trees over the byte ranges of their files.

Each leaf is the hash of one stored record. Leaves that start in the same byte range share a parent,
and each higher level groups ``fanout`` adjacent nodes, up to one root per file. Comparison starts
at the roots and traverses only mismatched branches to locate corrupted records.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from dewline.llm.frames import step

_NODE_KEY_COLUMNS = ["file", "node"]


class TreeShape(NamedTuple):
    """Byte range of the lowest internal nodes and fanout of higher ones; both limit node size."""

    range_bytes: int = 64 * 1024
    fanout: int = 32

    def parent(self, level: int) -> Column:
        """Return the parent id of each ``node`` at ``level``. Level 0 ids are record offsets."""
        return expr(f"node div {self.fanout if level else self.range_bytes}")


@dataclass(frozen=True)
class MerkleForest:
    """One replica's Merkle trees, as a DataFrame of ``file``, ``node`` and ``hash`` per level."""

    levels: tuple[DataFrame, ...]
    shape: TreeShape

    def level(self, index: int) -> DataFrame:
        """Return the nodes at a level, or the roots if ``index`` exceeds the tree height."""
        return self.levels[min(index, len(self.levels) - 1)]

    def roots(self) -> DataFrame:
        """Return the hex-encoded ``root`` hash of each ``file``, to store for fixity checks."""
        return self.levels[-1].select("file", lower(F.hex("hash")).alias("root"))


def build_forest(records: DataFrame, shape: TreeShape = TreeShape()) -> MerkleForest:
    """Build one Merkle tree per file from ``read_warc`` records.

    Each root depends only on its own file. Rows missing a file or offset are dropped, duplicate
    rows count once, and a null hash is treated as a regular value.
    """
    if shape.fanout < 2 or shape.range_bytes < 1:
        raise ValueError(
            "a tree needs a fanout of at least 2 and ranges of at least one byte"
        )
    valid_records = records.filter(col("file").isNotNull() & (col("offset") >= 0))
    leaf_hash = _sha256(concat_ws(":", lit("leaf"), "offset", F.hex("sha256"))).alias(
        "hash"
    )
    record = struct("length", "sha256", "readable", "record_id", "target_uri").alias(
        "record"
    )
    levels = [
        step(
            valid_records.select(
                "file", col("offset").alias("node"), leaf_hash, record
            ),
            "leaves",
        )
    ]
    max_offset = levels[0].agg(F.max("node")).first()[0] or 0
    bytes_per_node = 0
    while bytes_per_node <= max_offset:
        children = sort_array(collect_set(struct("node", "hash")))["hash"].alias(
            "children"
        )
        nodes_by_parent = levels[-1].groupBy(
            "file", shape.parent(len(levels) - 1).alias("node")
        )
        levels.append(
            step(
                nodes_by_parent.agg(children).select(*_NODE_KEY_COLUMNS, _node_hash()),
                "nodes",
            )
        )
        bytes_per_node = max(shape.range_bytes, bytes_per_node * shape.fanout)
    return MerkleForest(tuple(levels), shape)


def audit_replicas(primary: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Compare two replicas, reporting one row per ``intact`` file and one per differing record.

    Returns ``file``, both roots, and a ``finding`` with the record's ``offset``, ``length``,
    ``record_id`` and ``target_uri``. A finding is ``unreadable in`` or ``missing in`` the
    ``primary`` or the ``replica``; ``changed``, if both hold a valid record; or ``moved``, if an
    intact record was shifted by bytes inserted or deleted before it. Two empty replicas produce
    no rows.
    """
    if primary.shape != replica.shape:
        raise ValueError("trees of different shapes cannot be compared")
    roots = primary.roots().withColumnRenamed("root", "primary_root")
    roots = roots.join(
        replica.roots().withColumnRenamed("root", "replica_root"), "file", "full"
    )
    findings = _classify_differences(
        step(_find_differing_records(primary, replica), "differences")
    )
    return roots.join(findings, "file", "left").fillna({"finding": "intact"})


def _find_differing_records(primary: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Traverse the trees top-down, comparing only the children of mismatched nodes."""
    mismatches = None
    for level in reversed(range(max(len(primary.levels), len(replica.levels)))):
        nodes = primary.level(level).withColumn("in_primary", lit(True))
        nodes = nodes.unionByName(
            replica.level(level).withColumn("in_primary", lit(False))
        )
        if mismatches is not None:
            parents = step(
                mismatches.select("file", col("node").alias("parent")), "branches"
            )
            nodes = nodes.withColumn("parent", primary.shape.parent(level))
            nodes = nodes.join(parents, ["file", "parent"], "semi")
        value = col("hash" if level else "record")
        node_pairs = nodes.groupBy(*_NODE_KEY_COLUMNS).agg(
            F.max(when(col("in_primary"), value)).alias("primary"),
            F.max(when(~col("in_primary"), value)).alias("replica"),
        )
        mismatches = node_pairs.filter(~col("primary").eqNullSafe(col("replica")))
    return mismatches


def _classify_differences(differences: DataFrame) -> DataFrame:
    def select_hashes(side: str) -> DataFrame:
        return differences.select("file", col(f"{side}.sha256").alias("sha256"))

    moved_hashes = select_hashes("primary").intersect(select_hashes("replica"))
    for side in ("primary", "replica"):
        moved_flags = moved_hashes.withColumn(f"{side}_moved", lit(True))
        keyed_differences = differences.withColumn("sha256", col(f"{side}.sha256"))
        differences = keyed_differences.join(moved_flags, ["file", "sha256"], "left")
    # Report a moved but otherwise unchanged record only once, at its offset in the primary.
    deduplicated = differences.withColumn(
        "replica", when(isnull("replica_moved"), col("replica"))
    )
    finding = (
        when(~col("primary.readable"), "unreadable in primary")
        .when(~col("replica.readable"), "unreadable in replica")
        .when(isnull("primary"), "missing in primary")
        .when(isnotnull("replica"), "changed")
        .when(col("primary_moved"), "moved")
        .otherwise("missing in replica")
    )
    detail_columns = [
        coalesce(f"primary.{name}", f"replica.{name}").alias(name)
        for name in ("length", "record_id", "target_uri")
    ]
    report_rows = deduplicated.filter(isnotnull("primary") | isnotnull("replica"))
    return report_rows.select(
        "file", finding.alias("finding"), col("node").alias("offset"), *detail_columns
    )


def _node_hash() -> Column:
    """Hash a node's children, reusing a single child's hash so height does not affect the root."""
    children = col("children")
    payload = concat_ws(
        ":", lit("node"), transform(children, lambda child: F.hex(child))
    )
    return (
        when(size(children) == 1, children[0]).otherwise(_sha256(payload)).alias("hash")
    )


def _sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))
