"""Plain Parquet result tables that stay consistent when a job fails or is retried.

Each write is staged, then committed by renaming it to a numbered directory, so the file system must
support atomic renames, as streaming checkpoints also require. Nothing is overwritten or deleted, so
previously read DataFrames stay valid. Writes never list earlier commits. Each table supports only
one writer at a time.
"""

import uuid
from bisect import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dewline.sources.files import exists, move, read_metadata, write_metadata

_FOLDERS_PER_SHELF = 1000
_NOTE = "_note.json"


@dataclass(frozen=True)
class NumberedFolders:
    """Numbered Parquet directories, each committed atomically with optional JSON metadata."""

    spark: SparkSession
    path: str

    def folder(self, commit_id: int) -> str:
        """Return the directory path for a commit, whether or not it exists."""
        return f"{self.path}/{commit_id // _FOLDERS_PER_SHELF:09d}/{commit_id:012d}"

    def has(self, commit_id: int) -> bool:
        """Return whether the commit exists."""
        return exists(self.spark, self.folder(commit_id))

    def note(self, commit_id: int) -> Any:
        """Return a commit's metadata, or None if the commit or its metadata does not exist."""
        return read_metadata(self.spark, f"{self.folder(commit_id)}/{_NOTE}")

    def last(self) -> int:
        """Find the latest commit id by binary search (0 if none). Ids must be contiguous from 1."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=lambda i: not self.has(i),
            )
            - 1
        )

    def add(
        self,
        commit_id: int,
        writer: DataFrameWriter,
        note: Any = None,
        validate: Callable[[str], None] | None = None,
    ) -> None:
        """Stage and commit a write under an unused id. ``validate`` may raise to abort it."""
        staging_dir = f"{self.path}/_unfinished/{uuid.uuid4().hex}"
        writer.parquet(staging_dir)
        if validate:
            validate(staging_dir)
        if note is not None:
            write_metadata(self.spark, f"{staging_dir}/{_NOTE}", note)
        move(self.spark, staging_dir, self.folder(commit_id))


@dataclass(frozen=True)
class _BaseTable(NumberedFolders):
    schema: str

    @cached_property
    def fields(self) -> StructType:
        """The parsed table schema, including column comments."""
        return StructType.fromDDL(self.schema)

    def _read(
        self, commit_ids: Sequence[int], fields: StructType | None = None
    ) -> DataFrame:
        return self.spark.read.schema(fields or self.fields).parquet(
            *map(self.folder, commit_ids)
        )


@dataclass(frozen=True)
class VersionedTable(_BaseTable):
    """A merge-on-read table that supports full overwrites, and upserts and deletes by ``keys``.

    Each version's metadata lists its ``base`` snapshot and the tiers of ``merges`` on top of it.
    When a tier reaches ``max_pending_merges``, it is compacted into one merge in the next tier.
    Readers therefore open few directories, and rows untouched by any merge are never rewritten.
    """

    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    max_pending_merges: int = 16

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        commit_id = self.last() + 1
        self.add(
            commit_id, self._base_writer(rows), {"base": [commit_id], "merges": []}
        )

    def draft(self, rows: DataFrame) -> int:
        """Write a base snapshot that only takes effect with a merge ``onto`` the returned id."""
        commit_id = self.last() + 1
        self.add(commit_id, self._base_writer(rows), self._version(commit_id - 1))
        return commit_id

    def merge(
        self,
        changes: DataFrame,
        delete_when: Column | bool = False,
        onto: int | None = None,
    ) -> None:
        """Upsert or delete one row per key, in the current version or in the draft ``onto``."""
        if not self.keys:
            raise ValueError("a merge needs a table with keys")
        commit_id = self.last() + 1
        manifest = (
            self._version(commit_id - 1)
            if onto is None
            else {"base": [onto], "merges": []}
        )
        versioned_df = changes.withColumns(
            {"_version": lit(commit_id), "_deleted": lit(delete_when)}
        )
        delta_df = _conform_to_schema(versioned_df, self._merge_fields)
        ids_to_compact = []
        for tier in manifest["merges"]:
            if len(tier) + 1 < self.max_pending_merges:
                tier.append(commit_id)
                break
            ids_to_compact += tier
            tier.clear()
        else:
            manifest["merges"].append([commit_id])
        if ids_to_compact:
            delta_df = self._latest(
                delta_df.union(self._read(ids_to_compact, self._merge_fields))
            )
        self.add(commit_id, delta_df.write, manifest)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first write."""
        base_ids, merge_ids = self._current()
        base_df = self._read(base_ids).select(self.fields.names)
        if not merge_ids:
            return base_df
        changes = self._read(merge_ids, self._merge_fields)
        upserts_df = (
            self._latest(changes).filter(~col("_deleted")).select(self.fields.names)
        )
        if not base_ids:
            return upserts_df
        join_condition = [base_df[key].eqNullSafe(changes[key]) for key in self.keys]
        return base_df.join(changes, join_condition, "left_anti").union(upserts_df)

    def current_folders(self) -> list[str]:
        """Return the directories ``read`` uses. Parquet files in all others may be expired."""
        return [
            self.folder(commit_id)
            for commit_ids in self._current()
            for commit_id in commit_ids
        ]

    @cached_property
    def _merge_fields(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, _version BIGINT, _deleted BOOLEAN")

    def _base_writer(self, rows: DataFrame) -> DataFrameWriter:
        return _conform_to_schema(rows, self.fields).write.partitionBy(
            *self.partition_by
        )

    def _version(self, commit_id: int) -> dict[str, list]:
        return self.note(commit_id) or {"base": [], "merges": []}

    def _current(self) -> tuple[list[int], list[int]]:
        manifest = self._version(self.last())
        return manifest["base"], [
            commit_id for tier in manifest["merges"] for commit_id in tier
        ]

    def _latest(self, changes: DataFrame) -> DataFrame:
        max_version = F.max("_version").over(Window.partitionBy(*self.keys))
        with_max_df = changes.withColumn("_newest", max_version)
        return with_max_df.filter(col("_version") == col("_newest")).drop("_newest")


@dataclass(frozen=True)
class BatchTable(_BaseTable):
    """An append-only table that commits each micro-batch of a single stream exactly once.

    Batch ids are scoped to the stream's checkpoint, so a stream claims the table before it starts.
    """

    def append(self, rows: DataFrame, batch_id: int, note: Any = None) -> None:
        """Append a micro-batch, unless an earlier attempt already committed it."""
        if self.has(batch_id):
            # A stateful query only commits its state when its output is consumed.
            rows.write.format("noop").mode("append").save()
        else:
            self.add(batch_id, _conform_to_schema(rows, self.fields).write, note)

    def read(self) -> DataFrame:
        """Return all rows appended so far. Listing runs on the executors for many directories."""
        if not exists(self.spark, self.path):
            return self._read([])
        return self.spark.read.schema(self.fields).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_batches(self, first: int, last: int) -> DataFrame:
        """Read the committed micro-batches with ids from ``first`` to ``last``, inclusive."""
        return self._read(
            [batch_id for batch_id in range(first, last + 1) if self.has(batch_id)]
        )


def _conform_to_schema(rows: DataFrame, fields: StructType) -> DataFrame:
    """Select the schema's columns in order, applying its types and column comments."""
    columns = (
        col(field.name).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in fields
    )
    return rows.select(*columns)
