"""Archive of readings partitioned by ingestion date, with streaming appends and daily maintenance.

Like the other stored tables, it never deletes files. Maintenance excludes superseded and expired
directories from the archive and reports them for cleanup by storage lifecycle rules or the owner.
"""

import math
import posixpath
import uuid
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, hour, xxhash64

from dewline import schemas
from dewline.functions.times import to_utc_date
from dewline.sources.files import exists, glob_paths, move, write_metadata
from dewline.sources.stored import NumberedFolders


class DayReport(NamedTuple):
    """Maintenance result for one date partition. ``state`` is 'open', 'compacted' or 'expired'."""

    day: date
    state: str
    readings_before: int
    files_before: int
    readings_after: int
    files_after: int
    obsolete_folders: list[str]


class ReadingArchive:
    """Archive in which each date partition is its latest compaction plus later micro-batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def append(self, readings: DataFrame, batch_id: int) -> None:
        """Write a micro-batch partitioned by day and hour, skipping days that already have it."""
        staging_path = f"{self._path}/_unfinished/{uuid.uuid4().hex}"
        df = readings.withColumns(
            {"day": to_utc_date("proc_time"), "hour": hour("proc_time")}
        )
        df.write.partitionBy("day", "hour").parquet(staging_path)
        for path in glob_paths(self._spark, f"{staging_path}/day=*"):
            batches = self._batches(date.fromisoformat(path.rpartition("=")[2]))
            if not batches.has(batch_id):
                move(self._spark, path, batches.folder(batch_id))

    def read(self) -> DataFrame:
        """Read all unexpired date partitions."""
        return self._read([path for day in self._days() for path in self._folders(day)])

    def maintain(self, kept_days: int, rows_per_file: int) -> list[DayReport]:
        """Leave the latest day open, compact others within ``kept_days``, and expire the rest."""
        if kept_days < 1 or rows_per_file < 1:
            raise ValueError(
                "at least one day must be kept, with at least one row per file"
            )
        days, reports = self._days(), []
        for day in days:
            paths = self._folders(day)
            before = self._measure(paths)
            if day == days[-1]:
                state, active_paths = "open", paths
            elif days[-1] - day < timedelta(kept_days):
                state = "compacted"
                active_paths = self._compact(day, paths, before, rows_per_file)
            else:
                write_metadata(self._spark, self._expiry_note(day), True)
                state, active_paths = "expired", []
            after = before if active_paths == paths else self._measure(active_paths)
            obsolete_paths = [] if active_paths == paths else paths
            counts = (before.readings, before.files, after.readings, after.files)
            reports.append(DayReport(day, state, *counts, obsolete_paths))
        return reports

    def _compact(
        self, day: date, paths: list[str], expected: Row, rows_per_file: int
    ) -> list[str]:
        """Compact a date partition unless already fully compacted, and return its active paths."""
        compactions = self._compactions(day)
        version = compactions.last()
        if paths == [compactions.folder(version)]:
            return paths

        def validate_compaction(output_path: str) -> None:
            actual = self._measure([output_path])
            if (actual.readings, actual.checksum) != (
                expected.readings,
                expected.checksum,
            ):
                raise OSError(f"the compacted files of {day} do not hold its readings")

        num_files = math.ceil(expected.readings / rows_per_file)
        writer = self._read(paths).repartition(num_files, "reading_id").write
        compactions.add(
            version + 1, writer, _parse_folder_number(paths[-1]), validate_compaction
        )
        return [compactions.folder(version + 1)]

    def _days(self) -> list[date]:
        paths = glob_paths(self._spark, f"{self._path}/????-??-??")
        days = (date.fromisoformat(posixpath.basename(path)) for path in paths)
        return [day for day in days if not exists(self._spark, self._expiry_note(day))]

    def _folders(self, day: date) -> list[str]:
        batch_paths = glob_paths(self._spark, f"{self._batches(day).path}/[0-9]*/*")
        compactions = self._compactions(day)
        if not (version := compactions.last()):
            return batch_paths
        last_compacted_id = compactions.note(version)
        return [
            compactions.folder(version),
            *(p for p in batch_paths if _parse_folder_number(p) > last_compacted_id),
        ]

    def _measure(self, paths: list[str]) -> Row:
        return (
            self._read(paths)
            .agg(
                count("*").alias("readings"),
                count_distinct("_metadata.file_path").alias("files"),
                F.sum(xxhash64("*").cast("decimal(38, 0)")).alias("checksum"),
            )
            .first()
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(schemas.READING_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _batches(self, day: date) -> NumberedFolders:
        return NumberedFolders(self._spark, f"{self._path}/{day}/batches")

    def _compactions(self, day: date) -> NumberedFolders:
        return NumberedFolders(self._spark, f"{self._path}/{day}/compactions")

    def _expiry_note(self, day: date) -> str:
        return f"{self._path}/{day}/_expired.json"


def _parse_folder_number(path: str) -> int:
    return int(posixpath.basename(path))
