"""Replay historical data to a streaming job in daily batches, by arrival date."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from dewline.functions.times import to_utc_date
from dewline.sources.files import SPLITTABLE_PARQUET_OPTIONS, glob_paths, move
from dewline.sources.tables import stream_parquet


@dataclass(frozen=True)
class DailyReplay:
    """Replays ``rows`` by the date of the non-null column ``received``, using a new directory."""

    rows: DataFrame
    received: str
    folder: str

    @property
    def inbox(self) -> str:
        """The input path of the streaming job."""
        return f"{self.folder}/inbox/*"

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the rows arriving in ``inbox``."""
        return stream_parquet(
            self.rows.sparkSession, self.inbox, self.rows.schema.toDDL()
        )

    def deliveries(self) -> Iterator[date]:
        """Move one daily partition into ``inbox`` per iteration, oldest first, and yield its date.

        The rows are partitioned in a single pass, so each step only renames a directory.
        """
        spark = self.rows.sparkSession
        staging_dir = f"{self.folder}/waiting"
        dated_df = self.rows.withColumn("delivery", to_utc_date(self.received))
        dated_df.write.options(**SPLITTABLE_PARQUET_OPTIONS).partitionBy(
            "delivery"
        ).parquet(staging_dir)
        for partition_dir in glob_paths(spark, f"{staging_dir}/delivery=*"):
            day = date.fromisoformat(partition_dir.rpartition("=")[2])
            move(spark, partition_dir, f"{self.folder}/inbox/{day}")
            yield day
