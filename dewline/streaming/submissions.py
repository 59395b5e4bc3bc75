"""Track the numbered runs of the main job. A restart resumes a run; a resubmit starts a new one."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.settings import JobSettings
from dewline.sources.files import exists, glob_paths, read_metadata, write_metadata
from dewline.sources.topics import header
from dewline.streaming.runs import CheckpointMismatchError, RunConfig

RUN_HEADER = "run_no"


@dataclass(frozen=True)
class SubmissionRegistry:
    """Stores the list of runs next to the sink, or with the checkpoint if the sink is a broker."""

    spark: SparkSession
    settings: JobSettings

    def checkpoint(self, run_no: int) -> str:
        """Return the checkpoint location for a run."""
        return self.settings.checkpoint + (f"/runs/{run_no}" if run_no > 1 else "")

    def resume(self) -> int:
        """Return the latest run number (1 if none). The checkpoint must hold that run's progress."""
        try:
            return self._claimed(self._newest() or 1)
        except CheckpointMismatchError as error:
            raise CheckpointMismatchError(f"{error}, or resubmit the job") from None

    def begin(self) -> int:
        """Register a new run and return its number.

        Reuse the latest run if it is an interrupted resubmit with the same settings.
        """
        current_settings = repr(
            (self.settings.source, self.settings.windowing, self.settings.median)
        )
        run_no = self._newest()
        saved_settings = read_metadata(
            self.spark, f"{self.checkpoint(run_no)}/_resubmitted.json"
        )
        if (
            run_no
            and saved_settings == current_settings
            and not exists(self.spark, self._caught_up(run_no))
        ):
            return self._claimed(run_no)
        run_no += 1
        while exists(self.spark, self.checkpoint(run_no)):
            run_no += 1
        write_metadata(
            self.spark, f"{self.checkpoint(run_no)}/_resubmitted.json", current_settings
        )
        return self._claimed(run_no)

    def finish(self, run_no: int) -> None:
        """Mark a resubmit as caught up, so that the next resubmit starts a new run."""
        write_metadata(self.spark, self._caught_up(run_no), True)

    def messages(self, newest_only: bool = False) -> DataFrame:
        """Read the sink's records with their ``run_no``, optionally filtered to the latest run."""
        records_df = self.settings.sink.read(self.spark)
        records_df = records_df.withColumn("run_no", header(RUN_HEADER).try_cast("int"))
        return (
            records_df.filter(col("run_no") == self._newest())
            if newest_only
            else records_df
        )

    @property
    def _list(self) -> str:
        return f"{self.settings.sink.notes_folder or self.settings.checkpoint}/_runs"

    def _newest(self) -> int:
        run_paths = glob_paths(self.spark, f"{self._list}/[0-9]*")
        return max((int(posixpath.basename(path)) for path in run_paths), default=0)

    def _claimed(self, run_no: int) -> int:
        RunConfig(self.checkpoint(run_no)).claim(self.spark, f"{self._list}/{run_no}")
        return run_no

    def _caught_up(self, run_no: int) -> str:
        return f"{self.checkpoint(run_no)}/_caught_up.json"
