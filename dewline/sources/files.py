"""Shared storage utilities: working directories, checkpoints and basic file operations.

Paths are resolved through the Hadoop FileSystem API, so any storage that Spark can read works.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dewline.session import is_local

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Parquet options for data that is costly to process: small row groups let Spark split a file.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "100000"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dewline-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/dewline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize an aggregated DataFrame to a reliable checkpoint that survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a large intermediate result as Parquet so downstream reads can prune columns."""
    path = new_work_dir(rows.sparkSession, prefix)
    rows.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits, keeping its lineage in case of executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the value written by ``write_metadata``, or None if the file does not exist."""
    return json.loads(read_text(spark, path)) if exists(spark, path) else None


def write_metadata(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small value to a new JSON file."""
    staging_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value).encode())
    move(spark, staging_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent if needed."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
