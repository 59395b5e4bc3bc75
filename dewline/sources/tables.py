"""Batch and streaming readers for Parquet inputs with fixed schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.sources.files import is_file


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``, which may be a file or a directory."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table defined in ``schemas.TABLE_SCHEMAS``, starting from its first row."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), schemas.TABLE_SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    if is_file(spark, path):
        # The streaming file source only accepts directories and glob patterns.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return spark.readStream.schema(schema).options(**options).parquet(path)
