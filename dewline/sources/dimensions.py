"""Sources for the device-type dimension."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline import schemas
from dewline.sources.stored import VersionedTable


class DimensionSource(Protocol):
    """Interface for reading the device-type dimension."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current ``id`` and ``type_name`` of every device type."""


@dataclass(frozen=True)
class ParquetDimension:
    """A dimension read from a Parquet file or directory."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.DEVICE_TYPE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class StoredDimension:
    """A dimension read from a ``DimensionStore`` directory."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        table = VersionedTable(spark, self.path, schemas.DEVICE_TYPE_SCHEMA)
        if not table.current_folders():
            raise FileNotFoundError(f"no dimension has been loaded into {self.path}")
        return table.read()


@dataclass(frozen=True)
class CatalogDimension:
    """A dimension read from a table or view in the session catalog."""

    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.table)
        return _select_dimension_columns(spark.table(self.table))


@dataclass(frozen=True)
class JdbcDimension:
    """A dimension read from a database table. The JDBC driver must be on the classpath.

    Pass ``user`` and ``password`` in ``options``. The options and URL are omitted from ``repr``.
    """

    url: str = field(repr=False)
    table: str = "device_types"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return _select_dimension_columns(
            spark.read.jdbc(self.url, self.table, properties=dict(self.options))
        )


def _select_dimension_columns(df: DataFrame) -> DataFrame:
    return df.select(col("id").cast("long"), col("type_name").cast("string"))
