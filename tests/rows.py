"""Helpers for building small test inputs and collecting results as plain tuples."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Two hours before central Europe skips an hour for daylight saving.
START = datetime(2025, 3, 30)


def at(
    seconds: float = 0, minutes: float = 0, hours: float = 0, days: float = 0
) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def event(type_id, timestamp: datetime, temperature=20.5, humidity=40.5) -> str:
    """Serialize a reading to the JSON wire format."""
    event_time = timestamp.isoformat(" ", "milliseconds")
    fields = {"type_id": type_id, "event_time": event_time}
    return json.dumps(fields | {"temperature": temperature, "humidity": humidity})


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def append_parquet_file(table_dir: Path, schema: str, rows: Iterable[tuple]) -> None:
    """Atomically append the rows to ``table_dir`` as one new Parquet file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
