"""Input loaders and job settings shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators.dimension import filter_valid_batches
from dewline.operators.enrichment import build_name_lookup, name_readings
from dewline.operators.lookup import Lookup
from dewline.settings import JobSettings
from dewline.sources.dimensions import ParquetDimension
from dewline.sources.tables import read_table, stream_table, table_path
from dewline.sources.topics import FolderTopic


def load_type_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Load the device-type dimension as a validated lookup."""
    return build_name_lookup(read_table(spark, data_dir, "device_types"))


def load_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged changes that an upsert would accept."""
    return filter_valid_batches(read_table(spark, data_dir, "device_type_changes"))


def load_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed readings, enriched with type names for grouping."""
    readings = read_table(spark, data_dir, "iot_readings")
    return name_readings(readings, read_table(spark, data_dir, "device_types"))


def read_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed readings, enriched with type names for grouping."""
    readings = stream_table(spark, data_dir, "iot_readings")
    return name_readings(readings, read_table(spark, data_dir, "device_types"))


def raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw, unpublished sensor samples."""
    return read_table(spark, data_dir, "sensor_samples")


def get_input_topic(data_dir: str) -> FolderTopic:
    """Return the input topic of device event records."""
    return FolderTopic(table_path(data_dir, "event_records"))


def build_job_settings(data_dir: str, folder: str) -> JobSettings:
    """Configure the main job to read ``data_dir``, with its sink and checkpoint in ``folder``."""
    return JobSettings(
        source=get_input_topic(data_dir),
        dimension=ParquetDimension(table_path(data_dir, "device_types")),
        sink=FolderTopic(f"{folder}/aggregates"),
        checkpoint=f"{folder}/checkpoint",
    )
