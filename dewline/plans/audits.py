"""Queries that audit the feeds' data quality and referential integrity with the dimension."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import audits
from dewline.operators.dimension import final_names
from dewline.plans.inputs import (
    get_input_topic,
    load_enriched_readings,
    load_valid_changes,
)
from dewline.sources.tables import read_table


def event_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per day how often permissive decoding yields null for each field, and why.

    This exposes firmware bugs that corrupt a field without failing any job. Each JSON object counts
    once per field, as absent, null, valid or invalid.
    """
    return audits.count_field_statuses(get_input_topic(data_dir).read(spark))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: payload fields missing from the schema, and when they first appeared.

    These may be new fields to add or producer errors. ``resembles`` holds the schema field that
    differs only in case.
    """
    return audits.find_unexpected_fields(get_input_topic(data_dir).read(spark))


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input topic's volume per key and mismatches between keys and payloads.

    The key determines a record's partition, so a large share indicates a hot partition and a
    mismatched key indicates a misrouted record.
    """
    return audits.audit_record_keys(get_input_topic(data_dir).read(spark))


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings with missing timestamps or values, or out-of-range humidity, per day and type.

    Use it to find types whose sensors need attention. A reading may fail several checks;
    ``clean`` counts those that pass them all.
    """
    return audits.audit_reading_quality(load_enriched_readings(spark, data_dir))


def unknown_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unregistered ids mapped to 'UNKNOWN' and whether a staged change would register them.

    Use it to prioritize ids for registration. Readings with a null id are grouped into one row.
    """
    return audits.find_unregistered_types(
        read_table(spark, data_dir, "iot_readings"),
        read_table(spark, data_dir, "device_types"),
        pending=final_names(load_valid_changes(spark, data_dir)),
    )


def device_type_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registered types are unused, silent, or aggregated under a duplicate name.

    Use it to find entries to retire and names to disambiguate. A type is silent if it sent nothing
    in the feed's last ten minutes.
    """
    readings = read_table(spark, data_dir, "iot_readings")
    return audits.summarize_type_activity(
        readings, read_table(spark, data_dir, "device_types")
    )
