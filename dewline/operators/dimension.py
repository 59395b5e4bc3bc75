"""Constraint validation, upserts and change history for the device-type dimension.

Spark does not enforce key or length constraints, so they are checked with queries. Staged changes
arrive in atomic batches: each batch is either applied or rejected in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from dewline.operators.lookup import Lookup
from dewline.operators.ranges import (
    max_before,
    min_after,
    position,
    with_running_aggregates,
)
from dewline.schemas import MAX_NAME_LENGTH
from dewline.sources.files import materialize


def violations(device_types: DataFrame) -> DataFrame:
    """Return the ids that violate a constraint, each with a reason and row count."""
    reason = coalesce(
        F.max(_row_validation_error()), when(count("*") > 1, "repeated_id")
    )
    per_id = device_types.groupBy("id").agg(
        reason.alias("reason"), count("*").alias("row_count")
    )
    return per_id.filter(isnotnull("reason"))


def list_device_types(device_types: DataFrame) -> DataFrame:
    """Return the dimension sorted by id, with row numbers starting at 1."""
    return with_running_aggregates(
        device_types, {"list_position": position()}, order=["id"]
    ).orderBy("id")


def filter_valid_batches(changes: DataFrame) -> DataFrame:
    """Return the changes from batches that contain no invalid rows."""
    rejected_batches = Lookup.of(
        _find_invalid_ids(changes).select("batch_id"), "batch_id"
    )
    return rejected_batches.join(changes, "left_anti")


def refused_changes(changes: DataFrame) -> DataFrame:
    """Return the changes from rejected batches, each with its own error or 'batch_refused'."""
    invalid_ids = Lookup.of(_find_invalid_ids(changes), "batch_id", "id")
    rejected_batches = invalid_ids.part(invalid_ids.rows.select("batch_id"), "batch_id")
    reason = (
        _row_validation_error()
        .when(col("repeated"), "repeated_id")
        .otherwise("batch_refused")
    )
    rejected = invalid_ids.join(rejected_batches.join(changes, "left_semi"))
    return rejected.select(*changes.columns, reason.alias("reason"))


def deduplicate_changes(valid_changes: DataFrame) -> DataFrame:
    """Keep the last submitted change for each id and timestamp."""
    return valid_changes.groupBy("id", "changed_at").agg(
        max_by("type_name", "change_id").alias("type_name"),
        F.max("change_id").alias("change_id"),
    )


def final_names(valid_changes: DataFrame) -> DataFrame:
    """Return the latest name for each changed id."""
    latest_name = max_by("type_name", struct("changed_at", "change_id"))
    return valid_changes.groupBy("id").agg(latest_name.alias("type_name"))


def upsert(device_types: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Merge changes into the dimension: insert new ids and update existing ones, never deleting."""
    updates = final_names(valid_changes).withColumnRenamed("type_name", "new_name")
    merged = device_types.join(updates, "id", "full")
    return merged.select("id", coalesce("new_name", "type_name").alias("type_name"))


def classify_upserts(old_types: DataFrame, new_types: DataFrame) -> DataFrame:
    """Add the previous name and upsert outcome to each row of ``new_types``."""
    outcome = (
        when(isnull("previous_name"), "inserted")
        .when(col("previous_name") == col("type_name"), "unchanged")
        .otherwise("updated")
    )
    previous_names = old_types.withColumnRenamed("type_name", "previous_name")
    return new_types.join(previous_names, "id", "left").withColumn("outcome", outcome)


def name_history(device_types: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 name history for each id; a null validity bound is open-ended.

    A change that repeats the current name does not create a new version.
    """
    name_records = materialize(
        deduplicate_changes(valid_changes)
        .select("id", "type_name", col("changed_at").alias("valid_from"))
        .unionByName(device_types, allowMissingColumns=True)
    )
    previous_agg = {"previous": max_before(struct("valid_from", "type_name"))}
    versions = materialize(
        with_running_aggregates(
            name_records, previous_agg, keys=["id"], order=["valid_from"]
        )
        .filter(~equal_null("type_name", "previous.type_name"))
        .drop("previous")
    )
    version_aggs = {"version_no": position(), "valid_to": min_after("valid_from")}
    history = with_running_aggregates(
        versions, version_aggs, keys=["id"], order=["valid_from"]
    )
    return history.select("id", "version_no", "type_name", "valid_from", "valid_to")


def _row_validation_error() -> Column:
    return (
        when(isnull("id"), "null_id")
        .when(isnull("type_name"), "null_name")
        .when(char_length("type_name") > MAX_NAME_LENGTH, "name_too_long")
    )


def _find_invalid_ids(changes: DataFrame) -> DataFrame:
    per_id = changes.groupBy("batch_id", "id").agg(
        (count("*") > 1).alias("repeated"),
        (count(_row_validation_error()) > 0).alias("malformed"),
    )
    return per_id.filter(col("repeated") | col("malformed")).drop("malformed")
