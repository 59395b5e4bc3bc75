"""Enrich readings with device-type names without dropping or duplicating rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from dewline.functions.numbers import finite
from dewline.operators.dimension import deduplicate_changes
from dewline.operators.lookup import Lookup, estimate_total_bytes
from dewline.operators.ranges import join_as_of
from dewline.schemas import UNKNOWN
from dewline.sources.files import materialize


class DuplicateIdError(ValueError):
    """The dimension contains a duplicate id, so a join would double-count its readings."""


def build_name_lookup(device_types: DataFrame) -> Lookup:
    """Build the name lookup, validating id uniqueness and estimating its size in one pass.

    Joining readings to the result adds ``type_name``, which is null for a null or unmatched id.
    """
    names = device_types.select("id", "type_name").withColumnRenamed("id", "type_id")
    row_count, distinct_id_count, size_bytes = names.agg(
        count("type_id"), count_distinct("type_id"), estimate_total_bytes(names)
    ).first()
    if row_count > distinct_id_count:
        raise DuplicateIdError(
            f"the dimension has {row_count} rows for {distinct_id_count} ids"
        )
    return Lookup(names, ("type_id",), size_bytes)


def name_or_unknown() -> Column:
    """Return ``type_name`` as a grouping key, defaulting to 'UNKNOWN' when null."""
    return coalesce("type_name", lit(UNKNOWN))


def normalize_readings(enriched: DataFrame) -> DataFrame:
    """Fill missing type names with 'UNKNOWN' and replace NaN and infinities with null.

    Operators that take named readings expect them in this form.
    """
    return enriched.withColumns(
        {
            "type_name": name_or_unknown(),
            "temperature": finite("temperature"),
            "humidity": finite("humidity"),
        }
    )


def name_readings(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Join type names to batch or streaming readings and apply ``normalize_readings``."""
    return normalize_readings(build_name_lookup(device_types).join(readings))


def build_rename_history(valid_changes: DataFrame) -> DataFrame:
    """Build a history of ``type_name`` and ``change_id`` for ``join_as_of_proc_time``."""
    column_mapping = {"id": "type_id", "changed_at": "proc_time"}
    return materialize(
        deduplicate_changes(valid_changes).withColumnsRenamed(column_mapping)
    )


def join_as_of_proc_time(readings: DataFrame, **histories: DataFrame) -> DataFrame:
    """Join each history's latest entry for the reading's ``type_id`` as of its ``proc_time``."""
    return join_as_of(
        readings, histories, key="type_id", time="proc_time", row_id="reading_id"
    )


def enrich_as_of(
    readings: DataFrame, initial_names: Lookup, valid_changes: DataFrame
) -> DataFrame:
    """Add the ``type_name`` in effect at each ``proc_time`` and the ``change_id`` that set it.

    Before an id's first change, its name comes from ``initial_names`` and ``change_id`` is null.
    """
    with_changes = join_as_of_proc_time(
        readings, change=build_rename_history(valid_changes)
    )
    effective_name = coalesce("change.type_name", "type_name").alias("type_name")
    return initial_names.join(with_changes).select(
        *readings.columns, effective_name, "change.change_id"
    )
