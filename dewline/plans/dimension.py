"""Queries that maintain the device-type dimension."""

from pyspark.sql import DataFrame, SparkSession

from dewline.dimension_store import DimensionStore
from dewline.operators import dimension
from dewline.plans.inputs import load_valid_changes
from dewline.sources.files import new_work_dir
from dewline.sources.stored import VersionedTable
from dewline.sources.tables import read_table

CATALOG_TABLE = "dewline_device_types"

_HISTORY_SCHEMA = (
    "id BIGINT, version_no BIGINT, type_name STRING, "
    "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)


def load_device_types(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Fully reload the dimension, register it as a catalog table with comments, and list its rows.

    Ids must be unique and names non-null and within the length limit, or later lookups would be
    wrong. A constraint violation leaves the table empty and is reported in the store's ``violations``.
    """
    store = DimensionStore(spark, folder or new_work_dir(spark, "dimension"))
    store.load(read_table(spark, data_dir, "device_types"))
    store.register(CATALOG_TABLE)
    return dimension.list_device_types(store.table.read())


def upsert_device_types(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert the staged changes into a stored copy of the dimension and return each id's outcome.

    Use it to register and rename types. A batch with an invalid row is rejected entirely and
    reported in the store's ``refused``; the latest remaining change per id is applied. Later runs
    on the same ``folder`` update the dimension already stored there.
    """
    initial = read_table(spark, data_dir, "device_types")
    store = DimensionStore(spark, folder or new_work_dir(spark, "dimension"))
    store.upsert(read_table(spark, data_dir, "device_type_changes"), seed=initial)
    return dimension.classify_upserts(initial, store.table.read())


def validate_device_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged changes that an upsert would reject, each with its reason.

    Run it before an upsert to tell submitters what to fix. Valid rows in the same batch as an
    invalid row have the reason 'batch_refused'.
    """
    changes = read_table(spark, data_dir, "device_type_changes")
    return dimension.refused_changes(changes).drop("changed_at")


def device_type_name_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write each type's name history with validity intervals (SCD Type 2).

    An upsert overwrites names, while published results keep the old ones. The history shows which
    types a name referred to at a given time.
    """
    initial = read_table(spark, data_dir, "device_types")
    table = VersionedTable(
        spark, folder or new_work_dir(spark, "name-history"), _HISTORY_SCHEMA
    )
    table.replace(dimension.name_history(initial, load_valid_changes(spark, data_dir)))
    return table.read()
