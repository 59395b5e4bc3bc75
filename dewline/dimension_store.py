"""Storage for the device-type dimension, with constraints enforced on load and upsert."""

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dewline import schemas
from dewline.functions.times import utc_now
from dewline.operators import dimension
from dewline.operators.lookup import Lookup
from dewline.sources.stored import VersionedTable

log = logging.getLogger(__name__)

TABLE_COMMENT = "The kinds of device that send readings"
COLUMNS = (
    "id BIGINT COMMENT 'The type_id that readings carry; unique and never null', "
    "type_name STRING COMMENT 'The name that results are grouped by; never null, "
    f"at most {schemas.MAX_NAME_LENGTH} characters'"
)

# Default (id, name) rows used to seed a new installation.
STARTER_DEVICE_TYPES = (
    (1, "Thermostat"),
    (2, "Humidity Sensor"),
    (3, "HVAC Controller"),
    (4, "Smart Plug"),
    (5, "Air Quality Monitor"),
)


def starter_device_types(spark: SparkSession) -> DataFrame:
    """Return the default device types as a DataFrame for ``DimensionStore.load``."""
    return spark.createDataFrame(list(STARTER_DEVICE_TYPES), schemas.DEVICE_TYPE_SCHEMA)


def build_inline_changes(
    spark: SparkSession, ids_and_names: Iterable[tuple[int, str]]
) -> DataFrame:
    """Build a single change batch for ``DimensionStore.upsert`` from a few (id, name) pairs."""
    rows = [(change_id, *pair) for change_id, pair in enumerate(ids_and_names)]
    changes = spark.createDataFrame(
        rows, f"change_id BIGINT, {schemas.DEVICE_TYPE_SCHEMA}"
    )
    return changes.withColumns({"batch_id": lit(0), "changed_at": utc_now()})


class DimensionStore:
    """File-backed dimension table with validation reports for its latest load and upsert.

    Each update is committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, COLUMNS)
        self.violations = VersionedTable(
            spark, f"{path}/violations", "id BIGINT, reason STRING, row_count BIGINT"
        )
        self.refused = VersionedTable(
            spark,
            f"{path}/refused_changes",
            f"{schemas.DEVICE_TYPE_CHANGE_SCHEMA}, reason STRING",
        )

    def load(self, device_types: DataFrame) -> bool:
        """Overwrite the dimension and return whether the rows were valid. If not, empty it."""
        self.violations.replace(dimension.violations(device_types))
        num_invalid_ids = self.violations.read().count()
        if num_invalid_ids:
            log.warning(
                "%d ids break a constraint; see %s",
                num_invalid_ids,
                self.violations.path,
            )
        self.table.replace(
            device_types.filter("false") if num_invalid_ids else device_types
        )
        return not num_invalid_ids

    def adopt(self, device_types: DataFrame) -> None:
        """Overwrite the dimension with a snapshot whose constraints are enforced upstream."""
        self.table.replace(device_types)

    def upsert(self, changes: DataFrame, seed: DataFrame | None = None) -> None:
        """Upsert valid batches of staged changes and record rejected batches in ``refused``.

        A store that was never loaded is initialized from ``seed`` in the same commit.
        """
        if seed is None or self.table.current_folders():
            self.apply(self.screen(changes))
        elif error := dimension.violations(seed).first():
            raise ValueError(
                f"the seed breaks a constraint at id {error['id']}: {error['reason']}"
            )
        else:
            self.table.replace(dimension.upsert(seed, self.screen(changes)))

    def screen(self, changes: DataFrame) -> DataFrame:
        """Write batches that violate a constraint to ``refused`` and return the valid changes."""
        self.refused.replace(dimension.refused_changes(changes))
        rejected_ids = Lookup.of_stored(
            self.refused.read().select("change_id"), "change_id"
        )
        if not rejected_ids.is_empty:
            log.warning(
                "some batches of changes were refused; see %s", self.refused.path
            )
        return rejected_ids.join(changes, "left_anti")

    def apply(self, valid_changes: DataFrame) -> None:
        """Merge changes already validated by ``screen``."""
        self.table.replace(dimension.upsert(self.table.read(), valid_changes))

    def register(self, name: str) -> None:
        """Register the current version, with comments, as the catalog table ``name``.

        Replaces any existing table or view. A managed table is renamed instead of dropped, since
        dropping it would delete its files.
        """
        spark = self.table.spark
        (location,) = self.table.current_folders()
        table_type = (
            spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType
        )
        if table_type == "MANAGED":
            params = {"name": name, "aside": f"{name}_replaced_{uuid.uuid4().hex[:8]}"}
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) RENAME TO IDENTIFIER(:aside)", params
            )
            log.warning("the earlier table %(name)s is now %(aside)s", params)
        elif table_type:
            object_type = "TABLE" if table_type == "EXTERNAL" else "VIEW"
            spark.sql(f"DROP {object_type} IDENTIFIER(:name)", {"name": name})
        spark.catalog.createTable(
            name, location, "parquet", self.table.fields, TABLE_COMMENT
        )
