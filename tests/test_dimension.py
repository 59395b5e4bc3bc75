import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from dewline import schemas
from dewline.dimension_store import TABLE_COMMENT, DimensionStore
from dewline.operators import dimension
from dewline.plans.dimension import upsert_device_types
from tests import odd_fleet
from tests.rows import at, create_df, collect_sorted

INITIAL_ROWS = [(1, "a"), (2, "b")]


@pytest.fixture
def store(spark, tmp_path):
    dimension_store = DimensionStore(spark, str(tmp_path))
    assert dimension_store.load(
        create_df(spark, schemas.DEVICE_TYPE_SCHEMA, INITIAL_ROWS)
    )
    return dimension_store


def stage_changes(spark, *changes):
    """Build a changes DataFrame from (batch, second, id, name) tuples in submission order."""
    rows = [
        (n, batch, at(second), *row) for n, (batch, second, *row) in enumerate(changes)
    ]
    return create_df(spark, schemas.DEVICE_TYPE_CHANGE_SCHEMA, rows)


def test_invalid_load_reports_violations_and_leaves_table_empty(spark, store):
    rows = [
        (None, "x"),
        (1, "x"),
        (1, "x"),
        (2, None),
        (3, "🌡" * 101),
        (4, "🌡" * 100),
        (5, ""),
    ]
    assert not store.load(create_df(spark, schemas.DEVICE_TYPE_SCHEMA, rows))
    assert collect_sorted(store.table.read()) == []
    assert collect_sorted(store.violations.read()) == [
        (None, "null_id", 1),
        (1, "repeated_id", 2),
        (2, "null_name", 1),
        (3, "name_too_long", 1),
    ]


def test_upsert_orders_by_time_then_submission_and_is_idempotent(spark, store):
    changes = stage_changes(
        spark, (1, 9, 2, "B"), (2, 5, 2, "older"), (3, 9, 3, "tied"), (4, 9, 3, "c")
    )
    for _ in range(2):
        store.upsert(changes)
        assert collect_sorted(store.table.read()) == [(1, "a"), (2, "B"), (3, "c")]


def test_invalid_row_rejects_entire_batch(spark, store):
    null_batch = [(1, 0, 1, "x"), (1, 0, 7, None)]
    duplicate_batch = [(2, 0, 8, "y")] * 2
    store.upsert(stage_changes(spark, *null_batch, *duplicate_batch, (3, 0, 9, "")))
    assert collect_sorted(store.table.read()) == [*INITIAL_ROWS, (9, "")]
    assert collect_sorted(store.refused.read(), "change_id", "reason") == [
        (0, "batch_refused"),
        (1, "null_name"),
        (2, "repeated_id"),
        (3, "repeated_id"),
    ]


def test_failed_upsert_leaves_dimension_unchanged(spark, store):
    failing_expr = when(col("id") == 2, raise_error(lit("lost"))).otherwise("x")
    with pytest.raises(PySparkException):
        store.apply(
            stage_changes(spark, (1, 0, 1, "x"), (1, 0, 2, "y")).withColumn(
                "type_name", failing_expr
            )
        )
    assert collect_sorted(store.table.read()) == INITIAL_ROWS


def test_registered_table_has_comments_and_reflects_store_updates(spark, store):
    store.register("commented_types")
    store.apply(stage_changes(spark, (1, 0, 3, "c")))
    store.register("commented_types")
    assert collect_sorted(spark.table("commented_types")) == [*INITIAL_ROWS, (3, "c")]
    assert spark.catalog.getTable("commented_types").description == TABLE_COMMENT
    assert all(
        column.description for column in spark.catalog.listColumns("commented_types")
    )
    parquet_schema = spark.read.parquet(*store.table.current_folders()).schema
    assert all(field.metadata["comment"] for field in parquet_schema)


def test_failed_rerun_preserves_previous_upserts(spark, tmp_path):
    tables = {
        "device_types": INITIAL_ROWS,
        "device_type_changes": [(1, 1, at(), 3, "c")],
    }
    data_dir = odd_fleet.write(tmp_path / "data", tables)
    store_dir = str(tmp_path / "store")
    upsert_device_types(spark, data_dir, folder=store_dir)
    # Add an intentionally corrupt file so the second run fails.
    (tmp_path / "data" / "device_type_changes.parquet" / "more.parquet").write_text(
        "no Parquet"
    )
    with pytest.raises(Exception, match="more.parquet"):
        upsert_device_types(spark, data_dir, folder=store_dir)
    assert collect_sorted(DimensionStore(spark, store_dir).table.read()) == [
        *INITIAL_ROWS,
        (3, "c"),
    ]


def test_seed_must_satisfy_constraints(spark, tmp_path):
    seed = create_df(spark, schemas.DEVICE_TYPE_SCHEMA, [(1, "a"), (1, "b")])
    with pytest.raises(ValueError, match="constraint"):
        DimensionStore(spark, str(tmp_path)).upsert(
            stage_changes(spark, (1, 0, 3, "c")), seed
        )


@pytest.mark.parametrize("kind", ["managed", "external"])
def test_register_replaces_table_on_schema_mismatch_and_preserves_old_rows(
    spark, store, tmp_path, kind
):
    name = f"{kind}_types"
    options = {"path": str(tmp_path / "old")} if kind == "external" else {}
    create_df(spark, "id INT, old STRING", [(1, "kept")]).write.saveAsTable(
        name, **options
    )
    store.register(name)
    assert collect_sorted(spark.table(name), "id", "type_name") == INITIAL_ROWS
    assert spark.catalog.getTable(name).description == TABLE_COMMENT
    assert all(column.description for column in spark.catalog.listColumns(name))
    backups = [
        table.name for table in spark.catalog.listTables(pattern=f"{name}_replaced_*")
    ]
    assert collect_sorted(
        spark.read.load(**options) if options else spark.table(*backups)
    ) == [(1, "kept")]


def test_history_adds_version_only_when_name_changes(spark):
    changes = stage_changes(
        spark,
        (1, 1, 1, "a"),
        (2, 2, 1, "lost"),
        (3, 2, 1, "A"),
        (4, 3, 1, "a"),
        (5, 4, 3, "c"),
    )
    history = dimension.name_history(
        create_df(spark, schemas.DEVICE_TYPE_SCHEMA, INITIAL_ROWS), changes
    )
    assert collect_sorted(history) == [
        (1, 1, "a", None, at(2)),
        (1, 2, "A", at(2), at(3)),
        (1, 3, "a", at(3), None),
        (2, 1, "b", None, None),
        (3, 1, "c", at(4), None),
    ]
