from unittest import mock

import pytest

from dewline import schemas
from dewline.archive import ReadingArchive
from dewline.plans.streams import compact_reading_archive
from tests import odd_fleet
from tests.rows import at, create_df, collect_sorted


def readings(spark, *hours):
    return create_df(
        spark,
        schemas.READING_SCHEMA,
        [(n, 1, None, 1.0, None, at(hours=n)) for n in hours],
    )


def held(archive):
    return [
        reading_id for (reading_id,) in collect_sorted(archive.read(), "reading_id")
    ]


@pytest.fixture
def archive(spark, tmp_path):
    reading_archive = ReadingArchive(spark, str(tmp_path))
    reading_archive.append(readings(spark, 0, 24, 25), 0)
    reading_archive.append(readings(spark, 26, 48, 49), 1)
    return reading_archive


def test_maintenance_expires_and_compacts_idempotently_and_allows_appends(
    spark, archive
):
    assert [
        report[1:-1] for report in archive.maintain(kept_days=2, rows_per_file=10)
    ] == [
        ("expired", 1, 1, 0, 0),
        ("compacted", 3, 3, 3, 1),
        ("open", 2, 2, 2, 2),
    ]
    files = sorted(archive.read().inputFiles())
    assert not any(report.obsolete_folders for report in archive.maintain(2, 10))
    assert sorted(archive.read().inputFiles()) == files

    archive.append(readings(spark, 26, 48, 49), 1)
    archive.append(readings(spark, 27, 50), 2)
    assert held(archive) == [24, 25, 26, 27, 48, 49, 50]


def test_compaction_aborts_on_data_loss_and_keeps_original_readings(spark, archive):
    lossy_repartition = mock.patch.object(
        type(spark.range(0)), "repartition", lambda df, *_: df.limit(2)
    )
    with lossy_repartition, pytest.raises(OSError, match="do not hold"):
        archive.maintain(kept_days=3, rows_per_file=10)
    assert held(archive) == [0, 24, 25, 26, 48, 49]


def test_compaction_query_applies_calendar_day_retention_and_reports_file_counts(
    spark, tmp_path
):
    rows = [(hour, 1, None, 1.0, None, at(hours=hour)) for hour in (0, 48, 49, 72, 73)]
    retained_df = compact_reading_archive(
        spark, odd_fleet.write(tmp_path, {"iot_readings": rows}), kept_days=3
    )
    assert collect_sorted(retained_df, "reading_id", "date_state", "date_files") == [
        (48, "compacted", 1),
        (49, "compacted", 1),
        (72, "open", 2),
        (73, "open", 2),
    ]
