from datetime import datetime

from dewline import schemas
from dewline.dimension_store import DimensionStore
from dewline.functions.times import HOUR, MINUTE
from dewline.plans.streams import stream_dedup_event_records
from dewline.sources.dimensions import StoredDimension
from dewline.sources.tables import stream_parquet
from dewline.streaming.ingest import (
    ReadingDeduplicator,
    LateReadingRouter,
    NameLookupCache,
)
from dewline.streaming.runs import RunConfig
from tests import odd_fleet
from tests.rows import at, append_parquet_file, event, create_df, collect_sorted
from tests.sessions import remove_last_commit


def test_deduplicates_across_restarts_within_retention_period(spark, tmp_path):
    def restart_with(*values):
        records = [(0, at(), None, text) for text in values]
        data_dir = odd_fleet.write(tmp_path / "data", {"event_records": records})
        deduplicated = stream_dedup_event_records(
            spark, data_dir, folder=str(tmp_path), memory=HOUR
        )
        return collect_sorted(deduplicated, "type_id", "event_time")

    reset_time = datetime(1970, 1, 1)
    initial_events = [event(None, at(), 0.0, None)] * 3 + [event(1, reset_time)]
    assert restart_with(*initial_events) == [(None, at()), (1, reset_time)]
    remove_last_commit(tmp_path / "checkpoint")
    duplicate = event(None, at(), -0.0, None)
    unseen = event(2, at(-60))
    expired = event(3, at(hours=-2))
    assert restart_with(duplicate, unseen, expired) == [
        (None, at()),
        (1, reset_time),
        (2, at(-60)),
    ]
    expired_readings = ReadingDeduplicator(spark, str(tmp_path)).too_old.read()
    assert collect_sorted(expired_readings, "type_id", "event_time") == [
        (3, at(hours=-2))
    ]


def test_routes_readings_as_late_or_on_time_exactly_once_after_replay(spark, tmp_path):
    def restart_with(times_by_id):
        rows = [(n, 1, time, 1.0, 1.0, at()) for n, time in times_by_id.items()]
        append_parquet_file(tmp_path / "inbox", schemas.READING_SCHEMA, rows)
        readings = stream_parquet(
            spark, str(tmp_path / "inbox"), schemas.READING_SCHEMA
        )
        router = LateReadingRouter(spark, str(tmp_path))
        router.start(
            readings, RunConfig(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        return router

    restart_with({1: at(65), 2: at(-600), 3: None})
    restart_with({4: at(59.999), 5: at(60)})
    remove_last_commit(tmp_path / "checkpoint")
    router = restart_with({6: at(30)})
    assert collect_sorted(router.late.read(), "reading_id", "watermark_time") == [
        (4, at(60)),
        (6, at(60)),
    ]
    assert collect_sorted(router.on_time.read(), "reading_id") == [(1,), (2,), (5,)]


def test_names_are_cached_until_ttl_expires(spark, tmp_path):
    table = DimensionStore(spark, str(tmp_path)).table
    clock = iter([0, 599, 600]).__next__
    cache = NameLookupCache(spark, StoredDimension(table.path), 10 * MINUTE, clock)
    cached_names = []
    for name in ("first", "second", "third"):
        table.replace(create_df(spark, schemas.DEVICE_TYPE_SCHEMA, [(1, name)]))
        cached_names.append(cache.current().rows.first().type_name)
    assert cached_names == ["first", "first", "third"]
