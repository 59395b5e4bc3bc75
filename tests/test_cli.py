import signal
from pathlib import Path
from unittest import mock

import pytest

from dewline import schemas
from dewline.cli import main
from dewline.sources.topics import FolderTopic
from tests.rows import at, append_parquet_file, event, collect_sorted

SETTINGS_PATH = str(Path(__file__).parents[1] / "examples" / "folders.toml")


@pytest.fixture(autouse=True)
def home(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("DEWLINE_HOME", str(tmp_path))


def test_pipeline_runs_end_to_end_from_empty_directory(spark, tmp_path, capsys, caplog):
    def run_and_read(command, *args):
        assert (
            main([command, SETTINGS_PATH, *args, "--output", str(tmp_path / command)])
            == 0
        )
        return spark.read.parquet(str(tmp_path / command))

    samples = [(1, at(1), 20.004, 45.2), (6, at(2), 3.0, 104.0), (1, at(65), 0.0, 0.0)]
    append_parquet_file(
        tmp_path / "samples", schemas.SAMPLE_SCHEMA, [*samples, (1, None, 0.0, 0.0)]
    )
    assert main(["load-types", SETTINGS_PATH]) == 0
    assert main(["upsert-types", SETTINGS_PATH, "--set", "6=Frost=Probe"]) == 0
    assert main(["publish", SETTINGS_PATH, str(tmp_path / "samples")]) == 0
    assert main(["run", SETTINGS_PATH, "--once"]) == 0

    assert collect_sorted(run_and_read("aggregates"), *schemas.RESULT_FIELDS) == [
        ("00:00", "Frost=Probe", 3.0, 100.0),
        ("00:00", "Thermostat", 20.0, 45.2),
    ]
    assert run_and_read("events").count() == 3
    assert "skipped 1 of 4 records" in caplog.text
    count_by_name_sql = """SELECT type_name, count(*) AS readings
        FROM iot_events LEFT JOIN device_types ON type_id = id GROUP BY type_name"""
    assert collect_sorted(run_and_read("sql", count_by_name_sql)) == [
        ("Frost=Probe", 1),
        ("Thermostat", 2),
    ]
    assert main(["types", SETTINGS_PATH]) == 0
    assert "Air Quality Monitor" in capsys.readouterr().out


def test_batch_commands_require_dimension_but_no_prior_run(spark, tmp_path, caplog):
    append_parquet_file(
        tmp_path / "iot-events", schemas.RECORD_SCHEMA, [(0, at(), "1", event(1, at()))]
    )
    backfill_args = ["backfill", SETTINGS_PATH, str(tmp_path / "results")]
    assert main(backfill_args) == 1
    assert "no dimension has been loaded" in caplog.text

    assert main(["load-types", SETTINGS_PATH, "--register", "starter_types"]) == 0
    assert main(backfill_args) == 0
    (results_path,) = (tmp_path / "results").glob("0*/*")
    assert collect_sorted(
        spark.read.parquet(str(results_path)), "type_name", "readings"
    ) == [("Thermostat", 1)]
    counts_sql = "SELECT (SELECT count(*) FROM starter_types) AS types, count(*) FROM iot_aggregates"
    assert (
        main(["sql", SETTINGS_PATH, counts_sql, "--output", str(tmp_path / "counts")])
        == 0
    )
    assert tuple(spark.read.parquet(str(tmp_path / "counts")).first()) == (5, 0)


def test_insert_validates_sink_schema_and_includes_redriven_records(
    spark, tmp_path, caplog
):
    # The second record has an intentionally malformed timestamp.
    values = [event(1, at()), event(2, at(1)).replace("30 00", "30T00")]
    append_parquet_file(
        tmp_path / "iot-events",
        schemas.RECORD_SCHEMA,
        [(n, at(), "1", values[n]) for n in (0, 1)],
    )
    assert main(["load-types", SETTINGS_PATH]) == 0
    assert main(["redrive", SETTINGS_PATH, str(tmp_path / "quarantine")]) == 0
    insert_args = [
        "insert",
        SETTINGS_PATH,
        "SELECT type_id, record_offset FROM iot_events",
        "--once",
    ]
    assert main([*insert_args, "--columns", "record_offset INT, type_id BIGINT"]) == 1
    assert "does not fit" in caplog.text
    assert not (tmp_path / "iot-aggregates").exists()
    for _ in range(2):
        assert (
            main([*insert_args, "--columns", "record_offset BIGINT, type_id BIGINT"])
            == 0
        )
    assert collect_sorted(
        FolderTopic(str(tmp_path / "iot-aggregates")).read(spark), "record_value"
    ) == [
        ('{"record_offset":0,"type_id":1}',),
        ('{"record_offset":2,"type_id":2}',),
    ]


def test_follow_prints_raw_records_and_stops_cleanly_on_sigint(spark, tmp_path):
    append_parquet_file(
        tmp_path / "iot-events", schemas.RECORD_SCHEMA, [(7, at(), None, "any text")]
    )
    with mock.patch("dewline.cli.print", create=True) as mock_print:
        mock_print.side_effect = lambda *_, **__: signal.raise_signal(signal.SIGINT)
        assert main(["events", SETTINGS_PATH, "--follow"]) == 0
    assert [call.args for call in mock_print.call_args_list] == [(7, "any text")]
    assert not spark.streams.active


def test_rejected_upsert_returns_error_code():
    assert main(["upsert-types", SETTINGS_PATH, "--set", "1=a", "1=b"]) == 1


def test_catalog_query_runs_by_name_and_writes_to_given_folder(
    data_root, tmp_path, capsys
):
    args = [str(data_root / "sf0.001"), "--folder", str(tmp_path / "kept")]
    assert main(["query", "quarantine_event_records", *args]) == 0
    assert "not_object" in capsys.readouterr().out
    assert list(tmp_path.glob("kept/*/*/*.parquet"))
    assert main(["query", "enrich_readings", *args]) == 1


def test_missing_environment_variable_fails_fast(monkeypatch, capsys):
    monkeypatch.delenv("DEWLINE_HOME")
    with pytest.raises(SystemExit):
        main(["run", SETTINGS_PATH])
    assert "DEWLINE_HOME" in capsys.readouterr().err
