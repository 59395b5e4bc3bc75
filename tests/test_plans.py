"""Tests for the physical plan properties that performance at scale depends on."""

from unittest import mock

import pytest

from dewline.operators import quantiles
from dewline.plans import aggregates, enrichment, series, statistics, topics


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_query(query) -> str:
        query(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain_query


def test_decoding_parses_each_record_once_in_jvm_without_shuffle(plan_of):
    plan = plan_of(topics.decode_event_records)
    assert plan.count("from_json") == 1
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_small_dimension_is_broadcast_without_shuffling_readings(plan_of):
    plan = plan_of(enrichment.enrich_readings)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("large_scale")
def test_large_dimension_is_joined_on_salted_keys(plan_of):
    plan = plan_of(enrichment.enrich_readings)
    assert "Broadcast" not in plan
    assert "_salt" in plan


def test_aggregation_prunes_columns_and_shuffles_partial_aggregates_once(plan_of):
    plan = plan_of(statistics.type_climate_profiles)
    assert (
        "ReadSchema: struct<type_id:bigint,temperature:double,humidity:double>" in plan
    )
    assert "partial_avg" in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "query", [aggregates.minute_median_humidity, series.most_humid_minutes]
)
def test_median_only_queries_prune_temperature_column(plan_of, query):
    with mock.patch.object(quantiles, "materialize", lambda df: df):
        plan = plan_of(query)
    assert "iot_readings" in plan
    assert "temperature" not in plan


def test_custom_window_function_uses_one_shuffle_and_one_map_in_arrow(plan_of):
    plan = plan_of(aggregates.custom_window_function)
    assert plan.count("partitioning(") == plan.count("MapInArrow") == 1


def test_as_of_lookup_on_small_history_scans_readings_once_without_sort(plan_of):
    plan = plan_of(enrichment.enrich_as_of_processing_time)
    assert plan.count("iot_readings") == 1
    assert "Sort " not in plan
