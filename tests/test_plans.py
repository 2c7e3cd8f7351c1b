"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokeflow.queries import (
    features,
    flows,
    forecasts,
    maps,
    rides,
    series,
    steps,
    weather,
)
from spokeflow.scaling.joins import Spread, join_lookup
from spokeflow.scaling.timeline import TimeSeriesWindow
from spokeflow.session import defaults
from spokeflow.sources.folders import list_dir
from spokeflow.sources.scratch import get_checkpoint_dir, workspace
from tests.support import force_large_table_paths, get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single)", get_physical_plan(df)))


def test_lookups_push_down_filters_to_scan(spark, city):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    assert "EqualTo(time," in get_physical_plan(maps.zone_snapshot(session, city))
    month_plan = get_physical_plan(series.zone_month_slice(session, city))
    assert "EqualTo(zone_id,27)" in month_plan and "LessThan(time," in month_plan


def test_zone_flows_scan_four_ride_columns_once_and_shuffle_once(spark, city):
    result = flows.zone_hourly_flows(spark, city)
    (scan_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(result)
    )
    assert (
        re.sub(r"#\d+", "", scan_columns)
        == "started_at,ended_at,start_station_id,end_station_id"
    )
    assert count_shuffles(result) == 1


@pytest.mark.parametrize(
    "query",
    [features.causal_training_rows, series.weather_spells, series.shortage_runs],
)
def test_windows_over_short_series_share_one_shuffle(spark, city, query):
    assert count_shuffles(query(spark, city)) == 1


@pytest.mark.parametrize(
    "query", [rides.top_destinations, forecasts.recursive_forecast]
)
def test_top_n_limit_is_applied_before_shuffle(spark, city, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, city))
    )


@pytest.mark.parametrize(
    "query", [flows.zone_series_dense, weather.trips_with_weather, rides.bikes_in_use]
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, city, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas", get_physical_plan(query(spark, city))
    )


@pytest.mark.parametrize("partitions, payload", [(32, "0"), (1, "id")])
def test_lookup_join_above_broadcast_threshold_salts_hot_key(
    spark, partitions, payload
):
    session = force_large_table_paths(spark)
    session.conf.set("spark.sql.adaptive.enabled", False)
    facts_df = session.range(0, 6_400, numPartitions=partitions).selectExpr(
        "0L AS key", payload
    )
    joined_df = join_lookup(
        facts_df, session.range(3).selectExpr("int(id) AS key"), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 6_400 and max(partition_sizes) <= 6_400 / 3


def test_only_hot_keys_are_salted(spark):
    facts_df = spark.range(6_400).selectExpr("if(id < 3200, 0, id) AS key")
    assert list(Spread.of(facts_df.groupBy("key").count(), ["key"]).ways.values()) == [
        8
    ]
    assert not Spread.of(facts_df.where("key > 0").groupBy("key").count(), ["key"]).ways


@pytest.mark.parametrize(
    "query",
    [flows.zone_hourly_flows, steps.zone_hourly_demand, steps.zone_hourly_supply],
)
def test_rides_are_aggregated_before_large_lookup_join(spark, awkward, query):
    _, join_subplan = get_physical_plan(
        query(force_large_table_paths(spark), awkward)
    ).split("SortMergeJoin")
    assert re.search(r"HashAggregate\(keys=\[station_id#\d+, time#\d+\]", join_subplan)


def test_config_default_persists_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    key = "spark.sql.parquet.outputTimestampType"
    with ExitStack() as stack:
        with defaults(session, {key: "TIMESTAMP_MICROS"}):
            stack.enter_context(defaults(session, {key: "TIMESTAMP_MICROS"}))
        assert session.conf.get(key) == "TIMESTAMP_MICROS"
    assert session.conf.get(key, None) is None


def test_workspace_cleans_up_unused_tables(spark):
    def count_tables() -> int:
        return sum(
            name.startswith("trial-")
            for name in list_dir(spark, get_checkpoint_dir(spark))
        )

    with workspace(spark, "trial") as scratch:
        latest_df = scratch.table(scratch.table(spark.range(5)))
        scratch.keep_only(latest_df)
        assert (count_tables(), latest_df.count()) == (1, 5)
    assert count_tables() == 0


@pytest.mark.parametrize("seconds_apart", [1, 3_600])
def test_window_partition_size_is_bounded_for_long_series(spark, seconds_apart):
    df = force_large_table_paths(spark).range(3_000)
    df = df.selectExpr(
        "1 AS zone_id", f"timestamp_seconds(id * {seconds_apart}) AS time"
    )
    numbered = TimeSeriesWindow.of(df).look_back(
        5, lambda window: {"place": F.row_number().over(window)}
    )
    assert numbered.rows.agg(F.count("*"), F.max("place")).first() == (3_000, 35)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
