"""Tests for incremental tables: idempotency, recovery, corrections and batch ordering."""

from pathlib import Path

import numpy as np
import pytest
from spokeflow.operators import features, flows, rides
from spokeflow.plans.deliveries import (
    CurrentRides,
    StationFlowCounts,
    StationHistory,
    catch_up,
    get_latest_versions,
)
from spokeflow.plans.monthly import FeatureStore, MonthlyFlows
from spokeflow.plans.promotion import ModelRegistry
from spokeflow.plans.rezoning import IncrementalZoning
from spokeflow.queries.flows import ZONE_SERIES_SQL
from spokeflow.queries.maintenance import rezone_with_stable_ids
from spokeflow.settings import MAX_BROADCAST_BYTES
from spokeflow.sources import folders
from spokeflow.sources.batches import KeyedTable
from spokeflow.sources.schemas import DELIVERED_RIDES, LONG, SERIES, TEXT, build_schema
from spokeflow.sources.scratch import materialize_as_parquet, get_checkpoint_dir
from spokeflow.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    ride,
    run_sql,
    stages_run,
    to_sorted_tuples,
    utc,
    write_dataset,
    make_zone_rows,
)


@pytest.fixture
def delivered(spark):
    return lambda *rows: make_df(spark, list(rows), DELIVERED_RIDES)


def get_file_mtimes(directory, pattern: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.glob(pattern)}


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    schema = build_schema(key=TEXT, n=LONG)

    def open_table():
        return KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)

    batches = [
        [("a", 1), ("b", 1)],
        [("a", -1), ("c", 2)],
        [("b", 4), ("a", 7), ("a", 1)],
    ]
    for batch_id, deltas in [*enumerate(batches), (1, batches[1])]:
        open_table().add(batch_id, create_local_df(spark, deltas, schema))

    assert to_sorted_tuples(open_table().read()) == [("a", 8), ("b", 5), ("c", 2)]
    assert to_sorted_tuples(open_table().read(before=2)) == [("b", 1), ("c", 2)]
    assert to_sorted_tuples(open_table().read(before=1)) == [("a", 1), ("b", 1)]
    assert not any(
        "changes/batch=0" in path for path in open_table().read().inputFiles()
    )

    keys_df = create_local_df(spark, [("a",), ("c",), ("z",)], "key string")
    assert to_sorted_tuples(open_table().find(keys_df)) == [("a", 8), ("c", 2)]
    assert to_sorted_tuples(open_table().find(keys_df, before=2)) == [("c", 2)]

    open_table().compact()
    assert to_sorted_tuples(open_table().read()) == [("a", 8), ("b", 5), ("c", 2)]
    assert "Exchange" not in get_physical_plan(open_table().read())


def test_ride_upserts_are_order_independent_and_recover_from_failure(
    spark, tmp_path, delivered, stop_before
):
    august = [ride(), ride(ride_id="R2"), ride(ride_id=None), ride(ride_id=None)]
    september = [ride(goal=None, delivery=202309)]

    def open_table():
        return CurrentRides(spark, str(tmp_path))

    open_table().apply(202309, delivered(*september))
    with stop_before("changes/_finished/.*202308"):
        open_table().apply(202308, delivered(*august))
    assert to_sorted_tuples(open_table().rides.read(), "ride_id") == [("R1",)]

    assert catch_up(open_table(), delivered(*august, *september)) == [202308]
    open_table().apply(202308, delivered(*august))
    assert to_sorted_tuples(
        open_table().rides.read(), "ride_id", "end_station_id", "delivery"
    ) == [
        ("R1", None, 202309),
        ("R2", "B", 202308),
    ]
    assert open_table().quarantine.read().count() == 2


def test_correction_retracts_previous_counts_exactly_once(
    spark, tmp_path, delivered, stop_before
):
    deliveries_df = delivered(
        ride(),
        ride(ride_id="R2", goal="C"),
        ride(goal="D", delivery=202309),
        ride(ride_id="R2", ended="2023-08-05 08:00", delivery=202309),
    )
    with stop_before("counts/changes/_finished/.*202309"):
        catch_up(StationFlowCounts(spark, str(tmp_path)), deliveries_df)

    resumed = StationFlowCounts(spark, str(tmp_path))
    assert catch_up(resumed, deliveries_df) == [202309]
    resumed.apply(202309, deliveries_df.filter("delivery = 202309"))
    noon = utc("2023-08-01 12:00")
    assert to_sorted_tuples(resumed.counts.read()) == [
        ("A", noon, 1, 0),
        ("D", noon, 0, 1),
    ]


def test_delivery_reads_only_affected_partitions_and_batches(
    spark, tmp_path, delivered, files_read
):
    counts = StationFlowCounts(spark, str(tmp_path))
    initial_rides = [
        ride(f"2023-0{month}-10 08:00", ride_id=f"R{month}") for month in (5, 6, 7)
    ]
    catch_up(counts, delivered(*initial_rides))
    correction_df = delivered(ride("2023-06-10 09:00", ride_id="R6", delivery=202308))
    assert [
        "batch=202306" in path for path in counts.rides.find(correction_df).inputFiles()
    ] == [True]

    files_read.clear()
    counts.apply(202308, correction_df)
    count_files = [path for path in files_read if "/counts/" in path]
    assert count_files and all("part=202306" in path for path in count_files)
    assert ("A", utc("2023-06-10 13:00")) in to_sorted_tuples(
        counts.counts.read(), "station_id", "time"
    )
    assert counts.counts.read().count() == 6


def test_small_update_does_not_shuffle_stored_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MAX_BROADCAST_BYTES.key, 4_000)
    table = KeyedTable(session, str(tmp_path), build_schema(key=TEXT, n=LONG), ["key"])
    table.upsert(0, session.range(50_000).selectExpr("string(id) AS key", "1L AS n"))
    updates_df = session.range(49_900, 50_100).selectExpr(
        "string(id) AS key", "1L AS n"
    )

    with stages_run(session) as stages:
        assert table.find(updates_df).count() == 100
        table.add(1, updates_df)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10_000
    assert to_sorted_tuples(table.changes(1).groupBy("n").count()) == [
        (1, 100),
        (2, 100),
    ]


def test_deduplication_shuffles_full_rows_only_for_duplicate_ride_ids(spark, delivered):
    ids_df = spark.range(20_000).selectExpr(
        "string(id % 19990) ride_id", "sha2(string(id), 512) name"
    )
    df = ids_df.join(
        delivered(ride()).drop("ride_id", "end_station_name").hint("broadcast")
    )
    df = materialize_as_parquet(
        df.withColumnRenamed("name", "end_station_name"), "rides"
    )
    with stages_run(spark) as stages:
        result = to_sorted_tuples(
            get_latest_versions(df), "ride_id", "end_station_name"
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 30 * 20_000
    assert result == to_sorted_tuples(ids_df.groupBy("ride_id").agg({"name": "min"}))


def test_reverting_station_name_creates_new_version(spark, tmp_path, delivered):
    names = {
        202301: ["Old"],
        202302: ["New", "New", "Old"],
        202304: ["New"],
        202305: ["Old", "Z"],
    }
    deliveries_df = delivered(
        *(
            ride(goal=None, start_station_name=name, delivery=delivery)
            for delivery, delivery_names in names.items()
            for name in delivery_names
        )
    )
    history = StationHistory(spark, str(tmp_path))
    catch_up(history, deliveries_df)
    history.apply(202302, deliveries_df.filter("delivery = 202302"))

    assert to_sorted_tuples(history.versions.read()) == [
        ("A", 1, "Old", 202301, 202302),
        ("A", 2, "New", 202302, 202305),
        ("A", 3, "Old", 202305, None),
    ]
    with pytest.raises(ValueError, match="older"):
        history.apply(202303, delivered())


def test_backfill_overwrites_only_target_partition(spark, tmp_path, delivered):
    july_ride = ride("2023-07-10 08:00")
    late_ride = ride("2023-07-31 19:55", goal="C")
    table = MonthlyFlows(spark, str(tmp_path), "flows")
    table.build(delivered(july_ride, ride()))
    mtimes_before = get_file_mtimes(tmp_path, "flows/month=2023-07/*")

    table.backfill(delivered(july_ride, late_ride), 2023, 8)
    assert to_sorted_tuples(table.read(), "month", "station_id") == [
        ("2023-07", "A"),
        ("2023-07", "B"),
        ("2023-08", "C"),
    ]
    table.backfill(delivered(july_ride), 2023, 8)
    assert table.read().count() == 2
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path, "flows/month=2023-07/*") == mtimes_before
    )


def test_interrupted_backfill_is_atomic(
    spark, tmp_path, delivered, stop_before, monkeypatch
):
    table = MonthlyFlows(spark, str(tmp_path), "flows")
    table.build(delivered(ride()))
    with stop_before("_ready"):
        table.backfill(delivered(ride(goal="C")), 2023, 8)
    assert to_sorted_tuples(table.read(), "station_id") == [("A",), ("B",)]

    def move_then_fail(spark, source, target, move=folders.move):
        move(spark, source, target)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(folders, "move", move_then_fail)
        table.backfill(delivered(ride(goal="C")), 2023, 8)
    assert to_sorted_tuples(table.read(), "station_id") == [("A",), ("C",)]


def test_catch_up_without_new_data_copies_no_rows(spark, tmp_path):
    series_df = make_df(spark, make_zone_rows(range(50), start="2023-06-30"), SERIES)
    FeatureStore(spark, str(tmp_path)).catch_up(series_df)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    mtimes_before = get_file_mtimes(checkpoint_dir, "parts-*/*/*.parquet")
    FeatureStore(spark, str(tmp_path)).catch_up(series_df)
    assert (
        mtimes_before
        and get_file_mtimes(checkpoint_dir, "parts-*/*/*.parquet") == mtimes_before
    )


def test_feature_store_resumes_and_looks_back_across_empty_month(
    spark, tmp_path, stop_before
):
    rows = make_zone_rows(range(200), start="2023-06-20") + make_zone_rows(
        range(5), start="2023-08-05"
    )
    series_df = make_df(
        spark, rows + make_zone_rows([1, 2], zone_id=2, start="2023-07-09"), SERIES
    )
    with stop_before("latest_labels/_finished/.*202307"):
        FeatureStore(spark, str(tmp_path)).catch_up(series_df)
    mtimes_before = get_file_mtimes(tmp_path, "features/batch=*/*")

    resumed = FeatureStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="out of order"):
        resumed.add_month(202308, series_df)
    resumed.catch_up(series_df)
    labels_df = features.with_net_demand(series_df).select("zone_id", "time", "label")
    assert to_sorted_tuples(resumed.features.read()) == to_sorted_tuples(
        features.with_history_features(labels_df)
    )
    assert (
        mtimes_before.items() < get_file_mtimes(tmp_path, "features/batch=*/*").items()
    )


def test_rezoning_keeps_zone_ids_stable_and_reassigns_moved_station_history(
    spark, tmp_path, delivered, stop_before
):
    def make_ride_at(station, lat, month):
        return ride(
            f"2023-{month:02d}-02 08:00",
            None,
            station,
            None,
            start_lat=lat,
            start_lng="0",
        )

    deliveries_df = delivered(
        *[
            make_ride_at("south", "10", 1),
            make_ride_at("mover", "10", 1),
            make_ride_at("north", "20", 1),
            make_ride_at("vague", "n/a", 1),
        ],
        *[make_ride_at("far south", "0", 2), make_ride_at("vague", "20", 2)],
        make_ride_at("mover", "23", 3),
    )
    with stop_before("zone_flows/changes/_finished/.*202303"):
        catch_up(IncrementalZoning(spark, str(tmp_path), zone_count=3), deliveries_df)
    zoning = IncrementalZoning(spark, str(tmp_path), zone_count=3)
    assert catch_up(zoning, deliveries_df) == [202303]

    stations_df = zoning.stations.read([202303])
    assert to_sorted_tuples(zoning.zones.read([202303]), "zone_id", "zone_lat") == [
        (0, 10),
        (1, 21),
        (2, 0),
    ]
    assert ("mover", 1) in to_sorted_tuples(stations_df, "station_id", "zone_id")
    expected_df = flows.zone_hourly_flows(rides.clean_trips(deliveries_df), stations_df)
    assert to_sorted_tuples(zoning.zone_flows.read()) == to_sorted_tuples(expected_df)


def test_station_moved_twice_in_one_quarter_uses_latest_location(spark, tmp_path):
    trips = [
        ride(f"2023-0{month}-02 08:00", goal=None, start_lat=lat, start_lng="0")
        for month, lat in [(1, "10"), (2, "30"), (3, "20")]
    ]
    weather = [{"dt": int(utc("2023-01-02 13:00").timestamp())}]
    data_dir = write_dataset(tmp_path, trips=trips, weather_obs=weather)
    series_df = rezone_with_stable_ids(spark, data_dir)
    assert to_sorted_tuples(series_df.filter("demand > 0"), "zone_lat", "demand") == [
        (20, 1)
    ]


def test_rezoning_does_not_drop_or_duplicate_rides(spark, awkward):
    result = flows.sum_flows(rezone_with_stable_ids(spark, awkward), "time")
    totals_sql = f"""SELECT time, sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply
                 FROM ({ZONE_SERIES_SQL}) GROUP BY time"""
    assert_same_rows(result.toArrow(), run_sql(awkward, totals_sql))


def test_monthly_statistics_are_computed_in_single_scan(spark, tmp_path, monkeypatch):
    hours_df = spark.range(120 * 24).selectExpr("timestamp_seconds(id * 3600) AS time")
    df = materialize_as_parquet(hours_df.coalesce(1), "hours")
    monkeypatch.setattr(ModelRegistry, "_challenge", lambda self, check, *_: check)
    registry = ModelRegistry(spark, str(tmp_path))
    with stages_run(spark) as stages:
        registry.catch_up(df)
    assert sum(stage.inputRecords() for stage in stages) == 120 * 24
    assert to_sorted_tuples(registry.checks.read(), "month", "row_count") == [
        (197001 + month, 24 * days) for month, days in enumerate([31, 28, 31, 30])
    ]
