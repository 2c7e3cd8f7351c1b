"""Integration tests for the batch jobs, from raw file ingestion to serving lookups."""

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokeflow import cli
from spokeflow.learning.trees import load_forecaster
from spokeflow.operators import series
from spokeflow.plans import end_to_end
from spokeflow.plans.cleaning import clean
from spokeflow.plans.layout import read_stored_table
from spokeflow.plans.serving import MapTables, publish_series
from spokeflow.queries import files, flows
from spokeflow.sources.archive import restore_files
from spokeflow.sources.dataset import load
from spokeflow.sources.schemas import ARCHIVED_LINES, RIDE_COLUMNS
from spokeflow.sources.tables import read_table, create_local_df, write_and_read_table
from tests.support import (
    HOUR,
    assert_same_rows,
    ride,
    run_sql,
    to_pandas,
    to_sorted_tuples,
    utc,
)

HOURS = [utc("2023-09-21") + hour * HOUR for hour in range(12 * 24)]


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Write twelve days of trip and weather feeds, including a few synthetic malformed lines."""
    root = tmp_path_factory.mktemp("raw")
    rng = random.Random(2)
    start_times = [
        datetime(2023, 9, 21) + timedelta(minutes=rng.randrange(16_000))
        for _ in range(400)
    ]
    rides = [ride(start) for start in start_times] + [ride(ended="2023-08-03 08:10")]
    lines = [",".join(str(row[name]) for name in RIDE_COLUMNS) for row in rides]
    files = {
        "trips/a.csv": [*lines[:100], "R9,classic_bike", ""],
        "trips/2023/09/b.csv": [*lines[100:], lines[0].replace(":00,", ":00.5,")],
        "weather/w.csv": [
            f"{int(hour.timestamp())},,,,,,20.5,oops" for hour in HOURS + HOURS[:2]
        ],
    }
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("\r\n".join(["header", *content]))
    return str(root), start_times


def test_large_archived_file_is_restored_as_ordered_part_files(spark, tmp_path):
    rows = [
        (path, n, f"{n}")
        for n in range(7, 0, -1)
        for path in ("../a/x.csv", "..-a/x.csv")
    ]
    restore_files(
        create_local_df(spark, rows, ARCHIVED_LINES), f"{tmp_path}/raw", ["h"], 5
    )
    parts = sorted(
        path.read_text().split() for path in tmp_path.glob("raw/*/*/*/part-*")
    )
    assert parts == [["h", "2", "3", "4"]] * 2 + [["h", "5", "6", "7"]] * 2


def test_clean_reports_row_counts_per_stage_and_can_be_rerun(spark, raw, tmp_path):
    expected = {
        "trip_lines": 403,
        "trips_read": 401,
        "trips_clean": 400,
        "weather_read": 290,
        "weather_clean": 288,
    }
    assert (
        clean(spark, raw[0], str(tmp_path), allow_fractions=True)["trips_clean"] == 401
    )
    assert clean(spark, raw[0], str(tmp_path)) == expected
    assert read_stored_table(spark, str(tmp_path), "trips").count() == 400


def test_config_change_invalidates_completed_stages(spark, raw, tmp_path, stop_before):
    def run(**options) -> list[str]:
        return end_to_end.run_pipeline(
            spark, raw[0], root, None, end_to_end.Preparation(**options)
        )

    root = str(tmp_path)
    assert run() == ["clean", "enrich"]
    assert run(single_file=True) == ["enrich"]
    assert len(list(tmp_path.glob("series_csv/*.csv"))) == 1

    with stop_before("_finished/clean"):
        run(single_file=True, allow_fractions=True, legacy_weather_time=True)
    assert read_stored_table(spark, root, "trips").count() == 401
    assert min(to_sorted_tuples(read_stored_table(spark, root, "weather"), "time")) == (
        HOURS[0] - 4 * HOUR,
    )
    assert run(single_file=True) == ["clean", "enrich"]


def test_legacy_series_matches_reference_sql_with_shifted_weather(
    spark, city, tmp_path
):
    result = files.raw_files_to_legacy_series(spark, city).toArrow()
    centroids = result.group_by(["zone_id", "zone_lat", "zone_lng"]).aggregate([])
    pq.write_table(centroids, tmp_path / "centres.parquet")

    shifted_dt = "epoch(timezone('America/New_York', to_timestamp(dt)))::BIGINT"
    setup_sql = f"""
        CREATE OR REPLACE VIEW zone_centres AS FROM '{tmp_path}/centres.parquet';
        CREATE OR REPLACE VIEW trips AS SELECT *, 0 AS delivery FROM {files.WELL_FORMED_RIDES_SQL};
        CREATE OR REPLACE VIEW weather_obs AS
            SELECT * REPLACE ({shifted_dt} AS dt) FROM ({files.READ_WEATHER_FILES_SQL});"""
    assert_same_rows(result, run_sql(city, setup_sql + flows.ZONE_SERIES_SQL))


def test_cli_runs_end_to_end_from_raw_files_to_lookups(spark, raw, tmp_path, capsys):
    def run_cli(*args: str) -> list[dict]:
        cli.main(args)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    root = str(tmp_path)
    run_cli("clean", raw[0], root)
    run_cli("enrich", root, "--single-file")
    run_cli("learn", root, "--trees", "3", "--depth", "2")

    assert len(list(tmp_path.glob("series_csv/*.csv"))) == 1
    assert (
        load_forecaster(spark, f"{root}/model")
        .nodes.select("tree_no")
        .distinct()
        .count()
        == 3
    )
    zones = run_cli("lookup", root, "zones")
    assert {"zone_id": "0", "zone_lat": "40.7", "zone_lng": "-74.0"} in zones
    assert {row["station_id"] for row in run_cli("lookup", root, "stations")} == {
        "A",
        "B",
    }
    first, _ = run_cli("lookup", root, "2023-09-29T14:00 02:00")
    assert (first["time"], first["temp"], first["visibility"]) == (
        "2023-09-29T08:00:00.000-04:00",
        "20.5",
        "null",
    )


def test_cli_writes_builtin_query_result(spark, awkward, tmp_path):
    cli.main(["query", awkward, "rides.delivery_quality", f"{tmp_path}/out"])
    assert read_table(spark, str(tmp_path), "out").count() == 3


def test_published_time_column_has_statistics_for_data_skipping(
    spark, awkward, tmp_path
):
    publish_series(load(spark, awkward, "zone_hours"), str(tmp_path))
    (march_file,) = tmp_path.glob("series/month=202303/*.parquet")
    time_column = pq.read_metadata(march_file).row_group(0).column(3)
    assert (time_column.path_in_schema, time_column.statistics.min) == (
        "time",
        utc("2023-03-11"),
    )


def test_snapshot_rejects_timestamp_without_utc_offset(spark, tmp_path):
    with pytest.raises(ValueError, match="ISO 8601"):
        MapTables(spark, str(tmp_path)).snapshot("2023-09-29T12:00:00")


def test_enriched_series_matches_reference_sql_with_fitted_centroids(
    spark, city, tmp_path
):
    result = flows.enrich_zone_series(spark, city).toArrow()
    centroids = result.group_by(["zone_id", "zone_lat", "zone_lng"]).aggregate([])
    pq.write_table(centroids, tmp_path / "centres.parquet")

    assert sorted(centroids["zone_id"].to_pylist()) == list(range(50))
    setup_sql = (
        f"CREATE OR REPLACE VIEW zone_centres AS FROM '{tmp_path}/centres.parquet';"
    )
    assert_same_rows(result, run_sql(city, setup_sql + flows.ZONE_SERIES_SQL))


def test_sorted_series_files_contain_contiguous_position_ranges(spark, city, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_and_read_table(
        series.sort_chronologically(load(session, city, "zone_hours")),
        str(tmp_path),
        "series",
    )

    paths = tmp_path.glob("series/*.parquet")
    positions_by_file = sorted(
        pq.read_table(path)["position"].to_pylist() for path in paths
    )
    assert len(positions_by_file) > 1
    assert sum(positions_by_file, []) == list(
        range(1, sum(map(len, positions_by_file)) + 1)
    )
