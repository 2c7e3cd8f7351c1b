"""Tests that streaming jobs produce the same results after a mid-batch failure and restart."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from spokeflow.queries import forecasts as forecast_queries
from spokeflow.queries import streams as queries
from spokeflow.queries.stations import assign_zones
from spokeflow.sources import feeds, folders
from spokeflow.sources.dataset import TABLE_SCHEMAS
from spokeflow.sources.schemas import DELIVERED_RIDES, RIDE_COLUMNS
from spokeflow.sources.scratch import split
from spokeflow.streaming import demand, forecasts, rides
from tests.support import (
    assert_same_rows,
    make_df,
    ride,
    run_sql,
    stages_run,
    to_sorted_tuples,
    utc,
)


class FileStreamSource:
    """Streaming test source that appends Parquet files to one directory per input table."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.path = str(base_dir / "job")

    def stream(self, name: str):
        (self.folder / name).mkdir(exist_ok=True)
        return self.spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            str(self.folder / name)
        )

    def land(self, name: str, rows: pa.Table) -> None:
        table_dir = self.folder / name
        table_dir.mkdir(exist_ok=True)
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


JOBS = {
    "zone_flows": lambda source, data_dir: demand.zone_flows(
        source.stream("trips"), assign_zones(source.spark, data_dir), source.path
    ),
    "sliding_demand": lambda source, _: demand.sliding_demand(
        source.stream("trips"), source.path
    ),
    "busy_periods": lambda source, _: demand.busy_periods(
        source.stream("trips"), source.path
    ),
    "demand_with_weather": lambda source, _: demand.demand_with_weather(
        source.stream("trips"), source.stream("weather_obs"), source.path
    ),
    "distinct_rides": lambda source, _: rides.distinct_rides(
        source.stream("trips"), source.path
    ),
    "late_rides": lambda source, _: rides.LateRideSplitter(
        source.stream("trips"), source.path
    ).job,
}


@pytest.fixture
def inbox(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return FileStreamSource(session, tmp_path)


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_output_with_failures_before_and_after_commit(
    name, inbox, awkward, stop_before, monkeypatch
):
    trips, weather_obs = (
        pq.read_table(f"{awkward}/{t}.parquet") for t in ("trips", "weather_obs")
    )
    first_batch, second_batch, third_batch = (
        trips.filter(pc.field("delivery") == delivery)
        for delivery in (202303, 202308, 202311)
    )

    def run_job():
        return JOBS[name](inbox, awkward).drain()

    inbox.land("trips", first_batch)
    inbox.land("weather_obs", weather_obs[:60])
    with stop_before("_finished"):
        run_job()
    run_job()

    def write_marker_then_fail(spark, path, original_mark=folders.mark):
        original_mark(spark, path)
        if inbox.path in path:
            raise RuntimeError("stopped on purpose")

    inbox.land("trips", second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(folders, "mark", write_marker_then_fail)
        run_job()

    inbox.land("trips", third_batch)
    inbox.land("weather_obs", weather_obs[60:])
    expected = run_sql(awkward, getattr(queries, f"STREAM_{name.upper()}_SQL"))
    assert_same_rows(run_job().toArrow(), expected)


def test_late_ride_merges_two_busy_periods(inbox):
    def process_batch(*start_times: str):
        batch = [ride(f"2023-08-01 {time}") for time in start_times]
        inbox.land("trips", make_df(inbox.spark, batch, DELIVERED_RIDES).toArrow())
        return to_sorted_tuples(
            demand.busy_periods(inbox.stream("trips"), inbox.path).drain()
        )

    assert process_batch("08:00", "08:10", "08:40", "08:45", "09:00:00.000001") == []
    assert process_batch("08:25") == [
        ("A", utc("2023-08-01 12:00"), utc("2023-08-01 12:45"), 5)
    ]
    assert process_batch("07:45") == [
        ("A", utc("2023-08-01 11:45"), utc("2023-08-01 12:45"), 6)
    ]


def test_batch_prunes_month_partitions_and_periods_span_month_boundaries(
    inbox, files_read
):
    def process_batch(*start_times: str):
        inbox.land(
            "trips",
            make_df(
                inbox.spark, list(map(ride, start_times)), DELIVERED_RIDES
            ).toArrow(),
        )
        files_read.clear()
        job = demand.busy_periods(inbox.stream("trips"), inbox.path)
        job.catch_up()
        return job

    process_batch("2023-06-10 08:00", "2023-07-31 19:50", "2023-07-31 20:20")
    job = process_batch("2023-07-31 20:05")
    assert files_read and all("part=202308" in path for path in files_read)
    assert to_sorted_tuples(job.result()) == [
        ("A", utc("2023-07-31 23:50"), utc("2023-08-01 00:20"), 3)
    ]


def test_delivery_staged_by_one_task_is_read_as_multiple_partitions(inbox):
    inbox.spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    df = inbox.spark.range(0, 150_000, numPartitions=1)
    df = df.selectExpr("sha2(string(id), 512) AS ride_id", "202308 AS delivery")
    staged_df = split(df, df["delivery"])[202308]
    partition_counts = to_sorted_tuples(
        staged_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        len(partition_counts) >= 3
        and sum(count for _, count in partition_counts) == 150_000
    )


def test_late_ride_splitter_writes_each_ride_once(inbox):
    batch = [
        ride(),
        ride("2023-07-01 08:00", delivery=202309),
        ride("2023-09-01 08:00"),
    ]
    splitter = rides.LateRideSplitter(inbox.stream("trips"), inbox.path)
    with stages_run(inbox.spark) as stages:
        splitter._split(
            rides.clean_trips(make_df(inbox.spark, batch, DELIVERED_RIDES)), 0
        )
    counts = to_sorted_tuples(splitter.summary(), "on_time_rides", "late_rides")
    assert counts == [(1, 0), (1, 1)]
    assert sum(stage.outputRecords() for stage in stages) == len(batch) + len(counts)


def test_processed_files_are_not_reingested(inbox):
    def ingest_file(file_name: str, ride_id: str):
        path = inbox.folder / "raw" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        line = ",".join(str(ride(ride_id=ride_id)[name]) for name in RIDE_COLUMNS)
        path.write_text(f"header\n{line}\n{line}\n")
        raw_df = feeds.stream_trip_files(inbox.spark, str(inbox.folder / "raw"))
        return to_sorted_tuples(
            rides.create_clean_rides_job(raw_df, inbox.path).drain(), "ride_id"
        )

    assert ingest_file("2023/a.csv", "R1") == [("R1",)] * 2
    assert ingest_file("2022/deep/b.csv", "R2") == [("R1",)] * 2 + [("R2",)] * 2


def test_zone_history_survives_restart_and_is_ordered_by_event_time(
    inbox, awkward, stop_before
):
    series = pq.read_table(f"{awkward}/zone_hours.parquet")
    series = series.take(random.Random(1).sample(range(len(series)), len(series)))
    model = forecast_queries.load_saved_model(inbox.spark, awkward)

    def run_job():
        return forecasts.create_next_hour_forecast_job(
            inbox.stream("zone_hours"), model, inbox.path
        ).drain()

    inbox.land("zone_hours", series[:900])
    run_job()
    inbox.land("zone_hours", series[900:])
    with stop_before("_finished"):
        run_job()
    expected_df = forecast_queries.recursive_forecast(inbox.spark, awkward).filter(
        "step = 1"
    )
    assert_same_rows(run_job().toArrow(), expected_df.drop("step").toArrow())
