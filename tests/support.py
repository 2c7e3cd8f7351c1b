"""Helpers for building small inputs and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow import settings
from spokeflow.sources.dataset import TABLE_SCHEMAS
from spokeflow.sources.tables import create_local_df

HOUR = timedelta(hours=1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def ride(
    started="2023-08-01 08:10", ended=None, origin="A", goal="B", **fields
) -> dict:
    """Build a raw ride record with a default duration of ten minutes."""
    start = datetime.fromisoformat(started) if isinstance(started, str) else started
    end = datetime.fromisoformat(ended) if ended else start + timedelta(minutes=10)
    return {
        "ride_id": "R1",
        "rideable_type": "classic_bike",
        "started_at": start,
        "ended_at": end,
        "start_station_name": origin and f"{origin} St",
        "start_station_id": origin,
        "end_station_name": goal and f"{goal} St",
        "end_station_id": goal,
        "start_lat": "40.70",
        "start_lng": "-74.00",
        "end_lat": "40.80",
        "end_lng": "-73.90",
        "member_casual": "member",
        "delivery": end.year * 100 + end.month,
        **fields,
    }


def make_zone_rows(net_demands, zone_id=1, start="2023-08-01", **fields) -> list[dict]:
    """Build hourly time series rows from net demand values, skipping hours set to None."""
    return [
        {
            "zone_id": zone_id,
            "zone_lat": 40.7,
            "zone_lng": -74.0,
            "time": utc(start) + hour * HOUR,
            "demand": max(net_demand, 0),
            "supply": max(-net_demand, 0),
            **{name: values[hour] for name, values in fields.items()},
        }
        for hour, net_demand in enumerate(net_demands)
        if net_demand is not None
    ]


def make_df(spark, rows: list[dict], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_stations(spark, points) -> DataFrame:
    """Create a DataFrame of stations S0, S1, ... from (latitude, longitude) pairs."""
    rows = ((f"S{i}", *map(float, point)) for i, point in enumerate(points))
    return create_local_df(
        spark, rows, "station_id string, station_lat double, station_lng double"
    )


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas with UTC timestamps, regardless of the session time zone."""
    return df.toArrow().to_pandas()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, with nulls first and UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_cols = [f.name for f in actual.schema if not pa.types.is_floating(f.type)]
    list_cols = [f.name for f in actual.schema if pa.types.is_list(f.type)]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    sort_keys = [
        (name, "ascending") for name in exact_cols + float_cols if name not in list_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in list_cols:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        elif name in float_cols:
            assert expected_col.type == actual_col.type and actual_col.is_null().equals(
                expected_col.is_null()
            ), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.type == expected_col.type, name
            assert actual_col.equals(expected_col), (
                name,
                next((a, b) for a, b in zip(actual_col, expected_col) if a != b),
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages.extend(
        stage
        for stage in map(store.lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    )


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def force_large_table_paths(spark):
    """Return a new session with thresholds lowered so small inputs use large-table code paths."""
    session = spark.newSession()
    for setting, value in {
        settings.MAX_BROADCAST_BYTES: 0,
        settings.MAX_CACHE_BYTES: 0,
        settings.MAX_INLINE_CENTRES: 1,
        settings.MAX_SERIES_ROWS_PER_WINDOW: 30,
        settings.MAX_BROADCAST_TREE_NODES: 400,
        settings.MAX_SORTED_ROWS_PER_WINDOW: 20,
    }.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
