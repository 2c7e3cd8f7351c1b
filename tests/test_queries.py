"""Tests each built-in query against its reference SQL on real, edge-case and empty datasets."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokeflow import queries
from tests.support import assert_same_rows, force_large_table_paths, run_sql


def _find_queries() -> dict[str, tuple]:
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and list(signature.parameters) == ["spark", "data_dir"]
                and signature.return_annotation.__name__ == "DataFrame"
            ):
                queries_by_name[name] = function, getattr(
                    module, f"{name.upper()}_SQL", None
                )
    return queries_by_name


QUERIES = _find_queries()
WITH_SQL = [name for name, (_, sql) in QUERIES.items() if sql]
SIZE_DEPENDENT_QUERIES = [
    "answer_requests",
    "baseline_metrics",
    "causal_training_rows",
    "demand_anomalies",
    "feature_drift",
    "flow_reconciliation",
    "forward_fill_by_zone",
    "incremental_station_flows",
    "lag_rolling_features",
    "map_zone_view",
    "series_gaps",
    "serve_zone_snapshot",
    "shortage_runs",
    "station_alias_groups",
    "station_zones",
    "stream_zone_flows",
    "trips_with_weather",
    "weather_spells",
    "zone_hourly_demand",
    "zone_month_report",
    "zone_od_matrix",
]
CASES = [
    *((name, "city", False) for name in WITH_SQL),
    *((name, "awkward", False) for name in WITH_SQL),
    *((name, "awkward", True) for name in SIZE_DEPENDENT_QUERIES),
    *((name, "empty", False) for name in QUERIES),
]


@pytest.fixture(scope="module")
def results(request, spark, city, awkward, empty):
    """Run the selected cases concurrently, since queries on small tables mostly wait."""
    data_dirs = {"city": city, "awkward": awkward, "empty": empty}

    def run_query(name: str, dataset: str, force_large: bool):
        session = force_large_table_paths(spark) if force_large else spark.newSession()
        return QUERIES[name][0](session, data_dirs[dataset]).toArrow()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params["case"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda c: f"{c[0]}-{c[1]}{'-as_if_large' * c[2]}"
)
def test_query_result(request, results, case):
    name, dataset, _ = case
    actual = results.pop(case).result()
    sql = QUERIES[name][1]
    if sql:
        assert_same_rows(actual, run_sql(request.getfixturevalue(dataset), sql))
    elif name == "approx_distinct_routes":
        assert actual.to_pylist() == [
            {"month": "all", "rides": 0, "ride_ids": 0, "routes": 0}
        ]
    else:
        assert actual.num_rows == 0
