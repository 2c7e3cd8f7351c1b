"""Tests that sketch-based aggregates stay within their error bounds."""

import math

import numpy as np
import pytest

from spokeflow.queries import rides as queries
from tests.support import sql_to_pandas, to_pandas


@pytest.fixture(params=["city", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_duration_quantiles_are_within_rank_error(spark, data_dir):
    approx = to_pandas(queries.approx_duration_quantiles(spark, data_dir))
    approx = approx.set_index("start_station_id")
    durations_by_station = sql_to_pandas(data_dir, queries.KEPT_RIDES_SQL).groupby(
        "start_station_id"
    )["duration"]
    assert approx["rides"].to_dict() == durations_by_station.size().to_dict()
    for station_id, durations in durations_by_station:
        sorted_durations = np.sort(durations)
        n = len(durations)
        for name, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = math.ceil((q + 0.002) * n)
            assert (
                approx.at[station_id, name] in sorted_durations[min_rank - 1 : max_rank]
            )


def test_distinct_counts_from_daily_sketches(spark, data_dir):
    approx = to_pandas(queries.approx_distinct_routes(spark, data_dir)).set_index(
        "month"
    )
    exact = sql_to_pandas(
        data_dir,
        f"""SELECT coalesce(month, 'all') AS month, count(*) AS rides,
                   count(DISTINCT ride_id) AS ride_ids,
                   count(DISTINCT start_station_id || '>' || end_station_id) AS routes
            FROM (SELECT *, strftime(timezone('America/New_York', started_at), '%Y-%m') AS month
                  FROM ({queries.KEPT_RIDES_SQL}))
            GROUP BY ROLLUP (month)""",
    ).set_index("month")
    assert approx["rides"].to_dict() == exact["rides"].to_dict()
    for name in ("ride_ids", "routes"):
        assert approx[name].to_dict() == pytest.approx(exact[name].to_dict(), rel=0.03)
