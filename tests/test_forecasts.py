"""Tests for trained forecast models, evaluated on held-out data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from spokeflow.learning.intervals import forecast_intervals
from spokeflow.operators.features import time_split, build_training_data
from spokeflow.queries import files, flows, forecasts
from spokeflow.queries.features import CAUSAL_TRAINING_ROWS_SQL, WEATHER_CODES_SQL
from spokeflow.queries.rides import KEPT_RIDES_SQL
from spokeflow.sources.schemas import SERIES
from tests.brute_force import predict_trees
from tests.support import rmse, sql_to_pandas, to_pandas

KEY_COLUMNS = ["zone_id", "time"]
TRAINING_QUERIES = [
    files.raw_files_to_forecast,
    forecasts.forecast_causal,
    forecasts.forecast_with_weather,
    forecasts.forecast_backtest,
    forecasts.forecast_tuning,
    forecasts.forecast_intervals,
    forecasts.retrain_and_promote,
    forecasts.station_demand_forecast,
]


@pytest.fixture(scope="module")
def trained(spark, city):
    """Yield a getter for training query results. Queries run concurrently to overlap wait time."""
    pool = ThreadPoolExecutor(4)
    futures = {
        query: pool.submit(query, spark.newSession(), city)
        for query in TRAINING_QUERIES
    }
    yield lambda query: to_pandas(futures[query].result())
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def rows(city):
    return sql_to_pandas(city, CAUSAL_TRAINING_ROWS_SQL).sort_values(KEY_COLUMNS)


def split_train_test(df: pd.DataFrame):
    return df.query("split == 'train'"), df.query("split == 'test'")


def assert_covers_test_rows(
    actual: pd.DataFrame, test: pd.DataFrame, *extra_columns: str
):
    columns = [*KEY_COLUMNS, "label", *extra_columns]
    assert sorted(actual[columns].values.tolist()) == sorted(
        test[columns].values.tolist()
    )


def relative_rmse(scored: pd.DataFrame, train: pd.DataFrame) -> float:
    return rmse(scored["label"] - scored["prediction"]) / rmse(
        scored["label"] - train["label"].mean()
    )


def test_full_size_model_recovers_label_from_leaky_features(full_size, rows):
    train, test = split_train_test(rows)
    result = full_size(forecasts.forecast_net_demand)
    assert_covers_test_rows(result, test)
    assert relative_rmse(result, train) < 0.4


def test_published_model_has_400_boosted_trees_with_low_learning_rate(full_size, rows):
    train, test = split_train_test(rows)
    nodes = full_size(forecasts.fit_forecast_trees)
    assert (
        sorted(set(nodes["tree_no"])) == list(range(400))
        and nodes["node_no"].max() < 2**10
    )
    assert (nodes["feature"].isna() == nodes["threshold"].isna()).all()
    assert (nodes["feature"].isna() == nodes["leaf_value"].notna()).all()

    residuals = train["label"].to_numpy(float)
    for tree_no, tree in nodes.groupby("tree_no"):
        tree_pred = predict_trees(tree, train)
        assert (
            tree_no == 0 or 8 <= residuals @ tree_pred / (tree_pred @ tree_pred) <= 30
        )
        residuals -= tree_pred
    assert (
        relative_rmse(test.assign(prediction=predict_trees(nodes, test)), train) < 0.85
    )


def test_causal_forecast_beats_mean_baseline(trained, rows):
    train, test = split_train_test(rows)
    result = trained(forecasts.forecast_causal)
    assert_covers_test_rows(result, test)
    assert relative_rmse(result, train) < 0.85


def test_weather_forecast_uses_only_rows_with_weather(trained, city):
    train, test = split_train_test(
        sql_to_pandas(
            city,
            f"""SELECT zone_id, time, label, split, weather_main_index
                FROM ({CAUSAL_TRAINING_ROWS_SQL}) JOIN zone_hours USING (zone_id, time)
                JOIN ({WEATHER_CODES_SQL}) USING (weather_main)
                WHERE isfinite(temp + visibility + wind_speed)""",
        )
    )
    result = trained(forecasts.forecast_with_weather)
    assert_covers_test_rows(result, test, "weather_main_index")
    assert relative_rmse(result, train) < 0.85


def test_backtest_uses_expanding_training_window(trained, rows):
    month = rows["time"].dt.strftime("%Y-%m")
    result = trained(forecasts.forecast_backtest)
    assert list(result["test_month"]) == sorted(set(month[month >= "2023-10"]))
    for fold in result.itertuples():
        train = rows[month < fold.test_month]
        test = rows[month == fold.test_month]
        assert (fold.train_rows, fold.test_rows) == (len(train), len(test))
        assert fold.mean_rmse == pytest.approx(
            rmse(test["label"] - train["label"].mean())
        )
        assert fold.lag_24_rmse == pytest.approx(rmse(test["label"] - test["lag_24"]))
        assert fold.model_rmse < 0.85 * fold.mean_rmse


def test_tuning_selects_lowest_validation_error(trained, rows):
    train, _ = split_train_test(rows)
    fit, validation = (
        group for _, group in train.groupby(train["time"] >= forecasts.VALIDATION_START)
    )
    result = trained(forecasts.forecast_tuning).sort_values("rmse")
    mean_rmse = rmse(validation["label"] - fit["label"].mean())

    assert list(result["chosen"]) == [True] + [False] * 5
    assert set(zip(result["fit_rows"], result["validation_rows"])) == {
        (len(fit), len(validation))
    }
    assert list(result["mean_rmse"]) == pytest.approx([mean_rmse] * 6)
    assert result["rmse"].min() < 0.85 * mean_rmse


def test_intervals_have_80_percent_coverage_and_beat_fixed_interval(trained, rows):
    train, test = split_train_test(rows)
    result = trained(forecasts.forecast_intervals)
    label = result["label"]

    def interval_score(low, high):
        return np.mean(
            high - low + 10 * np.maximum(0, np.maximum(low - label, label - high))
        )

    assert_covers_test_rows(result, test)
    assert 0.72 < label.between(result["low"], result["high"]).mean() < 0.9
    fixed_interval = train["label"].quantile([0.1, 0.9])
    assert interval_score(result["low"], result["high"]) < 0.9 * interval_score(
        *fixed_interval
    )


@pytest.mark.parametrize("tables", ["city", "awkward"])
def test_zone_linear_models_match_closed_form_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train, test = split_train_test(
        sql_to_pandas(data_dir, CAUSAL_TRAINING_ROWS_SQL).assign(one=1.0)
    )
    features = ["one", "lag_1", "lag_24", "lag_168"]
    result = to_pandas(forecasts.zone_linear_models(spark, data_dir)).set_index(
        "zone_id"
    )

    assert set(result.index) == set(train["zone_id"])
    for zone_id, zone_train in train.groupby("zone_id"):
        x = zone_train[features].to_numpy()
        zone_test = test[test["zone_id"] == zone_id]
        weights = np.linalg.solve(
            x.T @ x + np.diag([0, 1, 1, 1]), x.T @ zone_train["label"]
        )
        error = (
            rmse(zone_test["label"] - zone_test[features] @ weights)
            if len(zone_test)
            else np.nan
        )
        np.testing.assert_allclose(
            result.loc[zone_id], [len(zone_train), *weights, error], atol=1e-7
        )


def test_station_forecast_beats_seasonal_naive_baseline(trained, city):
    daily = sql_to_pandas(
        city,
        f"""SELECT start_station_id, started_at::DATE, count(*) FROM ({KEPT_RIDES_SQL})
            WHERE start_station_id IS NOT NULL GROUP BY ALL""",
    )
    counts = {(station, day): n for station, day, n in daily.itertuples(index=False)}
    days = pd.date_range("2023-10-01", "2023-12-31").date
    train_stations = {station for station, day in counts if day < days[0]}
    result = trained(forecasts.station_demand_forecast)
    keys = list(zip(result["station_id"], result["day"]))

    assert sorted(keys) == sorted(
        (station, day) for station in train_stations for day in days
    )
    assert list(result["demand"]) == [counts.get(key, 0) for key in keys]
    assert result["prediction"].between(0, 1e9).all()
    last_week = [
        counts.get((station, day - pd.Timedelta(days=7)), 0) for station, day in keys
    ]
    assert rmse(result["demand"] - result["prediction"]) < 0.88 * rmse(
        result["demand"] - last_week
    )


def test_city_forecast_from_raw_files_matches_reference_totals(trained, city):
    setup_sql = f"""
        CREATE TABLE lines AS {files.READ_TRIP_FILES_SQL};
        CREATE TABLE readings AS {files.READ_WEATHER_FILES_SQL};
        CREATE OR REPLACE VIEW weather_obs AS FROM readings;
        CREATE OR REPLACE VIEW trips AS SELECT * REPLACE (
            timezone('America/New_York', started_at) AS started_at,
            timezone('America/New_York', ended_at) AS ended_at) FROM lines;"""
    expected = sql_to_pandas(
        city,
        f"""{setup_sql}
            SELECT time, sum(demand)::BIGINT, sum(supply)::BIGINT, sum(demand - supply)::BIGINT
            FROM ({flows.ZONE_SERIES_SQL}) WHERE time >= '2023-10-01' GROUP BY 1 ORDER BY 1""",
    )
    result = trained(files.raw_files_to_forecast).sort_values("time")
    assert result.drop(columns="prediction").values.tolist() == expected.values.tolist()
    assert np.isfinite(result["prediction"]).all()


def test_each_month_is_served_by_previous_month_champion(trained, rows):
    log = trained(forecasts.retrain_and_promote).set_index("month").sort_index()
    months = rows["time"].dt.strftime("%Y%m").astype(int)
    promoted = log[log["action"] == "promoted"]

    assert log["row_count"].to_dict() == months.value_counts().to_dict()
    np.testing.assert_array_equal(log["served_by"], log["champion"].shift())
    assert (
        promoted["challenger_holdout_rmse"] < promoted["champion_holdout_rmse"]
    ).all()
