"""Tests for saved-model inference against a reference tree traversal."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from spokeflow.learning.horizon import recursive_forecast
from spokeflow.operators.features import FEATURES, with_net_demand
from spokeflow.queries import forecasts, streams
from spokeflow.queries.features import CAUSAL_TRAINING_ROWS_SQL
from spokeflow.sources.dataset import load
from spokeflow.sources.schemas import TREE_NODES
from tests import brute_force
from tests.support import assert_same_rows, force_large_table_paths, rmse, sql_to_pandas


@pytest.fixture(params=["city", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_matches(df, expected: pd.DataFrame):
    actual = df.toArrow()
    assert_same_rows(
        actual, pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    )


def compute_expected_predictions(data_dir) -> pd.DataFrame:
    rows = sql_to_pandas(data_dir, CAUSAL_TRAINING_ROWS_SQL)
    nodes = sql_to_pandas(data_dir, "FROM forecast_trees")
    return rows.assign(
        prediction=brute_force.predict_trees(nodes, rows[list(FEATURES)])
    )


def compute_expected_forecast(data_dir, hours: int) -> pd.DataFrame:
    series, nodes = (
        sql_to_pandas(data_dir, f"FROM {t}") for t in ("zone_hours", "forecast_trees")
    )
    return brute_force.forecast_zones(series, nodes, hours)


def test_predictions_match_reference(spark, data_dir):
    assert_matches(
        forecasts.score_saved_trees(spark, data_dir),
        compute_expected_predictions(data_dir),
    )


def test_regression_metrics(spark, data_dir):
    expected = []
    for split, rows in compute_expected_predictions(data_dir).groupby("split"):
        abs_errors = (rows["label"] - rows["prediction"]).abs()
        r2 = 1 - rmse(abs_errors) ** 2 / rows["label"].var(ddof=0)
        expected.append(
            (
                split,
                len(rows),
                rmse(abs_errors),
                abs_errors.mean(),
                r2,
                abs_errors.median(),
            )
        )
    actual_df = forecasts.regression_metrics(spark, data_dir)
    assert_matches(actual_df, pd.DataFrame(expected, columns=actual_df.columns))


def test_feature_importance(spark, data_dir):
    rows = compute_expected_predictions(data_dir)
    nodes = sql_to_pandas(data_dir, "FROM forecast_trees")
    train = rows.query("split == 'train'")
    test = rows.query("split == 'test'")
    expected = []
    for name in FEATURES:
        mean = train[name].mean()
        ablated_predictions = brute_force.predict_trees(
            nodes, test[list(FEATURES)].assign(**{name: mean})
        )
        errors = rmse(test["label"] - test["prediction"]), rmse(
            test["label"] - ablated_predictions
        )
        expected.append((name, mean, *errors))
    actual_df = forecasts.feature_importance(spark, data_dir)
    assert_matches(actual_df, pd.DataFrame(expected, columns=actual_df.columns))


def test_recursive_forecast(spark, data_dir):
    assert_matches(
        forecasts.recursive_forecast(spark, data_dir),
        compute_expected_forecast(data_dir, 24),
    )


def test_streaming_forecast_matches_first_recursive_step(spark, data_dir):
    assert_matches(
        streams.stream_next_hour_forecast(spark, data_dir),
        compute_expected_forecast(data_dir, 1),
    )


def test_model_exceeding_broadcast_limit_is_applied_in_parts(spark, awkward):
    session = force_large_table_paths(spark)
    model = forecasts.load_saved_model(session, awkward)
    assert len(model.parts) > 1
    assert_matches(
        forecasts.score_saved_trees(session, awkward),
        compute_expected_predictions(awkward),
    )
    labelled_df = with_net_demand(load(session, awkward, "zone_hours"))
    assert_matches(
        recursive_forecast(labelled_df, model, hours=2),
        compute_expected_forecast(awkward, 2),
    )
