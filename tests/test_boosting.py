"""Tests for tree model training."""

import threading
import time

import numpy as np
import pytest

from spokeflow.learning import evaluation
from spokeflow.operators.features import FEATURES
from spokeflow.settings import MAX_TRAINING_ROWS_PER_CORE
from spokeflow.sources.schemas import SERIES
from spokeflow.sources.tables import create_local_df
from tests.brute_force import predict_trees
from tests.support import to_pandas, utc

FEATURE_COLUMNS = ["x", "y"]


@pytest.fixture(scope="module")
def rows(spark):
    grid = [
        (x, y / 2, float(x * x - 7 * y * (x > 3)))
        for x in range(12)
        for y in range(-9, 9)
    ]
    return create_local_df(spark, grid, "x int, y double, label double")


@pytest.fixture(scope="module")
def noisy(spark):
    return spark.range(0, 90_000, numPartitions=5).selectExpr(
        "id % 97 AS x",
        "pmod(hash(id), 200) AS y",
        "id % 97 * sin(id) + hash(-id) / 1e8 AS label",
    )


@pytest.fixture
def trial_threads(monkeypatch) -> list[int]:
    """Stub out training with a short sleep and record each trial's thread ID."""
    thread_ids = []

    def fake_run_trial(*_):
        thread_ids.append(threading.get_ident())
        time.sleep(0.2)

    monkeypatch.setattr(evaluation, "run_trial", fake_run_trial)
    return thread_ids


@pytest.fixture
def too_many_rows(spark):
    session = spark.newSession()
    session.conf.set(MAX_TRAINING_ROWS_PER_CORE.key, 0)
    timestamps = [(utc(f"2023-{month:02d}-05"),) for month in range(8, 13)]
    return create_local_df(session, timestamps, "time timestamp")


def test_tuning_trains_sequentially_on_large_input(too_many_rows, trial_threads):
    evaluation.tune_hyperparameters(too_many_rows, utc("2023-09-17"))
    assert len(trial_threads) == 6 and len(set(trial_threads)) == 1


def test_backtest_trains_sequentially_on_large_input(too_many_rows, trial_threads):
    evaluation.backtest(too_many_rows)
    assert len(trial_threads) == 3 and len(set(trial_threads)) == 1
