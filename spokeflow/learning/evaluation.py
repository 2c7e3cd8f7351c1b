"""Out-of-time evaluation of tree models: backtesting, tuning and feature importance.

Inputs should be materialized, because they are scanned several times.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import month_bounds, utc_month_key
from spokeflow.learning.boosting import COMPACT, Boosting, train_forecaster
from spokeflow.learning.metrics import rmse
from spokeflow.learning.trees import TreeModel
from spokeflow.operators.features import time_split
from spokeflow.session import run_concurrently
from spokeflow.settings import TEST_START, MAX_TRAINING_ROWS_PER_CORE
from spokeflow.sources.tables import create_local_df


@dataclass(frozen=True)
class TrialResult:
    """Holdout metrics for a trained model and two naive baselines."""

    train_rows: int
    test_rows: int
    mean_rmse: float
    lag_24_rmse: float
    model_rmse: float


def run_trial(
    train_df: DataFrame, test_df: DataFrame, settings: Boosting
) -> TrialResult | None:
    """Train on `train_df` and evaluate on `test_df`; return None if either is empty."""
    train_count, mean_label = train_df.agg(F.count("*"), F.avg("label")).first()
    if not train_count or test_df.isEmpty():
        return None
    scored_df = train_forecaster(train_df, settings=settings).predict(test_df)
    metrics_df = scored_df.agg(
        F.count("*"), rmse(f"{mean_label}D"), rmse("lag_24"), rmse()
    )
    return TrialResult(train_count, *metrics_df.first())


def _max_parallel_trials(rows: DataFrame) -> int:
    """Limit concurrency as the input grows, because each trial caches its own residuals."""
    spark = rows.sparkSession
    row_budget = (
        MAX_TRAINING_ROWS_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    )
    return max(1, row_budget // max(1, rows.count()))


def list_months(rows: DataFrame) -> list[tuple[int, int]]:
    """Return the distinct UTC (year, month) pairs in ascending order."""
    months = rows.select(utc_month_key("time")).distinct().collect()
    return sorted(divmod(month, 100) for (month,) in months)


def backtest(
    rows: DataFrame, test_start: datetime = TEST_START, settings: Boosting = COMPACT
) -> DataFrame:
    """Run an expanding-window backtest with one trial per UTC month from `test_start` on."""

    def evaluate_month(year: int, month: int) -> TrialResult | None:
        start, end = month_bounds(year, month)
        history_df, _ = time_split(rows, end)
        return run_trial(*time_split(history_df, start), settings)

    spark = rows.sparkSession
    months = list_months(time_split(rows, test_start)[1])
    jobs = (partial(evaluate_month, *month) for month in months)
    trials = run_concurrently(spark, jobs, _max_parallel_trials(rows))
    month_labels = (f"{year:04d}-{month:02d}" for year, month in months)
    return create_local_df(
        spark,
        (
            (label, *astuple(trial))
            for label, trial in zip(month_labels, trials)
            if trial
        ),
        "test_month string, train_rows bigint, test_rows bigint,"
        " mean_rmse double, lag_24_rmse double, model_rmse double",
    )


def tune_hyperparameters(
    train_df: DataFrame,
    validation_start: datetime,
    depths: Sequence[int] = (3, 6, 9),
    learning_rates: Sequence[float] = (0.05, 0.2),
    settings: Boosting = COMPACT,
) -> DataFrame:
    """Run a grid search over depth and learning rate, validating on the latest training data.

    `chosen` marks the lowest RMSE; ties go to the smaller depth, then the smaller learning rate.
    """
    fit_df, validation_df = time_split(train_df, validation_start)

    def evaluate_params(depth: int, rate: float) -> TrialResult | None:
        return run_trial(
            fit_df,
            validation_df,
            replace(settings, max_depth=depth, learning_rate=rate),
        )

    spark = train_df.sparkSession
    param_grid = sorted(product(depths, learning_rates))
    jobs = (partial(evaluate_params, *params) for params in param_grid)
    results = run_concurrently(spark, jobs, _max_parallel_trials(fit_df))
    trials = {params: trial for params, trial in zip(param_grid, results) if trial}
    best_params = min(
        trials, key=lambda params: trials[params].model_rmse, default=None
    )
    return create_local_df(
        spark,
        (
            (
                *params,
                t.train_rows,
                t.test_rows,
                t.mean_rmse,
                t.model_rmse,
                params == best_params,
            )
            for params, t in trials.items()
        ),
        "max_depth int, learning_rate double, fit_rows bigint, validation_rows bigint,"
        " mean_rmse double, rmse double, chosen boolean",
    )


def feature_importance(
    train_df: DataFrame, test_df: DataFrame, model: TreeModel
) -> DataFrame:
    """Run a feature ablation: report test RMSE with each feature replaced by its training mean."""
    spark = train_df.sparkSession
    schema = "feature string, train_mean double, base_rmse double, blanked_rmse double"
    means = (
        train_df.agg(*(F.avg(name).alias(name) for name in model.features))
        .first()
        .asDict()
    )
    if None in means.values():
        return create_local_df(spark, [], schema)

    # Score each test row once unchanged (`blanked` is null) and once per ablated feature.
    ablated = F.col("blanked")
    variants_df = test_df.withColumn(
        "blanked", F.explode(F.lit([None, *means]))
    ).withColumns(
        {
            name: F.when(ablated == name, mean).otherwise(F.col(name))
            for name, mean in means.items()
        }
    )
    errors = dict(model.predict(variants_df).groupBy("blanked").agg(rmse()).collect())
    records = (
        (name, mean, errors[None], errors[name])
        for name, mean in means.items()
        if errors
    )
    return create_local_df(spark, records, schema)
