"""Demand forecasting and model evaluation queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokeflow.learning import (
    baselines,
    drift,
    evaluation,
    horizon,
    intervals,
    metrics,
    station_demand,
)
from spokeflow.learning.boosting import COMPACT, FULL_SIZE
from spokeflow.learning.trees import TreeModel
from spokeflow.operators.features import (
    FEATURES,
    WEATHER_FEATURES,
    with_net_demand,
    time_split,
    build_training_data,
)
from spokeflow.plans.forecasting import (
    Recipe,
    forecast,
    forecast_from_export,
    publish_model,
)
from spokeflow.plans.layout import MODEL, SERIES_CSV
from spokeflow.plans.promotion import ModelRegistry
from spokeflow.queries.features import CAUSAL_TRAINING_ROWS_SQL, causal_training_rows
from spokeflow.queries.rides import clean_trips
from spokeflow.queries.series import LABELLED_SQL
from spokeflow.sources.dataset import load
from spokeflow.sources.schemas import TREE_NODES
from spokeflow.sources.scratch import materialize_as_parquet, new_folder
from spokeflow.sources.series_csv import export_series_csv
from spokeflow.sources.tables import create_local_df

VALIDATION_START = datetime(2023, 9, 17, tzinfo=UTC)


def load_saved_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the saved model from the tree nodes in the `forecast_trees` input table."""
    return TreeModel(load(spark, data_dir, "forecast_trees"))


def _materialize_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_as_parquet(causal_training_rows(spark, data_dir), "features")


def forecast_net_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full-size model on the series' CSV export and return test predictions.

    The rolling features include the target hour and so leak the label; use `forecast_causal`
    for a leakage-free forecast.
    """
    root = new_folder(spark, "learning")
    export_path = f"{root}/{SERIES_CSV}"
    model_path = f"{root}/{MODEL}"
    export_series_csv(load(spark, data_dir, "zone_hours"), export_path)
    recipe = Recipe(FULL_SIZE, causal=False)
    return forecast_from_export(spark, export_path, model_path, recipe).predictions


def fit_forecast_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a full-size causal model and return its saved nodes in the scoring jobs' format."""
    model = publish_model(load(spark, data_dir, "zone_hours"), new_folder(spark, MODEL))
    return model.nodes if model else create_local_df(spark, [], TREE_NODES)


def forecast_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a model whose features use no data from the target hour."""
    series = load(spark, data_dir, "zone_hours")
    return forecast(series, new_folder(spark, MODEL), Recipe(COMPACT)).predictions


def forecast_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a causal model that also uses the target hour's weather."""
    series = load(spark, data_dir, "zone_hours")
    recipe = Recipe(COMPACT, inputs=FEATURES + WEATHER_FEATURES)
    return forecast(series, new_folder(spark, MODEL), recipe).predictions


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model against two baselines, retraining it before each test month."""
    return evaluation.backtest(_materialize_training_rows(spark, data_dir))


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each tree depth and learning rate on the last two weeks of the training period."""
    train, _ = time_split(_materialize_training_rows(spark, data_dir))
    return evaluation.tune_hyperparameters(train, VALIDATION_START)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% prediction interval for each test row's net demand."""
    train, test = time_split(_materialize_training_rows(spark, data_dir))
    prediction_intervals = intervals.forecast_intervals(train, test)
    return prediction_intervals.select("zone_id", "time", "label", "low", "high")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monthly model monitoring and return its log of metrics, retraining and promotions."""
    registry = ModelRegistry(spark, new_folder(spark, "registry"))
    registry.catch_up(_materialize_training_rows(spark, data_dir))
    return registry.checks.read()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift from the training set for each subsequent month."""
    return drift.feature_drift(
        build_training_data(load(spark, data_dir, "drifting_hours"))
    )


FEATURE_DRIFT_SQL = f"""
    WITH zone_hours AS (FROM drifting_hours),
    tallies AS (
        SELECT if(split = 'test', strftime(time, '%Y-%m'), NULL) AS month, feature, value,
               count(*) AS n
        FROM (UNPIVOT (SELECT split, time, COLUMNS(* EXCLUDE (split, time))::DOUBLE
                       FROM ({CAUSAL_TRAINING_ROWS_SQL}))
              ON COLUMNS(* EXCLUDE (split, time)) INTO NAME feature VALUE value)
        GROUP BY 1, 2, 3),
    sets AS (
        SELECT month, feature, value, 0 AS trained, n AS seen FROM tallies WHERE month IS NOT NULL
        UNION ALL
        SELECT months.month, feature, value, n, 0
        FROM tallies, (SELECT DISTINCT month FROM tallies WHERE month IS NOT NULL) months
        WHERE tallies.month IS NULL)
    SELECT month, feature, sum(trained)::BIGINT AS train_rows, sum(seen)::BIGINT AS month_rows,
           sum(value * trained) / sum(trained) AS train_mean,
           sum(value * seen) / sum(seen) AS month_mean, max(gap) AS distance
    FROM (SELECT *, abs(sum(trained) OVER so_far / sum(trained) OVER whole
                        - sum(seen) OVER so_far / sum(seen) OVER whole) AS gap
          FROM sets WINDOW whole AS (PARTITION BY month, feature),
                           so_far AS (PARTITION BY month, feature ORDER BY value))
    GROUP BY month, feature HAVING train_rows > 0"""


def score_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete row of the series with the saved model."""
    scored = load_saved_model(spark, data_dir).predict(
        causal_training_rows(spark, data_dir)
    )
    return scored.select("zone_id", "time", "label", "prediction")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE, MAE, R squared and exact median absolute error per split."""
    scored = load_saved_model(spark, data_dir).predict(
        causal_training_rows(spark, data_dir)
    )
    return metrics.regression_metrics(scored, ["split"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the saved model's test error when each feature is ablated."""
    train, test = time_split(_materialize_training_rows(spark, data_dir))
    return evaluation.feature_importance(train, test, load_saved_model(spark, data_dir))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's next 24 hours with the saved model, reusing predictions as history."""
    labelled = with_net_demand(load(spark, data_dir, "zone_hours"))
    return horizon.recursive_forecast(labelled, load_saved_model(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 1-, 24- and 168-hour lag baselines on the test set, per zone and overall."""
    _, test = time_split(causal_training_rows(spark, data_dir))
    return baselines.lag_baseline_metrics(test)


BASELINE_METRICS_SQL = f"""
    SELECT predictor, zone_id, count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse,
           avg(miss) AS mae,
           if(min(label) = max(label), (max(miss) = 0)::DOUBLE,
              1 - avg(miss * miss) / var_pop(label)) AS r2,
           median(miss) AS median_ae
    FROM (SELECT zone_id, label, unnest(['lag_1', 'lag_24', 'lag_168']) AS predictor,
                 abs(label - unnest([lag_1, lag_24, lag_168]))::DOUBLE AS miss
          FROM ({CAUSAL_TRAINING_ROWS_SQL}) WHERE split = 'test')
    GROUP BY GROUPING SETS ((predictor, zone_id), (predictor))"""


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast net demand per zone and hour of day with an exponential smoothing baseline."""
    return baselines.smoothed_forecast(load(spark, data_dir, "zone_hours"))


SMOOTHED_FORECAST_SQL = f"""
    WITH RECURSIVE numbered AS (
        SELECT zone_id, hour(time)::INT AS hour, label::DOUBLE AS label,
               row_number() OVER (PARTITION BY zone_id, hour(time) ORDER BY time) AS n
        FROM ({LABELLED_SQL})),
    steps AS (
        SELECT zone_id, hour, n, label AS level, 0::DOUBLE AS missed FROM numbered WHERE n = 1
        UNION ALL
        SELECT zone_id, hour, numbered.n, 0.75 * level + 0.25 * label, missed + abs(label - level)
        FROM steps JOIN numbered USING (zone_id, hour) WHERE numbered.n = steps.n + 1)
    SELECT zone_id, hour, max(n) AS row_count, arg_max(level, n) AS next_prediction,
           max(missed) / nullif(max(n) - 1, 0) AS mae
    FROM steps GROUP BY zone_id, hour"""


def zone_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small linear model per zone for comparison with the global model."""
    return baselines.fit_zone_linear_models(causal_training_rows(spark, data_dir))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts of daily departures per station for Q4 2023."""
    trips = clean_trips(spark, data_dir)
    return station_demand.forecast_station_demand(
        trips, date(2023, 10, 1), date(2023, 12, 31)
    )
