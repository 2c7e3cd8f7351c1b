"""Baseline forecasts for benchmarking tree models."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import SECONDS_PER_DAY, local_hour, periods_since_epoch
from spokeflow.learning.metrics import regression_metrics
from spokeflow.operators.features import with_net_demand

_SMOOTHING_SPAN_SECONDS = 128 * SECONDS_PER_DAY


def lag_baseline_metrics(
    test_df: DataFrame, predictors: Sequence[str] = ("lag_1", "lag_24", "lag_168")
) -> DataFrame:
    """Compute metrics for each lag as a naive forecast, per zone and overall (null `zone_id`)."""
    stack_args = ", ".join(f"'{name}', {name}" for name in predictors)
    scored_df = test_df.selectExpr(
        "label",
        "explode(array(zone_id, NULL)) AS zone_id",
        f"stack({len(predictors)}, {stack_args}) AS (predictor, prediction)",
    )
    return regression_metrics(scored_df, ["predictor", "zone_id"])


def smoothed_forecast(series_df: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Forecast net demand per zone and UTC hour of day by exponential smoothing, with its MAE.

    Each time span maps its initial level to `level * decay + gain`. Composing these affine
    transforms gives every span's initial level, so no task has to hold a full history.
    """
    decay = f"{1 - alpha}D"

    def build_smoothing_sql(initial_level: str) -> str:
        initial_state = f"struct(double({initial_level}) AS level, 0D AS errors)"
        next_level = f"{decay} * s.level + {alpha}D * label"
        next_state = (
            f"struct({next_level} AS level, s.errors + abs(label - s.level) AS errors)"
        )
        return f"aggregate(labels, {initial_state}, (s, label) -> {next_state})"

    span_key = F.struct(
        "zone_id",
        local_hour("time", "UTC").alias("hour"),
        periods_since_epoch("time", _SMOOTHING_SPAN_SECONDS).alias("number"),
    )
    spans_df = (
        with_net_demand(series_df.filter("time IS NOT NULL"))
        .groupBy(span_key.alias("span"))
        .agg(F.expr("sort_array(collect_list(struct(time, label))).label AS labels"))
    )
    transforms_df = spans_df.selectExpr(
        "span",
        "double(labels[0]) AS first_label",
        f"struct(pow({decay}, size(labels)) AS decay, {build_smoothing_sql('0')}.level AS gain) AS effect",
    )
    span_window = Window.partitionBy("span.zone_id", "span.hour").orderBy("span.number")
    prior_transforms_df = transforms_df.select(
        "span",
        F.first("first_label").over(span_window).alias("start"),
        F.collect_list("effect")
        .over(span_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"),
    )
    initial_levels_df = prior_transforms_df.selectExpr(
        "span",
        "aggregate(earlier, start, (level, e) -> level * e.decay + e.gain) AS level",
    )
    return (
        spans_df.join(initial_levels_df, "span")
        .selectExpr(
            "span.*", "size(labels) AS n", f"{build_smoothing_sql('level')} AS outcome"
        )
        .groupBy("zone_id", "hour")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("max_by(outcome.level, number) AS next_prediction"),
            F.expr("try_divide(sum(outcome.errors), sum(n) - 1) AS mae"),
        )
    )


def fit_zone_linear_models(df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a per-zone ridge regression of the label on its three lags.

    `df` must have a `split` column. One aggregation computes each zone's means and co-moments for
    both splits, from which the 3 x 3 normal equations and test RMSE follow in closed form.
    """
    terms = {"hour": "lag_1", "day": "lag_24", "week": "lag_168", "y": "label"}
    term_pairs = list(combinations_with_replacement(terms, 2))
    stat_exprs = [
        "count(*) AS n",
        *(f"avg({column}) AS mean_{term}" for term, column in terms.items()),
        *(
            f"covar_pop({terms[p]}, {terms[q]}) * count(*) AS {p}_{q}"
            for p, q in term_pairs
        ),
    ]
    split_stats_df = df.groupBy("zone_id", "split").agg(
        F.expr(f"struct({', '.join(stat_exprs)}) AS s")
    )
    zone_stats_df = split_stats_df.groupBy("zone_id").agg(
        F.expr("first(s) FILTER (WHERE split = 'train') AS train"),
        F.expr("first(s) FILTER (WHERE split = 'test') AS test"),
    )

    def eliminate_term(term: str, remaining: Sequence[str]) -> dict[str, str]:
        return {
            f"{p}_{q}": f"{p}_{q} - {term}_{p} * {term}_{q} / {term}_{term}"
            for p, q in combinations_with_replacement(remaining, 2)
        }

    # Gaussian elimination needs no pivoting here: the penalty makes the matrix positive definite.
    weighted_means = (
        "weight_1 * mean_hour + weight_24 * mean_day + weight_168 * mean_week"
    )
    solver_steps = [
        {
            f"{lag}_{lag}": f"{lag}_{lag} + {penalty}D"
            for lag in ("hour", "day", "week")
        },
        eliminate_term("hour", remaining=["day", "week", "y"]),
        eliminate_term("day", remaining=["week", "y"]),
        {"weight_168": "week_y / week_week"},
        {"weight_24": "(day_y - day_week * weight_168) / day_day"},
        {
            "weight_1": "(hour_y - hour_day * weight_24 - hour_week * weight_168) / hour_hour"
        },
        {"intercept": f"mean_y - ({weighted_means})"},
    ]
    models_df = zone_stats_df.filter("train IS NOT NULL").select(
        "zone_id", "test", "train.*"
    )
    for step in solver_steps:
        models_df = models_df.withColumns(
            {name: F.expr(expr) for name, expr in step.items()}
        )

    # The residual is linear in the terms, so its mean and variance follow from their moments.
    coefs = {"hour": "weight_1", "day": "weight_24", "week": "weight_168", "y": "-1"}
    bias = " + ".join(
        ["intercept", *(f"{coefs[term]} * test.mean_{term}" for term in terms)]
    )
    sum_sq_deviations = " + ".join(
        f"{1 if p == q else 2} * {coefs[p]} * {coefs[q]} * test.{p}_{q}"
        for p, q in term_pairs
    )
    return models_df.selectExpr(
        "zone_id",
        "n AS train_rows",
        "intercept",
        "weight_1",
        "weight_24",
        "weight_168",
        f"sqrt(pow({bias}, 2) + abs({sum_sq_deviations}) / test.n) AS test_rmse",
    )
