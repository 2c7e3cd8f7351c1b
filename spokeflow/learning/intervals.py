"""Split conformal prediction intervals that widen where demand is volatile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.learning.boosting import COMPACT, Boosting, train_forecaster
from spokeflow.sources.scratch import materialize

_FIT_FRACTION = 0.8
_MIN_SPREAD = 0.05


def forecast_intervals(
    train_df: DataFrame,
    test_df: DataFrame,
    coverage: float = 0.8,
    settings: Boosting = COMPACT,
) -> DataFrame:
    """Add `low` and `high` prediction interval bounds to `test_df` for the target `coverage`.

    One model predicts the label and a second predicts its absolute residual. The latest 20% of
    `train_df`, which should be materialized, is held out from both to calibrate the interval
    width. If there are too few distinct timestamps for a holdout, calibration uses the fit set.
    """
    micros = F.unix_micros("time")
    cutoff = train_df.agg(F.percentile_approx(micros, _FIT_FRACTION)).first()[0]
    if cutoff is None:
        return test_df.withColumns(dict.fromkeys(("low", "high"), F.lit(0.0))).limit(0)
    fit_df = train_df.filter(micros <= cutoff)
    calibration_df = train_df.filter(micros > cutoff)
    if calibration_df.isEmpty():
        calibration_df = fit_df

    point_model = train_forecaster(fit_df, settings=settings)
    fit_scored_df = materialize(point_model.predict(fit_df, "centre"))
    spread_model = train_forecaster(
        fit_scored_df, settings=settings, label="abs(label - centre)"
    )

    def score(df: DataFrame) -> DataFrame:
        scored_df = spread_model.predict(point_model.predict(df, "centre"), "spread")
        return scored_df.withColumn("spread", F.greatest("spread", F.lit(_MIN_SPREAD)))

    conformal_quantile = F.percentile_approx(
        F.expr("abs(label - centre) / spread"), coverage
    )
    margin = F.col("spread") * score(calibration_df).agg(conformal_quantile).first()[0]
    bounds = {"low": F.col("centre") - margin, "high": F.col("centre") + margin}
    return score(test_df).withColumns(bounds).drop("centre", "spread")
