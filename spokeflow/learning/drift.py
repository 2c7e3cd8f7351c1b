"""Monthly feature drift relative to the training data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import local_date, format_year_month
from spokeflow.operators.features import FEATURES
from spokeflow.scaling.joins import join_lookup
from spokeflow.scaling.ranks import running_totals
from spokeflow.settings import TEST_START
from spokeflow.sources.scratch import materialize_as_parquet

_GROUP_KEYS = ["month", "feature"]


def feature_drift(
    df: DataFrame,
    columns: Sequence[str] = (*FEATURES, "label"),
    cutoff: datetime = TEST_START,
) -> DataFrame:
    """Measure each column's drift per UTC month from `cutoff` on, against all pre-cutoff rows.

    `distance` is the exact two-sample Kolmogorov-Smirnov statistic. The input is scanned once and
    aggregated to value counts, so only those counts need sorting.
    """
    month = F.when(
        F.col("time") >= cutoff, format_year_month(local_date("time", "UTC"))
    )
    values_df = df.select(
        month.alias("_month"), *(F.col(c).cast("double") for c in columns)
    )
    values_df = values_df.unpivot("_month", list(columns), "feature", "value").toDF(
        *_GROUP_KEYS, "value"
    )
    counts_df = materialize_as_parquet(
        values_df.groupBy(*_GROUP_KEYS, "value").count(), "drift"
    )

    months = [
        row.month for row in counts_df.select("month").dropna().distinct().collect()
    ]
    comparison_months = F.when(F.isnull("month"), F.lit(months)).otherwise(
        F.array("month")
    )
    paired_counts_df = (
        counts_df.select("*", F.explode(comparison_months).alias("compared"))
        .groupBy(F.col("compared"), "feature", "value")
        .agg(
            F.expr("sum(if(month IS NULL, count, 0)) AS in_train"),
            F.expr("sum(if(month IS NULL, 0, count)) AS in_month"),
        )
        .withColumnRenamed("compared", "month")
    )
    stats_df = paired_counts_df.groupBy(*_GROUP_KEYS).agg(
        F.expr("sum(in_train) AS train_rows"),
        F.expr("sum(in_month) AS month_rows"),
        F.expr("try_divide(sum(value * in_train), sum(in_train)) AS train_mean"),
        F.expr("try_divide(sum(value * in_month), sum(in_month)) AS month_mean"),
    )
    cumulative_df = running_totals(
        paired_counts_df, _GROUP_KEYS, "value", ["in_train", "in_month"]
    )
    return (
        join_lookup(cumulative_df, stats_df.filter("train_rows > 0"), _GROUP_KEYS)
        .groupBy(*stats_df.columns)
        .agg(
            F.expr(
                "max(abs(in_train / train_rows - in_month / month_rows)) AS distance"
            )
        )
    )
