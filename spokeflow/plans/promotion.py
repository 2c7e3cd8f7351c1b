"""Monitoring and champion/challenger promotion for the production forecaster."""

from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import month_bounds, utc_month_key
from spokeflow.learning.boosting import COMPACT, Boosting, train_forecaster
from spokeflow.learning.metrics import rmse
from spokeflow.learning.trees import TreeModel, load_forecaster, save_forecaster
from spokeflow.operators.features import time_split
from spokeflow.sources.batches import BatchTable
from spokeflow.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from spokeflow.sources.tables import create_local_df

_CHECK_LOG_SCHEMA = build_schema(
    month=INT,
    row_count=LONG,
    action=TEXT,
    served_by=INT,
    served_rmse=DOUBLE,
    champion_holdout_rmse=DOUBLE,
    challenger_holdout_rmse=DOUBLE,
    champion=INT,
    expected_rmse=DOUBLE,
)


@dataclass(frozen=True)
class MonthlyCheck:
    """One month's evaluation metrics and the action taken. A model's id is its training month.

    `action` is 'waiting' (too little history), 'first_model', 'kept', 'promoted' or 'rejected'.
    `served_by` is the model that served this month's forecasts. `champion` serves the next
    month's, with `expected_rmse` as its baseline.
    """

    month: int
    row_count: int
    action: str
    served_by: int | None = None
    served_rmse: float | None = None
    champion_holdout_rmse: float | None = None
    challenger_holdout_rmse: float | None = None
    champion: int | None = None
    expected_rmse: float | None = None


class ModelRegistry:
    """Saved models and a log of monthly checks whose last row identifies the champion.

    When a month's RMSE exceeds the baseline by more than the fraction `tolerance`, a challenger
    is trained on all data before the month's final `holdout` period. It is promoted only if it
    beats the champion on that holdout, which neither was trained on. Writing the log row commits
    the promotion, so a failure before that leaves the champion in production.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Boosting = COMPACT,
        tolerance: float = 0.1,
        holdout: timedelta = timedelta(days=7),
    ):
        self._spark = spark
        self._path = path
        self._settings = settings
        self._tolerance = tolerance
        self._holdout = holdout
        self._models: dict[int, TreeModel] = {}
        self.checks = BatchTable(spark, f"{path}/checks", _CHECK_LOG_SCHEMA)

    def champion(self) -> TreeModel | None:
        """Return the production model, or None if there is none yet."""
        last_check = self._last_check()
        return (
            self._model(last_check.champion)
            if last_check and last_check.champion
            else None
        )

    def catch_up(self, df: DataFrame) -> None:
        """Evaluate, in order, each UTC month of stored training data after the last check."""
        last_check = self._last_check()
        month_stats = df.groupBy(utc_month_key("time")).agg(
            F.count("*"), F.unix_seconds(F.max("time"))
        )
        for month, row_count, max_unix_time in sorted(month_stats.collect()):
            if last_check is None or month > last_check.month:
                last_check = self._check(
                    df,
                    MonthlyCheck(month, row_count, "waiting"),
                    max_unix_time,
                    last_check,
                )
                self.checks.append(
                    last_check.month,
                    create_local_df(
                        self._spark, [astuple(last_check)], _CHECK_LOG_SCHEMA
                    ),
                )

    def _check(
        self,
        df: DataFrame,
        check: MonthlyCheck,
        max_unix_time: int,
        last_check: MonthlyCheck | None,
    ) -> MonthlyCheck:
        start, end = month_bounds(*divmod(check.month, 100))
        history_df, _ = time_split(df, end)
        _, month_df = time_split(history_df, start)

        if last_check is not None and last_check.champion is not None:
            served_rmse = self._rmse(last_check.champion, month_df)
            check = replace(
                check,
                action="kept",
                served_by=last_check.champion,
                served_rmse=served_rmse,
                champion=last_check.champion,
                expected_rmse=min(served_rmse, last_check.expected_rmse),
            )
            if served_rmse <= last_check.expected_rmse * (1 + self._tolerance):
                return check

        holdout_start = max(
            start, datetime.fromtimestamp(max_unix_time + 1, UTC) - self._holdout
        )
        return self._challenge(check, *time_split(history_df, holdout_start))

    def _challenge(
        self, check: MonthlyCheck, train_df: DataFrame, holdout_df: DataFrame
    ) -> MonthlyCheck:
        challenger = train_forecaster(train_df, settings=self._settings)
        if challenger is None:
            return check
        save_forecaster(challenger, f"{self._path}/models/{check.month}")

        challenger_rmse = self._rmse(check.month, holdout_df)
        champion_rmse = (
            None if check.champion is None else self._rmse(check.champion, holdout_df)
        )
        check = replace(
            check,
            champion_holdout_rmse=champion_rmse,
            challenger_holdout_rmse=challenger_rmse,
        )
        if champion_rmse is not None and challenger_rmse >= champion_rmse:
            # The model has not degraded; the data is harder to predict, so reset the baseline.
            return replace(check, action="rejected", expected_rmse=check.served_rmse)
        action = "first_model" if champion_rmse is None else "promoted"
        return replace(
            check, action=action, champion=check.month, expected_rmse=challenger_rmse
        )

    def _rmse(self, model_id: int, df: DataFrame) -> float:
        return self._model(model_id).predict(df).agg(rmse()).first()[0]

    def _last_check(self) -> MonthlyCheck | None:
        row = self.checks.read(self.checks.batches[-1:]).first()
        return None if row is None else MonthlyCheck(*row)

    def _model(self, model_id: int) -> TreeModel:
        if model_id not in self._models:
            self._models[model_id] = load_forecaster(
                self._spark, f"{self._path}/models/{model_id}"
            )
        return self._models[model_id]
