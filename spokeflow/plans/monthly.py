"""Tables maintained by UTC month: station flows with backfill support, and a feature store."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import (
    local_date,
    month_bounds,
    format_year_month,
    utc_month_key,
)
from spokeflow.operators.features import (
    HISTORY_ROWS,
    with_history_features,
    with_net_demand,
)
from spokeflow.operators.flows import station_hourly_flows
from spokeflow.operators.rides import clean_trips
from spokeflow.session import run_concurrently
from spokeflow.settings import CITY_TZ
from spokeflow.sources import folders
from spokeflow.sources.batches import BatchTable
from spokeflow.sources.schemas import (
    DOUBLE,
    INSTANT,
    LONG,
    STATION_FLOWS,
    TEXT,
    build_schema,
)
from spokeflow.sources.scratch import split
from spokeflow.sources.tables import read_table, write_parquet, write_table

# A ride lasts at most one day, and no UTC offset exceeds one day.
_RIDE_MARGIN = timedelta(days=2)


class MonthlyFlows:
    """Station-hour flows built from raw rides and partitioned by month."""

    def __init__(self, spark: SparkSession, root: str, name: str, tz: str = CITY_TZ):
        self._spark = spark
        self._root = root
        self._name = name
        self._tz = tz
        self._path = f"{root}/{name}"

    def build(self, rides: DataFrame) -> None:
        """Overwrite all monthly partitions."""
        flows = station_hourly_flows(clean_trips(rides, self._tz))
        by_month = flows.withColumn(
            "month", format_year_month(local_date("time", "UTC"))
        )
        write_table(by_month, self._root, self._name, partition_by=["month"])

    def backfill(self, rides: DataFrame, year: int, month: int) -> None:
        """Rebuild one month from the rides in and around it, leaving other partitions untouched.

        The partition is staged and then swapped in, so an interrupted run never loses it.
        """
        start, end = month_bounds(year, month)
        lower_bound, upper_bound = (
            F.lit(f"{bound:%Y-%m-%d}").cast("timestamp_ntz")
            for bound in (start - _RIDE_MARGIN, end + _RIDE_MARGIN)
        )
        rides_in_range = rides.filter(
            F.col("started_at").between(lower_bound, upper_bound)
        )
        flows = station_hourly_flows(clean_trips(rides_in_range, self._tz))
        month_flows = flows.filter((F.col("time") >= start) & (F.col("time") < end))

        self._swap_in()
        staging_path = f"{self._path}/_staged/month={start:%Y-%m}"
        write_parquet(month_flows, staging_path)
        folders.mark(self._spark, f"{staging_path}/_ready")
        self._swap_in()

    def read(self) -> DataFrame:
        """Read the whole table, first completing any interrupted partition swap."""
        self._swap_in()
        return read_table(
            self._spark, self._root, self._name, build_schema(STATION_FLOWS, month=TEXT)
        )

    def _swap_in(self) -> None:
        """Move each fully staged partition into place, backing up the old one in `_replaced`."""
        for partition in folders.list_dir(self._spark, f"{self._path}/_staged"):
            staging_path = f"{self._path}/_staged/{partition}"
            target_path = f"{self._path}/{partition}"
            if not folders.exists(self._spark, f"{staging_path}/_ready"):
                continue
            if folders.exists(self._spark, target_path):
                backup_dir = f"{self._path}/_replaced/{uuid.uuid4().hex}"
                folders.make_dirs(self._spark, backup_dir)
                folders.move(self._spark, target_path, f"{backup_dir}/{partition}")
            folders.move(self._spark, staging_path, target_path)


class FeatureStore:
    """Lag and rolling features, computed incrementally by month without rescanning history.

    Each month is stored with the latest 168 labels per zone so far, which is all the lookback
    the next month needs.
    """

    _LABELS = build_schema(zone_id=LONG, time=INSTANT, label=LONG)
    _FEATURES = build_schema(
        _LABELS,
        lag_1=LONG,
        lag_24=LONG,
        lag_168=LONG,
        rolling_3h_mean=DOUBLE,
        rolling_24h_max=LONG,
        delta_1h=LONG,
    )

    def __init__(self, spark: SparkSession, path: str, causal: bool = False):
        self.features = BatchTable(spark, f"{path}/features", self._FEATURES)
        self._tails = BatchTable(spark, f"{path}/latest_labels", self._LABELS)
        self._causal = causal

    def catch_up(self, series: DataFrame) -> None:
        """Add each unprocessed month of the series in ascending order."""
        flows = series.filter("time IS NOT NULL").select(
            "zone_id", "time", "demand", "supply"
        )
        pending = flows.filter(~utc_month_key("time").isin(self._finished()))
        for month, month_series in split(pending, utc_month_key("time")).items():
            self.add_month(month, month_series)

    def add_month(self, month: int, series: DataFrame) -> None:
        """Compute and append the features for `month` (yyyymm), unless it is already stored."""
        completed = self._finished()
        if month in completed:
            return
        started = set(self.features.batches) | set(self._tails.batches)
        if started - completed - {month} or any(
            stored_month > month for stored_month in completed
        ):
            raise ValueError(f"month {month} is out of order")

        lookback = self._tails.read(sorted(completed)[-1:]).withColumn(
            "new", F.lit(False)
        )
        labels = (
            with_net_demand(series)
            .selectExpr(*self._LABELS.names, "true AS new")
            .union(lookback)
        )
        recency_rank = F.row_number().over(
            Window.partitionBy("zone_id").orderBy(F.desc("time"))
        )
        latest_labels = labels.withColumn("age", recency_rank).filter(
            f"age <= {HISTORY_ROWS}"
        )
        run_concurrently(
            series.sparkSession,
            [
                lambda: self.features.append(
                    month, with_history_features(labels, self._causal).filter("new")
                ),
                lambda: self._tails.append(month, latest_labels),
            ],
        )

    def _finished(self) -> set[int]:
        return set(self.features.batches) & set(self._tails.batches)
