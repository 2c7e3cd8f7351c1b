"""Tables updated incrementally from monthly deliveries of new, resent and corrected rides.

Each class processes one delivery at a time through `apply`. `apply` is idempotent, so an
interrupted run can safely be restarted.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.functions.times import utc_month_key
from spokeflow.operators.flows import negate_flows, station_events
from spokeflow.operators.rides import clean_trips, ride_ends
from spokeflow.session import run_concurrently
from spokeflow.settings import CITY_TZ
from spokeflow.sources.batches import BatchTable, KeyedTable
from spokeflow.sources.schemas import (
    DELIVERED_RIDES,
    INT,
    RIDE_COLUMNS,
    RIDE_TIME_COLUMNS,
    ROUTE_COLUMNS,
    STATION_FLOWS,
    TEXT,
    build_schema,
)
from spokeflow.sources.scratch import materialize_for_join, split


class DeliveryTarget(Protocol):
    """A table that deliveries are merged into. `columns` lists the ride columns it requires."""

    columns: Sequence[str]

    def applied(self) -> Sequence[int]:
        """Return the ids of the fully applied deliveries."""

    def apply(self, delivery_id: int, rides: DataFrame) -> None:
        """Merge the raw rides of one delivery."""


def catch_up(target: DeliveryTarget, delivered_rides: DataFrame) -> list[int]:
    """Apply pending deliveries to the target in ascending order and return their ids."""
    delivery_col = F.col("delivery")
    pending = delivered_rides.filter(~delivery_col.isin(target.applied())).select(
        *target.columns, delivery_col
    )
    rides_by_delivery = split(pending, delivery_col)
    for delivery_id, rides in rides_by_delivery.items():
        target.apply(delivery_id, rides)
    return list(rides_by_delivery)


def get_latest_versions(rides: DataFrame) -> DataFrame:
    """Deduplicate by ride id, keeping one whole row from the latest delivery.

    Ties are broken by the latest end time, then by the smallest column values. When the
    duplicate ids are few enough to broadcast, only their rows are shuffled in full; for all
    other rows, only a hash of the id is shuffled.
    """
    rides = rides.filter("ride_id IS NOT NULL").withColumn("_id", F.xxhash64("ride_id"))
    duplicate_keys = rides.groupBy("_id").count().filter("count > 1").select("_id")
    duplicate_keys, hint = materialize_for_join(duplicate_keys)
    if hint != "broadcast":
        return _deduplicate_rides(rides)
    unique, duplicates = (
        rides.join(duplicate_keys.hint(hint), "_id", how) for how in ("anti", "semi")
    )
    return unique.select(*RIDE_COLUMNS, "delivery").unionByName(
        _deduplicate_rides(duplicates)
    )


def _deduplicate_rides(rides: DataFrame) -> DataFrame:
    sort_key = F.expr(
        "struct(-delivery AS age, isnull(ended_at) AS unfinished,"
        f" TIMESTAMP_NTZ '1970-01-01' - ended_at AS earliness, {', '.join(RIDE_COLUMNS[1:])})"
    )
    latest = rides.groupBy("ride_id").agg(F.min(sort_key).alias("best"))
    return latest.selectExpr("ride_id", "best.*").selectExpr(
        *RIDE_COLUMNS, "-age AS delivery"
    )


def _merge_rides(table: KeyedTable, delivery_id: int, rides: DataFrame) -> None:
    """Upsert a delivery's rides, skipping those already superseded by a later delivery."""
    if delivery_id in table.batches:
        return
    updates = get_latest_versions(rides)
    later_deliveries = [
        batch_id for batch_id in table.batches if batch_id > delivery_id
    ]
    if later_deliveries:
        updates = updates.join(table.changes(*later_deliveries), "ride_id", "left_anti")
    table.upsert(delivery_id, updates)


class CurrentRides:
    """The latest version of every ride, plus a quarantine table for rows without a ride id."""

    columns = RIDE_COLUMNS

    def __init__(self, spark: SparkSession, path: str):
        self.rides = KeyedTable(spark, f"{path}/rides", DELIVERED_RIDES, ["ride_id"])
        self.quarantine = BatchTable(spark, f"{path}/quarantine", DELIVERED_RIDES)

    def applied(self) -> list[int]:
        """Return the ids of the deliveries committed to both tables."""
        return [
            batch_id
            for batch_id in self.rides.batches
            if batch_id in self.quarantine.batches
        ]

    def apply(self, delivery_id: int, rides: DataFrame) -> None:
        """Merge a delivery. Deliveries can be applied in any order."""
        run_concurrently(
            rides.sparkSession,
            [
                lambda: _merge_rides(self.rides, delivery_id, rides),
                lambda: self.quarantine.append(
                    delivery_id, rides.filter("ride_id IS NULL")
                ),
            ],
        )


class StationFlowCounts:
    """Station-hour counts that include each ride once, using its latest version."""

    # Any column can break a tie between versions, but retracting a version only needs `_COUNTED`.
    columns = RIDE_COLUMNS
    _COUNTED = StructType(
        [
            DELIVERED_RIDES[name]
            for name in ("ride_id", *RIDE_TIME_COLUMNS, *ROUTE_COLUMNS)
        ]
    )

    def __init__(self, spark: SparkSession, path: str, tz: str = CITY_TZ):
        self.rides = KeyedTable(spark, f"{path}/rides", self._COUNTED, ["ride_id"])
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            STATION_FLOWS,
            ["station_id", "time"],
            utc_month_key("time"),
        )
        self._tz = tz

    def applied(self) -> list[int]:
        """Return the ids of the deliveries included in the counts."""
        return self.counts.batches

    def apply(self, delivery_id: int, rides: DataFrame) -> None:
        """Upsert the rides, then update the counts for every delivery not yet counted."""
        _merge_rides(self.rides, delivery_id, rides)
        for pending_id in self.rides.batches[len(self.counts.batches) :]:
            self._count(pending_id)

    def _count(self, delivery_id: int) -> None:
        updated = self.rides.changes(delivery_id)
        previous = self.rides.find(updated, before=delivery_id)
        added, retracted = (
            station_events(clean_trips(rides, self._tz))
            for rides in (updated, previous)
        )
        self.counts.add(delivery_id, added.unionByName(negate_flows(retracted)))


class StationHistory:
    """SCD Type 2 history of station names. `valid_from` and `valid_to` are delivery ids."""

    columns = (
        *RIDE_TIME_COLUMNS,
        *ROUTE_COLUMNS,
        "start_station_name",
        "end_station_name",
    )
    _SCHEMA = build_schema(
        station_id=TEXT, version=INT, station_name=TEXT, valid_from=INT, valid_to=INT
    )

    def __init__(self, spark: SparkSession, path: str, tz: str = CITY_TZ):
        self.versions = KeyedTable(spark, path, self._SCHEMA, ["station_id", "version"])
        self._tz = tz

    def applied(self) -> list[int]:
        """Return the ids of the deliveries included in the history."""
        return self.versions.batches

    def apply(self, delivery_id: int, rides: DataFrame) -> None:
        """Add a version for each new or renamed station. Deliveries must be applied in order."""
        if delivery_id in self.applied():
            return
        if any(applied_id > delivery_id for applied_id in self.applied()):
            raise ValueError(
                f"delivery {delivery_id} is older than the history; rebuild it in order"
            )

        most_common_names = (
            ride_ends(clean_trips(rides, self._tz), ["station_id", "station_name"])
            .dropna()
            .groupBy("station_id", "station_name")
            .count()
            .groupBy("station_id")
            .agg(
                F.expr(
                    "min_by(station_name, struct(-count, station_name)) AS commonest"
                )
            )
        )
        expired_version_sql = f"version, station_name, valid_from, {delivery_id}"
        new_version_sql = f"nvl(version, 0) + 1, commonest, {delivery_id}, NULL"
        changes = (
            most_common_names.join(
                self.versions.read().filter("valid_to IS NULL"), "station_id", "left"
            )
            .filter("commonest IS DISTINCT FROM station_name")
            .selectExpr(
                "station_id", f"stack(2, {expired_version_sql}, {new_version_sql})"
            )
            .toDF(*self._SCHEMA.names)
        )
        self.versions.upsert(delivery_id, changes.filter("version IS NOT NULL"))
