"""Incremental re-clustering of stations into zones with stable ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import utc_month_key
from spokeflow.operators import flows, zoning
from spokeflow.operators.rides import clean_trips
from spokeflow.operators.series import zone_series
from spokeflow.operators.stations import build_station_dimension
from spokeflow.scaling.joins import Lookup
from spokeflow.session import run_concurrently
from spokeflow.settings import CITY_TZ, ZONE_COUNT
from spokeflow.sources import schemas
from spokeflow.sources.batches import BatchTable, KeyedTable
from spokeflow.sources.scratch import materialize

_STATION_GROUPS = 16


class IncrementalZoning:
    """Stations, zones and zone-hour flows, updated together for each delivery.

    A station's location comes from its latest delivery. Centroids are warm-started from their
    current positions and move only while that lowers the clustering cost by more than the
    fraction `refit_gain`, so zone ids stay stable. When a station changes zone, its historical
    flows are restated under the new zone.

    Every table records each delivery, and each step reads only the persisted output of earlier
    steps, so an interrupted delivery resumes where it left off.
    """

    columns = schemas.RIDE_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone_count: int = ZONE_COUNT,
        refit_gain: float = 0.02,
        tz: str = CITY_TZ,
    ):
        self._zone_count = zone_count
        self._refit_gain = refit_gain
        self._tz = tz
        self.zones = BatchTable(spark, f"{path}/zones", schemas.ZONES)
        self.stations = BatchTable(spark, f"{path}/stations", schemas.STATIONS)
        # Hash-partition by station to read a few reassigned stations' history without a full scan.
        bucket = F.pmod(F.xxhash64("station_id"), _STATION_GROUPS)
        self.station_flows = BatchTable(
            spark, f"{path}/station_flows", schemas.STATION_FLOWS, bucket
        )
        self.zone_flows = KeyedTable(
            spark,
            f"{path}/zone_flows",
            schemas.ZONE_FLOWS,
            ["zone_id", "time"],
            utc_month_key("time"),
        )

    def applied(self) -> list[int]:
        """Return the ids of the deliveries committed to the zone flows, which are written last."""
        return self.zone_flows.batches

    def apply(self, delivery_id: int, rides: DataFrame) -> None:
        """Process a delivery. Deliveries must be applied in order."""
        if delivery_id in self.applied():
            return
        previous_ids = self.applied()[-1:]
        if previous_ids and previous_ids[0] > delivery_id:
            raise ValueError(
                f"delivery {delivery_id} is older than the zones; rebuild them in order"
            )
        trips = clean_trips(rides, self._tz)
        run_concurrently(
            rides.sparkSession,
            [
                lambda: self._rezone(
                    delivery_id, previous_ids, build_station_dimension(trips)
                ),
                lambda: self.station_flows.append(
                    delivery_id, flows.station_hourly_flows(trips)
                ),
            ],
        )
        self._restate(delivery_id, previous_ids)

    def series(self, weather: DataFrame) -> DataFrame:
        """Return the zone series with all history attributed to the current zones."""
        zones = self.zones.read(self.applied()[-1:])
        return zone_series(self.zone_flows.read(), weather, zones)

    def _rezone(
        self, delivery_id: int, previous_ids: list[int], incoming_stations: DataFrame
    ) -> None:
        versions = incoming_stations.selectExpr("*", "1 AS recency").union(
            self.stations.read(previous_ids).selectExpr(*incoming_stations.columns, "0")
        )
        latest = F.expr(
            "max_by(struct(station_name, station_lat, station_lng), recency) AS latest"
        )
        stations = (
            versions.groupBy("station_id").agg(latest).select("station_id", "latest.*")
        )
        stations = materialize(stations)
        zones = self.zones.read(previous_ids)
        zones = zoning.update_zones(stations, zones, self._zone_count, self._refit_gain)
        self.zones.append(delivery_id, zones)
        self.stations.append(
            delivery_id, zoning.assign_zones(stations, self.zones.read([delivery_id]))
        )

    def _restate(self, delivery_id: int, previous_ids: list[int]) -> None:
        stations = self.stations.read([delivery_id])
        old_assignments = self.stations.read(previous_ids).selectExpr(
            "station_id", "zone_id AS left_zone_id"
        )
        reassigned = stations.select("station_id", "zone_id").join(
            old_assignments, "station_id", "left"
        )
        reassigned = Lookup.of(
            reassigned.filter("zone_id IS DISTINCT FROM left_zone_id")
        )

        historical_flows = self.station_flows.read(
            self.applied(), self.station_flows.parts_of(reassigned.rows)
        )
        reassigned_flows = reassigned.join_amounts(
            historical_flows, ["station_id"], ["demand", "supply"]
        )
        adjustments = reassigned_flows.selectExpr(
            "time",
            "stack(2, zone_id, demand, supply, left_zone_id, -demand, -supply)"
            " AS (zone_id, demand, supply)",
        ).filter("zone_id IS NOT NULL")
        new_flows = flows.attach_zone(
            self.station_flows.read([delivery_id]), stations
        ).drop("station_id")
        self.zone_flows.add(delivery_id, adjustments.unionByName(new_flows))
