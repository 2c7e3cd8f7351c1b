"""Hourly flows per station or zone. Demand counts departures and supply counts arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.rides import ride_ends
from spokeflow.scaling.joins import Lookup


def station_events(trips: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per station departure (demand 1) or arrival (supply 1), with its own hour."""
    events = ride_ends(trips, ["station_id", "time", "demand", "supply"], extra_cols)
    return events.filter("station_id IS NOT NULL")


def sum_flows(flows: DataFrame, *keys: str) -> DataFrame:
    """Sum demand and supply, grouped by `keys`."""
    return flows.groupBy(*keys).agg(
        F.expr("sum(demand) AS demand"), F.expr("sum(supply) AS supply")
    )


def negate_flows(flows: DataFrame) -> DataFrame:
    """Negate demand and supply, so that adding the result cancels the original flows."""
    return flows.withColumns({"demand": F.expr("-demand"), "supply": F.expr("-supply")})


def build_zone_lookup(stations: DataFrame | Lookup) -> Lookup:
    """Build a station-to-zone lookup and measure its size. Reuse it for repeated joins."""
    if isinstance(stations, Lookup):
        return stations
    return Lookup.of(stations.select("station_id", "zone_id"))


def attach_zone(flows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the `zone_id` of each row's station, dropping rows with a null or unknown station."""
    return build_zone_lookup(stations).join(flows, ["station_id"])


def station_hourly_flows(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and hour."""
    return sum_flows(station_events(trips), "station_id", "time")


def zone_hourly_flows(trips: DataFrame, stations: DataFrame | Lookup) -> DataFrame:
    """Count departures and arrivals per zone and hour in one scan, shuffling only partial sums."""
    return _zone_totals(station_events(trips), stations, "demand", "supply")


def station_hourly_demand(trips: DataFrame) -> DataFrame:
    """Count departures per station and hour without reading the arrival columns."""
    return _hourly_totals(_departures(trips), "station_id", "demand")


def station_hourly_supply(trips: DataFrame) -> DataFrame:
    """Count arrivals per station and hour without reading the departure columns."""
    return _hourly_totals(_arrivals(trips), "station_id", "supply")


def zone_hourly_demand(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count departures per zone and hour."""
    return _zone_totals(_departures(trips), stations, "demand")


def zone_hourly_supply(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count arrivals per zone and hour."""
    return _zone_totals(_arrivals(trips), stations, "supply")


def _departures(trips: DataFrame) -> DataFrame:
    events = trips.selectExpr(
        "start_station_id station_id", "started_at_full time", "1L AS demand"
    )
    return events.filter("station_id IS NOT NULL")


def _arrivals(trips: DataFrame) -> DataFrame:
    events = trips.selectExpr(
        "end_station_id station_id", "ended_at_full time", "1L AS supply"
    )
    return events.filter("station_id IS NOT NULL")


def _hourly_totals(events: DataFrame, location_col: str, *value_cols: str) -> DataFrame:
    return events.groupBy(location_col, "time").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _zone_totals(
    events: DataFrame, stations: DataFrame | Lookup, *value_cols: str
) -> DataFrame:
    zone_events = build_zone_lookup(stations).join_amounts(
        events, ["station_id"], value_cols
    )
    return _hourly_totals(zone_events, "zone_id", *value_cols)
