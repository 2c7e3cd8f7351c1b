"""Enrichment job that builds stations, zones and the zone series from the cleaned tables."""

import logging

from pyspark.sql import SparkSession

from spokeflow.operators.flows import zone_hourly_flows
from spokeflow.operators.series import zone_series
from spokeflow.operators.stations import build_station_dimension
from spokeflow.operators.zoning import assign_zones, fit_zones
from spokeflow.plans.layout import (
    SERIES,
    SERIES_CSV,
    STATIONS,
    TRIPS,
    WEATHER,
    ZONES,
    read_stored_table,
)
from spokeflow.plans.serving import publish_series
from spokeflow.settings import CITY_TZ, SEED, ZONE_COUNT
from spokeflow.sources.scratch import materialize
from spokeflow.sources.series_csv import export_series_csv
from spokeflow.sources.tables import write_and_read_table

log = logging.getLogger(__name__)


def enrich(
    spark: SparkSession,
    data_root: str,
    zone_count: int = ZONE_COUNT,
    seed: int = SEED,
    tz: str = CITY_TZ,
    single_file: bool = False,
) -> int:
    """Overwrite the stations, zones, series and CSV export, and return the series row count.

    Each step reads the previous step's persisted output, so all outputs share one set of zones.
    """
    trips = read_stored_table(spark, data_root, TRIPS)
    weather = read_stored_table(spark, data_root, WEATHER)
    station_dim = materialize(build_station_dimension(trips))
    zones = write_and_read_table(
        fit_zones(station_dim, zone_count, seed), data_root, ZONES
    )
    stations = write_and_read_table(
        assign_zones(station_dim, zones), data_root, STATIONS
    )

    publish_series(
        zone_series(zone_hourly_flows(trips, stations), weather, zones), data_root
    )
    series = read_stored_table(spark, data_root, SERIES)
    row_count = export_series_csv(series, f"{data_root}/{SERIES_CSV}", single_file, tz)
    log.info("exported %d series rows", row_count)
    return row_count
