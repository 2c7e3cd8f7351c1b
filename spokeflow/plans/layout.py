"""Output directory names shared between jobs."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources import schemas
from spokeflow.sources.tables import read_table

TRIPS = "trips"
WEATHER = "weather"
STATIONS = "stations"
ZONES = "zones"
SERIES = "series"
SERIES_CSV = "series_csv"
METRICS = "metrics"
PREDICTIONS = "predictions"
SPLIT_RANGES = "split_ranges"
MODEL = "model"

_SCHEMAS = {
    TRIPS: schemas.CLEAN_RIDES,
    WEATHER: schemas.CLEAN_WEATHER,
    STATIONS: schemas.STATIONS,
    ZONES: schemas.ZONES,
    SERIES: schemas.build_schema(schemas.SERIES, month=schemas.INT),
}


def read_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the cleaned trips, cleaned weather, stations, zones or series table under `root`."""
    return read_table(spark, root, name, _SCHEMAS[name])
