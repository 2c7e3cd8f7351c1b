"""Input tables, each stored as `NAME.parquet` in the data directory.

- `trips`: raw ride records with local timestamps and their monthly `delivery` number.
- `weather_obs`: raw city-wide weather observations.
- `trip_lines`, `weather_lines`: archived CSV files of the two feeds, one row per line.
- `zone_hours`: per-zone time series, unique by zone and time.
- `drifting_hours`: like `zone_hours`, but with a pattern that drifts over time.
- `zone_centres`: planned zones.
- `map_requests`: a request log, each row with an ISO timestamp or a selected local hour.
- `forecast_trees`: the tree nodes of a saved model.
"""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources import schemas
from spokeflow.sources.tables import read_table

TABLE_SCHEMAS = {
    "trips": schemas.DELIVERED_RIDES,
    "trip_lines": schemas.ARCHIVED_LINES,
    "weather_obs": schemas.WEATHER_FEED,
    "weather_lines": schemas.ARCHIVED_LINES,
    "zone_hours": schemas.SERIES,
    "drifting_hours": schemas.SERIES,
    "zone_centres": schemas.ZONES,
    "map_requests": schemas.MAP_REQUESTS,
    "forecast_trees": schemas.TREE_NODES,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    return read_table(spark, data_dir, f"{name}.parquet", TABLE_SCHEMAS[name])
