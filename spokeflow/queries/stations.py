"""Station dimension and zone clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import stations, zoning
from spokeflow.plans.layout import ZONES
from spokeflow.queries.rides import RIDE_ENDS_SQL, clean_trips
from spokeflow.sources.dataset import load
from spokeflow.sources.scratch import materialize, new_folder
from spokeflow.sources.tables import write_and_read_table


def decimal_sql(expr: str) -> str:
    """Build SQL that casts a decimal string to a double, or returns NULL if it is malformed."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def station_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct station records across ride origins and destinations."""
    return stations.distinct_endpoints(clean_trips(spark, data_dir))


STATION_ENDPOINTS_SQL = f"""
    SELECT station_id, station_name, station_lat, station_lng, count(*) AS ride_ends
    FROM ({RIDE_ENDS_SQL})
    WHERE station_id || station_name || station_lat || station_lng IS NOT NULL GROUP BY ALL"""


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deterministically chosen name and position per station."""
    return stations.build_station_dimension(clean_trips(spark, data_dir))


STATION_DIMENSION_SQL = f"""
    SELECT station_id, station_name, lat AS station_lat, lng AS station_lng
    FROM (SELECT *, {decimal_sql("station_lat")} AS lat, {decimal_sql("station_lng")} AS lng
          FROM ({STATION_ENDPOINTS_SQL}))
    WHERE isfinite(lat) AND isfinite(lng)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY station_name, lat, lng) = 1"""


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station the ID of its nearest planned zone."""
    zones = load(spark, data_dir, "zone_centres")
    return zoning.assign_zones(station_dimension(spark, data_dir), zones)


ASSIGN_ZONES_SQL = f"""
    SELECT * FROM (
        SELECT *, (SELECT zone_id FROM zone_centres
                   ORDER BY (station_lat - zone_lat) * (station_lat - zone_lat)
                          + (station_lng - zone_lng) * (station_lng - zone_lng), zone_id
                   LIMIT 1) AS zone_id
        FROM ({STATION_DIMENSION_SQL}))
    WHERE zone_id IS NOT NULL"""


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station to its nearest planned zone and centre, for drawing links on the map."""
    zones = load(spark, data_dir, "zone_centres")
    return zoning.join_zone_centres(assign_zones(spark, data_dir), zones)


STATION_ZONES_SQL = (
    f"SELECT * FROM ({ASSIGN_ZONES_SQL}) JOIN zone_centres USING (zone_id)"
)


def fit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist 50 zones, then return each station with its zone and centre."""
    stations_df = materialize(station_dimension(spark, data_dir))
    zones = write_and_read_table(
        zoning.fit_zones(stations_df), new_folder(spark, "zoning"), ZONES
    )
    return zoning.join_zone_centres(zoning.assign_zones(stations_df, zones), zones)


def refine_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the planned zone centres to the stations, preserving zone IDs."""
    zones = load(spark, data_dir, "zone_centres")
    return zoning.refine_zones(station_dimension(spark, data_dir), zones)


def zone_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centres and clustering cost for 10, 25, 50 and 100 zones, to compare zone counts."""
    return zoning.sweep_zone_counts(
        station_dimension(spark, data_dir), [10, 25, 50, 100]
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours, as alternatives when it is empty or full."""
    return stations.nearest_stations(station_dimension(spark, data_dir))


def station_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs of the same station across renumbering, renaming and spelling variants."""
    return stations.find_alias_groups(clean_trips(spark, data_dir))


STATION_ALIAS_GROUPS_SQL = f"""
    WITH RECURSIVE named AS (
        SELECT DISTINCT station_id,
               nullif(translate(regexp_replace(trim(station_name, ' '), ' +', ' ', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS name
        FROM ({RIDE_ENDS_SQL}) WHERE station_id IS NOT NULL),
    reach AS (
        SELECT DISTINCT station_id, station_id AS other FROM named
        UNION
        SELECT reach.station_id, far.station_id
        FROM reach JOIN named near ON near.station_id = other JOIN named far USING (name))
    SELECT station_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""


def station_usage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster busy stations into four types by their time-of-day departure and arrival profiles."""
    return stations.cluster_usage_profiles(
        stations.usage_profiles(clean_trips(spark, data_dir))
    )
