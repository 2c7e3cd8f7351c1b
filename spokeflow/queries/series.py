"""Storage and analysis queries for the zone time series."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import features, lookups, patterns, series, spells
from spokeflow.scaling.timeline import forward_fill
from spokeflow.sources.dataset import load
from spokeflow.sources.scratch import new_folder
from spokeflow.sources.series_csv import export_series_csv, read_series_csv
from spokeflow.sources.tables import write_and_read_table

# The zone and month displayed in the charts.
CHART_FILTER = {"zone_id": 27, "year": 2023, "month": 8}

LABELLED_SQL = (
    "SELECT *, demand - supply AS label FROM zone_hours WHERE time IS NOT NULL"
)

_LOCAL_SQL = f"""
    SELECT *, (isodow(timezone('America/New_York', time)) - 1)::INT AS day_of_week,
           hour(timezone('America/New_York', time))::INT AS hour
    FROM ({LABELLED_SQL})"""


def iso_text_sql(timestamp_expr: str) -> str:
    """Build SQL that formats a timestamp as ISO 8601 New York time with milliseconds and offset."""
    local_time_expr = f"timezone('America/New_York', {timestamp_expr})"
    offset_expr = f"printf('%+03d:00', date_diff('hour', timezone('UTC', {timestamp_expr}), {local_time_expr}))"
    return f"strftime({local_time_expr}, '%Y-%m-%dT%H:%M:%S.%g') || {offset_expr}"


def series_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the series to CSV and read it back with its schema, keeping raw timestamp strings."""
    path = new_folder(spark, "export")
    export_series_csv(load(spark, data_dir, "zone_hours"), path)
    return read_series_csv(spark, path, keep_time_text=True)


SERIES_CSV_ROUND_TRIP_SQL = f"""
    SELECT * REPLACE (date_trunc('millisecond', time) AS time,
                      nullif(weather_main, '') AS weather_main,
                      nullif(weather_description, '') AS weather_description),
           {iso_text_sql("time")} AS time_text
    FROM zone_hours"""


def chronological_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the series sorted by time, with a contiguous `position` range per file."""
    columns = ["zone_id", "time", "demand", "supply"]
    sorted_series = series.sort_chronologically(
        load(spark, data_dir, "zone_hours").select(*columns)
    )
    return write_and_read_table(
        sorted_series.select("position", *columns),
        new_folder(spark, "ordered"),
        "series",
    )


CHRONOLOGICAL_SERIES_SQL = """
    SELECT row_number() OVER (ORDER BY time NULLS LAST, zone_id) AS position,
           zone_id, time, demand, supply
    FROM zone_hours"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing hours in each zone's series."""
    return spells.series_gaps(load(spark, data_dir, "zone_hours"))


SERIES_GAPS_SQL = f"""
    SELECT *, ceil((epoch(gap_end) - epoch(gap_start)) / 3600)::BIGINT AS missing_hours
    FROM (SELECT zone_id,
                 lag(time) OVER (PARTITION BY zone_id ORDER BY time) + INTERVAL 1 HOUR AS gap_start,
                 time AS gap_end
          FROM ({LABELLED_SQL}))
    WHERE gap_start < gap_end"""


def forward_fill_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill visibility, temperature and wind gusts within each zone."""
    fill_columns = ["visibility", "temp", "wind_gust"]
    df = load(spark, data_dir, "zone_hours").select("zone_id", "time", *fill_columns)
    return forward_fill(df, fill_columns, keys=["zone_id"])


FORWARD_FILL_BY_ZONE_SQL = f"""
    SELECT zone_id, time, last_value(visibility IGNORE NULLS) OVER so_far AS visibility,
           last_value(temp IGNORE NULLS) OVER so_far AS temp,
           last_value(wind_gust IGNORE NULLS) OVER so_far AS wind_gust
    FROM ({LABELLED_SQL}) WINDOW so_far AS (PARTITION BY zone_id ORDER BY time)"""


def _weather_spell_ids_sql(source_sql: str) -> str:
    return f"""
    SELECT *, sum(opens) OVER (PARTITION BY zone_id ORDER BY time) AS spell
    FROM (SELECT *, if(weather_main = lag(weather_main) OVER (PARTITION BY zone_id ORDER BY time),
                       0, 1) AS opens
          FROM ({source_sql}))"""


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum demand and supply per zone and weather spell (a run of unchanged weather)."""
    return spells.weather_spells(load(spark, data_dir, "zone_hours"))


WEATHER_SPELLS_SQL = f"""
    SELECT zone_id, min(time) AS spell_start, max(time) + INTERVAL 1 HOUR AS spell_end,
           weather_main, count(*) AS row_count,
           sum(demand)::BIGINT AS demand, sum(supply)::BIGINT AS supply
    FROM ({_weather_spell_ids_sql(LABELLED_SQL)}) GROUP BY zone_id, spell, weather_main"""


def zone_month_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the series to the zone and month in `CHART_FILTER`."""
    return lookups.zone_month_slice(load(spark, data_dir, "zone_hours"), **CHART_FILTER)


ZONE_MONTH_SLICE_SQL = """
    SELECT * FROM zone_hours WHERE zone_id = 27 AND strftime(time, '%Y-%m') = '2023-08'"""


def zone_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly chart data for one zone and month, with each row's weather spell bounds."""
    df = spells.with_spell_bounds(
        features.with_net_demand(zone_month_slice(spark, data_dir))
    )
    return df.select(
        "time", "demand", "supply", "label", "weather_main", "spell_start", "spell_end"
    )


ZONE_MONTH_REPORT_SQL = f"""
    SELECT time, demand, supply, demand - supply AS label, weather_main,
           min(time) OVER (PARTITION BY spell) AS spell_start,
           max(time) OVER (PARTITION BY spell) + INTERVAL 1 HOUR AS spell_end
    FROM ({_weather_spell_ids_sql(ZONE_MONTH_SLICE_SQL)})"""


def shortage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive hours in which a zone's demand exceeds supply."""
    return spells.shortage_runs(load(spark, data_dir, "zone_hours"))


SHORTAGE_RUNS_SQL = f"""
    WITH flagged AS (
        SELECT *, if(lag(label) OVER w > 0 AND lag(time) OVER w + INTERVAL 1 HOUR = time,
                     0, 1) AS opens
        FROM ({LABELLED_SQL}) WINDOW w AS (PARTITION BY zone_id ORDER BY time)),
    runs AS (SELECT *, sum(opens) OVER (PARTITION BY zone_id ORDER BY time) AS run FROM flagged)
    SELECT zone_id, min(time) AS run_start, max(time) + INTERVAL 1 HOUR AS run_end,
           count(*) AS hours, sum(label)::BIGINT AS bikes_lost
    FROM runs WHERE label > 0 GROUP BY zone_id, run HAVING count(*) >= 3"""


def zone_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's weekly demand and supply profile by local day of week and hour."""
    return patterns.week_profile(load(spark, data_dir, "zone_hours"))


ZONE_WEEK_PROFILE_SQL = f"""
    SELECT zone_id, day_of_week, hour, count(*) AS row_count, avg(demand) AS mean_demand,
           avg(supply) AS mean_supply, median(label::DOUBLE) AS median_net_demand
    FROM ({_LOCAL_SQL}) GROUP BY ALL"""


def weather_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand in each weather condition with the mean for the zone and hour of week."""
    return patterns.weather_effect(load(spark, data_dir, "zone_hours"))


WEATHER_DEMAND_EFFECT_SQL = f"""
    SELECT weather_main, count(*) AS row_count, sum(demand)::BIGINT AS demand,
           sum(usual) AS usual_demand, sum(demand) / nullif(sum(usual), 0) AS ratio
    FROM (SELECT *, avg(demand) OVER (PARTITION BY zone_id, day_of_week, hour) AS usual
          FROM ({_LOCAL_SQL}))
    WHERE weather_main IS NOT NULL GROUP BY weather_main"""


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly demand outliers relative to the median for the zone and time of day."""
    return patterns.demand_anomalies(load(spark, data_dir, "zone_hours"))


DEMAND_ANOMALIES_SQL = f"""
    SELECT zone_id, time, demand, median_demand,
           greatest(1, median(abs(demand - median_demand))
                       OVER (PARTITION BY zone_id, hour, day_of_week >= 5)) AS spread,
           (demand - median_demand) / spread AS score
    FROM (SELECT *, median(demand::DOUBLE)
                    OVER (PARTITION BY zone_id, hour, day_of_week >= 5) AS median_demand
          FROM ({_LOCAL_SQL}))
    QUALIFY abs(score) > 5"""


def net_demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net demand autocorrelation per zone at lags of 1 to 168 hours, for lag selection."""
    return patterns.autocorrelation(load(spark, data_dir, "zone_hours"))


NET_DEMAND_AUTOCORRELATION_SQL = f"""
    SELECT later.zone_id, lag_hours, count(*) AS pairs,
           if(count(DISTINCT earlier.label) > 1 AND count(DISTINCT later.label) > 1,
              corr(earlier.label, later.label), NULL) AS correlation
    FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24, 48, 168]) AS lag_hours FROM ({LABELLED_SQL})) later
    JOIN ({LABELLED_SQL}) earlier
      ON earlier.zone_id = later.zone_id AND earlier.time = later.time - to_hours(lag_hours)
    GROUP BY later.zone_id, lag_hours"""
