"""Gaps and islands in the zone series: missing hours, weather spells and shortage runs."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokeflow.functions.times import MICROS_PER_HOUR, add_hours
from spokeflow.scaling.timeline import TimeSeriesWindow
from spokeflow.sources.schemas import ZONE_FLOWS


def _hour_after_previous(window: WindowSpec) -> Column:
    return add_hours(F.lag("time").over(window), 1)


def series_gaps(series: DataFrame) -> DataFrame:
    """Find gaps in each zone's hourly series, where row-based lags would look too far back."""
    timeline = TimeSeriesWindow.of(series.select("zone_id", "time"))
    expected = timeline.look_back(
        1, lambda window: {"gap_start": _hour_after_previous(window)}
    )
    return expected.rows.filter("gap_start < time").selectExpr(
        "zone_id",
        "gap_start",
        "time AS gap_end",
        f"(unix_micros(time) - unix_micros(gap_start) - 1) div {MICROS_PER_HOUR} + 1 missing_hours",
    )


def _with_spell_start(series: DataFrame) -> DataFrame:
    def is_same_weather(window: WindowSpec) -> Column:
        return F.col("weather_main") == F.lag("weather_main").over(window)

    return TimeSeriesWindow.of(series).mark_runs("spell_start", is_same_weather).rows


def weather_spells(series: DataFrame) -> DataFrame:
    """Aggregate demand and supply per zone and spell, a maximal run of one weather category.

    Missing hours do not end a spell, and each row with a null category forms its own spell.
    """
    return (
        _with_spell_start(series.select(*ZONE_FLOWS.names, "weather_main"))
        .groupBy("zone_id", "spell_start", "weather_main")
        .agg(
            add_hours(F.max("time"), 1).alias("spell_end"),
            F.expr("count(*) AS row_count"),
            F.expr("sum(demand) AS demand"),
            F.expr("sum(supply) AS supply"),
        )
        .selectExpr(
            "zone_id",
            "spell_start",
            "spell_end",
            "weather_main",
            "row_count",
            "demand",
            "supply",
        )
    )


def with_spell_bounds(chart_rows: DataFrame) -> DataFrame:
    """Add the start and end of each row's weather spell, for a slice such as one zone-month."""
    last_time = F.max("time").over(Window.partitionBy("zone_id", "spell_start"))
    return _with_spell_start(chart_rows).withColumn(
        "spell_end", add_hours(last_time, 1)
    )


def shortage_runs(series: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours where a zone's demand exceeds supply."""

    def follows_shortage_hour(window: WindowSpec) -> Column:
        had_shortage = F.lag(F.expr("demand > supply")).over(window)
        return had_shortage & (F.col("time") == _hour_after_previous(window))

    return (
        TimeSeriesWindow.of(series.select(*ZONE_FLOWS.names))
        .mark_runs("run_start", follows_shortage_hour)
        .rows.filter("demand > supply")
        .groupBy("zone_id", "run_start")
        .agg(
            add_hours(F.max("time"), 1).alias("run_end"),
            F.expr("count(*) AS hours"),
            F.expr("sum(demand - supply) AS bikes_lost"),
        )
        .filter(f"hours >= {min_hours}")
    )
