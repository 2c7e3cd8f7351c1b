"""Origin-destination analysis for stations and zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.operators.flows import build_zone_lookup
from spokeflow.scaling.graphs import page_rank
from spokeflow.sources.schemas import ROUTE_COLUMNS
from spokeflow.sources.scratch import materialize_as_parquet


def route_counts(trips: DataFrame) -> DataFrame:
    """Count `rides` for each ordered pair of stations, including round trips."""
    return (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("rides"))
    )


def top_destinations(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each station's `top_n` destinations by ride count, breaking ties by smallest id."""
    window = Window.partitionBy("start_station_id").orderBy(
        F.desc("rides"), "end_station_id"
    )
    ranked = route_counts(trips).withColumn("place", F.row_number().over(window))
    return ranked.filter(f"place <= {top_n}").select(
        "start_station_id", "place", "end_station_id", "rides"
    )


def frequent_routes(trips: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Return exact counts for routes with at least `1 / share_denominator` of `total_rides`."""
    routes = route_counts(trips)
    routes_with_total = routes.withColumn(
        "total_rides", routes.select(F.sum("rides")).scalar()
    )
    return routes_with_total.filter(f"rides * {share_denominator} >= total_rides")


def station_pagerank(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each station's PageRank on the route graph, weighted by ride count."""
    edges = route_counts(trips).toDF("source", "target", "weight")
    return page_rank(edges, iterations, damping).toDF("station_id", "score")


def zone_od_matrix(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the ride count, mean duration and share of the origin's rides per zone pair."""
    zone_lookup = build_zone_lookup(stations)
    aggregates = F.expr("sum(rides) AS rides"), F.expr("sum(duration) AS duration")
    routes = trips.selectExpr(*ROUTE_COLUMNS, "1L AS rides", "duration")
    if not zone_lookup.small:
        # Both joins will shuffle, so pre-aggregate rides by route.
        routes = materialize_as_parquet(
            routes.groupBy(*ROUTE_COLUMNS).agg(*aggregates), "routes"
        )
    for station_col, zone_col in zip(ROUTE_COLUMNS, ("from_zone_id", "to_zone_id")):
        routes = zone_lookup.renamed(station_col, zone_col).join(routes, [station_col])
    return (
        routes.groupBy("from_zone_id", "to_zone_id")
        .agg(*aggregates)
        .selectExpr("* EXCEPT (duration)", "duration / rides AS mean_duration")
        .selectExpr("*", "rides / sum(rides) OVER (PARTITION BY from_zone_id) AS share")
    )
