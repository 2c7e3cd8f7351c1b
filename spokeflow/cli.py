"""The command line: one subcommand per job."""

import argparse
import importlib
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from spokeflow.learning.boosting import FULL_SIZE, Boosting
from spokeflow.operators.features import FEATURES, WEATHER_FEATURES
from spokeflow.plans.cleaning import clean
from spokeflow.plans.end_to_end import Preparation, run_pipeline
from spokeflow.plans.enrichment import enrich
from spokeflow.plans.forecasting import Recipe, forecast_from_export
from spokeflow.plans.layout import MODEL, SERIES_CSV
from spokeflow.plans.serving import MapTables
from spokeflow.session import get_session
from spokeflow.settings import CITY_TZ, TEST_START, ZONE_COUNT


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn RAW/trips and RAW/weather into clean tables under DATA."""
    clean(
        spark,
        args.raw,
        args.data,
        args.tz,
        args.allow_fractions,
        args.legacy_weather_time,
    )


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build stations, zones, the series and its CSV export from the clean tables."""
    enrich(spark, args.data, args.zones, tz=args.tz, single_file=args.single_file)


def _learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, save and test the forecaster on the series export."""
    forecast_from_export(
        spark,
        f"{args.data}/{SERIES_CSV}",
        f"{args.data}/{MODEL}",
        _build_training_config(args),
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, enrich and learn, skipping the stages that DATA shows as finished."""
    choices = Preparation(
        args.tz,
        args.allow_fractions,
        args.legacy_weather_time,
        args.zones,
        args.single_file,
    )
    run_pipeline(
        spark,
        args.raw,
        args.data,
        None if args.no_learning else _build_training_config(args),
        choices,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on the input tables in DATA, and store its result as Parquet."""
    module, _, name = args.name.partition(".")
    query = getattr(importlib.import_module(f"spokeflow.queries.{module}"), name)
    query(spark, args.data).write.parquet(args.output)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the stations, the zones or the snapshot at a time, one JSON record per line."""
    with MapTables(spark, args.data, args.tz) as tables:
        lists = {"stations": tables.list_stations, "zones": tables.list_zones}
        answer = (
            lists[args.what]() if args.what in lists else tables.snapshot(args.what)
        )
        for row in answer.toLocalIterator():
            print(row.record)


def _build_training_config(args: argparse.Namespace) -> Recipe:
    return Recipe(
        Boosting(args.trees, args.depth, args.learning_rate),
        inputs=FEATURES + WEATHER_FEATURES if args.with_weather else FEATURES,
        causal=not args.same_hour_features,
        test_from=args.test_from,
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokeflow", description="Bike-share demand on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, reads_raw: bool = False) -> argparse.ArgumentParser:
        name = run.__name__.strip("_")
        purpose = run.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        if reads_raw:
            sub.add_argument("raw", metavar="RAW", help="the folder of raw CSV feeds")
        sub.add_argument("data", metavar="DATA", help="the folder of stored tables")
        if run not in (_learn, _query):
            sub.add_argument("--tz", default=CITY_TZ, help="the city's time zone")
        sub.set_defaults(run=run)
        return sub

    def switch(sub: argparse.ArgumentParser, name: str, purpose: str) -> None:
        sub.add_argument(name, action="store_true", help=purpose)

    cleaning = command(_clean, True)
    enriching = command(_enrich)
    learning = command(_learn)
    running = command(_run, True)
    querying = command(_query)
    querying.add_argument("name", help="module and function, such as flows.zone_series")
    querying.add_argument("output", help="a folder that does not exist yet")
    command(_lookup).add_argument(
        "what", help="'stations', 'zones' or an ISO time with offset"
    )

    switch(running, "--no-learning", "stop once the series is stored")
    for sub in (cleaning, running):
        switch(sub, "--allow-fractions", "accept ride times with fractions of a second")
        switch(
            sub,
            "--legacy-weather-time",
            "shift weather times as older tables have them",
        )
    for sub in (enriching, running):
        switch(sub, "--single-file", "export the series as one CSV file")
        sub.add_argument(
            "--zones", type=int, default=ZONE_COUNT, help="how many zones to learn"
        )
    for sub in (learning, running):
        sub.add_argument("--trees", type=int, default=FULL_SIZE.trees)
        sub.add_argument("--depth", type=int, default=FULL_SIZE.max_depth)
        sub.add_argument("--learning-rate", type=float, default=FULL_SIZE.learning_rate)
        sub.add_argument(
            "--test-from", type=_instant, default=TEST_START, help="a UTC date or time"
        )
        switch(sub, "--with-weather", "add four weather features")
        switch(
            sub,
            "--same-hour-features",
            "let rolling features include the predicted hour",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active Spark session, or in a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or get_session(), args)
