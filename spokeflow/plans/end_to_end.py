"""A resumable pipeline that runs cleaning, enrichment and model training."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators.features import with_net_demand
from spokeflow.operators.flows import sum_flows
from spokeflow.plans.cleaning import clean
from spokeflow.plans.enrichment import enrich
from spokeflow.plans.forecasting import Recipe, forecast_from_export
from spokeflow.plans.layout import MODEL, PREDICTIONS, SERIES_CSV
from spokeflow.settings import CITY_TZ, SEED, ZONE_COUNT
from spokeflow.sources import folders
from spokeflow.sources.runs import current_run
from spokeflow.sources.series_csv import read_series_csv
from spokeflow.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preparation:
    """Options for the `clean` and `enrich` stages."""

    tz: str = CITY_TZ
    allow_fractions: bool = False
    legacy_weather_time: bool = False
    zone_count: int = ZONE_COUNT
    single_file: bool = False


def run_pipeline(
    spark: SparkSession,
    raw_root: str,
    data_root: str,
    recipe: Recipe | None = Recipe(),
    choices: Preparation = Preparation(),
) -> list[str]:
    """Run the stages that are not yet complete in `data_root` and return their names.

    If `recipe` is None, training is skipped. A stage is complete if its latest attempt wrote all
    its tables with the same arguments and from the same upstream attempts. Otherwise it runs and
    overwrites its output. To pick up new raw files, use a new `raw_root` or `data_root`.
    """
    tz = choices.tz
    export_path = f"{data_root}/{SERIES_CSV}"
    model_path = f"{data_root}/{MODEL}"
    clean_args = (
        raw_root,
        data_root,
        tz,
        choices.allow_fractions,
        choices.legacy_weather_time,
    )
    stages = {
        "clean": (clean, clean_args),
        "enrich": (
            enrich,
            (data_root, choices.zone_count, SEED, tz, choices.single_file),
        ),
    }
    if recipe is not None:
        stages["learn"] = forecast_from_export, (export_path, model_path, recipe)

    executed_stages, lineage = [], ""
    for name, (job, args) in stages.items():
        attempt = len(folders.list_dir(spark, f"{data_root}/_begun/{name}"))
        fingerprint = hashlib.sha256(repr((lineage, args)).encode()).hexdigest()[:16]
        if folders.exists(
            spark, f"{data_root}/_finished/{name}/{attempt}-{fingerprint}"
        ):
            log.info("stage %s is already finished", name)
        else:
            attempt += 1
            folders.mark(spark, f"{data_root}/_begun/{name}/{attempt}")
            job(spark, *args)
            folders.mark(spark, f"{data_root}/_finished/{name}/{attempt}-{fingerprint}")
            executed_stages.append(name)
        lineage = f"{attempt}-{fingerprint}"
    return executed_stages


def get_city_forecast(spark: SparkSession, data_root: str) -> DataFrame:
    """Return a completed run's city-wide demand, supply, label and prediction per test time."""
    actual = sum_flows(read_series_csv(spark, f"{data_root}/{SERIES_CSV}"), "time")
    predictions = read_table(
        spark, current_run(spark, f"{data_root}/{MODEL}"), PREDICTIONS
    )
    predicted = predictions.groupBy("time").agg(F.sum("prediction").alias("prediction"))
    return with_net_demand(actual).join(predicted, "time")
