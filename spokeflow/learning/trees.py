"""Tree ensembles represented as a node table for training, persistence and scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.kernels import forest
from spokeflow.operators.features import FEATURES, encode_weather, build_training_data
from spokeflow.settings import MAX_BROADCAST_TREE_NODES
from spokeflow.sources import folders
from spokeflow.sources.runs import current_run, new_run
from spokeflow.sources.schemas import DOUBLE, TREE_NODES
from spokeflow.sources.scratch import materialize
from spokeflow.sources.tables import read_table, create_local_df, write_and_read_table

_MODEL_INPUTS_SCHEMA = (
    "features array<string>, causal boolean, has_weather_codes boolean"
)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """An additive ensemble of regression trees.

    The root of each tree is node 1. A row moves from node n to 2n if its `feature` is below
    `threshold`, and to 2n + 1 otherwise. A node with no feature is a leaf and contributes its
    `leaf_value`. A traversal that reaches a missing or invalid node contributes 0.

    `causal` and `weather_codes` record how the features were derived from the time series.
    """

    nodes: DataFrame
    features: Sequence[str] = FEATURES
    causal: bool = True
    weather_codes: DataFrame | None = None

    @cached_property
    def parts(self) -> list[Broadcast]:
        """The trees, split into as many broadcasts as the size limit requires (usually one)."""
        spark = self.nodes.sparkSession
        max_nodes = MAX_BROADCAST_TREE_NODES.of(spark)
        nodes_df = self.nodes.withColumn("leaf_value", F.expr("nvl(leaf_value, 0)"))

        def broadcast_nodes(table) -> Broadcast:
            return broadcast_trees(spark, table.to_pandas(), self.features)

        head = nodes_df.limit(max_nodes + 1).toArrow()
        if len(head) <= max_nodes:
            return [broadcast_nodes(head)]
        num_parts = math.ceil(2 * nodes_df.count() / max_nodes)
        part_id = F.pmod(F.xxhash64("tree_no"), num_parts)
        return [
            broadcast_nodes(nodes_df.where(part_id == part).toArrow())
            for part in range(num_parts)
        ]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, making one pass over the data per broadcast part."""
        first_part, *remaining_parts = self.parts
        scored_df = df.withColumn(
            output_col, predict_with_trees(first_part, self.features)
        )
        for part in remaining_parts:
            total = F.col(output_col) + predict_with_trees(part, self.features)
            scored_df = materialize(scored_df).withColumn(output_col, total)
        return scored_df

    def predict_series(self, series_df: DataFrame) -> DataFrame:
        """Score each complete row of a raw zone series, deriving features as in training."""
        if self.weather_codes is not None:
            series_df = encode_weather(series_df, self.weather_codes)
        return self.predict(build_training_data(series_df, self.features, self.causal))


def broadcast_trees(
    spark: SparkSession, nodes: pd.DataFrame, features: Sequence[str]
) -> Broadcast:
    """Prepare a bounded number of nodes for scoring and broadcast them to the executors."""
    return spark.sparkContext.broadcast(forest.prepare(nodes, features))


def predict_with_trees(trees: Broadcast, features: Sequence[str]) -> Column:
    """Return a column that scores the feature columns with the broadcast trees."""

    @F.pandas_udf(DOUBLE)
    def score(inputs: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.predict(trees.value, inputs.to_numpy(np.float64).T))

    return score(F.expr(f"struct({', '.join(features)})"))


def write_model(model: TreeModel, run_dir: str) -> None:
    """Write the nodes, input metadata and any category codes to a run directory."""
    write_and_read_table(model.nodes, run_dir, "nodes")
    if model.weather_codes is not None:
        write_and_read_table(model.weather_codes, run_dir, "weather_codes")
    inputs = [model.features, model.causal, model.weather_codes is not None]
    write_and_read_table(
        create_local_df(model.nodes.sparkSession, [inputs], _MODEL_INPUTS_SCHEMA),
        run_dir,
        "inputs",
    )


def read_model(spark: SparkSession, run_dir: str) -> TreeModel:
    """Read a model written by `write_model`."""
    if not folders.exists(spark, f"{run_dir}/inputs"):
        raise FileNotFoundError(f"the run in {run_dir} learned no model")
    features, causal, has_codes = read_table(
        spark, run_dir, "inputs", _MODEL_INPUTS_SCHEMA
    ).first()
    codes_df = read_table(spark, run_dir, "weather_codes") if has_codes else None
    return TreeModel(
        read_table(spark, run_dir, "nodes", TREE_NODES),
        tuple(features),
        causal,
        codes_df,
    )


def save_forecaster(model: TreeModel, path: str) -> None:
    """Save the model as a new run. The previous model stays current until the write completes."""
    with new_run(model.nodes.sparkSession, path) as run_dir:
        write_model(model, run_dir)


def load_forecaster(spark: SparkSession, path: str) -> TreeModel:
    """Load the model from the latest completed run, or raise FileNotFoundError if it has none."""
    return read_model(spark, current_run(spark, path))
