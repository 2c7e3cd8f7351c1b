"""Intermediate results, materialised on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spokeflow.session import is_local
from spokeflow.settings import MAX_BROADCAST_BYTES
from spokeflow.sources import folders
from spokeflow.sources.tables import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ROW_OVERHEAD_BYTES, _SLOT_BYTES = 32, 8
_PART_ROW_GROUP_BYTES = 4 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spokeflow-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_for_join(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialise `df`, estimating its size in the same pass, and return it with a join hint.

    The hint is 'broadcast' if the size is within the broadcast limit, and 'merge' otherwise.
    """
    row_size_sql = f"{_ROW_OVERHEAD_BYTES}L + {_struct_size_sql(df.schema)}"
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"nvl(sum({row_size_sql}), 0) AS bytes"))
    )
    can_broadcast = observation.get["bytes"] <= MAX_BROADCAST_BYTES.of(df.sparkSession)
    return materialized_df, "broadcast" if can_broadcast else "merge"


def _struct_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL for a row or struct's size: a fixed slot per field plus variable-length data."""
    names = (f"{prefix}`{field.name.replace('`', '``')}`" for field in schema)
    size_exprs = (
        _value_size_sql(name, field.dataType) for name, field in zip(names, schema)
    )
    return " + ".join(size_exprs) or "0L"


def _value_size_sql(expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            payload_size_sql = f"octet_length({expr})"
        case StructType():
            payload_size_sql = _struct_size_sql(data_type, f"{expr}.")
        case ArrayType(elementType=item_type):
            payload_size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_value_size_sql('item', item_type)})"
        case MapType(keyType=key_type, valueType=item_type):
            entries_type = ArrayType(
                StructType().add("key", key_type).add("value", item_type)
            )
            return _value_size_sql(f"map_entries({expr})", entries_type)
        case _:
            return f"{_SLOT_BYTES}L"
    return f"{_SLOT_BYTES}L + nvl({payload_size_sql}, 0)"


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage with a Parquet round trip, which also gives the planner an accurate size."""
    path = new_folder(df.sparkSession, purpose)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Tracks a job's temporary tables so that they can be deleted when no longer needed."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._tables: list[tuple[DataFrame, str]] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Like `materialize_as_parquet`, but the result is readable only until it is cleaned up."""
        path = new_folder(self._spark, self._purpose)
        write_parquet(df, path)
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        self._tables.append((materialized_df, path))
        return materialized_df

    def keep_only(self, *tables_to_keep: DataFrame) -> None:
        """Delete every table in this scratch space except the given ones."""
        tracked_tables, self._tables = self._tables, []
        for df, path in tracked_tables:
            if any(df is table for table in tables_to_keep):
                self._tables.append((df, path))
            else:
                folders.remove_dir(self._spark, path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[ScratchSpace]:
    """Yield a `ScratchSpace` and delete all of its tables on exit."""
    scratch = ScratchSpace(spark, purpose)
    try:
        yield scratch
    finally:
        scratch.keep_only()


def write_partitions(df: DataFrame, partition_expr: Column) -> dict[int, str]:
    """Write Parquet partitioned by an integer expression; return paths keyed by ascending value.

    A job that processes partitions sequentially then scans its input once, not once per partition.
    Sorted input leaves a partition in one file, so row groups are kept small for parallel reads.
    """
    spark = df.sparkSession
    path = new_folder(spark, "parts")
    write_parquet(
        df.withColumn("part", partition_expr), path, ["part"], _PART_ROW_GROUP_BYTES
    )
    partition_dirs = [
        name for name in folders.list_dir(spark, path) if name.startswith("part=")
    ]
    return dict(
        sorted(
            (int(name.removeprefix("part=")), f"{path}/{name}")
            for name in partition_dirs
        )
    )


def split(df: DataFrame, partition_expr: Column) -> dict[int, DataFrame]:
    """Split `df` with `write_partitions` and return one DataFrame per partition value."""
    reader = df.sparkSession.read.schema(df.schema)
    return {
        key: reader.parquet(path)
        for key, path in write_partitions(df, partition_expr).items()
    }
