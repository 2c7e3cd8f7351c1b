"""Read and write named Parquet tables under a root directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.session import defaults

# Spark's default INT96 timestamps have no statistics, so time filters could not skip row groups.
_PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    row_group_bytes: int | None = None,
) -> None:
    """Overwrite `path` with `df` as Parquet, without repartitioning."""
    with defaults(df.sparkSession, _PARQUET_CONF):
        writer = df.write
        if row_group_bytes:
            writer.option("parquet.block.size", row_group_bytes)
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def read_table(
    spark: SparkSession, root: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. Passing `schema` skips schema inference and supports tables with no files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/{name}")


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> int:
    """Overwrite a table and return the number of rows written. `sort_by` sorts within each file.

    Partitioned output is rebalanced first: small partitions get one file, large ones many tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    observation = Observation()
    write_parquet(
        df.observe(observation, F.count("*").alias("rows")),
        f"{root}/{name}",
        partition_by,
    )
    return observation.get["rows"]


def write_and_read_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite a table and read it back."""
    write_parquet(df, f"{root}/{name}")
    return read_table(df.sparkSession, root, name, df.schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted centres, without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
