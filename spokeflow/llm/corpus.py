"""Load corpus tables from a directory with one `NAME.parquet` per table.

- `documents`: `doc_id`, `text`, and any other columns, such as `lang`, `source` and `n_chars`.
- `labels`: `doc_id` and `quality` (0 or 1) for a subset of the documents.
- `embeddings`: `vec_id` and `embedding`.
- `pages`: `page_id`, `url` and `html`.
- `conversations`: `conv_id`, `turn`, `role` and `text`.
"""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources import folders
from spokeflow.sources.tables import read_table

_MIN_BYTES_PER_TASK = 2 << 20
_TARGET_BYTES_PER_CORE = 4 << 20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning small ones across cores because text processing is CPU-heavy."""
    df = read_table(spark, data_dir, f"{table_name}.parquet")
    size_bytes = folders.size_in_bytes(spark, f"{data_dir}/{table_name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes < num_cores * _TARGET_BYTES_PER_CORE
        and len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions)
    return df
