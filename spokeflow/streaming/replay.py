"""Replay historical data through a streaming job to backfill its tables before it goes live."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.sources import folders
from spokeflow.sources.scratch import new_folder
from spokeflow.sources.tables import write_parquet
from spokeflow.streaming.job import StreamJob

NUM_BATCHES = 3


def replay(df: DataFrame, num_batches: int = NUM_BATCHES) -> DataFrame:
    """Replay `df` as a stream of up to `num_batches` micro-batches, in no particular order."""
    spark = df.sparkSession
    path = new_folder(spark, "replay")
    write_parquet(
        df.withColumn("part", F.pmod(F.hash("*"), num_batches)), path, ["part"]
    )
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = spark.readStream.option(
        "maxFilesPerTrigger", max(1, math.ceil(num_files / num_batches))
    )
    return reader.schema(df.schema).parquet(path, recursiveFileLookup=True)


class LandingDirectory:
    """An initially empty streaming source directory that receives staged directories in order."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_folder(spark, "inbox")
        folders.make_dirs(spark, self.path)

    def feed(self, job: StreamJob, deliveries: Iterable[Sequence[str]]) -> DataFrame:
        """Move in and process each delivery's directories in turn, then return the job's result."""
        for delivery_index, staged_dirs in enumerate(deliveries):
            for dir_index, staged_dir in enumerate(staged_dirs):
                folders.move(
                    self._spark, staged_dir, f"{self.path}/{delivery_index}-{dir_index}"
                )
            job.catch_up()
        return job.result()
