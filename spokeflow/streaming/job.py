"""Helpers to start, resume and drain streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeflow.session import defaults, get_parallelism
from spokeflow.sources.batches import BatchTable, KeyedTable

# State never expires, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its sink, and a `result` callable that reads the output so far."""

    rows: DataFrame
    path: str
    sink: Callable[[DataStreamWriter], DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing `trigger_options` to `DataStreamWriter.trigger`."""
        writer = self.sink(self.rows.writeStream)
        writer.option("checkpointLocation", f"{self.path}/checkpoint")
        if trigger_options:
            writer.trigger(**trigger_options)
        spark = self.rows.sparkSession
        shuffle_conf = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
        with defaults(spark, _STATE_STORE_CONF | shuffle_conf):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def drain(self) -> DataFrame:
        """Process all available input and return the stored result."""
        self.catch_up()
        return self.result()


def create_foreach_batch_job(
    stream_df: DataFrame,
    path: str,
    write_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that passes new or updated rows to `write_batch`, which must be idempotent."""
    return StreamJob(
        stream_df,
        path,
        lambda w: w.outputMode("update").foreachBatch(write_batch),
        read_result,
    )


def create_upsert_job(stream_df: DataFrame, path: str, keys: list[str]) -> StreamJob:
    """Create a job that keeps a table in sync with a streaming aggregate by upserting changes."""
    table = KeyedTable(stream_df.sparkSession, f"{path}/table", stream_df.schema, keys)
    return _create_aggregate_job(stream_df, path, table, table.upsert)


def create_append_job(stream_df: DataFrame, path: str) -> StreamJob:
    """Create a job that appends each micro-batch of a stateful stream's output to a table."""
    table = BatchTable(stream_df.sparkSession, f"{path}/table", stream_df.schema)
    return _create_aggregate_job(stream_df, path, table, table.append)


def _create_aggregate_job(
    stream_df: DataFrame,
    path: str,
    table: BatchTable | KeyedTable,
    write_batch: Callable[[int, DataFrame], None],
) -> StreamJob:
    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches:
            # Already written before a restart, but it must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_id, batch_df)

    return create_foreach_batch_job(stream_df, path, write_idempotently, table.read)
