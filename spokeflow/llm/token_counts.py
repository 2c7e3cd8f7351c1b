"""Count tokens per document in flat, unindexed token files.

Each file contains only little-endian token ids, with a separator after each document. Files are
split into blocks that are scanned for separators independently. A prefix scan over the blocks then
gives each block the number of preceding documents and the start offset of its first document.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.arrays import to_list_array
from spokeflow.llm.files import list_files, open_random_access
from spokeflow.session import get_parallelism
from spokeflow.sources.scratch import materialize_as_parquet

_BYTES_PER_TASK = 256 << 20
_BLOCKS_PER_SPAN = 1_024


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    token_bytes: int = 2,
    pattern: str = "*.bin",
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """Return `path`, 0-based `doc_no`, `start` and `n_tokens` per document in the matching files.

    Offsets and counts are in tokens. Counts exclude the separator, so consecutive separators
    produce an empty document. Tokens after a file's last separator form a document with `closed`
    set to false. A document may span multiple blocks, but not files. Empty files and folders
    produce no rows. Raises `ValueError` if a file's size is not a multiple of `token_bytes`.
    """
    dtype = np.dtype(f"<u{token_bytes}")
    if not 0 <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"{separator} is not an id of {token_bytes} bytes")

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                start = block["block"] * block_tokens
                size = min(block_tokens, block["tokens"] - start)
                with open_random_access(block["path"]) as file:
                    ids = np.frombuffer(
                        file.read_at(size * token_bytes, start * token_bytes), dtype
                    )
                ends = np.flatnonzero(ids == separator) + start
                if start + size == block["tokens"] and ids[-1] != separator:
                    ends = np.append(ends, block["tokens"])
                yield batch.slice(i, 1).append_column(
                    "ends", to_list_array(ends, [0, len(ends)])
                )

    blocks = _split_into_blocks(
        list_files(spark, folder, pattern), token_bytes, block_tokens
    )
    scanned = blocks.mapInArrow(
        find_document_ends, "path string, tokens long, block long, ends array<long>"
    )
    scanned = scanned.selectExpr("*", "size(ends) AS found", "array_max(ends) AS last")
    scanned = materialize_as_parquet(scanned.filter("found > 0"), "separators")
    return (
        scanned.join(_separator_prefix_scan(scanned), ["path", "block"])
        .selectExpr("*", "posexplode(ends) AS (place, end)")
        .withColumn("start", F.expr("if(place = 0, last_before, ends[place - 1]) + 1"))
        .selectExpr(
            "path",
            "found_before + place AS doc_no",
            "start",
            "end - start AS n_tokens",
            "end < tokens AS closed",
        )
    )


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Split files into blocks and repartition them evenly, regardless of file size skew."""
    misaligned_path = F.min(F.when(F.col("bytes") % token_bytes != 0, F.col("path")))
    total_bytes, misaligned_path = files.agg(F.sum("bytes"), misaligned_path).first()
    if misaligned_path:
        raise ValueError(
            f"{misaligned_path} does not hold whole tokens of {token_bytes} bytes"
        )
    n_partitions = max(
        get_parallelism(files.sparkSession), ceil((total_bytes or 0) / _BYTES_PER_TASK)
    )
    return (
        files.filter("bytes > 0")
        .selectExpr("path", f"bytes DIV {token_bytes} AS tokens")
        .selectExpr(
            "*", f"explode(sequence(0L, (tokens - 1) DIV {block_tokens})) AS block"
        )
        .repartition(n_partitions, "path", "block")
    )


def _separator_prefix_scan(blocks: DataFrame) -> DataFrame:
    """Compute the count and last offset of the separators preceding each block in its file.

    These are returned as `found_before` and `last_before` (-1 if there are none). The scan runs
    within spans of blocks and then across spans, so no task has to sort all the blocks of a file.
    """

    def build_prefix_aggregates(order_column: str, *partition_keys: str) -> list:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregates = {"found": F.sum("found"), "last": F.max("last")}
        return [
            agg.over(window).alias(f"{name}_{order_column}s")
            for name, agg in aggregates.items()
        ]

    blocks = blocks.withColumn("span", F.expr(f"block DIV {_BLOCKS_PER_SPAN}"))
    spans = blocks.groupBy("path", "span").agg(
        F.expr("sum(found) found"), F.expr("max(last) last")
    )
    return (
        blocks.select(
            "path", "span", "block", *build_prefix_aggregates("block", "path", "span")
        )
        .join(
            spans.select("path", "span", *build_prefix_aggregates("span", "path")),
            ["path", "span"],
        )
        .selectExpr(
            "path",
            "block",
            "nvl(found_spans, 0) + nvl(found_blocks, 0) AS found_before",
            "coalesce(last_blocks, last_spans, -1) AS last_before",
        )
    )
