"""Shuffle large numbers of small (owner id, 32-bit value) entries by packing them into rows.

Each mapper emits one packed row, or parcel, per shard. At very high shard counts a parcel would
hold a single entry, so the shuffle runs in two stages. Each intermediate relay collects entries
for a span of sqrt(shards) adjacent shards from a subset of the mappers and repacks them. This
keeps parcels densely packed in both stages.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    to_binary_array,
    binary_array_to_numpy,
    offsets_to_row_indices,
    run_start_mask,
)
from spokeflow.settings import SizeLimit

PARCEL_SCHEMA = "shard int, owners binary, payload binary, places binary"
MAX_DIRECT_SHARDS = SizeLimit("spark.spokeflow.jaccardDirectShards", 8_192)
_MAX_TASKS = 1 << 17
_RELAY_BYTES = 16 << 20

# Reduces (keys, owners) to fewer entries. Each key is `shard << 32 | value`.
Combiner = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Route:
    """A shuffle plan: the number of `shards` and the `span` of shards per map-side parcel."""

    shards: int
    span: int

    @classmethod
    def to(cls, spark: SparkSession, num_shards: int) -> "Route":
        """Plan a direct shuffle, or a two-stage one if there are too many shards to fill parcels."""
        return cls(
            num_shards,
            (
                1
                if num_shards <= MAX_DIRECT_SHARDS.of(spark)
                else isqrt(num_shards - 1) + 1
            ),
        )

    @property
    def tasks(self) -> int:
        """The number of tasks: one per shard, capped at the per-stage limit."""
        return min(self.shards, _MAX_TASKS)

    def pack(
        self, hashes: np.ndarray, owners: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries into parcels, sharding on the high 32 bits of each hash."""
        return _pack_entries(
            (hashes >> 32) % np.uint64(self.shards), owners, values, self.span
        )

    def deliver(
        self, parcels_df: DataFrame, combiner: Combiner | None = None
    ) -> DataFrame:
        """Repack entries into single-shard parcels, applying `combiner` in the relays if given."""
        if self.span == 1:
            return parcels_df

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches):
                entries = _shard_value_keys(batch), unpack_owners(batch)
                keys, owners = combiner(*entries) if combiner else entries
                yield _pack_entries(keys >> 32, owners, keys, span=1)

        return (
            parcels_df.withColumn(
                "relay", F.col("shard") + F.spark_partition_id() % self.span
            )
            .repartitionById(self.tasks, "relay")
            .groupBy("relay")
            .applyInArrow(repack, PARCEL_SCHEMA)
        )


def unpack_owners(parcels: pa.RecordBatch) -> np.ndarray:
    """Return the owner id of each entry in a batch of parcels."""
    decompress = zstandard.ZstdDecompressor().decompress
    deltas = (
        np.frombuffer(decompress(row), np.int64)
        for row in parcels["owners"].to_pylist()
    )
    return np.concatenate([np.cumsum(row) for row in deltas])


def unpack_values(parcels: pa.RecordBatch) -> np.ndarray:
    """Return the value of each entry in a batch of parcels."""
    return binary_array_to_numpy(parcels["payload"])[0].view(np.uint32)


def _pack_entries(
    shard_ids: np.ndarray, owners: np.ndarray, values: np.ndarray, span: int
) -> pa.RecordBatch:
    """Pack one row per span. Adjacent owner ids are equal or close, so deltas compress well."""
    span_ids = shard_ids // span
    span_ids = span_ids.astype(np.min_scalar_type(span_ids.max(initial=0)))
    order = np.argsort(span_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(span_ids[order]))
    offsets = np.append(starts, len(order))
    owners = owners[order]
    deltas = np.diff(owners, prepend=0)
    deltas[starts] = owners[starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    packed_owners = [
        compress(deltas[start:end].tobytes()) for start, end in zip(starts, offsets[1:])
    ]
    shard_offsets = pa.nulls(len(starts), pa.binary())
    if span > 1:
        shard_offsets = to_binary_array(
            (shard_ids[order] % span).astype(np.uint16), offsets
        )
    return pa.record_batch(
        {
            "shard": span_ids[order[starts]].astype(np.int32) * span,
            "owners": pa.array(packed_owners, pa.binary()),
            "payload": to_binary_array(values.astype(np.uint32)[order], offsets),
            "places": shard_offsets,
        }
    )


def _shard_value_keys(parcels: pa.RecordBatch) -> np.ndarray:
    shard_offsets, byte_offsets = binary_array_to_numpy(parcels["places"])
    shard_offsets = shard_offsets.view(np.uint16)
    shard_ids = (
        parcels["shard"].to_numpy()[
            offsets_to_row_indices(byte_offsets // shard_offsets.itemsize)
        ]
        + shard_offsets
    )
    return shard_ids.astype(np.uint64) << 32 | unpack_values(parcels)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches until they are just large enough to fill new parcels."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _RELAY_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
