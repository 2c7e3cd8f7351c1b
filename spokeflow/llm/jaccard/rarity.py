"""Count each document's exclusive shingles, meaning those that appear in no other document.

These are the rarest tokens, so they sort first in every prefix and never produce a signature.
Most documents have enough of them to fill the entire prefix and are pruned from the join here.

Every shingle in the corpus is shuffled, so they are packed with `parcels` at four bytes each.
A hash collision only makes a shingle look shared, which can retain an extra candidate but never
prunes a true match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeflow.llm.arrays import mix_hashes, offsets_to_row_indices, run_start_mask
from spokeflow.llm.jaccard.parcels import (
    PARCEL_SCHEMA,
    Route,
    unpack_owners,
    unpack_values,
)
from spokeflow.llm.jaccard.shingles import SimilarityConfig
from spokeflow.llm.texts import map_slices
from spokeflow.session import get_parallelism

_SHINGLES_PER_SHARD = 1_000_000
_DOCUMENTS_PER_SHARD = 8_000
_ENTRIES_BETWEEN_MERGES = 3_000_000
# Sentinel owner for shingles found in multiple rows. A document with this id is never pruned.
_SHARED = np.iinfo(np.int64).min
_TOTALS = pa.schema({"doc_id": pa.int64(), "private": pa.int64()})


def count_exclusive_shingles(
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    total_rows: int,
    total_shingles: int,
) -> DataFrame:
    """Count the shingles found in no other row (`private`) per `doc_id`, omitting zero counts.

    The two totals set the shard counts, so the work per task does not grow with the corpus.
    """
    spark = texts_df.sparkSession
    shingle_route = Route.to(
        spark, max(get_parallelism(spark), total_shingles // _SHINGLES_PER_SHARD)
    )
    owner_route = Route.to(
        spark, max(get_parallelism(spark), total_rows // _DOCUMENTS_PER_SHARD)
    )

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = similarity.sets_of(batch["text"])
            shingles, owners = _merge(
                shingles, batch["doc_id"].to_numpy()[offsets_to_row_indices(offsets)]
            )
            yield shingle_route.pack(shingles, owners, shingles)

    def count_exclusive_in_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        owners, counts = np.unique(
            _exclusive_shingle_owners(batches), return_counts=True
        )
        yield owner_route.pack(mix_hashes(owners.view(np.uint64)), owners, counts)

    partial_counts_df = (
        shingle_route.deliver(
            map_slices(texts_df, pack_shingles, PARCEL_SCHEMA), _merge
        )
        .repartitionById(shingle_route.tasks, "shard")
        .groupBy("shard")
        .applyInArrow(count_exclusive_in_shard, PARCEL_SCHEMA)
    )
    grouped_counts = owner_route.deliver(partial_counts_df).groupBy("shard")
    return grouped_counts.applyInArrow(
        _sum_counts_by_owner, "doc_id long, private long"
    )


def _exclusive_shingle_owners(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return the owner of each exclusive shingle in a shard, merging duplicates incrementally."""
    shingles, owners, num_unmerged = [], [], 0
    for batch in batches:
        shingles.append(unpack_values(batch))
        owners.append(unpack_owners(batch))
        num_unmerged += len(owners[-1])
        if num_unmerged > _ENTRIES_BETWEEN_MERGES:
            merged = _merge(np.concatenate(shingles), np.concatenate(owners))
            shingles = [merged[0]]
            owners = [merged[1]]
            num_unmerged = 0
    owners = _merge(np.concatenate(shingles), np.concatenate(owners))[1]
    return owners[owners != _SHARED]


def _sum_counts_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts incrementally, keeping one row per owner in memory regardless of text length."""
    totals = _TOTALS.empty_table()
    for batch in batches:
        counts = pa.table(
            [unpack_owners(batch), unpack_values(batch).astype(np.int64)],
            schema=_TOTALS,
        )
        grouped = pa.concat_tables([totals, counts]).group_by(
            "doc_id", use_threads=False
        )
        totals = grouped.aggregate([("private", "sum")]).rename_columns(
            {"private_sum": "private"}
        )
    yield from totals.to_batches()


def _merge(shingles: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles, preserving input order. Repeated shingles get the owner `_SHARED`."""
    order = np.argsort(shingles)
    duplicate_indices = np.flatnonzero(~run_start_mask(shingles[order]))
    owners = owners.copy()
    keep_mask = np.ones(len(order), bool)
    owners[order[duplicate_indices - 1]] = _SHARED
    keep_mask[order[duplicate_indices]] = False
    return shingles[keep_mask], owners[keep_mask]
