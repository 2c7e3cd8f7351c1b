"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood, 1995).

Each dimension is a term, and a vector's component is its impact in that term's posting list.
For a given query, every term has an upper bound on its score contribution. The terms with the
smallest bounds, which together cannot reach the top-k threshold, are non-essential. Only essential
posting lists are traversed; the others are probed while a candidate can still enter the top k.

Vectors are hash-partitioned into shards, and each shard is indexed once using the smallest integer
dtype that fits. Queries are hash-partitioned into blocks. A task searches one shard for one block,
and the per-shard top-k results are merged. An index is shuffled once per block and a top-k list
once per shard, so shard and block sizes grow with the input, up to a task's memory limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.arrays import list_array_to_numpy
from spokeflow.session import get_parallelism

# A probe costs several times as much as a traversal step, so the combined bound of non-essential
# terms is capped at this fraction of the threshold, which leaves few candidates to probe.
_NON_ESSENTIAL_SHARE = 0.5
_TERMS_PER_PROBE = 8
_FIRST_SEGMENT, _LARGEST_SEGMENT = 512, 16_384
# Shards and blocks are not split below these row counts just to increase parallelism.
_SMALL_SHARD, _SMALL_BLOCK = 16_384, 1_024
_SHARD_COMPONENTS = 1 << 24
_BLOCK_COMPONENTS = 1 << 21
_TASKS_PER_CORE = 2
_INDEX_SCHEMA = "shard long, start long, ids binary, impacts binary, impact_type string"


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to a `vector` of floor(scale * x).

    Drops vectors that are null, contain a null or non-finite component, or are large enough that
    a score could overflow 64 bits.
    """
    component_bound = (
        f"(double(array_max(transform(embedding, x -> abs(x)))) * {scale} + 1)"
    )
    return embeddings.filter(
        f"""forall(embedding, x -> x IS NOT NULL)
            AND (size(embedding) = 0 OR size(embedding) * pow({component_bound}, 2) < pow(2, 61))"""
    ).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


@dataclass(frozen=True)
class Segment:
    """An inverted index segment. Posting lists are dense, as embeddings have nearly every term."""

    ids: np.ndarray
    impacts: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Segment":
        """Build a segment from a matrix with one vector per row."""
        bounds = vectors.max(axis=0, initial=0), vectors.min(axis=0, initial=0)
        return cls(ids, np.ascontiguousarray(vectors.T), *bounds)

    def above(
        self, query: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the vectors that score above the threshold."""
        bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(bounds[terms])]
        cumulative_bounds = np.cumulative_sum(bounds[terms], include_initial=True)
        n_remaining = int(
            np.searchsorted(
                cumulative_bounds[1:], _NON_ESSENTIAL_SHARE * threshold, side="right"
            )
        )

        essential_terms = terms[n_remaining:]
        scores = query[essential_terms] @ self.impacts[essential_terms]
        candidates = np.flatnonzero(scores > threshold - cumulative_bounds[n_remaining])
        scores = scores[candidates]
        while n_remaining and len(candidates):
            probe_terms = terms[max(n_remaining - _TERMS_PER_PROBE, 0) : n_remaining]
            n_remaining -= len(probe_terms)
            scores += (
                query[probe_terms] @ self.impacts[probe_terms[:, None], candidates]
            )
            is_competitive = scores > threshold - cumulative_bounds[n_remaining]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return self.ids[candidates], scores


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    shard_rows: int = 262_144,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the top k `vectors` for each query. Both inputs need `vec_id` and an integer `vector`.

    The output has `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller id,
    and a query with fewer than k candidates returns fewer rows. Vectors with the query's own id
    are excluded. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate candidates are each ranked, identical queries are deduplicated, and
    different vectors that share a query id are searched separately. Other columns are ignored.

    A task holds up to about `shard_rows` vectors and `block_rows` queries, or fewer if the vectors
    are high-dimensional.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    queries = _filter_valid_vectors(queries).distinct()
    vectors = _filter_valid_vectors(vectors)
    n_tasks = _TASKS_PER_CORE * get_parallelism(vectors.sparkSession)
    (n_vectors, dim), (n_queries, query_dim) = _count_and_max_dimension(
        vectors
    ), _count_and_max_dimension(queries)
    shard_rows = min(shard_rows, _SHARD_COMPONENTS / dim)
    block_rows = min(block_rows, _BLOCK_COMPONENTS / max(dim, query_dim, k))
    n_shards = choose_partition_count(n_vectors, n_tasks, _SMALL_SHARD, shard_rows)
    n_blocks = choose_partition_count(
        n_queries, n_tasks / n_shards, _SMALL_BLOCK, block_rows
    )

    index = _build_index(vectors, dim, n_shards)
    index = index.selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS block")
    replicated_queries = queries.withColumn(
        "query", F.xxhash64("vec_id", "vector")
    ).selectExpr(
        "vec_id AS query_id",
        "vector AS weights",
        "query",
        f"explode(sequence(0L, {n_shards - 1})) AS shard",
        f"pmod(query, {n_blocks}) AS block",
    )
    shard_results = (
        index.groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, dim, k),
            "query_id long, query long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = shard_results.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {k}"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def choose_partition_count(
    n_rows: int, target_count: float, min_rows: float, max_rows: float
) -> int:
    """Adjust `target_count` so that partitions hold roughly `min_rows` to `max_rows` rows."""
    return ceil(max(min(target_count, n_rows / min_rows), n_rows / max(max_rows, 1), 1))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _count_and_max_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension (at least 1)."""
    return df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()


def _build_index(vectors: DataFrame, dim: int, n_shards: int) -> DataFrame:
    """Build one index row per segment. Within a shard, ids ascend in `start` order."""

    def build_segments(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = [
            (batch["vec_id"].to_numpy(), _to_matrix(batch["vector"], dim))
            for batch in batches
        ]
        ids, matrix = map(np.concatenate, zip(*parts))
        order = np.argsort(ids)
        for start, end in _segment_ranges(len(ids)):
            yield pa.record_batch(
                {
                    "shard": [key[0].as_py()],
                    "start": [start],
                    "ids": [ids[order[start:end]].tobytes()],
                    "impacts": [matrix[order[start:end]].T.tobytes()],
                    "impact_type": [matrix.dtype.str],
                }
            )

    # Salt the hash with the partition id so that heavily duplicated rows also spread across shards.
    shard_expr = (
        f"pmod(xxhash64(vec_id, vector, spark_partition_id()), {n_shards}) AS shard"
    )
    return (
        vectors.selectExpr("*", shard_expr)
        .groupBy("shard")
        .applyInArrow(build_segments, _INDEX_SCHEMA)
    )


def _segment_ranges(n_rows: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of increasing size, so small segments set a threshold to prune larger ones."""
    start, size = 0, _FIRST_SEGMENT
    while start < n_rows:
        yield start, start + size
        start = start + size
        size = min(size * 6, _LARGEST_SEGMENT)


def _search_shard(index: pa.Table, block: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's top k in a shard, unpacking one segment at a time for all queries."""
    queries = _to_matrix(block["weights"], dim)
    query_ids = block["query_id"].to_numpy()
    empty = np.zeros(0, np.int64)
    ids = [empty] * len(block)
    scores = [empty] * len(block)
    # Ids ascend across segments, so a later vector loses ties and must exceed the k-th score.
    for segment in _unpack_segments(index, dim, _max_abs(queries)):
        for i, query in enumerate(queries.astype(segment.impacts.dtype)):
            new_ids, new_scores = segment.above(
                query, scores[i][-1] if len(ids[i]) == k else -np.inf
            )
            is_not_self = new_ids != query_ids[i]
            merged_scores = np.concatenate(
                [scores[i], new_scores[is_not_self].astype(np.int64)]
            )
            top_k = np.argsort(-merged_scores, kind="stable")[:k]
            ids[i], scores[i] = (
                np.concatenate([ids[i], new_ids[is_not_self]])[top_k],
                merged_scores[top_k],
            )
    query_indices = np.repeat(
        np.arange(len(block)), [len(result_ids) for result_ids in ids] or 0
    )
    results = block.select(["query_id", "query"]).take(query_indices)
    results = results.append_column("vec_id", pa.array(np.concatenate([empty, *ids])))
    return results.append_column("score", pa.array(np.concatenate([empty, *scores])))


def _unpack_segments(index: pa.Table, dim: int, max_weight: int) -> Iterator[Segment]:
    """Yield the segments in order, each cast to the fastest dtype that keeps its scores exact."""
    for i in np.argsort(index["start"].to_numpy()):
        (row,) = index.slice(i, 1).to_pylist()
        impacts = np.frombuffer(row["impacts"], row["impact_type"]).reshape(dim, -1)
        score_bound = dim * max_weight * _max_abs(impacts)
        dtype = (
            np.float32
            if score_bound < 1 << 23
            else np.float64 if score_bound < 1 << 52 else np.int64
        )
        yield Segment.of(np.frombuffer(row["ids"], np.int64), impacts.astype(dtype).T)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix of `dim` columns in the smallest dtype that fits.

    Query terms beyond the index dimension have no postings, so they are truncated.
    """
    values, offsets = list_array_to_numpy(vectors)
    lengths = np.diff(offsets)
    value_mask = np.arange(lengths.max(initial=dim)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.min_scalar_type(-_max_abs(values) - 1))
    matrix[value_mask] = values
    return matrix[:, :dim]


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))
