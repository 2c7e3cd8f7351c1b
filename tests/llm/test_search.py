"""Tests comparing MaxScore top-k search with brute-force scoring."""

import math

import duckdb
import numpy as np
import pytest

from spokeflow.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from spokeflow.llm.search import Segment, choose_partition_count, quantize, search_top_k
from spokeflow.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "low, high, density",
    [(-30, 30, 1), (0, 2, 0.3), (-5, 0, 1), (-(2**27), 2**27, 0.5)],
)
def test_top_k_is_exact_across_shards_and_blocks(spark, low, high, density):
    rng = np.random.default_rng(1)
    matrix = rng.integers(low, high, (2_500, 24)) * (rng.random((2_500, 24)) < density)
    vectors = list(zip(rng.permutation(2_500).tolist(), matrix.tolist()))
    queries = [
        *vectors[:20],
        *((-vec_id - 1, [-x for x in v]) for vec_id, v in vectors[20:30]),
    ]
    result_df = search_top_k(
        *(create_local_df(spark, rows, VECTOR_SCHEMA) for rows in (queries, vectors)),
        7,
        1_300,
        16,
    )
    assert to_sorted_tuples(result_df) == brute_force_top_k(queries, vectors, 7)


def test_non_essential_postings_are_read_only_for_competitive_vectors():
    segment = Segment.of(np.arange(3), np.array([[100.0, 1], [0, 2], [90, 0]]))
    # Sentinel value: any score that includes this impact becomes infinite.
    segment.impacts[1, 1] = np.inf
    ids, scores = segment.above(np.array([1.0, 1]), 90)
    assert (ids.tolist(), scores.tolist()) == ([0], [101])


def test_breaks_ties_by_lowest_id_across_segments_and_batches(spark):
    rng = np.random.default_rng(2)
    matrix = rng.integers(-2, 3, (40_000, 3))
    matrix[::3] = 2
    # Each value is just outside the range of a narrower integer type (int8 or int16).
    matrix[[1, 20_000, 39_998], 0] = 128, -129, 2**15
    vectors = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    queries = [*vectors[:6], (-1, [0, 0, 0])]
    result_df = search_top_k(
        *(create_local_df(spark, rows, VECTOR_SCHEMA) for rows in (queries, vectors))
    )
    assert to_sorted_tuples(result_df) == brute_force_top_k(queries, vectors, 20)


def test_supports_queries_with_extra_dimensions_and_duplicate_ids(spark):
    vectors = [(1, [3]), (2, [-1, 4]), (3, [])]
    queries = [(9, [1, 1, 700]), (9, [1]), (9, [1, 0]), (8, [])]
    input_dfs = (
        create_local_df(spark, [*rows, (7, [5, None])], VECTOR_SCHEMA)
        for rows in (queries, vectors)
    )
    assert to_sorted_tuples(search_top_k(*input_dfs, 2, 1, 1)) == brute_force_top_k(
        queries, vectors, 2
    )


def test_partitions_scale_to_core_count_before_growing_to_max_size():
    counts = [
        choose_partition_count(row_count, 8, 10, 1_000)
        for row_count in (0, 25, 80, 8_000, 80_000)
    ]
    assert counts == [1, 3, 8, 8, 80]


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (1, [0.0, 0.0]),
        (2, [0.5]),
        (3, []),
        *[(4, [0.5, 0, 9])] * 2,
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf], [1e30]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0])]
    embeddings = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    vectors = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings, "vector")),
        "shard",
        "score",
        "query",
    )

    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert to_sorted_tuples(search_top_k(vectors, vectors)) == brute_force_top_k(
        quantized[:-1], quantized, 20
    )
    assert (
        search_top_k(vectors.limit(0), vectors).isEmpty()
        and search_top_k(vectors, vectors.limit(0)).isEmpty()
    )


def test_corpus_search_matches_reference_sql(spark, corpus):
    create_view_sql = f"CREATE VIEW embeddings AS FROM '{corpus}/embeddings.parquet';"
    expected = duckdb.connect().sql(create_view_sql + NEAREST_VECTORS_SQL).fetchall()
    assert expected and to_sorted_tuples(nearest_vectors(spark, corpus)) == sorted(
        expected
    )
