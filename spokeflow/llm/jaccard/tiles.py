"""Verify candidates in bounded-size tiles without materializing the candidate pairs.

Sets that share a signature are grouped by `pivot`, the most central set with that signature.
All signatures with the same pivot form one neighbourhood, which keeps replication low however many
signatures a set has. Large neighbourhoods are split into blocks. Each tile compares two blocks, or
one block with itself, using binary matrix multiplication.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import offsets_to_row_indices, list_array_to_numpy
from spokeflow.llm.jaccard.shingles import SimilarityConfig
from spokeflow.scaling.joins import Lookup, join_lookup
from spokeflow.session import get_parallelism
from spokeflow.settings import SizeLimit

MAX_SETS_PER_BLOCK = SizeLimit("spark.spokeflow.jaccardBlockSets", 256)
_SHINGLES_PER_BLOCK = 1_000_000
_MATRIX_COLUMNS = 4_096


def build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build a self-comparison tile per block, adding the pivot to each to connect the blocks."""
    block_counts = (
        members.groupBy("pivot").agg(_blocks_needed(members)).filter("blocks > 1")
    )
    blocks = join_lookup(members, block_counts, ["pivot"], "left").select(
        "pivot", "set_no", _block_id()
    )
    with_pivots = blocks.union(blocks.select("pivot", "pivot", "block")).distinct()
    return with_pivots.selectExpr(
        "set_no", "array(pivot, block) AS tile", "true AS first"
    )


def build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for all pairs in a neighbourhood, except within large connected components.

    Members with the same `root` form a component. Each component larger than one block becomes a
    separate group (`crowd`) with its own blocks, and the remaining members share one more group.
    Groups are paired first, then expanded into block pairs.
    """
    large_components = (
        members.groupBy("pivot", "root")
        .agg(_blocks_needed(members))
        .filter("blocks > 1")
    )
    members = join_lookup(
        members, large_components, ["pivot", "root"], "left"
    ).selectExpr(
        "set_no",
        "size",
        "pivot",
        "if(blocks IS NULL, array(pivot), array(pivot, root)) AS crowd",
    )
    groups = Lookup.of(members.groupBy("pivot", "crowd").agg(_blocks_needed(members)))
    block_assignments = groups.join(members, ["pivot", "crowd"]).select(
        "set_no", "crowd", _block_id()
    )

    explode_range_sql = "explode(sequence({}, {} - 1))"
    block_pairs = (
        groups.rows.join(
            groups.rows.toDF("pivot", "other_crowd", "other_blocks"), "pivot"
        )
        .filter("crowd < other_crowd OR size(other_crowd) = 1 AND crowd = other_crowd")
        .withColumn("block", F.expr(explode_range_sql.format("0L", "blocks")))
        .repartition(
            get_parallelism(members.sparkSession), "crowd", "other_crowd", "block"
        )
        .withColumn("start", F.expr("if(crowd = other_crowd, block, 0L)"))
        .withColumn(
            "other_block", F.expr(explode_range_sql.format("start", "other_blocks"))
        )
    )
    tile_sides = block_pairs.selectExpr(
        "concat(crowd, other_crowd, array(block, other_block))",
        "crowd = other_crowd AND block = other_block",
        "stack(2, crowd, block, true, other_crowd, other_block, false)",
    )
    tile_sides = tile_sides.toDF("tile", "alone", "crowd", "block", "first").filter(
        "first OR NOT alone"
    )
    return tile_sides.join(block_assignments, ["crowd", "block"]).select(
        "set_no", "tile", "first"
    )


def find_multi_block_pivots(members: DataFrame) -> DataFrame:
    """Return the pivots whose neighbourhood needs more than one block."""
    block_counts = members.groupBy("pivot").agg(_blocks_needed(members))
    return block_counts.filter("blocks > 1").select("pivot")


def verify_candidates(
    tiles: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    output_mode: Literal["forest", "pairs"],
) -> DataFrame:
    """Return edges (`node`, `other`) between the `doc_id`s of similar sets.

    Mode "pairs" returns every edge, and "forest" returns a spanning forest of each tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        src, dst = _find_similar_pairs(tile, config)
        if output_mode == "forest":
            src, dst = _spanning_edges(src, dst, len(doc_ids))
        return pa.table({"node": doc_ids[src], "other": doc_ids[dst]})

    with_shingles = tiles.join(sets.select("set_no", "doc_id", "shingles"), "set_no")
    return (
        with_shingles.drop("set_no")
        .groupBy("tile")
        .applyInArrow(verify_tile, "node long, other long")
    )


def _blocks_needed(members: DataFrame) -> Column:
    blocks_by_set_count = F.count("*") / MAX_SETS_PER_BLOCK.of(members.sparkSession)
    return F.ceil(
        F.greatest(blocks_by_set_count, F.sum("size") / _SHINGLES_PER_BLOCK)
    ).alias("blocks")


def _block_id() -> Column:
    return F.expr("pmod(xxhash64(set_no), nvl(blocks, 1)) AS block")


def _find_similar_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of similar pairs across a tile's two blocks, or within its only block."""
    shingles, offsets = list_array_to_numpy(tile["shingles"])
    sizes = np.diff(offsets)
    is_first = tile["first"].to_numpy()
    left = np.flatnonzero(is_first)
    right = np.flatnonzero(is_first if is_first.all() else ~is_first)

    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    rows = offsets_to_row_indices(offsets)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, is_shared.sum() - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    left_idx, right_idx = np.nonzero(
        config.links(intersection_sizes, sizes[left, None] + sizes[right])
    )
    return left[left_idx], right[right_idx]


def _spanning_edges(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the lowest index in its component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return non_roots, roots[non_roots]
