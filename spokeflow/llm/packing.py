"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its squared
piece lengths). Pieces are processed in descending order of length, and each is assigned to the
best-fitting sequence across all three dimensions.

Pieces of equal length are interchangeable, as are sequences with the same piece lengths. Placement
is therefore planned once per length from a histogram whose size is independent of the corpus, and
each piece is assigned by its rank among pieces of that length. The result is equivalent to a global
best-fit-decreasing pass, with no loss of packing efficiency at partition boundaries.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import isqrt
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import row_hash
from spokeflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from spokeflow.llm.bpe import Vocabulary, broadcast_tokenizer
from spokeflow.llm.texts import map_slices, sanitize_text
from spokeflow.sources.scratch import materialize_as_parquet
from spokeflow.sources.tables import create_local_df


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic for choosing the best-fitting sequence.

    Demands and residuals are normalized by capacity. The `norm` rule minimizes the weighted norm
    of the residual after placement. The `dot` rule minimizes the weighted dot product of that
    residual and the piece's demand, favouring a tight fit in the dimensions where demand is
    highest. `weights` apply to tokens, documents and attention, in that order.
    """

    tokens: int = 2048
    documents: int = 512
    attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    def __post_init__(self):
        if (
            min(self.capacity) < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(f"not a usable packing: {self}")

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The (tokens, documents, attention) limits. Attention defaults to `tokens` squared."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, isqrt(self.capacity[2]))

    def misfit(self, demand: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Return the cost of placing a piece in each sequence, or infinity if it does not fit."""
        remaining = (residuals - demand) / self.capacity
        multiplier = remaining if self.rule == "norm" else demand / self.capacity
        return np.where(
            (remaining >= 0).all(axis=1),
            (remaining * multiplier) @ self.weights,
            np.inf,
        )


class SequenceBatch(NamedTuple):
    """A run of `count` consecutive sequences with the same `residual`, starting at id `first`."""

    first: int
    count: int
    residual: tuple[int, int, int]


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences.

    Starts at the piece ranked `first_rank` and places `each` pieces per sequence.
    """

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    first_offset: int


def plan_placements(
    histogram: Mapping[int, int], config: PackingConfig
) -> list[Placement]:
    """Plan placements from a histogram of piece lengths using vector best-fit-decreasing.

    Adding a piece only improves a sequence's fit for the next piece of the same length, so the
    best sequence is filled as far as possible, followed by the identical sequences in its batch.
    """
    batches: list[SequenceBatch] = []
    placements: list[Placement] = []
    num_sequences = 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        demand = np.array([length, 1, length * length])
        costs = config.misfit(
            demand, np.reshape([batch.residual for batch in batches], (-1, 3))
        )
        candidates = np.argsort(costs, kind="stable")[
            : np.isfinite(costs).sum()
        ].tolist()
        num_placed = 0
        while num_placed < num_pieces:
            if candidates:
                index = candidates.pop(0)
            else:
                max_per_sequence = int(min(config.capacity // demand))
                batches.append(
                    SequenceBatch(
                        num_sequences,
                        -((num_placed - num_pieces) // max_per_sequence),
                        config.capacity,
                    )
                )
                index = len(batches) - 1
                num_sequences = num_sequences + batches[-1].count
            while num_placed < num_pieces and batches[index].count:
                first, count, residual = batches[index]
                per_sequence = min(
                    int(min(residual // demand)), num_pieces - num_placed
                )
                num_used = min(count, (num_pieces - num_placed) // per_sequence)
                offset = config.tokens - residual[0]
                placements.append(
                    Placement(
                        length,
                        num_placed,
                        num_used * per_sequence,
                        per_sequence,
                        first,
                        offset,
                    )
                )
                batches[index] = SequenceBatch(
                    first + num_used, count - num_used, residual
                )
                batches.append(
                    SequenceBatch(
                        first,
                        num_used,
                        tuple((residual - per_sequence * demand).tolist()),
                    )
                )
                num_placed += num_used * per_sequence
        batches = [
            batch for batch in batches if batch.count and min(batch.residual) > 0
        ]
    return placements


def tokenize_and_split(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it only if too long for one sequence.

    Output columns are `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). The first piece holds the remainder, so only it can be short.
    A null or empty text yields one piece containing only the EOS token. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    get_tokenizer = broadcast_tokenizer(documents.sparkSession, vocabulary)
    max_length = config.longest_piece

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = get_tokenizer().encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
            num_full_pieces, remainders = np.divmod(np.diff(offsets), max_length)
            piece_offsets = lengths_to_offsets(num_full_pieces + 1)
            row_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            lengths = np.where(
                piece_indices == 0, remainders[row_indices] + 1, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": remainders[row_indices]
                    + 1
                    + piece_indices * max_length
                    - lengths,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return map_slices(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Pack rows by `length`, assigning each a 0-based `sequence_id` and an `offset` within it.

    Offsets leave no gaps. Pieces of equal length are ordered by row hash, which mixes sources and
    is independent of partitioning. Duplicate rows are placed separately. Pieces whose length is
    null, below 1 or above `longest_piece` are kept with a null `sequence_id` and `offset`. Existing
    columns with those two names are replaced, and all other columns pass through.
    """
    spark = pieces.sparkSession
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    is_valid_length = F.col("length").between(1, config.longest_piece)
    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    nested_df = pieces.select(
        F.struct("*"),
        row_hash(pieces),
        F.when(is_valid_length, pieces.length).otherwise(0),
    )
    nested_df = nested_df.toDF("row", "hash", "length")
    histogram = dict(nested_df.groupBy("length").count().collect())
    plan = plan_placements(
        {length: n for length, n in histogram.items() if length}, config
    )
    # Each placement finishes a length or further fills a batch, so capacities bound the plan size.
    plan = create_local_df(
        spark, plan, ", ".join(f"{name} long" for name in Placement._fields)
    )

    join_condition = F.expr(
        "length = placed_length AND rank - first_rank BETWEEN 0 AND pieces - 1"
    )
    return (
        _rank_within_length(nested_df, histogram)
        .join(
            F.broadcast(plan.withColumnRenamed("length", "placed_length")),
            join_condition,
            "left",
        )
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each row a 0-based rank among the n rows of the same length.

    Uses sqrt(n) shards per length to limit each window partition to about sqrt(n) rows.
    """
    shard_counts = [
        isqrt(histogram.get(length, 1))
        for length in range(max(histogram, default=0) + 1)
    ]
    shard_count_sql = f"array({', '.join(map(str, shard_counts))})[length]"
    df = df.withColumn("shard", F.expr(f"pmod(hash, {shard_count_sql})"))
    shard_offsets = (
        df.groupBy("length", "shard")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY length ORDER BY shard) - count AS before",
        )
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("hash")
    )
    return (
        df.withColumn("place", rank_in_shard)
        .join(shard_offsets, ["length", "shard"])
        .selectExpr("row", "length", "before + place - 1 AS rank")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence with its `doc_ids`, `lengths` and concatenated `ids`."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
