"""Test vector best-fit packing against a sequential reference, and full-corpus layouts."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokeflow.llm.bpe import resolve_tokenizer_path
from spokeflow.llm.packing import (
    PackingConfig,
    pack,
    plan_placements,
    assemble_sequences,
)
from spokeflow.llm.queries import (
    TRAINING_VOCABULARY,
    packing_layout,
    build_training_pieces,
)
from spokeflow.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def pack_sequentially(lengths: list[int], config: PackingConfig) -> list[list[int]]:
    bins: list[list[int]] = []

    def compute_placement_cost(bin_items: list[int], length: int) -> float:
        used = (
            sum(bin_items) + length,
            len(bin_items) + 1,
            sum(n * n for n in bin_items) + length**2,
        )
        residual = [
            (limit - amount) / limit for amount, limit in zip(used, config.capacity)
        ]
        demand = [
            amount / limit
            for amount, limit in zip((length, 1, length**2), config.capacity)
        ]
        terms = zip(
            config.weights, residual, residual if config.rule == "norm" else demand
        )
        return sum(w * a * b for w, a, b in terms) if min(residual) >= 0 else np.inf

    for length in sorted(lengths, reverse=True):
        best_bin = min(
            bins,
            key=lambda bin_items: compute_placement_cost(bin_items, length),
            default=None,
        )
        if best_bin is None or compute_placement_cost(best_bin, length) == np.inf:
            bins.append(best_bin := [])
        best_bin.append(length)
    return bins


def get_packed_lengths(placements: list[tuple]) -> list[list[int]]:
    """Group lengths by sequence from sorted (sequence, offset, length) rows, asserting no gaps."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in placements:
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    assert list(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    return list(lengths_by_sequence.values())


@pytest.fixture(scope="module")
def expected_pieces():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_VOCABULARY))
    tokenizer.encode_special_tokens = True

    def tokenize_and_split(doc_id: int | None, text: str | None) -> list[tuple]:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(ids, range((len(ids) - 1) % 2048 + 1, len(ids), 2048))
        starts = accumulate(map(len, pieces), initial=0)
        return [
            (doc_id, n, next(starts), len(ids), ids.tobytes())
            for n, ids in enumerate(pieces)
        ]

    return tokenize_and_split


@pytest.mark.parametrize("seed", range(30))
def test_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    limits = rng.choice([2, 5, 64]), rng.choice([None, 900, 1_500])
    config = PackingConfig(
        64, *limits, rng.choice(["norm", "dot"]), (1, rng.random(), rng.random())
    )
    sizes = rng.sample(range(1, config.longest_piece + 1), rng.choice([3, 25]))
    lengths = rng.choices(sizes, k=200)
    placements = [
        (
            p.first_sequence + rank // p.each,
            p.first_offset + rank % p.each * p.length,
            p.length,
        )
        for p in plan_placements(Counter(lengths), config)
        for rank in range(p.pieces)
    ]
    loads = [
        sorted(
            (sum(bin_items), len(bin_items), sum(n * n for n in bin_items))
            for bin_items in bins
        )
        for bins in (
            get_packed_lengths(sorted(placements)),
            pack_sequentially(lengths, config),
        )
    ]
    assert loads[0] == loads[1]


def test_plan_size_is_bounded_for_large_corpus():
    plan = plan_placements(
        {length: 10**12 + length**3 for length in range(1, 257)}, PackingConfig(256)
    )
    assert len(plan) < 2_000


def test_packing_skewed_and_invalid_lengths_is_independent_of_partitioning(spark):
    lengths = [7] * 600 + list(range(1, 33)) * 5 + [None, 0, 33]
    pieces = create_local_df(
        spark, [*enumerate(lengths), (0, 7)], "doc_id long, length int"
    )
    pieces = with_conflicting_columns(pieces, "offset", "rank", "row", "shard", "each")
    config = PackingConfig(tokens=32, documents=4)
    packed = pack(pieces, config)
    assert to_sorted_tuples(packed) == to_sorted_tuples(
        pack(pieces.repartition(3), config)
    )

    assert to_sorted_tuples(packed.filter("sequence_id IS NULL"), "length") == [
        (None,),
        (0,),
        (33,),
    ]
    bins = get_packed_lengths(
        to_sorted_tuples(packed.dropna(), "sequence_id", "offset", "length")
    )
    assert sorted(bins) == sorted(pack_sequentially([*lengths[:-3], 7], config))


def test_splits_packs_and_assembles_edge_case_documents(spark, expected_pieces):
    texts = [*EDGE_CASE_TEXTS, "a", " a" * 2_047, " a" * 2_048, make_prose(20_000, 1)]
    ids = [None, 1, 2, 3, 4, 5, 6, 3, 7, 8, 9]
    packed = pack(
        build_training_pieces(
            with_conflicting_columns(documents(spark, texts, ids), "length", "ids")
        )
    )
    expected = [piece for row in zip(ids, texts) for piece in expected_pieces(*row)]
    assert Counter(
        to_sorted_tuples(packed, "doc_id", "piece", "start", "length", "ids")
    ) == Counter(expected)

    sequences = {
        sequence_id: data
        for sequence_id, data in to_sorted_tuples(
            assemble_sequences(packed), "sequence_id", "ids"
        )
    }
    for sequence_id, offset, data in to_sorted_tuples(
        packed, "sequence_id", "offset", "ids"
    ):
        assert (
            sequences[sequence_id][4 * offset :].startswith(data)
            and len(sequences[sequence_id]) <= 4 * 2_048
        )


def test_packs_entire_corpus_with_minimal_padding(spark, corpus, expected_pieces):
    layout = to_sorted_tuples(packing_layout(spark, corpus))
    rows = read_table_rows(corpus, "documents")
    pieces = [
        piece for row in rows for piece in expected_pieces(row["doc_id"], row["text"])
    ]
    assert [row[:5] for row in layout] == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )

    token_counts = list(
        map(sum, get_packed_lengths(sorted((row[5], row[6], row[3]) for row in layout)))
    )
    assert (
        max(token_counts) <= 2_048
        and len(token_counts) <= 1.005 * sum(token_counts) / 2_048 + 1
    )
