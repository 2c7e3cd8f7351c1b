"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spokeflow.llm.jaccard import parcels, rarity, tiles
from spokeflow.llm.jaccard.join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spokeflow.llm.jaccard.shingles import SimilarityConfig
from spokeflow.llm.jaccard.signatures import compute_signatures
from spokeflow.llm.queries import similar_document_groups
from tests.llm.support import (
    documents,
    make_prose,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import force_large_table_paths, to_sorted_tuples


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], percent: int
) -> list[tuple[int, int]]:
    def is_similar(a: frozenset, b: frozenset) -> bool:
        passes_size_filter = a and 100 * min(len(a), len(b)) >= percent * max(
            len(a), len(b)
        )
        return passes_size_filter and 100 * len(a & b) >= percent * len(a | b)

    return [
        (a, b) for a, b in combinations(sorted(sets), 2) if is_similar(sets[a], sets[b])
    ]


def brute_force_groups(
    texts: dict[int, str], similarity: SimilarityConfig
) -> list[tuple]:
    sets = {
        doc_id: shingle_set(text, similarity.words) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in brute_force_similar_pairs(sets, similarity.percent):
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [(doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id in sorted(sets)]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = split_words(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"w{rng.randrange(9)}"] * rng.randrange(
            2
        )
    return " ".join(words)


@pytest.mark.parametrize("percent", [30, 60, 80, 90, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilarityConfig(percent=percent)
    for _ in range(1_500):
        union_size = int(rng.choice([1, 2, 3, 5, 10, 20, 41, 80, 170]))
        intersection_size = -(-union_size * percent // 100)
        tokens = rng.integers(-(2**63), 2**63 - 1, union_size)
        counts = rng.integers(rng.choice([2, 4, 7]), 10, union_size)
        # Worst case: tokens exclusive to either set are rarer than the shared tokens.
        counts = np.sort(counts)[::-1] if rng.random() < 0.5 else counts
        in_first = rng.random(union_size) < rng.choice([0, 0.5])
        signatures = []
        for side_mask in (in_first, ~in_first):
            in_set = side_mask | (np.arange(union_size) < intersection_size)
            size = int(in_set.sum())
            signatures.append(
                compute_signatures(
                    tokens[in_set], counts[in_set], size, similarity, (3, 6)
                )
            )
        assert len(np.intersect1d(*signatures))


def test_frequent_tokens_produce_linear_number_of_composite_signatures():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 10_000)
    rare, frequent = (
        compute_signatures(
            tokens, np.full(10_000, count), 10_000, SimilarityConfig(), (8,)
        )
        for count in (2, 9)
    )
    assert sorted(rare) == sorted(tokens)[:2_001]
    assert not np.isin(frequent, tokens).any() and len(frequent) < 12_000


@pytest.mark.parametrize(
    "similarity, large",
    [(SimilarityConfig(3, 90), False), (SimilarityConfig(2, 70), True)],
)
def test_pairs_and_groups_of_overlapping_documents_match_brute_force(
    spark, similarity, large
):
    rng = random.Random(5)
    texts = [
        make_prose(rng.choice([1, 2, 4, 12, 40, 90]), n, vocabulary=7)
        for n in range(30)
    ]
    texts += [
        apply_random_edits(rng, make_prose(100, 99), rng.randrange(5))
        for _ in range(120)
    ]
    for _ in range(250):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[:30] + texts[150:]), rng.randrange(3)
            )
        )
    rng.shuffle(texts)
    session = force_large_table_paths(spark) if large else spark.newSession()
    session.conf.set(tiles.MAX_SETS_PER_BLOCK.key, 12)
    if large:
        session.conf.set(parcels.MAX_DIRECT_SHARDS.key, 1)

    join = JaccardJoin.of(documents(session, texts), similarity, class_limits=(3, 20))
    assert to_sorted_tuples(join.components()) == brute_force_groups(
        dict(enumerate(texts)), similarity
    )
    sets = [shingle_set(text, similarity.words) for text in texts]
    distinct_sets = {sets.index(shingles): shingles for shingles in sets}
    assert to_sorted_tuples(join.links()) == brute_force_similar_pairs(
        distinct_sets, similarity.percent
    )
    duplicates = [
        (n, sets.index(s)) for n, s in enumerate(sets) if s and n not in distinct_sets
    ]
    assert to_sorted_tuples(join.copies()) == duplicates


def test_skips_comparisons_within_connected_component(spark):
    members = spark.range(20_000).selectExpr(
        "0L AS pivot", "id AS set_no", "100 AS size", "if(id < 50, id + 1, 0) AS root"
    )
    tile_sizes = tiles.build_unresolved_tiles(members).groupBy("tile").count()
    tile_count, max_tile_size = tile_sizes.selectExpr("count(*)", "max(count)").first()
    assert tile_count == 1 + 78 and max_tile_size < 400


def test_counts_exclusive_shingles_across_merges(spark, monkeypatch):
    monkeypatch.setattr(rarity, "_ENTRIES_BETWEEN_MERGES", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    texts = [make_prose(50, n, vocabulary=30) for n in range(40)]
    sets = [shingle_set(text, 2) for text in texts]
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    actual = rarity.count_exclusive_shingles(
        documents(session, texts), SimilarityConfig(2), 40, 2_000
    )
    assert to_sorted_tuples(actual) == [
        (n, sum(doc_freq[s] == 1 for s in shingles)) for n, shingles in enumerate(sets)
    ]


@pytest.mark.parametrize("shards", [10, 40])
def test_multi_stage_shuffle_preserves_all_shingles(spark, shards):
    session = spark.newSession()
    session.conf.set(parcels.MAX_DIRECT_SHARDS.key, 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    texts = [make_prose(50, n, vocabulary=30) for n in range(40)]
    sets = [shingle_set(text, 2) for text in texts]
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    docs = documents(session, texts).repartition(9)
    actual = rarity.count_exclusive_shingles(
        docs, SimilarityConfig(2), shards * 8_000, shards * 10**6
    )
    assert to_sorted_tuples(actual) == [
        (n, sum(doc_freq[s] == 1 for s in shingles)) for n, shingles in enumerate(sets)
    ]


def test_shuffle_batches_stay_large_with_millions_of_shards(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, 300_000, np.uint64)
    owner_ids = np.arange(len(hashes))
    packed = parcels.Route.to(spark, 20_000_000).pack(hashes, owner_ids, hashes)
    assert len(packed) * 60 < len(hashes)
    order = np.argsort(parcels.unpack_owners(packed))
    assert (parcels.unpack_values(packed)[order] == hashes.astype(np.uint32)).all()


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = make_prose(400_000, 1)
    letters = " ".join("abcdefghijkl")
    rows = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two words", 1, 4),
        (5, "two\tWORDS ", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (None, "two words", 1, None),
        (8, letters, 10, -9),
        (-9, letters[:-2], 9, -9),
        (10, letters[4:], 8, 10),
        (11, long_text, len(shingle_set(long_text, 3)), 11),
        (12, f"{long_text} more", len(shingle_set(long_text, 3)) + 1, 11),
        (13, "p q r s", 2, 13),
        (13, "p q r s", 2, 13),
        (14, "p q r s", 2, 13),
        (14, make_prose(50, 2), 48, 13),
        (15, make_prose(50, 2) + " more", 49, 13),
    ]
    ids, texts = ([row[i] for row in rows] for i in (0, 1))
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "n_shingles", "root", "row", "goes"
    )
    actual = to_sorted_tuples(find_near_duplicate_groups(docs, SimilarityConfig(3, 90)))
    assert Counter(actual) == Counter((doc_id, *rest) for doc_id, _, *rest in rows)

    deduped = drop_near_duplicates(
        docs.filter("nvl(doc_id, 0) != 12"), SimilarityConfig(3, 90)
    )
    assert deduped.columns == docs.columns
    assert [n for (n,) in to_sorted_tuples(deduped, "doc_id")] == [
        None,
        -9,
        1,
        2,
        3,
        4,
        6,
        7,
        10,
        11,
        13,
    ]


def test_corpus_groups_match_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus, "documents")}
    assert to_sorted_tuples(
        similar_document_groups(spark, corpus)
    ) == brute_force_groups(texts, SimilarityConfig(3, 90))
