"""Tests for the subword classifier's features, training sample, and held-out accuracy."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokeflow.llm import quality_classifier
from spokeflow.llm.quality_classifier import (
    SubwordConfig,
    TrainingConfig,
    train_classifier,
)
from spokeflow.llm.queries import quality_scores
from spokeflow.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_tuples

SMALL_TRAINING_CONFIG = TrainingConfig(SubwordConfig(buckets=1 << 14), min_steps=1_500)
# Synthetic texts: even IDs are uppercase with exclamation marks; odd IDs are normal prose.
TEXTS = [
    make_prose(40, n) if n % 2 else make_prose(40, n).upper().replace(" ", "!! ")
    for n in range(60)
]


def labels(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, label int")


def test_training_and_scoring_use_same_features():
    features = SubwordConfig(buckets=1 << 22)
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, "no no no")]
    embeddings = np.random.default_rng(0).random((features.buckets, 2), np.float32)
    bags = list(zip(*features.bags(pa.array(texts)).to_pydict().values()))
    bag_means = [weights @ embeddings[bucket_ids] for bucket_ids, weights in bags]
    np.testing.assert_allclose(
        features.mean_rows(pa.array(texts), embeddings), bag_means, rtol=1e-4
    )

    for text, (bucket_ids, _) in zip(texts, bags):
        words = split_words(text)
        padded = [f" {word} " for word in words]
        char_ngrams = {
            w[i : i + n]
            for w in padded
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        }
        assert len(bucket_ids) == 1 + len(set(words)) + len(
            set(zip(words, words[1:]))
        ) + len(char_ngrams)


def test_edge_case_rows_are_scored_without_affecting_training(spark):
    label_rows = [(n, n % 2) for n in range(40)]
    model = train_classifier(
        documents(spark, TEXTS), labels(spark, label_rows), SMALL_TRAINING_CONFIG
    )

    texts = [*TEXTS, TEXTS[3], *EDGE_CASE_TEXTS, make_prose(400_000, 1)]
    docs = documents(spark, texts, [*range(60), 3, None, *range(61, 68)])
    docs = with_conflicting_columns(docs, "label", "place", "score").repartition(5)
    dirty_labels_df = labels(
        spark,
        [*label_rows[::-1], *label_rows[:5], (None, 1), (41, None), (42, 7), (999, 0)],
    )
    retrained_model = train_classifier(
        docs, with_conflicting_columns(dirty_labels_df, "text"), SMALL_TRAINING_CONFIG
    )
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)

    scored = to_sorted_tuples(
        retrained_model.score(docs), "doc_id", "score", "predicted"
    )
    assert len(scored) == len(texts) and len(set(scored)) == len(texts) - 1
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert all(
        predicted == doc_id % 2
        for doc_id, _, predicted in scored
        if doc_id in (*range(60), 67)
    )


def test_all_scores_are_one_half_without_training_examples(spark):
    model = train_classifier(
        documents(spark, TEXTS), labels(spark, []), SMALL_TRAINING_CONFIG
    )
    assert set(
        to_sorted_tuples(
            model.score(documents(spark, EDGE_CASE_TEXTS)), "score", "predicted"
        )
    ) == {(0.5, 1)}


@pytest.mark.parametrize(
    "bound, most", [({"max_examples": 7}, 7), ({"max_bytes": 2_000}, 6)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, most):
    monkeypatch.setattr(quality_classifier, "_descend", lambda sample, _: len(sample))
    labels_df = labels(spark, [(n, n % 2) for n in range(60)])
    assert (
        3
        < train_classifier(
            documents(spark, TEXTS), labels_df, replace(SMALL_TRAINING_CONFIG, **bound)
        )
        <= most
    )


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    scores = to_sorted_tuples(quality_scores(spark, corpus))
    label_rows = read_table_rows(corpus, "labels")
    quality = {row["doc_id"]: row["quality"] for row in label_rows}
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scores)
    is_correct = [
        pred == quality[doc_id]
        for doc_id, held_out, _, pred in scores
        if held_out and doc_id in quality
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    assert to_sorted_tuples(quality_scores(spark, str(tmp_path))) == scores
