"""A fastText-style supervised classifier using hashed subword embeddings (Joulin et al., 2017).

A text's features are its words, word bigrams, character n-grams within words, and one end-of-text
token. Each is hashed to a row of an embedding table. The embeddings are mean-pooled and passed
through a linear layer and a softmax, and both layers are trained with stochastic gradient descent.
Training uses a bounded sample; scoring processes every text without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    binary_array_to_numpy,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from spokeflow.llm.texts import Words, annotate_texts, slice_batches, sanitize_text
from spokeflow.settings import SEED

# Reserved rows of the embedding table; hashed features never map to them.
_END_OF_TEXT = 0
_WORD_SAID_TWICE = 1
_RESERVED_ROWS = 2
_BAGS = pa.schema({"rows": pa.list_(pa.int32()), "shares": pa.list_(pa.float32())})


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings: the number of hash buckets and the character n-gram lengths."""

    buckets: int = 1 << 19
    gram_lengths: tuple[int, ...] = (2, 3, 4)

    def of_vocabulary(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature ids and offsets by vocabulary entry for each character n-gram length.

        Words are padded with a space on each side to distinguish prefixes and suffixes.
        """
        space, separator = (
            pa.scalar(text, words.vocabulary.type) for text in (" ", "")
        )
        padded = pc.binary_join_element_wise(space, words.vocabulary, space, separator)
        text = binary_array_to_numpy(padded)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = pc.utf8_length(padded).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        hashes = np.ones(len(code_points) + 1, np.uint64)
        for size in range(1, max(self.gram_lengths, default=0) + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if size in self.gram_lengths:
                counts = np.maximum(lengths - size + 1, 0)
                yield self.rows_of(
                    hashes[concat_ranges(starts, counts)]
                ), lengths_to_offsets(counts)

    def of_pairs(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids of word bigrams, with offsets by text.

        All repeated-word bigrams share one id, so keyword stuffing is detected for any word.
        """
        starts, offsets = words.windows(2)
        first = hashes[words.ids[starts]]
        second = hashes[words.ids[starts + 1]]
        feature_ids = np.where(
            first == second, _WORD_SAID_TWICE, self.rows_of(mix_hashes(first) + second)
        )
        return feature_ids, offsets

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a feature id (embedding table row) using its upper 32 bits."""
        bucket_ids = (hashes >> 32) * np.uint64(self.buckets - _RESERVED_ROWS) >> 32
        return bucket_ids.astype(np.int32) + _RESERVED_ROWS

    def mean_rows(self, texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean of each text's feature embeddings."""
        words = Words.of(texts)
        hashes = words.vocabulary_hashes()
        sums = embeddings[self.rows_of(hashes)].astype(float)
        counts = np.ones(len(hashes), np.int64)
        for ngram_ids, offsets in self.of_vocabulary(words):
            sums += row_sums(embeddings.take(ngram_ids, axis=0), offsets, float)
            counts += np.diff(offsets)
        bigram_ids, bigram_offsets = self.of_pairs(words, hashes)
        total = embeddings[_END_OF_TEXT] + row_sums(
            sums.take(words.ids, axis=0), words.offsets, float
        )
        total += row_sums(embeddings.take(bigram_ids, axis=0), bigram_offsets, float)
        return total / (1 + words.total(counts) + np.diff(bigram_offsets))[:, None]

    def bags(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's distinct feature ids (`rows`) and relative frequencies (`shares`)."""
        words = Words.of(texts)
        hashes = words.vocabulary_hashes()
        unigram_ids = self.rows_of(hashes)
        char_ngrams = list(self.of_vocabulary(words))
        bigram_ids, bigram_offsets = self.of_pairs(words, hashes)
        bags = {"rows": [], "shares": []}
        for i in range(len(texts)):
            ids = words.ids[words.offsets[i] : words.offsets[i + 1]]
            feature_ids = np.concatenate(
                [
                    np.array([_END_OF_TEXT], np.int32),
                    unigram_ids[ids],
                    bigram_ids[bigram_offsets[i] : bigram_offsets[i + 1]],
                    *(
                        ngram_ids[
                            concat_ranges(offsets[ids], offsets[ids + 1] - offsets[ids])
                        ]
                        for ngram_ids, offsets in char_ngrams
                    ),
                ]
            )
            unique_ids, counts = np.unique(feature_ids, return_counts=True)
            bags["rows"].append(unique_ids)
            bags["shares"].append((counts / len(feature_ids)).astype(np.float32))
        return pa.record_batch(bags, _BAGS)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits.

    The sample consists of the labelled texts with the smallest hashes, up to `max_examples` texts
    and `max_bytes` in total. Texts are never truncated. Small samples are trained for more than
    `epochs` epochs to reach at least `min_steps` steps.
    """

    features: SubwordConfig = SubwordConfig()
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 8_000
    learning_rate: float = 2.0
    max_examples: int = 6_000
    max_bytes: int = 24 << 20
    seed: int = SEED


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model: `embeddings` by feature id, and `output` weights for labels 0 and 1."""

    features: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with `score` (probability of label 1) and `predicted` (1 if score >= 0.5).

        Only `text` is used, without truncation. A null or empty text has the end-of-text token as
        its only feature. Each input row produces one output row, and identical texts get identical
        scores. Other columns pass through, unless an output column has the same name.
        """
        features = self.features
        # Both layers are linear, so broadcast only their product: two logits per feature.
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(
            self.embeddings @ self.output
        )

        def predict_batch(texts: pa.Array) -> dict[str, object]:
            scores = _softmax(features.mean_rows(texts, broadcast_weights.value))[:, 1]
            return {"score": scores, "predicted": scores >= 0.5}

        return annotate_texts(documents, predict_batch, "score double, predicted int")


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Train a classifier on documents with a `label` of 0 or 1, joined on `doc_id`.

    Null ids and other labels are ignored. Labels and texts are deduplicated per id, and conflicting
    labels are both kept. With no training examples, every score is 0.5. The model is independent
    of row order and partitioning.
    """
    model = _descend(
        _sample_training_data(documents, labels, config).toArrow().sort_by("place"),
        config,
    )
    pa.default_memory_pool().release_unused()
    return model


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Select a bounded sample by id and size, so unsampled texts are never shuffled."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(config.seed)), "doc_id", "label")
        .limit(config.max_examples)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.withColumn("text", sanitize_text())
    texts = texts.withColumn(
        "place", F.xxhash64("doc_id", "label", "text", F.lit(config.seed))
    )
    sizes = (
        texts.select("place", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= config.max_bytes)
        .distinct()
        .orderBy("place")
        .limit(config.max_examples)
    )
    sample_keys = sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("place"))
    )
    sample_keys = sample_keys.filter(F.col("bytes") <= config.max_bytes).select("place")
    return (
        texts.join(F.broadcast(sample_keys), "place")
        .select("place", "label", "text")
        .distinct()
    )


def _descend(sample: pa.Table, config: TrainingConfig) -> QualityClassifier:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    feature_batches = (
        config.features.bags(batch["text"])
        for batch in slice_batches(sample.to_batches())
    )
    bags = pa.Table.from_batches(feature_batches, _BAGS)
    labels = sample["label"].to_numpy()
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.features.buckets, config.dimensions), np.float32)
    output_weights = rng.standard_normal((config.dimensions, 2), np.float32)
    epochs = max(config.epochs, -(-config.min_steps // max(len(bags), 1)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        feature_ids, frequencies = (
            bags[name][example_idx].values.to_numpy() for name in _BAGS.names
        )
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights)
        error[labels[example_idx]] -= 1
        error *= config.learning_rate * (1 - step / len(order))
        embeddings[feature_ids] = vectors - np.outer(
            frequencies, output_weights @ error
        )
        output_weights -= np.outer(hidden, error)
    return QualityClassifier(config.features, embeddings, output_weights)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
