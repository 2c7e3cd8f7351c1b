"""Predefined queries over a directory of corpus tables, each taking `(spark, data_dir)`."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import bpe, packing, search
from spokeflow.llm.arrays import list_array_to_numpy
from spokeflow.llm.corpus import load
from spokeflow.llm.jaccard.join import find_near_duplicate_groups
from spokeflow.llm.jaccard.shingles import SimilarityConfig
from spokeflow.llm.license_templates import load_default_templates
from spokeflow.llm.licenses import scan_licenses
from spokeflow.llm.quality_classifier import QualityClassifier, train_classifier
from spokeflow.llm.quality_rules import apply_rules
from spokeflow.llm.warc.reader import read_index, read_records, resolve_revisits
from spokeflow.llm.warc.writer import PAGE_ID_FIELD, write_packages
from spokeflow.sources.scratch import new_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
_HOLDOUT_PREDICATE = "nvl(crc32(binary(string(doc_id))) % 3 = 1, false)"


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common license notices found in each document, with their match coverage."""
    return scan_licenses(
        load(spark, data_dir, "documents"), load_default_templates(spark)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, to audit a tokenizer."""
    vocabulary = bpe.Vocabulary.from_ranks(
        bpe.resolve_tokenizer_path(MULTILINGUAL_RANKS)
    )
    tokens = bpe.encode(
        load(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    tokens = tokens.selectExpr(
        "doc_id", "ids", "nvl(try_element_at(ends, -1), 0L) covered_chars"
    )
    return bpe.decode(tokens, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_ids("ids").alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
        "covered_chars",
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and `kept` flag."""
    report = apply_rules(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")
    leading_columns = [*report.columns[:6], "base_failed", "kept"]
    return report.select(*leading_columns, *report.drop(*leading_columns).columns)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents with the training vocabulary into pieces of at most 2,048 tokens."""
    vocabulary = bpe.Vocabulary.from_json(
        bpe.resolve_tokenizer_path(TRAINING_VOCABULARY)
    )
    return packing.tokenize_and_split(documents, vocabulary, END_OF_DOCUMENT)


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 2,048-token sequences."""
    pieces = build_training_pieces(load(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, read the packages back, and report each page's record and payload."""
    folder = new_folder(spark, "packages")
    write_packages(load(spark, data_dir, "pages"), folder)
    records = read_records(read_index(spark, folder)).select(
        "record_id",
        "refers_to",
        "record_type",
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "nvl(payload_bytes, original.payload_bytes) AS payload_bytes",
        "nvl(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a 90% Jaccard similarity threshold on 3-word shingles."""
    documents = load(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, SimilarityConfig(words=3, percent=90))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    vectors = search.quantize(load(spark, data_dir, "embeddings"))
    return search.search_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on `labels.quality`, holding out a third of the ids for evaluation."""
    labels = load(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_PREDICATE}")
    documents = load(spark, data_dir, "documents")
    return train_classifier(documents, labels.selectExpr("doc_id", "quality AS label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its holdout flag."""
    documents = load(spark, data_dir, "documents")
    texts = documents.selectExpr("doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "text")
    return train_quality_model(spark, data_dir).score(texts)


def _sha256_of_ids(column: str) -> Column:
    """Return the SHA-256 hex digest of an array of ids encoded as little-endian uint32."""

    @F.arrow_udf("string")
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        ids, offsets = list_array_to_numpy(id_lists)
        rows = np.split(ids.astype("<i4", copy=False), offsets[1:])[:-1]
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    return compute_digests(column)
