"""Jaccard similarity join: find matching pairs, group near-duplicates and deduplicate documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import to_list_array, list_array_to_numpy
from spokeflow.llm.jaccard import tiles
from spokeflow.llm.jaccard.rarity import count_exclusive_shingles
from spokeflow.llm.jaccard.shingles import SimilarityConfig
from spokeflow.llm.jaccard.signatures import compute_signatures
from spokeflow.llm.texts import annotate_texts, sanitize_text
from spokeflow.scaling.graphs import connected_components
from spokeflow.scaling.joins import Lookup, Spread, join_lookup
from spokeflow.sources.scratch import ScratchSpace

# Shingles in up to 8 sets are indexed singly, those in up to 512 in pairs, and the rest in triples.
CLASS_LIMITS = (8, 512)


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join index with no false negatives or positives, barring 64-bit hash collisions.

    Null texts and texts with no words have empty sets and never match; other texts are processed
    in full. The threshold is inclusive. Rows that share a `doc_id` are treated as one document
    with the matches of all its texts. Rows with a null `doc_id` are excluded from matching, and
    other columns are ignored.
    """

    similarity: SimilarityConfig
    _rows: DataFrame
    _copies: DataFrame
    _sets: DataFrame
    _neighbourhoods: DataFrame
    _space: ScratchSpace

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        class_limits: Sequence[int] = CLASS_LIMITS,
    ) -> "JaccardJoin":
        """Build the index. Identical sets form one class, represented by its smallest `doc_id`."""
        scratch = ScratchSpace(documents.sparkSession, "jaccard")
        texts_df = documents.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        fingerprints_df = scratch.table(
            _with_shingle_sets(
                texts_df, similarity, "n_shingles long, fingerprint binary"
            )
        )

        valid_df = fingerprints_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
        classes_df = valid_df.groupBy("fingerprint").agg(
            F.min("doc_id"), F.max("doc_id")
        )
        classes_df = classes_df.toDF("fingerprint", "class_id", "last").filter(
            "last > class_id"
        )
        duplicates_df = join_lookup(valid_df, classes_df.drop("last"), ["fingerprint"])
        duplicates_df = scratch.table(
            duplicates_df.filter("doc_id > class_id").select("doc_id", "class_id")
        )

        totals = valid_df.selectExpr("count(*)", "nvl(sum(n_shingles), 0)").first()
        exclusive_counts_df = count_exclusive_shingles(
            texts_df.filter("doc_id IS NOT NULL"), similarity, *totals
        )
        sets_df = scratch.table(
            _candidate_sets(texts_df, valid_df, exclusive_counts_df, similarity)
        )
        postings_df = scratch.table(
            _build_postings(sets_df, similarity, class_limits, scratch)
        )
        neighbourhoods_df = scratch.table(
            _neighbourhoods(postings_df, similarity, scratch)
        )
        scratch.keep_only(fingerprints_df, duplicates_df, sets_df, neighbourhoods_df)
        return cls(
            similarity,
            fingerprints_df,
            duplicates_df,
            sets_df,
            neighbourhoods_df,
            scratch,
        )

    def copies(self) -> DataFrame:
        """Return each duplicate `doc_id` and its `class_id`, the smallest id with the same set."""
        return self._copies.distinct()

    def links(self) -> DataFrame:
        """Return all matching pairs of classes, with `class_id` less than `other_id`.

        Near-duplicates all match each other, so the output grows quadratically with group size.
        `components` avoids this.
        """
        members_df = self._neighbourhoods.withColumn("root", F.lit(None).cast("long"))
        pairs_df = tiles.verify_candidates(
            tiles.build_unresolved_tiles(members_df),
            self._sets,
            self.similarity,
            "pairs",
        )
        pair_exprs = [
            "least(node, other) AS class_id",
            "greatest(node, other) AS other_id",
        ]
        return pairs_df.filter("node != other").selectExpr(*pair_exprs).distinct()

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id).

        Each block is first compared internally and with its pivot, which connects most of a large
        group in linear time. Only pairs that are still unconnected are compared across blocks.
        """
        members_df = self._neighbourhoods
        edges_df = self._forest(tiles.build_diagonal_tiles(members_df)).union(
            self._copies
        )
        roots_df = connected_components(edges_df)
        multi_block_pivots = Lookup.of(tiles.find_multi_block_pivots(members_df))
        if multi_block_pivots.rows.count():
            members_df = multi_block_pivots.join(
                members_df, ["pivot"]
            ).withColumnRenamed("doc_id", "node")
            members_df = self._space.table(
                join_lookup(members_df, roots_df, ["node"], "left")
            )
            unresolved_df = tiles.build_unresolved_tiles(
                members_df.withColumn("root", F.expr("nvl(root, node)"))
            )
            roots_df = connected_components(self._forest(unresolved_df).union(roots_df))
        joined_df = join_lookup(
            self._rows, roots_df.toDF("doc_id", "root"), ["doc_id"], "left"
        )
        return joined_df.selectExpr(
            "doc_id", "n_shingles", "nvl(root, doc_id) AS component_id"
        )

    def release(self) -> None:
        """Delete the stored sets. Earlier results of `components` and `copies` remain readable."""
        self._space.keep_only(self._rows, self._copies)

    def _forest(self, tiles_df: DataFrame) -> DataFrame:
        return tiles.verify_candidates(tiles_df, self._sets, self.similarity, "forest")


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute `JaccardJoin.components` for the documents and release the index."""
    index = JaccardJoin.of(documents, similarity)
    groups_df = index.components()
    index.release()
    return groups_df


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group, preserving all columns.

    Among rows that share an id, the one that sorts first is kept. Rows with a null id or no words
    are never treated as near-duplicates.
    """
    groups_df = find_near_duplicate_groups(documents, similarity).filter(
        "doc_id IS NOT NULL"
    )
    dedup_flags = groups_df.groupBy("doc_id").agg(
        F.expr("min(component_id) < doc_id AS goes"), F.expr("count(*) > 1 AS repeated")
    )
    dedup_flags = Lookup.of(dedup_flags.filter("goes OR repeated").drop("repeated"))
    keyed_df = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    deduplicated_df = dedup_flags.join(keyed_df, ["doc_id"], "anti")
    if dedup_flags.rows.filter("NOT goes").count():
        duplicate_ids_df = dedup_flags.join(
            keyed_df, ["doc_id"], "semi", F.expr("NOT goes")
        )
        deduplicated_df = deduplicated_df.union(
            duplicate_ids_df.groupBy("doc_id").agg(F.min("row"))
        )
    return deduplicated_df.select("row.*")


def _with_shingle_sets(
    texts_df: DataFrame, similarity: SimilarityConfig, schema: str
) -> DataFrame:
    def compute_shingle_columns(texts: pa.Array) -> dict[str, object]:
        hashes, offsets = similarity.sets_of(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(hashes, offsets[1:-1])
        ]
        shingles = to_list_array(hashes.view(np.int64), offsets)
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": fingerprints,
            "shingles": shingles,
        }

    return annotate_texts(texts_df, compute_shingle_columns, schema)


def _candidate_sets(
    texts_df: DataFrame,
    fingerprints_df: DataFrame,
    exclusive_counts_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each class's shingle set, pruning those with too many exclusive shingles to match."""
    classes_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    sizes_df = fingerprints_df.groupBy("doc_id").agg(
        F.expr("min(n_shingles) size"), F.expr("count(*) rows")
    )
    within_slack = f"nvl(private, 0) * 100 <= size * {100 - similarity.percent}"
    eligible_df = sizes_df.join(exclusive_counts_df, "doc_id", "left").filter(
        f"rows > 1 OR {within_slack}"
    )
    candidate_ids_df = (
        classes_df.join(eligible_df, "doc_id").select("doc_id").distinct()
    )
    texts_df = join_lookup(texts_df, candidate_ids_df, ["doc_id"]).distinct()
    return _with_shingle_sets(
        texts_df, similarity, "n_shingles long, shingles array<long>"
    ).selectExpr(
        "monotonically_increasing_id() AS set_no",
        "doc_id",
        "n_shingles AS size",
        "shingles",
    )


def _build_postings(
    sets_df: DataFrame,
    similarity: SimilarityConfig,
    class_limits: Sequence[int],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one posting per set and signature, ranking shingles by their exact set frequency."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (shared, offsets), (counts, _) = list_array_to_numpy(
                batch["shared"]
            ), list_array_to_numpy(batch["counts"])
            signatures = [
                compute_signatures(
                    shared[start:end], counts[start:end], size, similarity, class_limits
                )
                for start, end, size in zip(
                    offsets, offsets[1:], batch["size"].to_pylist()
                )
            ]
            postings = batch.select(["set_no", "doc_id", "size", "private"])
            postings = postings.take(
                np.repeat(np.arange(len(batch)), [len(row) for row in signatures])
            )
            yield postings.append_column(
                "signature", pa.array(np.concatenate(signatures))
            )

    shingles_df = sets_df.select("set_no", F.explode("shingles").alias("shingle"))
    counts_df = scratch.table(
        shingles_df.groupBy("shingle").count().filter("count > 1")
    )
    return (
        Spread.of(counts_df, ["shingle"])
        .join(shingles_df, counts_df)
        .groupBy("set_no")
        .agg(F.collect_list(F.struct("shingle", "count")).alias("found"))
        .join(sets_df.drop("shingles"), "set_no")
        .selectExpr(
            "* EXCEPT (found)",
            "size - size(found) AS private",
            "found.shingle AS shared",
            "found.count AS counts",
        )
        .mapInArrow(
            generate_postings,
            "set_no long, doc_id long, size long, private long, signature long",
        )
    )


def _neighbourhoods(
    postings_df: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign each signature's sets to a `pivot`, the one with the fewest exclusive shingles.

    A set is pruned if its exclusive shingles alone rule out a match with the smallest of them.
    """
    pivots_df = postings_df.groupBy("signature").agg(
        F.expr("min(struct(private, doc_id, set_no)).set_no AS pivot"),
        F.expr("min(size) AS smallest"),
        F.expr("count(*) AS count"),
    )
    pivots_df = scratch.table(pivots_df.filter("count > 1"))
    return (
        Spread.of(pivots_df, ["signature"])
        .join(postings_df, pivots_df.drop("count"))
        .filter(
            f"100 * (size - private) >= {similarity.percent} * (private + smallest)"
        )
        .select("pivot", "set_no", "doc_id", "size")
        .distinct()
    )
