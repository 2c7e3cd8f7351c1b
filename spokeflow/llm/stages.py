"""Pipeline stages that turn raw documents into packed training data, and a sequential runner."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.columns import column
from spokeflow.llm.jaccard.join import drop_near_duplicates
from spokeflow.llm.packing import pack
from spokeflow.llm.quality_rules import apply_rules
from spokeflow.llm.queries import train_quality_model, build_training_pieces
from spokeflow.sources.scratch import ScratchSpace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed.

    `n_chars` is recomputed from the cleaned text. All other columns are preserved, regardless of
    name. Null and empty texts are dropped. Rows are evaluated independently, including duplicates.
    """
    valid_docs = apply_rules(_nest_columns(docs, without="text")).filter("kept")
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return valid_docs.select(
        *(
            updated_columns.get(name, valid_docs.row[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the documents with a quality classifier score of at least 0.5, unchanged.

    The model is trained on the raw documents in `data_dir`, since earlier stages remove most
    negative examples. Null text is scored as empty. If there are no labels, all documents are kept.
    """
    scored = train_quality_model(spark, data_dir).score(_nest_columns(docs))
    return scored.filter("predicted = 1").select("row.*")


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the first document of each near-duplicate group, unchanged.

    Uses an 80% Jaccard threshold on 5-word shingles. See `drop_near_duplicates` for edge cases.
    """
    return drop_near_duplicates(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token `ids`, `sequence_id` and `offset`.

    See `tokenize_and_split` for edge cases. `packing.assemble_sequences` concatenates the pieces.
    """
    return pack(build_training_pieces(docs))


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
) -> DataFrame:
    """Run the stages in order, writing each result to Parquet and releasing the previous one."""
    scratch = ScratchSpace(spark, "corpus")
    for _, stage in stages:
        docs = scratch.table(stage(spark, docs, data_dir))
        scratch.keep_only(docs)
    return docs


def _nest_columns(docs: DataFrame, without: str | None = None) -> DataFrame:
    """Select `text` and nest the input columns in a `row` struct to avoid name collisions."""
    columns = [column(name) for name in docs.columns if name != without]
    return docs.select(F.struct(*columns).alias("row"), "text")
