"""From raw documents to packed training sequences: clean, classify, deduplicate, pack."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spokeflow.llm import stages
from spokeflow.llm.corpus import load
from spokeflow.llm.packing import assemble_sequences
from spokeflow.session import get_session

STAGES = [
    ("quality_rules", stages.keep_by_rules),
    ("quality_classifier", stages.keep_by_classifier),
    ("near_duplicates", stages.keep_one_per_group),
    ("best_fit_packing", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table; each stage reads the previous stage's output."""
    return stages.run_stages(spark, STAGES, load(spark, sf_dir, "documents"), sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
