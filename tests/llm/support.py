"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "It's  two  spaces ,isn't  it?　\n\n\tYes  \n",
    "naïve café 日本語 😀😀 á \x00\x1c\x85 <|endoftext|> I'll've 12,345.6",
    "x" * 5_000,
]


def make_prose(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text with eight words per sentence and three sentences per line."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "re", "tu", "sä", "no", "vi", "do", "pe"]
    words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    separators = ([" "] * 7 + [". "]) * 2 + [" "] * 7 + [".\n"]
    return (
        "".join(word + separators[i % 24] for i, word in enumerate(words)).rstrip(
            ". \n"
        )
        + "."
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`. Ids default to a sequence starting at 0."""
    return create_local_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
