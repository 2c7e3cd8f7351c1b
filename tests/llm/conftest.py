"""Fixtures for the corpus data directories."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(city) -> str:
    """Return the corpus directory, which is shared with the city dataset."""
    return city


@pytest.fixture(scope="session")
def empty_corpus(corpus, tmp_path_factory) -> str:
    """Return a directory of empty tables with the corpus schemas."""
    return _write_tables_with_ids(corpus, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def null_corpus(corpus, tmp_path_factory) -> str:
    """Return a directory of corpus tables, each with one all-null row and one id-only row."""
    return _write_tables_with_ids(
        corpus, tmp_path_factory.mktemp("null-corpus"), [None, 0]
    )


def _write_tables_with_ids(corpus: str, output_dir: Path, ids: list[int | None]) -> str:
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{corpus}/{name}.parquet")
        table = pa.Table.from_pylist(
            [{schema.names[0]: value} for value in ids], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
