"""Tests comparing the block-based separator scan with a sequential scan of each file."""

import numpy as np
import pytest

from spokeflow.llm.token_counts import count_tokens
from tests.support import to_sorted_tuples


def split_on_separator(token_ids: list[int], separator: int) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(token_ids):
        if token == separator:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize("token_bytes, block_tokens", [(2, 1), (2, 7), (4, 1 << 20)])
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    separator = 0x0100
    files = {
        "random.bin": np.random.default_rng(0)
        .choice([1, 2, 3, 4, separator], 3_000)
        .tolist(),
        "one long, one open.bin": [5] * 2_500 + [separator] + [5] * 20,
        "only-separators.bin": [separator] * 15,
        # A read misaligned by one byte would decode these tokens as the separator.
        "no-separator.bin": [1] * 14,
        "empty.bin": [],
    }
    (tmp_path / "deep").mkdir()
    (tmp_path / "notes.txt").write_text("odd")
    for name, token_ids in files.items():
        np.array(token_ids, f"<u{token_bytes}").tofile(tmp_path / "deep" / name)

    actual = to_sorted_tuples(
        count_tokens(
            spark, str(tmp_path), separator, token_bytes, block_tokens=block_tokens
        )
    )
    assert [
        (path.split("/")[-1].replace("%20", " "), *rest) for path, *rest in actual
    ] == sorted(
        (name, *document)
        for name, token_ids in files.items()
        for document in split_on_separator(token_ids, separator)
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).isEmpty()


def test_rejects_file_with_truncated_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(ValueError, match="cut.bin"):
        count_tokens(spark, str(tmp_path), 0)
