"""Test byte-level BPE encoding against a reference library, and round-trip decoding."""

import base64
import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeflow.llm import bpe
from spokeflow.llm.queries import MULTILINGUAL_RANKS, bpe_round_trip
from spokeflow.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_ranks(bpe.resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.ArrowTokenizer(vocabulary)


@pytest.fixture(scope="module")
def expected_ids():
    with open(bpe.resolve_tokenizer_path(MULTILINGUAL_RANKS), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def encode_texts(codec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text(" \n\t\r\x1c\x85\xa0  　'stlAé.,!1日😀", max_size=30), max_size=6)
)
def test_chunking_preserves_token_ids(codec, expected_ids, texts):
    assert encode_texts(codec, texts) == list(map(expected_ids, texts))


def test_unicode_character_classes_match_tiktoken(codec, expected_ids):
    code_points = (
        p for p in range(min(sys.maxunicode, 0x34000)) if not 0xD800 <= p < 0xE000
    )
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert [
        t for t, ids in zip(texts, encode_texts(codec, texts)) if ids != expected_ids(t)
    ] == []


def test_encoding_is_correct_after_cache_overflow(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 2_000)
    codec = bpe.ArrowTokenizer(vocabulary)
    for text in (make_prose(60, seed, vocabulary=200) for seed in range(5)):
        assert encode_texts(codec, [text]) == [expected_ids(text)]


def test_edge_case_rows_round_trip_and_match_reference_offsets(
    spark, vocabulary, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-2],
        make_prose(300_000, 1, vocabulary=300),
    ]
    docs = documents(spark, texts, [None, *range(1, 7), 6, 7])
    tokens = bpe.encode(
        with_conflicting_columns(docs, "ids", "ENDS", "bytes", "a.b"), vocabulary
    )
    actual = bpe.decode(tokens, vocabulary).coalesce(1).toArrow().to_pylist()

    reference = Tokenizer.from_str(vocabulary.definition)
    for text, row in zip(texts, actual, strict=True):
        assert (row["text"], row["ids"], row["a.b"]) == (
            text or "",
            expected_ids(text),
            "extra",
        )
    for text, row in zip(EDGE_CASE_TEXTS, actual):
        assert (
            list(zip(row["starts"], row["ends"]))
            == reference.encode(text or "").offsets
        )


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, vocabulary, expected_ids
):
    first, *rest = expected_ids("\U0002a6a5")
    cases = [[first, *rest], [first], [-1, None, 10**6], [], None]
    decoded = bpe.decode(
        create_local_df(spark, enumerate(cases), "n int, ids array<int>"), vocabulary
    )
    actual = to_sorted_tuples(decoded, "n", "text", "bytes")
    assert [row[1] for row in actual] == ["\U0002a6a5", "�", "�" * 3, "", ""]
    assert rest and "\U0002a6a5".encode().startswith(actual[1][2])


def test_encode_replaces_invalid_utf8(spark, vocabulary, expected_ids):
    tokens = bpe.encode(
        spark.sql("SELECT string(X'61FF62') AS text"), vocabulary, False
    )
    assert to_sorted_tuples(tokens) == [(expected_ids("a�b"),)]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="leaves texts as they are"):
        bpe.Vocabulary.from_json(bpe.resolve_tokenizer_path("word_bpe_49k.json"))


def test_corpus_round_trip(spark, corpus, expected_ids):
    def build_expected_row(row: dict) -> tuple:
        ids = expected_ids(row["text"])
        text = row["text"] or ""
        hashes = (
            hashlib.sha256(raw).hexdigest()
            for raw in (np.array(ids, "<u4"), text.encode())
        )
        return row["doc_id"], len(ids), *hashes, len(text)

    expected = sorted(map(build_expected_row, read_table_rows(corpus, "documents")))
    assert to_sorted_tuples(bpe_round_trip(spark, corpus)) == expected
