"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to text.

The `tokenizers` library handles pre-tokenization and merging. Its vocabularies represent each byte
as a printable character, so decoding maps those characters back to bytes before decoding UTF-8.
"""

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from spokeflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    binary_array_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    list_array_to_numpy,
)
from spokeflow.llm.texts import annotate_texts

_MEMO_BYTES = 32 << 20
_TOKENS_PER_DECODE = 500_000
_CHUNKS_PER_STRING = 64
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    0xC285,
    0xC2A0,
    0x9A80,
    *range(0x8080, 0x808B),
    0x80A8,
    0x80A9,
    0x80AF,
    0x819F,
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    replacements = {byte: 256 + index for index, byte in enumerate(invisible_bytes)}
    return [chr(replacements.get(byte, byte)) for byte in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """The JSON definition of a byte-level BPE tokenizer with the library's default split regex."""

    definition: str

    @classmethod
    def from_json(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file, rejecting tokenizers that do not preserve every byte."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_standard or pre_tokenizer["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves texts as they are"
            )
        return cls(json.dumps({**spec, "truncation": None, "padding": None}))

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its id per line.

        Rank files do not list merges, so they are inferred: two tokens can merge if their
        concatenation is also a token, and merges that produce lower ids take priority.
        """
        byte_encoder = bytes_to_unicode()
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {
            "".join(byte_encoder[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        return cls(tokenizer.to_str())


class ArrowTokenizer:
    """A tokenizer that operates on Arrow arrays.

    A corpus consists mostly of repeated words, so texts are chunked at boundaries where the split
    regex always splits. Encoded chunks go in a bounded cache, and only misses reach the library.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._definition = vocabulary.definition
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a ragged array of token ids with one row per text."""
        data, text_offsets = binary_array_to_numpy(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        chunk_offsets = np.flatnonzero(split_mask)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        cache_indices = self._remember(chunks.dictionary)
        ids, offsets = list_array_to_numpy(
            self._chunk_ids.take(cache_indices).take(chunks.indices)
        )
        return ids, offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def spans(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points.

        If a character is split across tokens, each token's span includes the whole character.
        """
        char_counts, starts_mid_char = self._character_counts
        char_offsets = lengths_to_offsets(char_counts[ids])
        text_starts = char_offsets[offsets[:-1]][offsets_to_row_indices(offsets)]
        return (
            char_offsets[:-1] - text_starts - starts_mid_char[ids],
            char_offsets[1:] - text_starts,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null or unknown ids decode to U+FFFD."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        split_points = np.flatnonzero(np.diff(offsets[1:] // _TOKENS_PER_DECODE)) + 1
        batch_ranges = pairwise([0, *split_points, len(id_lists)])
        return pa.concat_arrays(
            [self._join_bytes(id_lists[start:end]) for start, end in batch_ranges]
        )

    def _join_bytes(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._token_bytes) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = binary_array_to_numpy(self._token_bytes.take(ids))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, byte_offsets[lengths_to_offsets(lengths)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so disable the library's multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with U+FFFD as an extra last entry."""
        spec = json.loads(self._definition)
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            added["id"]: added["content"].encode() for added in spec["added_tokens"]
        }
        return pa.array(
            [tokens.get(n, "\ufffd".encode()) for n in range(max(tokens) + 2)]
        )

    @cached_property
    def _character_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Per token, the number of characters starting in it and whether it starts mid-character."""
        data, offsets = binary_array_to_numpy(self._token_bytes)
        is_continuation = (data & 0xC0) == 0x80
        return (
            np.diff(lengths_to_offsets(~is_continuation)[offsets]),
            is_continuation[offsets[:-1]],
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._chunk_ids = pa.array([], pa.list_(pa.int32()))

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, encoding any misses. Chunks must be distinct."""
        if self._chunks.nbytes + self._chunk_ids.nbytes > _MEMO_BYTES:
            self._forget()
        # Build the hash table on the smaller side.
        matches = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = np.arange(len(misses)) + len(self._chunks)
            self._chunk_ids = pa.concat_arrays(
                [self._chunk_ids, self._merge(chunks.take(misses))]
            )
            self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
        return cache_indices

    def _merge(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids. Chunks the regex would split again are encoded as one string."""
        data, offsets = binary_array_to_numpy(chunks)
        is_string_boundary = ~_safe_split_mask(data)[offsets]
        is_string_boundary[::_CHUNKS_PER_STRING] = True
        strings = (
            to_binary_array(data, offsets[is_string_boundary])
            .view(pa.string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_lengths = np.diff(binary_array_to_numpy(self._token_bytes)[1])
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte positions, including the end, where splitting preserves tokenization.

    The split regex never looks across these positions: before a space or line feed that follows
    non-whitespace, and between an ASCII letter and ASCII punctuation from `!` to `/`.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = ((next_bytes == 0x20) | (next_bytes == 0x0A)) & (
        prev_bytes > 0x20
    )
    after_non_ascii = np.flatnonzero(split_mask[1:-1] & (prev_bytes >= 0x80)) + 1
    suffixes = (
        data[after_non_ascii - 2].astype(np.int32) << 8 | data[after_non_ascii - 1]
    )
    split_mask[after_non_ascii[np.isin(suffixes, _WIDE_SPACE_ENDS)]] = False
    is_letter = (prev_bytes | 0x20) - ord("a") < 26
    split_mask[1:-1] |= is_letter & (next_bytes > ord(" ")) & (next_bytes < ord("0"))
    return split_mask


def broadcast_tokenizer(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], ArrowTokenizer]:
    """Return a tokenizer getter for tasks. Workers reuse the tokenizer and cache across tasks."""
    state = spark.sparkContext.broadcast({"definition": vocabulary.definition})

    def get_tokenizer() -> ArrowTokenizer:
        if "codec" not in state.value:
            state.value["codec"] = ArrowTokenizer(Vocabulary(state.value["definition"]))
        return state.value["codec"]

    return get_tokenizer


def encode(
    documents: DataFrame, vocabulary: Vocabulary, with_offsets: bool = True
) -> DataFrame:
    """Replace `text` with token `ids` and, optionally, their `starts` and `ends` in code points.

    No special tokens are added, and any in the input are encoded as ordinary text. Null or empty
    text yields empty arrays, and long text is never truncated. Each input row yields one output
    row, including duplicates. Other columns pass through unless an output column has the same name.
    """
    get_tokenizer = broadcast_tokenizer(documents.sparkSession, vocabulary)
    output_cols = ["ids", "starts", "ends"] if with_offsets else ["ids"]

    def tokenize(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = get_tokenizer().encode(texts)
        arrays = (ids, *get_tokenizer().spans(ids, offsets)) if with_offsets else (ids,)
        return {
            name: to_list_array(array.astype(np.int32), offsets)
            for name, array in zip(output_cols, arrays)
        }

    return annotate_texts(
        documents, tokenize, ", ".join(f"{name} array<int>" for name in output_cols)
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, adding raw `bytes` and UTF-8 `text` columns.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A truncated character becomes U+FFFD in `text`, while `bytes` keeps the partial sequence.
    Null or unknown ids yield U+FFFD in both columns; null or empty arrays yield empty values.
    """
    get_tokenizer = broadcast_tokenizer(tokens.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_to_bytes(ids: pa.Array) -> pa.Array:
        return get_tokenizer().decode(ids)

    decoded_df = tokens.withColumn("bytes", decode_to_bytes("ids"))
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("bytes").cast("string"))
    )
