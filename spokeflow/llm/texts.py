"""Helpers for vectorized text processing in size-bounded Arrow batches, and for word splitting."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.functions.columns import column
from spokeflow.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds task memory.
_SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text_column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(text_column).cast("string"), F.lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MB of text. An individual text is never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[text_column]).to_numpy()
        )[:-1]
        boundaries = np.flatnonzero(np.diff(byte_offsets // _SLICE_BYTES)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    text_column: str = "text",
) -> DataFrame:
    """Apply `func` with `mapInArrow` to batches split by `slice_batches`.

    By default Spark sends 64 MB batches and keeps several copies of each off-heap. If the session
    has no explicit batch size in bytes, this function therefore sets it to the slice size.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, _SLICE_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(slice_batches(batches, text_column))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def annotate_texts(
    documents: DataFrame,
    annotate: Callable[[pa.Array], Mapping[str, object]],
    output_ddl: str,
) -> DataFrame:
    """Replace `text` with the `output_ddl` columns that `annotate` computes from an array of texts.

    Other columns pass through unless a new column has the same name.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough = [
        name
        for name in documents.columns
        if name.lower() not in ("text", *added_schema.names)
    ]
    # Alias passthrough columns by position to support arbitrary column names.
    aliased_columns = [
        column(name).alias(f"_{i}") for i, name in enumerate(passthrough)
    ]
    df = documents.select(*aliased_columns, sanitize_text().alias("text"))
    schema = StructType([*df.schema[:-1], *added_schema])
    arrow_fields = to_arrow_schema(added_schema)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = annotate(batch["text"])
            new_columns = [
                pa.array(results[field.name]).cast(field.type) for field in arrow_fields
            ]
            yield pa.record_batch([*batch.columns[:-1], *new_columns], schema.names)

    return map_slices(df, annotate_batches, schema).toDF(
        *passthrough, *added_schema.names
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: a ragged array of `ids` into `vocabulary`, one row per text.

    Words are delimited by ASCII whitespace (space and control characters 9 to 13).
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        counts = row_sums(is_word, lengths_to_offsets(parts.value_lengths().to_numpy()))
        return cls(ids[is_word], lengths_to_offsets(counts), encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, entry_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum `entry_values`, one integer per vocabulary entry, over the words of each text."""
        return row_sums(np.asarray(entry_values)[self.ids], self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches and processes."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start index in `ids`, and the offsets that group them by text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
