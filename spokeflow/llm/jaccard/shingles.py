"""Word shingle sets and the Jaccard similarity threshold for matching them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeflow.llm.arrays import (
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from spokeflow.llm.texts import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length (`words`) and minimum Jaccard similarity (`percent`) for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable similarity: {self}")

    def slack(self, size: int) -> int:
        """Return how many shingles from a set of this size can be missing from a matching set."""
        return size * (100 - self.percent) // 100

    def links(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return which pairs meet the threshold, given their intersection and summed set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a ragged array.

        ASCII letters are lowercased. A text with too few words yields one shingle of all its words.
        """
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - self.words + 1, np.minimum(words.counts, 1))
        offsets = lengths_to_offsets(counts)
        # Zero-pad each text so shifted views give every shingle's words, even for short texts.
        pad_width = self.words - 1
        padded = np.insert(
            words.vocabulary_hashes()[words.ids], words.offsets[1:].repeat(pad_width), 0
        )
        hashes = padded[pad_width:].copy()
        for shift in range(pad_width):
            hashes ^= hashes >> 29
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[shift : shift - pad_width]
        hashes = mix_hashes(
            hashes[
                concat_ranges(
                    words.offsets[:-1] + pad_width * np.arange(len(counts)), counts
                )
            ]
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_new = run_start_mask(hashes, offsets_to_row_indices(offsets))
        return hashes[is_new], lengths_to_offsets(row_sums(is_new, offsets))
