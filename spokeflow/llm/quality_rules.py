"""Rule-based quality filtering: remove non-prose lines, then reject low-quality documents."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokeflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    binary_array_to_numpy,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from spokeflow.llm.texts import Words, annotate_texts

# Lowercase phrases that indicate web page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
_SYMBOLS = b"#*$%&|<>"
_MENU_SEPARATORS = ["|", "||", ">", ">>", "»", "›", "·", "•", "::"]
_SENTENCE_MARKS = ".!?…。！？؟।"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "removed_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents. Shares are integer percentages.

    A line fails the *punctuation* rule if less than `finished_share` of it precedes its last
    sentence terminator, or if it has more than `noise_share` symbols and repeated punctuation
    marks per 100 word characters. It is *navigation* if two or more separators split it into
    items averaging at most `menu_item_words`. It is *boilerplate* if it has at most
    `boilerplate_words` and contains one of the `phrases`, or has at least `repeated_line_words`
    and duplicates an earlier line.

    A document fails the base rules if it has fewer than `min_words`, or if more than
    `repeat_share` of its words are in repeated n-grams of length `repeat_window`. It is also
    rejected if cleaning removes more than `loss_share` of its word characters, or leaves fewer
    than `min_words`.
    """

    finished_share: int = 25
    noise_share: int = 10
    menu_item_words: int = 4
    boilerplate_words: int = 30
    repeated_line_words: int = 3
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 10
    repeat_window: int = 5
    repeat_share: int = 20
    loss_share: int = 50


def apply_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each `text` and add a `kept` flag along with the quality metrics.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and `base_failed`
    describe the original text. `n_punctuation_lines`, `n_navigation_lines` and
    `n_boilerplate_lines` count the lines that fail each rule, and `removed_chars` counts the word
    characters in all removed lines. Blank lines are preserved, so a clean text is unchanged.

    Null or empty text yields an empty string with zero counts and is rejected. Texts are never
    truncated. Each input row produces one output row, including duplicates, and a metric exactly
    at its threshold passes. Other columns pass through unless an output column has the same name.
    No shuffle is required.
    """
    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    output_ddl = f"text string, {counts_ddl}, base_failed boolean, kept boolean"
    return annotate_texts(
        documents, lambda texts: _evaluate_rules(texts, rules), output_ddl
    )


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> dict[str, object]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    doc_offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
    words = Words.of(lines)
    word_chars = words.total(pc.utf8_length(words.vocabulary))
    n_symbols, n_repeated_marks = _count_symbols_and_punctuation(lines)
    is_duplicate = _is_duplicate_line(lines, offsets_to_row_indices(doc_offsets)) & (
        words.counts > 0
    )

    is_noisy = 100 * (n_symbols + n_repeated_marks) > rules.noise_share * word_chars
    failures = {
        "n_punctuation_lines": (is_noisy | _is_unfinished(lines, rules))
        & (words.counts > 0),
        "n_navigation_lines": _is_menu(words, rules),
        "n_boilerplate_lines": _has_phrase(
            lines, words.counts <= rules.boilerplate_words, rules
        )
        | (is_duplicate & (words.counts >= rules.repeated_line_words)),
    }
    keep_mask = ~np.logical_or.reduce(list(failures.values()))

    line_metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": is_duplicate,
        "removed_chars": word_chars * ~keep_mask,
        **failures,
    }
    doc_metrics = {
        name: row_sums(values, doc_offsets) for name, values in line_metrics.items()
    }
    doc_words = Words(words.ids, words.offsets[doc_offsets], words.vocabulary)
    n_repeat_words = _count_repeated_ngram_words(doc_words, rules.repeat_window)
    base_failed = (doc_words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.repeat_share * doc_words.counts
    )
    has_enough_text = (
        100 * doc_metrics["removed_chars"]
        <= rules.loss_share * doc_metrics["word_chars"]
    ) & (row_sums(words.counts * keep_mask, doc_offsets) >= rules.min_words)
    clean_lines = to_list_array(
        lines.filter(keep_mask), lengths_to_offsets(row_sums(keep_mask, doc_offsets))
    )
    return {
        **doc_metrics,
        "text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": has_enough_text & ~base_failed,
    }


def _count_symbols_and_punctuation(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-line counts of symbols, and of `!` or `?` adjacent to another `!` or `?`."""
    data, offsets = binary_array_to_numpy(lines)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))[data]
    is_mark = np.pad((data == ord("!")) | (data == ord("?")), 1)
    is_adjacent_pair = is_mark[:-1] & is_mark[1:]
    is_adjacent_pair[offsets] = False
    is_repeated = is_adjacent_pair[:-1] | is_adjacent_pair[1:]
    return tuple(
        np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
        for mask in (is_symbol, is_repeated)
    )


def _is_unfinished(lines: pa.Array, rules: QualityRules) -> np.ndarray:
    """Flag lines with too little text in complete sentences, skipping those ending in a period."""
    is_unfinished = ~np.asarray(pc.ends_with(lines, "."))
    candidates = pc.utf8_trim_whitespace(lines.filter(is_unfinished))
    sentences = pc.replace_substring_regex(candidates, f"[^{_SENTENCE_MARKS}]+$", "")
    lengths = [
        pc.utf8_length(part).to_numpy().astype(np.int64)
        for part in (sentences, candidates)
    ]
    is_unfinished[is_unfinished] = 100 * lengths[0] < rules.finished_share * lengths[1]
    return is_unfinished


def _is_menu(words: Words, rules: QualityRules) -> np.ndarray:
    n_separators = words.total(pc.is_in(words.vocabulary, pa.array(_MENU_SEPARATORS)))
    has_short_items = words.counts - n_separators <= rules.menu_item_words * (
        n_separators + 1
    )
    return (n_separators >= 2) & has_short_items


def _has_phrase(
    lines: pa.Array, is_short: np.ndarray, rules: QualityRules
) -> np.ndarray:
    has_match = np.zeros(len(lines), bool)
    if rules.phrases:
        pattern = "|".join(map(re.escape, rules.phrases))
        has_match[is_short] = pc.match_substring_regex(
            lines.filter(is_short), pattern, ignore_case=True
        )
    return has_match


def _is_duplicate_line(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Flag lines that duplicate an earlier line in the same document."""
    keys = (
        doc_indices.astype(np.int64) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_ngram_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each document covered by an n-gram that occurs in it more than once.

    N-grams are sorted by hash, and those with equal hashes are compared word by word.
    """
    starts, offsets = words.windows(ngram_size)
    key_columns = [
        offsets_to_row_indices(offsets),
        *(words.ids[starts + i] for i in range(ngram_size)),
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for column in key_columns:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64)
    sorted_entries = np.sort(
        mix_hashes(hashes) << 32 | np.arange(len(starts), dtype=np.uint64)
    )
    hash_matches = np.flatnonzero(np.diff(sorted_entries >> 32) == 0)
    candidates = (
        sorted_entries[np.union1d(hash_matches, hash_matches + 1)] & 0xFFFFFFFF
    ).astype(np.int64)

    flat_keys = np.stack([column[candidates] for column in key_columns], axis=1).ravel()
    ngram_keys = to_binary_array(
        flat_keys, np.arange(len(candidates) + 1) * len(key_columns)
    )
    ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[candidates[np.bincount(ngram_ids)[ngram_ids] > 1]]
    is_covered = np.zeros(len(words.ids), bool)
    for i in range(ngram_size):
        is_covered[repeated_starts + i] = True
    return row_sums(is_covered, words.offsets)
