"""Tests for line and document quality filters. Spam and boilerplate samples are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm.quality_rules import apply_rules
from spokeflow.llm.queries import quality_rule_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, to_sorted_tuples

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
RULE_COLUMNS = ["n_punctuation_lines", "n_navigation_lines", "n_boilerplate_lines"]


def base_figures(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


@settings(max_examples=4, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_base_metrics_match_reference_implementation(spark, rng):
    fragments = ["a ", "a ", "b ", "é#", "\n", "\n", "\t", "\r", "\xa0", "<|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    actual = to_sorted_tuples(apply_rules(documents(spark, texts)), *BASE_COLUMNS)
    assert actual == [base_figures(*row) for row in enumerate(texts)]


def test_evaluates_all_edge_case_rows_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, "a", make_prose(400_000, 1)]
    ids = [None, 1, 2, 3, 4, 5, 6, 6, 7]
    result_df = apply_rules(
        with_conflicting_columns(
            documents(spark, texts, ids), "kept", "N_WORDS", "source"
        )
    )
    assert Counter(to_sorted_tuples(result_df, *BASE_COLUMNS)) == Counter(
        map(base_figures, ids, texts)
    )
    assert to_sorted_tuples(result_df.filter("kept"), "text", "source") == [
        (texts[-1], "extra")
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_removes_only_lines_that_fail_rules(spark):
    body = make_prose(360, 2)
    cases = {
        "Home | News | About us | Contact": (1, 1, 0),
        "Start » Shop » Red shoes.": (0, 1, 0),
        "a heading without an end": (1, 0, 0),
        "BUY!! NOW!! CHEAP!!": (1, 0, 0),
        "win$$$ big### today.": (1, 0, 0),
        "This site Uses Cookies.": (0, 0, 1),
        body.split("\n")[0]: (0, 0, 1),
        "": (0, 0, 0),
        '"Is that so?" ': (0, 0, 0),
        "これは文です。": (0, 0, 0),
        "Prices rose by 5 % in a year. See note 3": (0, 0, 0),
    }
    result_df = apply_rules(documents(spark, [f"{body}\n{line}" for line in cases]))
    assert [
        row[1:]
        for row in to_sorted_tuples(result_df, "doc_id", *RULE_COLUMNS, "kept", "text")
    ] == [
        (*violations, True, body if any(violations) else f"{body}\n{line}")
        for line, violations in cases.items()
    ]


@pytest.mark.parametrize("junk_letters, kept", [(11, True), (12, False)])
def test_rejects_document_when_over_half_of_text_is_removed(spark, junk_letters, kept):
    text = "a b c d e f g h i j.\n" + "x" * junk_letters
    assert to_sorted_tuples(
        apply_rules(documents(spark, [text])), "base_failed", "kept"
    ) == [(False, kept)]


def test_corpus_report_matches_reference_metrics_and_quality_labels(spark, corpus):
    report = to_sorted_tuples(quality_rule_report(spark, corpus), *BASE_COLUMNS, "kept")
    expected = [
        base_figures(row["doc_id"], row["text"])
        for row in read_table_rows(corpus, "documents")
    ]
    assert [row[:-1] for row in report] == sorted(expected)

    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus, "labels")
    }
    is_correct = [
        row[-1] == quality[row[0]]
        for row in report
        if row[0] in quality and not row[-2]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
