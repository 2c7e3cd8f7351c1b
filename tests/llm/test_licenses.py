"""Test license scanning against a brute-force comparison of every template and document."""

import random
import re

import pytest
import regex
from pyspark.sql import functions as F

from spokeflow.llm.license_templates import TEMPLATES, load_default_templates
from spokeflow.llm.licenses import LicenseScanConfig, scan_licenses
from spokeflow.llm.queries import license_matches
from spokeflow.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, to_sorted_tuples


def shingle_set(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{N}]+(?:\.[0-9]+)*", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_matches(texts: list[tuple]) -> list[tuple]:
    templates = [
        (license, name, shingle_set(text)) for name, license, text in TEMPLATES
    ]
    return sorted(
        (
            doc_id,
            license,
            name,
            len(template),
            len(template & doc),
            len(template & doc) / len(template),
        )
        for doc_id, doc in ((doc_id, shingle_set(text)) for doc_id, text in texts)
        for license, name, template in templates
        if 100 * len(template & doc) >= 80 * len(template)
    )


def test_detects_exact_edited_and_fragmented_notices_at_any_offset(spark):
    rng, texts = random.Random(0), []
    for seed in range(600):
        words = rng.choice(TEMPLATES)[2].split()
        for _ in range(rng.choice([0, 0, 1, 3, 7])):
            words[rng.randrange(len(words))] = rng.choice(
                ["other", make_prose(30, seed)]
            )
        notice = rng.choice([" ", "\n * "]).join(words)
        prefix, suffix = (
            make_prose(rng.randrange(1, 14), seed) * rng.randrange(2) for _ in "ab"
        )
        texts.append(f"{prefix} {rng.choice([notice, notice.upper()])} {suffix}")

    actual = scan_licenses(documents(spark, texts), load_default_templates(spark))
    expected = brute_force_matches(list(enumerate(texts)))
    assert (
        to_sorted_tuples(actual) == expected
        and 0.8 <= min(row[-1] for row in expected) < 0.82
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(actual))


@pytest.mark.parametrize("shingles", [1, 2, 5, 40, 5_000])
def test_band_count_meets_false_negative_bound(spark, shingles):
    (num_bands,) = (
        spark.range(1).select(LicenseScanConfig().bands_for(F.lit(shingles))).first()
    )
    miss_probability = 1 - -(-shingles * 4 // 5) / (shingles + 5)
    assert miss_probability**num_bands <= 1e-6 < miss_probability ** (num_bands - 1)


def test_handles_edge_case_rows_and_templates(spark):
    notice = "one two three four five six seven"
    texts = [
        *EDGE_CASE_TEXTS,
        notice,
        notice,
        notice[:-6],
        notice[:-10],
        f"{make_prose(300_000, 1)} {notice}",
    ]
    docs = documents(spark, texts, [*range(7), None, None, 9, 10, 11])
    templates = [("seven", None, notice)] * 2 + [
        ("short", "X", "one two"),
        (None, "X", None),
    ]
    templates = create_local_df(
        spark, templates, "template string, license string, text string"
    )
    docs, templates = (
        with_conflicting_columns(df, "words", "bucket", "band")
        for df in (docs, templates)
    )

    actual = to_sorted_tuples(
        scan_licenses(with_conflicting_columns(docs, "license"), templates),
        "doc_id",
        "n_found",
    )
    assert actual == [(None, 5), (None, 5), (9, 4), (11, 5)]
    assert scan_licenses(docs, templates.limit(0)).isEmpty()


def test_corpus_licenses_match_brute_force(spark, corpus):
    expected = brute_force_matches(
        [(row["doc_id"], row["text"]) for row in read_table_rows(corpus, "documents")]
    )
    assert expected and to_sorted_tuples(license_matches(spark, corpus)) == expected
