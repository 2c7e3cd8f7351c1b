"""Tests for pipeline stages, the end-to-end run, and all reports on empty and null inputs."""

import pytest

import corpus_pipeline
from spokeflow.llm import queries, stages
from spokeflow.llm.corpus import load
from spokeflow.llm.jaccard.shingles import SimilarityConfig
from spokeflow.sources.scratch import materialize_as_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import brute_force_groups
from tests.support import to_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = load(spark, corpus, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_as_parquet(stage(spark, docs, corpus), "stage")
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(dict(to_sorted_tuples(docs, "doc_id", "text")))
    rule_filtered, classified, deduplicated = stage_outputs

    report = queries.quality_rule_report(spark, corpus)
    assert list(rule_filtered) == [
        doc_id for (doc_id,) in to_sorted_tuples(report.filter("kept"), "doc_id")
    ]
    assert classified.items() <= rule_filtered.items() and len(
        classified
    ) >= 0.98 * len(rule_filtered)
    assert list(deduplicated) == sorted(
        {row[2] for row in brute_force_groups(classified, SimilarityConfig(5, 80))}
    )
    assert docs.filter("n_chars != length(text)").isEmpty()
    low_quality_ids = {
        row["doc_id"] for row in read_table_rows(corpus, "labels") if not row["quality"]
    }
    assert len(low_quality_ids & deduplicated.keys()) <= 0.02 * len(low_quality_ids)

    packed_df = stages.pack_for_training(spark, docs, corpus)
    assert to_sorted_tuples(corpus_pipeline.run(spark, corpus)) == to_sorted_tuples(
        packed_df
    )


def test_classifier_stage_alone_filters_low_quality_documents(spark, corpus):
    retained = stages.keep_by_classifier(
        spark, load(spark, corpus, "documents"), corpus
    )
    retained = {doc_id for (doc_id,) in to_sorted_tuples(retained, "doc_id")}
    is_correct = [
        (row["doc_id"] in retained) == row["quality"]
        for row in read_table_rows(corpus, "labels")
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


@pytest.mark.parametrize(
    "stage, expected",
    [
        (stages.keep_by_rules, [None, 8, 8, 9]),
        (stages.keep_by_classifier, [None, *range(7), 8, 8, 9]),
        (stages.keep_one_per_group, [None, *range(7), 8, 9]),
    ],
)
def test_stages_preserve_columns_for_edge_case_rows(
    spark, empty_corpus, stage, expected
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(30, 1),
        make_prose(30, 2),
        make_prose(30, 2),
        make_prose(100_000, 3),
    ]
    docs = documents(spark, texts, [*range(7), None, 8, 8, 9])
    docs = with_conflicting_columns(
        docs, "row", "kept", "score", "predicted", "component_id"
    )
    filtered_df = stage(spark, docs, empty_corpus)
    assert filtered_df.dtypes == docs.dtypes and set(
        to_sorted_tuples(filtered_df)
    ) <= set(to_sorted_tuples(docs))
    assert [doc_id for (doc_id,) in to_sorted_tuples(filtered_df, "doc_id")] == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.license_matches,
        queries.bpe_round_trip,
        queries.quality_rule_report,
        queries.packing_layout,
        queries.archive_round_trip,
        queries.similar_document_groups,
        queries.nearest_vectors,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert to_sorted_tuples(query(spark, empty_corpus)) == []


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.license_matches, 0),
        (queries.bpe_round_trip, 2),
        (queries.quality_rule_report, 2),
        (queries.packing_layout, 2),
        (queries.archive_round_trip, 2),
        (queries.similar_document_groups, 2),
        (queries.nearest_vectors, 0),
        (queries.quality_scores, 2),
    ],
)
def test_queries_handle_all_null_tables(spark, null_corpus, query, rows):
    assert len(to_sorted_tuples(query(spark, null_corpus))) == rows
