"""Tests that each pipeline stage drops only its target rows and leaves the rest unchanged."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_spam,
    physical_plan,
    prose,
)
from tests.rows import collect_sorted_rows
from wattledger.session import stage

CLEAN = [(n, prose(n)) for n in range(100, 300)]
SPAM = [(n, generate_spam(n)) for n in range(300, 360)]
SHORT = [(400, prose(400, 30))]
ORIGINAL = [(500, prose(500, 3000))]
DUPLICATES = [
    (501, CLEAN[0][1]),
    (502, CLEAN[0][1].replace(" ", "  ")),
    (503, ORIGINAL[0][1] + " Fin"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels_by_id = {**{n: 1 for n, _ in CLEAN[::2]}, **{n: 0 for n, _ in SPAM[::2]}}
    labels_table = pa.table(
        {"doc_id": list(labels_by_id), "quality": list(labels_by_id.values())}
    )
    pq.write_table(labels_table, path / "labels.parquet")
    docs = documents(spark, CLEAN + SPAM + SHORT + ORIGINAL + DUPLICATES)
    pq.write_table(docs.toArrow(), path / "documents.parquet")
    return str(path)


def test_pipeline_packs_exactly_the_clean_documents(spark, folder, library_ids):
    token_counts = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert collect_sorted_rows(token_counts) == [
        (n, len(library_ids(text)) + 1) for n, text in CLEAN + ORIGINAL
    ]


def test_each_filter_drops_target_rows_and_preserves_others(strained_spark, folder):
    rows = CLEAN + SPAM + SHORT + ORIGINAL + DUPLICATES + EDGE_CASE_ROWS
    docs = stage(documents(strained_spark, rows, clashing=True).coalesce(2))
    for (_, filter_stage), expected_dropped in zip(
        corpus_pipeline.STAGES, (SPAM, SHORT, DUPLICATES)
    ):
        filtered_docs = stage(filter_stage(strained_spark, docs, folder))
        before, after = set(collect_sorted_rows(docs)), set(
            collect_sorted_rows(filtered_docs)
        )
        assert filtered_docs.dtypes == docs.dtypes and after < before
        assert {row[:2] for row in before - after} - set(EDGE_CASE_ROWS) == set(
            expected_dropped
        )
        assert filtered_docs.filter("coalesce(text, '') = ''").isEmpty()
        docs = filtered_docs
    assert docs.count() == len(after) and (None, prose(5)) in collect_sorted_rows(
        docs, "doc_id", "text"
    )
    packed = corpus_pipeline.pack_sequences(strained_spark, docs, folder)
    assert collect_sorted_rows(
        packed.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_drops_duplicated_spam_and_deduplicates_unlabelled_clean_documents(
    spark, folder
):
    clean_duplicates = [(n, prose(1000)) for n in range(1000, 1100)]
    spam_duplicates = [(n, generate_spam(2001)) for n in range(2000, 2180)]
    docs = documents(spark, CLEAN + SPAM + clean_duplicates + spam_duplicates)
    for _, filter_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(filter_stage(spark, docs, folder))
    assert collect_sorted_rows(docs, "doc_id", "text") == CLEAN + clean_duplicates[:1]


def test_quality_filter_evaluates_scoring_udf_once(spark, folder):
    filtered_docs = corpus_pipeline.keep_good_quality(
        spark, documents(spark, CLEAN), folder
    )
    assert physical_plan(filtered_docs).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, no_docs, folder, name, apply):
    assert apply(spark, stage(no_docs), folder).isEmpty()
