"""Tests of the predefined queries on sample data against plain Python, SQL or held-out labels."""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import as_tuples
from tests.llm.test_quality_rules import COUNT_COLUMNS, reference_counts
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_simhash import reference_groups
from tests.rows import collect_sorted_rows
from wattledger.llm import plans, plans_sql
from wattledger.llm.__main__ import main


@pytest.fixture(scope="module")
def texts(sample_folder):
    table = pq.read_table(
        f"{sample_folder}/documents.parquet", columns=["doc_id", "text"]
    )
    return dict(sorted(as_tuples(table)))


@pytest.fixture(scope="module")
def token_ids(texts, library_ids):
    return {doc_id: library_ids(text) for doc_id, text in texts.items()}


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def with_labels(df, data_dir):
    return df.join(plans.read_table(df.sparkSession, data_dir, "labels"), "doc_id")


def test_shards(spark, sample_folder, texts):
    shards = plans.interleaved_shards(spark, sample_folder)
    expected = [
        (n, len(text.encode()) + 1, crc32(text.encode())) for n, text in texts.items()
    ]
    assert collect_sorted_rows(shards, "doc_id", "size", "text_crc32") == expected
    assert_balanced_and_contiguous(collect_sorted_rows(shards, "shard", "slot"), 16)


def test_token_files(spark, sample_folder, token_ids):
    ids_with_eos = [[*ids, 2] for ids in token_ids.values()]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = list(
        zip(
            token_ids,
            offsets,
            map(len, ids_with_eos),
            map(crc32, map(packed, ids_with_eos)),
        )
    )
    assert collect_sorted_rows(plans.orc_token_files(spark, sample_folder)) == expected


def test_quality_rules(spark, sample_folder, texts):
    scored = plans.likelihood_ratio_rules(spark, sample_folder)
    assert collect_sorted_rows(scored, "doc_id", *COUNT_COLUMNS) == [
        (n, *reference_counts(t)) for n, t in texts.items()
    ]
    by_label = (
        with_labels(scored, sample_folder).filter("NOT base_failed").groupBy("quality")
    )
    (_, bad_dropped, bad_kept), (_, good_dropped, _) = collect_sorted_rows(
        by_label.pivot("kept").count()
    )
    assert bad_dropped > (bad_kept or 0) and not good_dropped


def test_packing(spark, sample_folder, token_ids):
    pieces = plans.sum_of_squares_packing(spark, sample_folder)
    expected = [
        (
            n,
            start,
            min(len(ids) - start, 1024),
            crc32(packed(ids[start : start + 1024])),
            len(ids),
        )
        for n, ids in ((n, [*ids, 0]) for n, ids in token_ids.items())
        for start in range(0, len(ids), 1024)
    ]
    assert collect_sorted_rows(pieces.drop("sequence_id", "offset")) == expected
    assert collect_sorted_rows(
        pieces, "sum(length) / 1024 / count(DISTINCT sequence_id)"
    ) > [(0.97,)]


def test_top_inner_products(spark, sample_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(conn.sql(plans_sql.TOP_INNER_PRODUCTS).fetchall())
    assert (
        expected
        and collect_sorted_rows(plans.voronoi_top_k(spark, sample_folder)) == expected
    )


def test_near_duplicates(spark, sample_folder, texts):
    expected = [
        (n, f"{fingerprint:016x}", min_id)
        for n, fingerprint, min_id in reference_groups(texts.items())
    ]
    assert collect_sorted_rows(plans.simhash_groups(spark, sample_folder)) == expected


def test_bpe_round_trip(spark, sample_folder, texts, tiktoken_ids):
    expected = [
        (
            n,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(texts[n].encode()).hexdigest(),
        )
        for n, ids in zip(texts, map(tiktoken_ids, texts.values()))
    ]
    assert (
        collect_sorted_rows(plans.recursive_bpe_round_trip(spark, sample_folder))
        == expected
    )


@pytest.mark.parametrize(
    "plan, label, least",
    [
        (plans.line_field_quality, "quality", 0.97),
        (plans.counterfactual_toxicity, "toxic", 0.92),
    ],
)
def test_classifiers_predict_held_out_labels(
    spark, sample_folder, texts, plan, label, least
):
    predictions = plan(spark, sample_folder)
    expected_split = [(n, crc32(str(n).encode()) % 5 == 0) for n in texts]
    assert collect_sorted_rows(predictions, "doc_id", "held_out") == expected_split
    held_out = with_labels(predictions.filter("held_out"), sample_folder)
    assert collect_sorted_rows(held_out, f"avg(int(predicted = {label}))") >= [(least,)]
    assert not held_out.filter(f"predicted = 1 AND {label} = 1").isEmpty()


def test_training_labels_exclude_held_out_documents(spark, sample_folder):
    training_ids = collect_sorted_rows(
        plans.read_training_labels(spark, sample_folder, "toxic"), "doc_id"
    )
    assert training_ids and all(
        crc32(str(doc_id).encode()) % 5 for (doc_id,) in training_ids
    )


def test_cli_writes_output(spark, sample_folder, texts, tmp_path):
    main(
        [
            "interleaved_shards",
            "--tables",
            sample_folder,
            "--output",
            str(tmp_path / "shards"),
        ]
    )
    assert pq.read_table(tmp_path / "shards").num_rows == len(texts)
