"""Shards are balanced, contiguously numbered, deterministic and stratified by source."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS, sort_rows
from tests.rows import collect_sorted_rows
from wattledger.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in range(num_shards) for n in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


@pytest.fixture
def mixture(strained_spark):
    source = "CASE WHEN id < 1200 THEN 'hot' WHEN id < 1900 THEN string(id % 3) END AS source"
    return strained_spark.range(2003).selectExpr("id AS doc_id", source)


def test_each_shard_preserves_source_proportions(mixture):
    rows = collect_sorted_rows(
        assign_shards(mixture, shards=7), "shard", "slot", "source"
    )
    assert_balanced_and_contiguous([row[:2] for row in rows], 7)
    counts = Counter((shard, source) for shard, _, source in rows)
    for source, total in Counter(source for *_, source in rows).items():
        assert all(abs(counts[shard, source] - total / 7) < 2 for shard in range(7))


def test_rows_are_ordered_by_fractional_rank(mixture):
    sharded_df = assign_shards(mixture, shards=4, seed=9)
    rows = collect_sorted_rows(
        sharded_df, "shard", "slot", "source", "xxhash64(9, doc_id)"
    )
    sizes = Counter(row[2] for row in rows)
    ranks = Counter()
    last_hashes = {}
    max_fractional_rank = 0.0
    for *_, source, row_hash in rows:
        assert row_hash > last_hashes.get(source, -(2**63))
        assert (ranks[source] + 1) / sizes[source] > max_fractional_rank
        max_fractional_rank = max(max_fractional_rank, ranks[source] / sizes[source])
        ranks[source], last_hashes[source] = ranks[source] + 1, row_hash


def test_assignment_depends_on_seed_but_not_partitioning(mixture):
    baseline = collect_sorted_rows(assign_shards(mixture))
    assert (
        collect_sorted_rows(assign_shards(mixture.repartition(5, "source"))) == baseline
    )
    assert collect_sorted_rows(assign_shards(mixture, seed=1)) != baseline


def test_single_row_sources_are_spread_across_shards(spark):
    docs = spark.range(800).selectExpr("id AS doc_id", "IF(id < 400, 0, id) AS source")
    singleton_counts_df = (
        assign_shards(docs, shards=4).filter("source > 0").groupBy("shard").count()
    )
    assert [
        count for _, count in collect_sorted_rows(singleton_counts_df)
    ] == pytest.approx([100] * 4, abs=20)


def test_edge_case_rows_each_get_a_slot_and_keep_their_columns(odd_docs):
    sharded_df = assign_shards(
        odd_docs.withColumn("tags", expr("map(1, 2)")), shards=32
    )
    assert_balanced_and_contiguous(collect_sorted_rows(sharded_df, "shard", "slot"), 32)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )
    extra_columns = [name for name in CLASHING_COLUMNS if name not in ("shard", "slot")]
    assert set(
        collect_sorted_rows(sharded_df, *(f"`{name}`" for name in extra_columns))
    ) == {tuple(extra_columns)}


def test_empty_input_produces_no_shards(no_docs):
    assert assign_shards(no_docs).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, mixture, tmp_path):
    write_shards(assign_shards(mixture, shards=2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert slots == list(range(1001))
