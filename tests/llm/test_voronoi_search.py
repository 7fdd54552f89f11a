"""Top-k search matches brute force for any layout and prunes distant clusters during routing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.rows import collect_sorted_rows
from wattledger.llm.voronoi_search import (
    SearchLayout,
    quantize,
    route_to_tiles,
    find_top_k_inner_products,
)

SMALL_BLOCKS = SearchLayout(pivots=24, groups=5, query_block=7, candidate_block=40)


def make_vector_df(spark, rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "vector": pa.array([vector for _, vector in rows], pa.list_(pa.int64())),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in ("is_query", "score")
        },
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(results)


def make_clustered_vectors(count, clusters=8, dimension=8):
    rng = np.random.default_rng(1)
    centroids = (
        200 * np.eye(clusters, dimension, dtype=int)[np.arange(count) % clusters]
    )
    return list(
        enumerate((centroids + rng.integers(-6, 7, (count, dimension))).tolist())
    )


def make_random_vectors(count, low, high, dimension):
    rng = np.random.default_rng(2)
    scales = rng.choice([0, 1, 1, 1, 5], (count, 1))
    return list(
        enumerate((scales * rng.integers(low, high, (count, dimension))).tolist())
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(make_clustered_vectors(400), id="clusters"),
        pytest.param(
            make_random_vectors(300, -100, 100, 3), id="zero and long vectors"
        ),
        pytest.param(make_random_vectors(300, 0, 2, 2), id="mostly ties"),
        pytest.param(make_random_vectors(60, 2**27, 2**27 + 3, 4), id="beyond doubles"),
        pytest.param(
            [(0, [1, 2, 3]), (1, [-4]), (3, []), (5, [1, 1])], id="few and ragged"
        ),
    ],
)
def test_search_matches_brute_force(strained_spark, rows):
    queries = make_vector_df(strained_spark, rows[::3])
    candidates = make_vector_df(strained_spark, rows)
    result_df = find_top_k_inner_products(queries, candidates, 5, SMALL_BLOCKS)
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::3], rows, 5)


def test_candidates_are_routed_only_to_relevant_groups(spark):
    rows = make_clustered_vectors(800)
    layout = SearchLayout(pivots=64, groups=8)
    routed_df = route_to_tiles(
        make_vector_df(spark, rows[::3]), make_vector_df(spark, rows), 5, layout
    )
    group_cluster_pairs = set(
        collect_sorted_rows(routed_df, "group", "vec_id % 8 AS cluster")
    )
    assert (
        len(group_cluster_pairs)
        == len({group for group, _ in group_cluster_pairs})
        == 8
    )


def test_duplicate_vectors_are_split_across_tiles(spark):
    duplicates_df = make_vector_df(spark, [(n, [3, 4]) for n in range(400)])
    tile_counts_df = (
        route_to_tiles(duplicates_df.limit(20), duplicates_df, 5, SMALL_BLOCKS)
        .groupBy("group", "tile")
        .count()
    )
    assert collect_sorted_rows(tile_counts_df, "max(count)") < [(80,)]


def test_ignores_nulls_and_deduplicates_ids(spark):
    valid_rows = [(1, [1, 0]), (2, [2, 1]), (3, [0, 5])]
    df = make_vector_df(
        spark,
        [
            *valid_rows,
            *valid_rows,
            (2, [9, 9]),
            (4, None),
            (5, [1, None]),
            (None, [7, 7]),
        ],
    )
    assert collect_sorted_rows(
        find_top_k_inner_products(df, df, 5)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_empty_input_or_single_vector_produces_no_matches(spark):
    single_df = make_vector_df(spark, [(1, [1])])
    empty_df = make_vector_df(spark, [])
    for queries, candidates in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert find_top_k_inner_products(queries, candidates, 3).isEmpty()


def test_raises_when_scores_could_overflow(spark):
    large_values_df = make_vector_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        find_top_k_inner_products(large_values_df, large_values_df, 1)


def test_quantize_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert collect_sorted_rows(quantize(df)) == [(0, [128, -1])]
