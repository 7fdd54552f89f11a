"""The skew-resistant operators match plain Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from tests.rows import collect_sorted_rows
from wattledger.operators.graphs import connected_components, find_reachable_nodes
from wattledger.operators.groups import HotGroupOps, WindowGroupOps, apply_per_group
from wattledger.operators.numbering import number_rows
from wattledger.operators.ranges import explode_to_blocks
from wattledger.session import stage

parametrize_group_types = pytest.mark.parametrize("kind", [WindowGroupOps, HotGroupOps])


@pytest.fixture
def frame(strained_spark):
    return lambda rows, schema: stage(strained_spark.createDataFrame(rows, schema))


@parametrize_group_types
def test_group_ops_match_reference(frame, kind):
    rng = Random(1)
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(9)]
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.choice(days), n % 7)
        for n in range(120)
    ]
    rows.append((120, "alone", days[0], 5))
    group_ops = kind(["key"])
    df = frame(rows, "id long, key string, day date, value long")
    df = group_ops.totals(df, total=F.sum("value"))
    df = group_ops.totals(df, ["day"], day_count=count("*"))
    df = group_ops.preceding(
        df, [desc("day"), "id"], so_far=(F.sum, col("value")), low=(F.min, col("id"))
    )
    df = group_ops.previous_date(
        group_ops.median(df, "value", "middle"), "day", "before"
    )

    def build_expected_row(row):
        group = [other for other in rows if other[1] == row[1]]
        preceding_rows = [
            other for other in group if (other[2], -other[0]) > (row[2], -row[0])
        ]
        return (
            *row,
            sum(other[3] for other in group),
            sum(other[2] == row[2] for other in group),
            sum(other[3] for other in preceding_rows) if preceding_rows else None,
            min((other[0] for other in preceding_rows), default=None),
            median_low(other[3] for other in group),
            max((other[2] for other in group if other[2] < row[2]), default=None),
        )

    assert collect_sorted_rows(df) == [build_expected_row(row) for row in rows]


def test_small_hot_group_aggregates_are_joined_without_shuffle(spark):
    df = spark.range(1000).selectExpr(
        "id", "string(NULL) AS key", "nullif(id % 2, 0) AS part"
    )
    result_df = HotGroupOps(["key"]).totals(stage(df), ["part"], first=F.min("id"))
    assert collect_sorted_rows(result_df, "id", "first") == [
        (row_id, row_id % 2) for row_id in range(1000)
    ]
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_only_groups_above_the_threshold_are_hot(frame):
    df = frame([("big",)] * 7 + [("small",)] * 6 + [(None,)] * 8, "key string")
    flagged_df = apply_per_group(
        df,
        ["key"],
        lambda subset_df, group_ops: subset_df.withColumn(
            "hot", lit(isinstance(group_ops, HotGroupOps))
        ),
    )
    assert Counter(collect_sorted_rows(flagged_df)) == {
        ("big", True): 7,
        ("small", False): 6,
        (None, True): 8,
    }


def test_hot_group_is_spread_across_partitions(strained_spark):
    df = strained_spark.range(30_000).withColumn("key", lit("hot"))
    running_totals_df = HotGroupOps(["key"]).preceding(
        df, ["id"], so_far=(F.sum, col("id"))
    )
    partition_counts_df = running_totals_df.groupBy(spark_partition_id()).agg(
        count("so_far").alias("rows")
    )
    assert max(collect_sorted_rows(partition_counts_df, "rows")) < (15_000,)


@pytest.mark.parametrize("size", [0, 1, 500])
def test_rows_are_numbered_consecutively_in_order(strained_spark, size):
    df = strained_spark.range(size).selectExpr("id", "id % 7 AS batch").repartition(5)
    numbered = number_rows(df, ["batch", "id"], only="nullif(id % 5, 1) != 2")
    selected_ids = sorted(
        (n for n in range(size) if n % 5 not in (1, 2)), key=lambda n: (n % 7, n)
    )
    expected_numbers = {
        n: row_number for row_number, n in enumerate(selected_ids, start=1)
    }
    assert collect_sorted_rows(numbered.rows, "id", "number") == [
        (n, expected_numbers.get(n)) for n in range(size)
    ]
    assert numbered.count == len(selected_ids)


@parametrize_group_types
def test_point_and_range_share_one_block_iff_range_contains_point(frame, kind):
    rng = Random(2)
    rows = []
    for key, size in enumerate([0, 1, 2, 8, 21]):
        rows += [(key, point, None, None) for point in rng.sample(range(30), size)]
        rows += [
            (key, None, rng.randrange(-1, 30), rng.randrange(31)) for _ in range(25)
        ]
        rows.append((key, None, -1, 30))
    rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    blocks_df = explode_to_blocks(
        frame(rows, "id long, key long, point long, low long, high long"),
        kind(["key"]),
        point=col("point"),
        after=col("low"),
        through=col("high"),
    )
    ids_by_block = defaultdict(lambda: ([], []))
    for row_id, key, block, is_point in collect_sorted_rows(
        blocks_df, "id", "key", "block", "is_point"
    ):
        ids_by_block[key, block][is_point].append(row_id)
    matched_pairs = [
        (p, r)
        for ranges, points in ids_by_block.values()
        for p in points
        for r in ranges
    ]
    assert sorted(matched_pairs) == [
        (p, r)
        for p, key, point, _, _ in rows
        for r, range_key, _, low, high in rows
        if key == range_key
        and point is not None
        and low is not None
        and low < point <= high
    ]


def test_connected_components_handles_long_chains_stars_and_random_graphs(frame):
    rng = Random(3)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(300, 500), 200)),
        *((699, leaf) for leaf in range(500, 699)),
        *(rng.sample(range(700, 1000), 2) for _ in range(170)),
    ]
    components = {node: {node} for node in range(1000)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = frame(
        [(max(edge), min(edge)) for edge in edges * 2], "node long, other long"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def test_reachability_follows_long_chains_and_ignores_unreachable_branches(frame):
    rng = Random(4)
    successors = {
        node: node + rng.randint(1, 4) for node in range(600) if node % 250 != 249
    }
    start_nodes, expected = {0, 301}, set()
    for node in start_nodes:
        while node in successors:
            node = successors[node]
            expected.add((node,))
    edges = [
        (node, successor, node in start_nodes) for node, successor in successors.items()
    ]
    reachable_df = find_reachable_nodes(
        frame(edges, "node long, successor long, is_start boolean")
    )
    assert collect_sorted_rows(reachable_df) == sorted(expected)
