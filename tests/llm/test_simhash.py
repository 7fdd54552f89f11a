"""SimHash fingerprints and anchor-based grouping match brute-force reference implementations."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
)
from tests.rows import collect_sorted_rows
from wattledger.llm import simhash


def reference_fingerprint(text, width=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    """Compute ``(doc_id, fingerprint, component_id)`` rows by comparing all pairs."""
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )

    def get_component_id(value):
        return min(
            (
                n
                for n, v in doc_fingerprints
                if v in components[value] and n is not None
            ),
            default=None,
        )

    return sort_rows(
        [(doc_id, value, get_component_id(value)) for doc_id, value in doc_fingerprints]
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(width):
    for text in (*EDGE_CASE_TEXTS[1:9], "four words make ties", "a b " * 40_000):
        assert simhash.fingerprint(text.encode(), width) == reference_fingerprint(
            text, width
        )


def test_every_value_has_one_anchor_within_one_bit_and_sixteen_within_two():
    for offsets in simhash.anchor_offsets(threshold=1)[1:]:
        assert [mask.bit_count() for mask in offsets] == [1] + [2] * 15


@pytest.mark.parametrize("limit, tile_size", [(3, 1024), (3, 8), (1, 8), (4, 64)])
def test_anchor_edge_components_match_brute_force(strained_spark, limit, tile_size):
    rng, fingerprints = Random(limit), {0, 2**64 - 1}

    def flip_random_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    for _ in range(150):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := flip_random_bits(value, rng.randint(1, limit + 1))
            for _ in range(4)
        }
    fingerprints |= {
        flip_random_bits(value, rng.randint(1, 5), range(24, 48)) for _ in range(200)
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    df = strained_spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = collect_sorted_rows(simhash.build_anchor_edges(df, limit, tile_size))
    nodes = signed.tolist()
    assert all(dst < src for src, dst in edges)
    assert connected_components(nodes, edges) == connected_components(
        nodes, find_near_duplicate_pairs(nodes, limit)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    cluster_df = spark.range(2**10).selectExpr("id AS fingerprint")
    assert (
        simhash.build_anchor_edges(cluster_df).distinct().count() < 2**10 * 175 / 2 / 4
    )


def test_groups_match_brute_force_for_edge_cases_and_edit_chains(strained_spark):
    words, edited_rows = prose(11, 1500).split(), []
    for i in range(40):
        words[37 * i] = "edited"
        edited_rows.append((1000 - i, " ".join(words)))
    rows = EDGE_CASE_ROWS + edited_rows
    groups_df = simhash.find_near_duplicate_groups(
        documents(strained_spark, rows, clashing=True)
    )
    expected = reference_groups(rows)
    assert (
        sort_rows(
            [(n, value % 2**64, c) for n, value, c in collect_sorted_rows(groups_df)]
        )
        == expected
    )
    assert len({c for *_, c in expected}) < len({value for _, value, _ in expected}) - 3


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    duplicates = [
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        EDGE_CASE_ROWS[11],
        (None, None),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        list(set(EDGE_CASE_ROWS) - set(duplicates))
    )


def test_empty_input_produces_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
