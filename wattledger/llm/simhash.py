"""SimHash near-duplicate detection that compares only fingerprints sharing an anchor.

The anchors are the codewords of the length-31 Hamming code, so every 31-bit value is within one
bit of an anchor. Each value is replicated to every anchor within that covering radius plus the
threshold, so two close values always share the nearest anchor of either (Afrati, Das Sarma,
Menestrina, Parameswaran and Ullman, "Fuzzy Joins Using MapReduce", 2012).

A code over all 64 bits would need about ten thousand copies of each fingerprint, so each half is
covered separately: fingerprints at most ``d`` bits apart are at most ``d // 2`` apart in one half.
A distance of three needs 32 copies, and one in two million unrelated pairs becomes a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, isnull, struct

from wattledger.llm.batches import Columns, as_numpy, map_batches, with_computed_columns
from wattledger.operators.graphs import connected_components
from wattledger.operators.joins import skew_safe_join
from wattledger.session import get_shuffle_partitions, stage

HASH_SEED = 42

# Beyond this Hamming distance, each fingerprint would be replicated many thousands of times.
MAX_SUPPORTED_DISTANCE = 7

_CODE_LENGTH = 31
_SHINGLES_PER_BLOCK = 2**15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has the fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while (block := np.fromiter(islice(hashes, _SHINGLES_PER_BLOCK), "<u8")).size:
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "little"
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, the :func:`fingerprint` of ``text`` as a signed long."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        values = [
            fingerprint(text, shingle_words)
            for text in as_numpy(texts.cast(pa.binary()))
        ]
        return {"fingerprint": np.array(values, np.uint64).view(np.int64)}

    return with_computed_columns(docs, "fingerprint long", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component.

    Null, empty and blank texts have the fingerprint 0 and are matched like any other. Duplicate
    rows are all returned. Rows with a null id are included, but ``component_id`` is null only if
    all ids in the component are. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = stage(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    components_df = stage(_with_component_roots(distinct_df, max_distance))
    labels_df = stage(
        components_df.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    labeled_df = stage(
        skew_safe_join(components_df, labels_df, ["root"], ["fingerprint"]).drop(
            "root", "least"
        )
    )
    joined_df = skew_safe_join(fingerprints_df, labeled_df, ["fingerprint"], ["doc_id"])
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids ordered last. Rows with the same id and
    text are deduplicated. Texts are shuffled only once.
    """
    dedup_key = expr("concat_ws(':', doc_id, xxhash64(text))").alias("identity")
    fingerprints_df = with_fingerprints(
        docs.select("doc_id", "text", dedup_key), shingle_words
    )
    min_doc = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "identity"))
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(min_doc.alias("least"))
    )
    groups = _with_component_roots(distinct_df, max_distance).groupBy("root")
    canonical_keys_df = groups.agg(F.min("least")["identity"].alias("identity")).select(
        "identity"
    )
    keyed_df = docs.select(dedup_key, struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return keyed_df.join(canonical_keys_df, "identity", "left_semi").select("row.*")


def build_anchor_edges(
    distinct_df: DataFrame, max_distance: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connectivity as all close ``fingerprint`` pairs.

    At each anchor, the fingerprints for which it is the nearest anchor (``hosts``, the queries) are
    compared with all fingerprints assigned to it (``guests``, the candidates). A skewed anchor is
    split into tiles of about ``tile_size`` by ``tile_size`` comparisons, and each tile emits a
    spanning forest rather than every matching pair.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_SUPPORTED_DISTANCE}"
        )
    # Repartition first: fingerprints are so small that a few tasks would do all the replication.
    repartitioned_df = distinct_df.repartition(
        get_shuffle_partitions(distinct_df.sparkSession), "fingerprint"
    )
    assignments_df = _assign_anchors(repartitioned_df, max_distance // 2)
    skewed_anchors_df = stage(
        assignments_df.groupBy("anchor")
        .agg(
            expr(f"greatest(int(ceil(count_if(at_home) / {tile_size})), 1) AS height"),
            expr(f"int(ceil(count(*) / {tile_size})) AS width"),
        )
        .filter("width > 1")
    )
    # Replicate each fingerprint to one column of the tile grid, plus one row at its nearest anchor.
    tile_col = "pmod(hash(fingerprint), width)"
    tile_row = "pmod(hash(fingerprint), height)"
    tile_ids_expr = f"""array_union(
        sequence({tile_col}, width * height - 1, width),
        IF(at_home, sequence({tile_row} * width, ({tile_row} + 1) * width - 1), array()))"""
    tiles_df = (
        assignments_df.join(skewed_anchors_df, "anchor", "left")
        .fillna(1, ["height", "width"])
        .withColumn("tile", expr(f"explode(IF(width = 1, array(0), {tile_ids_expr}))"))
        .selectExpr(
            "anchor",
            "tile",
            f"IF(at_home AND tile DIV width = {tile_row}, fingerprint, NULL) AS host",
            f"IF(tile % width = {tile_col}, fingerprint, NULL) AS guest",
        )
        .repartition("anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(collect_list("host").alias("hosts"), collect_list("guest").alias("guests"))
        .filter(
            "size(hosts) > 0 AND size(guests) > 0 AND (size(guests) > 1 OR hosts != guests)"
        )
    )
    compare = partial(_compare_tiles, max_distance=max_distance)
    return map_batches(
        tiles_df.select("hosts", "guests"), "node long, other long", compare
    )


def anchor_offsets(threshold: int) -> list[list[int]]:
    """Return, per syndrome, XOR masks to codewords within ``threshold + 1`` bits, nearest first."""
    offsets: list[list[int]] = [[] for _ in range(_CODE_LENGTH + 1)]
    for num_flips in range(1 + threshold + 1):
        for positions in combinations(range(1, _CODE_LENGTH + 1), num_flips):
            offsets[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return offsets


def _assign_anchors(distinct_df: DataFrame, threshold: int) -> DataFrame:
    """Return ``(fingerprint, anchor, at_home)`` for every anchor in range of either half."""
    parity_masks = [
        sum(1 << (pos - 1) for pos in range(1, _CODE_LENGTH + 1) if pos >> bit & 1)
        for bit in range(_CODE_LENGTH.bit_length())
    ]
    syndrome = " + ".join(
        f"bit_count(word & {m}) % 2 * {1 << n}" for n, m in enumerate(parity_masks)
    )
    offsets_sql = ", ".join(
        f"array({', '.join(map(str, row))})" for row in anchor_offsets(threshold)
    )
    return (
        distinct_df.selectExpr("fingerprint", "explode(array(0, 1)) AS half")
        .withColumn(
            "word", expr(f"int(fingerprint >> 32 * half & {2**_CODE_LENGTH - 1})")
        )
        .selectExpr(
            "*", f"posexplode(array({offsets_sql})[{syndrome}]) AS (nearness, flips)"
        )
        .selectExpr(
            "fingerprint",
            "word ^ flips | half << 31 AS anchor",
            "nearness = 0 AS at_home",
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        nodes, roots = [], []
        for queries, candidates in zip(
            as_numpy(batch["hosts"]), as_numpy(batch["guests"])
        ):
            for root, *members in _connected_components(
                queries, candidates, max_distance
            ):
                nodes += members
                roots += [root] * len(members)
        yield {"node": nodes, "other": roots}


def _connected_components(
    queries: np.ndarray, candidates: np.ndarray, max_distance: int
) -> Iterator[list[int]]:
    """Yield sorted components of two or more fingerprints linked by close query-candidate pairs."""
    distances = np.bitwise_count((queries[:, None] ^ candidates).view(np.uint64))
    adjacency = distances <= max_distance
    unvisited = (adjacency & (distances > 0)).any(axis=1)
    while unvisited.any():
        prev_unvisited = unvisited.copy()
        reached = np.zeros(len(candidates), bool)
        frontier = np.arange(len(queries)) == unvisited.argmax()
        while frontier.any():
            unvisited &= ~frontier
            newly_reached = adjacency[frontier].any(axis=0) & ~reached
            reached |= newly_reached
            frontier = adjacency[:, newly_reached].any(axis=1) & unvisited
        yield np.union1d(
            queries[prev_unvisited & ~unvisited], candidates[reached]
        ).tolist()


def _with_component_roots(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the representative fingerprint of the row's connected component."""
    roots_df = connected_components(build_anchor_edges(distinct_df, max_distance))
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))
