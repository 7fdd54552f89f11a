"""Exact top-k inner-product search as a Voronoi k-nearest-neighbour join.

The join follows Lu, Shen, Chen and Ooi (2012). Queries and candidates are partitioned into cells
by nearest pivot. Per-cell statistics bound the distance from a query's pivot to its neighbours,
and a candidate is replicated only to the cell groups whose bound it satisfies.

The bounds require a distance metric, so candidates are augmented with an extra coordinate that
equalises their norms. A higher inner product then means a shorter distance (Bachrach et al.,
2014). Floating-point error affects only routing, which has a tolerance; scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, xxhash64

from wattledger.llm.batches import Columns, as_numpy, map_batches
from wattledger.session import stage

# Well above the rounding error in a sum of a few distances between unit vectors.
_PRUNING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They affect performance, never results.

    Attributes:
        pivots: Number of cells. Only pivots and cell statistics are collected to the driver.
        groups: Minimum number of groups to cluster the cells with queries into.
        query_block: A group with more queries than this is split into blocks.
        candidate_block: The same limit for candidates. A task holds one block of each at a time.
    """

    pivots: int = 256
    groups: int = 4
    query_block: int = 4096
    candidate_block: int = 8192


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere one dimension higher, and zero queries to the origin."""

    dimension: int
    longest_candidate: float

    def place(self, points: pa.RecordBatch | pa.Table) -> np.ndarray:
        vectors = _to_matrix(points["vector"], self.dimension).astype(float)
        is_query = as_numpy(points["is_query"])
        norms = np.linalg.norm(vectors, axis=1)
        scales = np.maximum(np.where(is_query, norms, self.longest_candidate), 1)
        extra_coords = np.where(
            is_query, 0, np.sqrt(np.maximum(1 - (norms / scales) ** 2, 0))
        )
        return np.column_stack([vectors / scales[:, None], extra_coords])


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, mapping each ``embedding`` component x to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    vector_sql = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_sql)


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top candidates per query.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id, and a candidate with the query's own id is skipped. Rows with a null id, vector
    or component are dropped. Rows are deduplicated by id, keeping the first vector in sort order.
    Shorter vectors are zero-padded. If either input is empty, the result is empty.

    Raises:
        OverflowError: If the vector norms are so large that a score might not fit in 64 bits.
    """

    def find_tile_top_k(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tiles = route_to_tiles(queries, candidates, k, layout).groupBy("group", "tile")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiles.applyInArrow(find_tile_top_k, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def route_to_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, layout: SearchLayout
) -> DataFrame:
    """Replicate rows to their tiles for the shuffle: ``(group, tile, is_query, vec_id, vector)``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    points = stage(
        _prepare_vectors(queries, True).unionByName(_prepare_vectors(candidates, False))
    )
    projection = _fit_projection(points)
    if projection is None:
        return points.limit(0).selectExpr("0 AS group", "0 AS tile", "*")
    hash_order = [xxhash64("vec_id", "is_query"), "vec_id"]
    pivots = projection.place(
        points.orderBy(*hash_order).limit(layout.pivots).toArrow()
    )
    # Use one extra neighbour, since one may be the query itself.
    stats = _CellStats(points, projection, pivots, k + 1)
    groups = stats.gather(
        max(layout.groups, math.ceil(stats.queries.sum() / layout.query_block))
    )
    search_radii = stats.reach()

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distances = _pairwise_distances(projection.place(batch), pivots)
            # Assign a query on a cell boundary to the first cell whose query radius covers it.
            covered = distances <= stats.query_radius + _PRUNING_TOLERANCE / 8
            in_cell = np.where(covered, distances, np.inf).argmin(axis=1)[
                :, None
            ] == range(len(pivots))
            cell_mask = np.where(
                as_numpy(batch["is_query"])[:, None], in_cell, distances <= search_radii
            )
            rows, group_ids = np.nonzero(cell_mask.astype(np.float32) @ groups.T)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            columns = dict(zip(batch.column_names, batch.columns))
            yield {
                **columns,
                "groups": pa.ListArray.from_arrays(offsets, group_ids.astype(np.int32)),
            }

    def block_count_sql(sizes: np.ndarray, block_size: int) -> str:
        return f"array({', '.join(str(max(1, math.ceil(size / block_size))) for size in sizes)})[group]"

    # Each group is a grid of tiles: one row per query block, one column per candidate block.
    height = block_count_sql(groups @ stats.queries, layout.query_block)
    width = block_count_sql(
        stats.candidates_within(groups, search_radii), layout.candidate_block
    )
    tiles_sql = """IF(is_query,
        sequence(pmod(draw, height) * width, (pmod(draw, height) + 1) * width - 1),
        sequence(pmod(draw, width), height * width - 1, width))"""
    routed_schema = (
        "is_query boolean, vec_id long, vector array<long>, groups array<int>"
    )
    return (
        map_batches(points, routed_schema, assign_groups)
        .selectExpr("explode(groups) AS group", *points.columns)
        .selectExpr(
            "*", f"{height} AS height", f"{width} AS width", "hash(vec_id, 1) AS draw"
        )
        .selectExpr("group", f"explode({tiles_sql}) AS tile", *points.columns)
    )


class _CellStats:
    """Per-cell query and candidate counts, radii, and smallest candidate-to-pivot distances."""

    def __init__(
        self,
        points: DataFrame,
        projection: _SphereProjection,
        pivots: np.ndarray,
        num_neighbours: int,
    ):
        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                distances = _pairwise_distances(projection.place(batch), pivots)
                cell = distances.argmin(axis=1)
                distance = distances.min(axis=1)
                yield {
                    "is_query": batch["is_query"],
                    "cell": cell,
                    "distance": distance,
                }

        assignments = stage(
            map_batches(
                points, "is_query boolean, cell int, distance double", assign_cells
            )
        )
        sizes = np.zeros((2, len(pivots)))
        radii = np.full((2, len(pivots)), -np.inf)
        stats = assignments.groupBy("is_query", "cell").agg(
            count("*"), F.max("distance")
        )
        for is_query, cell, size, radius in stats.collect():
            sizes[int(is_query), cell], radii[int(is_query), cell] = size, radius
        self.candidates, self.queries = sizes
        self.candidate_radius, self.query_radius = radii

        # Filtering directly on the rank lets Spark keep only each task's top rows before shuffling.
        rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
        ranked = assignments.filter("NOT is_query").select(
            "cell", rank.alias("place"), "distance"
        )
        self._innermost = np.full((len(pivots), num_neighbours), np.inf)
        for cell, rank, distance in ranked.filter(
            col("place") <= num_neighbours
        ).collect():
            self._innermost[cell, rank - 1] = distance
        self._between = _pairwise_distances(pivots, pivots)

    def reach(self) -> np.ndarray:
        """Return the radius around each cell's pivot that contains all its queries' neighbours.

        By the triangle inequality, the required number of candidates lie within ``knn_bound`` of
        the pivot, and so within ``knn_bound + radius`` of any query in the cell. That query's
        neighbours are therefore at most ``knn_bound + 2 * radius`` from the pivot.
        """
        kth = self._innermost.shape[1] - 1
        bounds = (row[:, None] + self._innermost for row in self._between)
        knn_bound = np.array(
            [np.partition(bound.ravel(), kth)[kth] for bound in bounds]
        )
        radius = np.maximum(self.query_radius, 0)
        return np.where(
            self.queries > 0, knn_bound + 2 * radius + _PRUNING_TOLERANCE, -np.inf
        )

    def gather(self, num_groups: int) -> np.ndarray:
        """Cluster cells with queries around farthest-first seeds; return a group-by-cell mask."""
        query_cells = np.flatnonzero(self.queries)
        distances = self._between[np.ix_(query_cells, query_cells)]
        seeds = [int(self.queries[query_cells].argmax())]
        while len(seeds) < min(num_groups, len(query_cells)):
            seeds.append(int(distances[seeds].min(axis=0).argmax()))
        groups = np.zeros((len(seeds), len(self.queries)), np.float32)
        groups[distances[seeds].argmin(axis=0), query_cells] = 1
        return groups

    def candidates_within(
        self, groups: np.ndarray, search_radii: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the number of candidates routed to each group."""
        overlaps = (
            self._between - np.maximum(self.candidate_radius, 0)
            <= search_radii[:, None]
        )
        return (groups @ overlaps > 0) @ self.candidates


def _prepare_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    return (
        vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy(
            lit(is_query).alias("is_query"), col("vec_id").cast("long").alias("vec_id")
        )
        .agg(F.min(col("vector").cast("array<long>")).alias("vector"))
    )


def _fit_projection(points: DataFrame) -> _SphereProjection | None:
    """Fit the sphere projection, or return None if there are no queries or no candidates."""
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    stats = (
        points.groupBy("is_query").agg(F.max(F.size("vector")), F.max(norm)).collect()
    )
    if len(stats) < 2:
        return None
    (_, candidate_dim, max_candidate_norm), (_, query_dim, max_query_norm) = sorted(
        stats
    )
    if max_candidate_norm * max_query_norm >= 2**62:
        raise OverflowError("The vectors are too long for 64-bit inner products")
    return _SphereProjection(max(candidate_dim, query_dim), max_candidate_norm)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    is_query = as_numpy(tile["is_query"])
    ids = as_numpy(tile["vec_id"])
    vectors = _to_matrix(
        tile["vector"], pc.max(pc.list_value_length(tile["vector"])).as_py()
    )
    # Doubles multiply much faster, and are exact as long as every sum stays below 2^53.
    if np.square(vectors, dtype=float).sum(axis=1).max() < 2**52:
        vectors = vectors.astype(float)
    candidates = vectors[~is_query].T
    candidate_ids = ids[~is_query]
    sentinel = np.iinfo(np.int64).min
    matches = [np.empty((3, 0), np.int64)]
    for rows in np.array_split(np.flatnonzero(is_query), is_query.sum() // 128 + 1):
        scores = (vectors[rows] @ candidates).astype(np.int64)
        scores[ids[rows, None] == candidate_ids] = sentinel
        for _ in range(min(k, len(candidate_ids))):
            best_idx = np.arange(len(rows)), scores.argmax(axis=1)
            matches.append(
                np.stack([ids[rows], candidate_ids[best_idx[1]], scores[best_idx]])
            )
            scores[best_idx] = sentinel
    results = np.hstack(matches)
    return pa.table(
        list(results[:, results[2] != sentinel]), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension), np.int64)
    has_value = np.arange(dimension) < as_numpy(pc.list_value_length(vectors))[:, None]
    matrix[has_value] = as_numpy(pc.list_flatten(vectors))
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norms - 2 * points @ pivots.T, 0))
