"""Point-in-range matching that avoids materializing every pair of a range join.

Ranking the points in a group turns each range into an interval of ranks. As in a segment tree, an
interval splits into a few aligned blocks of 1, 2, 4, ... ranks, and each rank lies in one block of
each size. A point and a range share exactly one block if the range contains the point, and none
otherwise. Aggregating per block therefore takes ``O(n log n)`` rows for ``n`` items, even if they
all overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from wattledger.operators.groups import GroupOps

# Approximate number of blocks that each item in a large group explodes into.
BLOCKS_PER_ITEM = 30

# Blocks are numbered like a binary heap: rank r is block `_leaves + r`, and block b is a child
# of block `b div 2`.
_BLOCKS_OF_POINT = (
    "transform(sequence(0, _depth), level -> shiftright(_leaves + _point, level))"
)

# At each level, blocks `low` to `high - 1` lie entirely inside the interval. The outermost ones
# are emitted unless they merge with their sibling into a block at the next level.
_BLOCKS_OF_RANGE = """
    flatten(transform(
        transform(sequence(0, _depth), level -> named_struct(
            'low', shiftright(_leaves + _from - 1, level) + 1,
            'high', shiftright(_leaves + _until, level))),
        run -> array_compact(array(
            IF(run.low < run.high AND getbit(run.low, 0) = 1, run.low, NULL),
            IF(run.low < run.high AND getbit(run.high, 0) = 1, run.high - 1, NULL)))))
"""


def explode_to_blocks(
    items: DataFrame, groups: GroupOps, *, point: Column, after: Column, through: Column
) -> DataFrame:
    """Explode each item into one row per block, adding the columns ``block`` and ``is_point``.

    An item may be a point, a range or both. Its range is the half-open interval
    ``(after, through]``. The three columns must share one sortable type and be null where they
    do not apply. Items must be distinct, as must the points within a group.
    """
    columns = items.columns
    positions = items.select(
        "*", posexplode(array(point, after, through)).alias("_role", "_at")
    ).filter("_at IS NOT NULL")
    is_point = expr("bigint(_role = 0)")
    ranked = groups.preceding(
        positions, ["_at", "_role", *columns], _rank=(F.sum, is_point)
    )
    rank_intervals = (
        groups.totals(ranked, _points=F.sum(is_point))
        .groupBy(*columns, "_points")
        .agg(
            *(
                expr(f"max(coalesce(_rank, 0)) FILTER (WHERE _role = {role}) AS {name}")
                for role, name in enumerate(("_point", "_from", "_until"))
            )
        )
        .withColumn("_depth", expr("length(bin(greatest(_points - 1, 0)))"))
        .withColumn("_leaves", expr("shiftleft(1L, _depth)"))
    )
    blocks_by_kind = f"map(true, {_BLOCKS_OF_POINT}, false, {_BLOCKS_OF_RANGE})"
    return (
        rank_intervals.selectExpr(
            *columns, f"explode({blocks_by_kind}) AS (is_point, _blocks)"
        )
        .selectExpr(*columns, "is_point", "explode(_blocks) AS block")
        .filter("block IS NOT NULL")
    )
