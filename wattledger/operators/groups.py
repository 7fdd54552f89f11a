"""Skew-aware window functions for groups too large for a single task.

A window sends each group to a single task, which is the cheapest plan unless the data is skewed,
such as when one contract holds a third of the readings. :func:`apply_per_group` counts the rows
per group first and runs the same logic twice: with plain windows on the ordinary groups, and with
distributed equivalents on the hot ones. Both are exact, so the threshold affects only performance.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    lag,
    lit,
    spark_partition_id,
    unix_date,
)

from wattledger.operators.joins import (
    get_broadcast_threshold,
    estimate_size_bytes,
    salt,
)
from wattledger.session import materialize, get_shuffle_partitions, stage

# Session config key for the row count above which a group is considered hot.
HOT_GROUP_ROWS_SETTING = "spark.wattledger.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Only the largest groups are split, which bounds the data collected and broadcast for them.
# Any other group holds less than 1 / MAX_HOT_GROUPS of the rows and uses plain windows.
MAX_HOT_GROUPS = 10_000

# An aggregate function (F.sum, F.min or F.max) and the column to apply it to.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]


class GroupOps(ABC):
    """Interface for window-style operations over rows that share the same ``keys``."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def totals(
        self, df: DataFrame, sub_keys: Sequence[str] = (), **aggs: Column
    ) -> DataFrame:
        """Add aggregates over each row's group, optionally subdivided by ``sub_keys``."""

    @abstractmethod
    def preceding(
        self, df: DataFrame, order_by: Sequence[Column | str], **aggs: AggregateSpec
    ) -> DataFrame:
        """Add running aggregates over the preceding rows in the group; null for the first row.

        ``order_by`` must define an ordering with no ties.
        """

    @abstractmethod
    def median(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the group's lower median of a numeric column with no nulls and at most 15 digits."""

    @abstractmethod
    def previous_date(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the latest date in the group that is strictly before the row's date."""


class WindowGroupOps(GroupOps):
    """Group operations using plain windows. Chained operations share a single shuffle."""

    def totals(
        self, df: DataFrame, sub_keys: Sequence[str] = (), **aggs: Column
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys, *sub_keys)
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})

    def preceding(
        self, df: DataFrame, order_by: Sequence[Column | str], **aggs: AggregateSpec
    ) -> DataFrame:
        window = _preceding_rows_window(self.keys, order_by)
        return df.withColumns(
            {
                name: agg_fn(values).over(window)
                for name, (agg_fn, values) in aggs.items()
            }
        )

    def median(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        median_expr = expr(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY double({column}))"
        )
        window = Window.partitionBy(*self.keys)
        return df.withColumn(
            output_col, median_expr.over(window).cast(df.schema[column].dataType)
        )

    def previous_date(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        date_window = Window.partitionBy(*self.keys).orderBy(unix_date(column))
        preceding_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
        return df.withColumn(output_col, F.max(column).over(preceding_window))


class HotGroupOps(GroupOps):
    """Skew-safe equivalent of ``WindowGroupOps`` for up to ``MAX_HOT_GROUPS`` groups of any size."""

    def totals(
        self, df: DataFrame, sub_keys: Sequence[str] = (), **aggs: Column
    ) -> DataFrame:
        agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
        return self._attach(
            df, df.groupBy(*self.keys, *sub_keys).agg(*agg_exprs), sub_keys
        )

    def preceding(
        self, df: DataFrame, order_by: Sequence[Column | str], **aggs: AggregateSpec
    ) -> DataFrame:
        # Range-partition the rows evenly, and prepend a seed row to each partition that holds the
        # aggregate of the earlier partitions. Checkpointing pins the sampled range boundaries.
        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()
            }

        partitioned = materialize(
            df.withColumns({name: values for name, (_, values) in aggs.items()})
            .repartitionByRange(*self.keys, *order_by)
            .withColumn("_block", spark_partition_id())
        )
        seed_rows = (
            partitioned.groupBy(*self.keys, "_block")
            .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()))
            .withColumns(
                {
                    **aggregate_over(_preceding_rows_window(self.keys, ["_block"])),
                    "_opening": lit(True),
                }
            )
        )
        partition_window = _preceding_rows_window(
            [*self.keys, "_block"], [desc_nulls_last("_opening"), *order_by]
        )
        return (
            partitioned.unionByName(seed_rows, allowMissingColumns=True)
            .repartitionById(get_shuffle_partitions(df.sparkSession), "_block")
            .withColumns(aggregate_over(partition_window))
            .filter("_opening IS NULL")
            .drop("_block", "_opening")
        )

    def median(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        histogram = df.groupBy(*self.keys, column).count()
        cumulative_counts = self.preceding(
            histogram, [column], _below=(F.sum, col("count"))
        )
        medians = (
            self.totals(cumulative_counts, _size=F.sum("count"))
            .filter("2 * coalesce(_below, 0) < _size")
            .groupBy(*self.keys)
            .agg(F.max(column).alias(output_col))
        )
        return self._attach(df, medians)

    def previous_date(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        # A plain window is safe here: a group has at most one distinct date per calendar day.
        distinct_dates = df.select(*self.keys, column).distinct()
        date_window = Window.partitionBy(*self.keys).orderBy(column)
        return self._attach(
            df,
            distinct_dates.withColumn(output_col, lag(column).over(date_window)),
            [column],
        )

    def _attach(
        self, df: DataFrame, summary: DataFrame, sub_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join each row to the single summary row for its group or subgroup."""
        join_keys = [*self.keys, *sub_keys]
        summary = stage(summary)
        # The number of groups is bounded, but subgroups need a size check before broadcasting.
        if not sub_keys or estimate_size_bytes(summary) <= get_broadcast_threshold(
            df.sparkSession
        ):
            return _join_null_safe(df, broadcast(summary), join_keys)
        # Salt the rows, and replicate each summary row only to the salts that its subgroup uses.
        salted = df.withColumn("_salt", salt(df, df.columns))
        replicated = _join_null_safe(
            salted.select(*join_keys, "_salt").distinct(), summary, join_keys
        )
        return materialize(
            _join_null_safe(salted, replicated, [*join_keys, "_salt"]).drop("_salt")
        )


GroupTransform = Callable[[DataFrame, GroupOps], DataFrame]


class SkewAwareGrouping:
    """Detects the hot groups in ``df`` with a single job that counts rows per key.

    The result can be applied to any DataFrame with similar group sizes, so the count may run on
    a cheaper input than the one being transformed. If the transform multiplies rows,
    ``growth_factor`` gives the approximate multiplier.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], growth_factor: int = 1):
        self._keys = list(keys)
        key_hash = f"xxhash64({', '.join(keys)})"
        threshold = df.sparkSession.conf.get(
            HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)
        )
        hot_groups = (
            df.groupBy(expr(key_hash))
            .count()
            .filter(f"count > {int(threshold) // growth_factor}")
            .orderBy(desc("count"))
            .limit(MAX_HOT_GROUPS)
        )
        hot_hashes = ", ".join(f"{value}L" for value, _ in hot_groups.collect())
        self._is_hot = f"{key_hash} IN ({hot_hashes})" if hot_hashes else None

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to hot groups."""
        return df.filter(self._is_hot or "false")

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to hot groups."""
        return df.filter(f"NOT {self._is_hot or 'false'}")

    def apply(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        """Run ``transform`` separately on the ordinary and hot groups, and union the results."""
        if self._is_hot is None:
            return transform(df, WindowGroupOps(self._keys))
        ordinary_result = transform(self.ordinary_rows(df), WindowGroupOps(self._keys))
        # Every operation on the hot groups rereads them, so stage them to filter only once.
        return ordinary_result.unionByName(
            transform(stage(self.hot_rows(df)), HotGroupOps(self._keys))
        )

    def totals(self, df: DataFrame, **aggs: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        return self.apply(
            df, lambda subset, group_ops: group_ops.totals(subset, **aggs)
        )


def apply_per_group(
    df: DataFrame, keys: Sequence[str], transform: GroupTransform
) -> DataFrame:
    """Apply ``transform`` with skew handling. It must process each group independently."""
    return SkewAwareGrouping(df, keys).apply(df, transform)


def with_group_totals(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row."""
    return SkewAwareGrouping(df, keys).totals(df, **aggs)


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    values: Column,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of integer ``values`` over preceding rows, per group or globally.

    The rows are range-partitioned evenly, so there is no limit on the size or number of groups.
    """
    summed = HotGroupOps(keys).preceding(df, order_by, **{output_col: (F.sum, values)})
    return summed.withColumn(output_col, coalesce(output_col, lit(0)))


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with null-safe equality, matching how window partitions treat null keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )
