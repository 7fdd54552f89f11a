"""Assign consecutive, globally ordered row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from wattledger.session import materialize


class NumberedRows(NamedTuple):
    """A checkpointed DataFrame with a ``number`` column, and the count of numbered rows."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order_by: Sequence[str], only: str = "true"
) -> NumberedRows:
    """Number the rows matching the SQL condition ``only``, starting at 1; other rows get null.

    The rows are range-partitioned, sorted and checkpointed, so executor loss cannot change the
    numbering. Only one summary row per partition is collected, to compute the partition offsets.
    """
    sort_cols = ["_skipped", *order_by]
    partitioned = materialize(
        df.withColumn("_skipped", expr(f"({only}) IS NOT TRUE"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    summary = (
        partitioned.filter("NOT _skipped")
        .groupBy("_block")
        .agg(F.min("_place"), F.count("*"))
    )
    stats_by_partition = {
        partition_id: (min_id, size) for partition_id, min_id, size in summary.collect()
    }
    id_ranges = [
        stats_by_partition.get(i, (0, 0))
        for i in range(max(stats_by_partition, default=0) + 1)
    ]
    *preceding_counts, total_count = accumulate(
        (size for _, size in id_ranges), initial=0
    )
    offsets = ", ".join(
        f"{count + 1 - min_id}L"
        for count, (min_id, _) in zip(preceding_counts, id_ranges)
    )
    row_number = expr(f"IF(_skipped, NULL, _place + get(array({offsets}), _block))")
    return NumberedRows(
        partitioned.withColumn("number", row_number).drop(
            "_skipped", "_block", "_place"
        ),
        total_count,
    )


def assign_ids(
    new_rows: DataFrame,
    existing_rows: DataFrame,
    order_by: Sequence[str],
    above: int | None = None,
) -> DataFrame:
    """Assign ``new_rows`` consecutive ``id`` values greater than all existing ids and ``above``."""
    max_id = existing_rows.agg(F.max("id")).first()[0] or 0
    if above is not None:
        max_id = max(max_id, above)
    numbered = number_rows(new_rows, order_by).rows
    return numbered.withColumn("id", col("number") + max_id).drop("number")
