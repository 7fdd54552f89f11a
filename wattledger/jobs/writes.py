"""Write helpers shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.operators.numbering import number_rows
from wattledger.schemas import Table
from wattledger.sources.warehouse import Transaction


def append_missing(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    key_cols: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Append and return the rows whose key is not in ``existing_df`` (default: the whole table)."""
    existing_df = transaction.read(table) if existing_df is None else existing_df
    return transaction.append(table, df.join(existing_df, list(key_cols), "left_anti"))


def upsert(
    transaction: Transaction, table: Table, df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Upsert rows by key, rewriting only the affected month partitions.

    An update must not move a row to another month. ``df`` is evaluated more than once, so it
    should be cheap to recompute.
    """
    months = table.months_of(df)
    if months != []:
        unchanged_df = transaction.read(table, months).join(
            df, list(key_cols), "left_anti"
        )
        transaction.replace(table, unchanged_df.unionByName(table.conform(df)), months)


def with_new_ids(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    only: str,
) -> DataFrame:
    """Checkpoint ``df`` and assign the table's next ids, in order, to rows matching ``only``."""
    numbered = number_rows(df, order_by, only)
    last_id = transaction.reserve_ids(table, numbered.count)
    return numbered.rows.withColumn("id", col("number") + last_id).drop("number")
