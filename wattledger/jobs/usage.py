"""Incrementally update the monthly usage table without reaggregating historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wattledger.functions.amounts import KWH, KWH_TOTAL
from wattledger.jobs.writes import append_missing
from wattledger.operators.usage import monthly_usage
from wattledger.schemas import Table
from wattledger.sources.warehouse import Transaction, Warehouse

# The `added_*` columns hold the row's increments from `delivery`, the latest batch for its month.
MONTHLY_USAGE = Table(
    "monthly_usage",
    {
        "contract_id": "bigint",
        "month_key": "string",
        "total_kwh": KWH_TOTAL,
        "reading_count": "bigint",
        "added_kwh": KWH_TOTAL,
        "added_readings": "bigint",
        "delivery": "bigint",
    },
    month_column="month_key",
)

# Readings already included in the totals, tracked to prevent double counting.
MERGED_READINGS = Table(
    "merged_readings",
    {
        "id": "bigint",
        "contract_id": "bigint",
        "reading_date": "date",
        "kwh_consumed": KWH,
    },
    month_column="reading_date",
    sort_columns=("id",),
)

_DELIVERIES = "usage deliveries"


def merge_monthly_usage(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Merge a batch of readings into monthly usage; return the table with an ``action`` per row.

    Readings are deduplicated by id, so each counts once even if batches repeat, split or overlap.
    Only month partitions with new readings are rewritten.
    """
    incoming = MERGED_READINGS.conform(readings)
    incoming_months = MERGED_READINGS.months_of(incoming)

    def merge(transaction: Transaction) -> int:
        batch_id = (transaction.progress(_DELIVERIES) or 0) + 1
        transaction.claim(_DELIVERIES, batch_id)
        existing = transaction.read(MERGED_READINGS, incoming_months)
        deduplicated = incoming.dropDuplicates(["id"])
        new_readings = append_missing(
            transaction, MERGED_READINGS, deduplicated, ["id"], existing
        )
        months = MERGED_READINGS.months_of(new_readings)
        increments = monthly_usage(new_readings).withColumnRenamed(
            "total_month_kwh", "total_kwh"
        )
        merged = (
            transaction.read(MONTHLY_USAGE, months)
            .unionByName(
                increments.withColumn("new", lit(True)), allowMissingColumns=True
            )
            .groupBy("contract_id", "month_key")
            .agg(
                F.sum("total_kwh").alias("total_kwh"),
                F.sum("reading_count").alias("reading_count"),
                expr("sum(IF(new, total_kwh, 0)) AS added_kwh"),
                expr("sum(IF(new, reading_count, 0)) AS added_readings"),
            )
        )
        transaction.replace(
            MONTHLY_USAGE, merged.withColumn("delivery", lit(batch_id)), months
        )
        return batch_id

    batch_id = warehouse.transact(merge)
    return warehouse.read(MONTHLY_USAGE).selectExpr(
        "contract_id",
        "month_key",
        "total_kwh",
        "reading_count",
        f"IF(delivery = {batch_id}, added_kwh, 0) AS added_kwh",
        f"""CASE WHEN delivery != {batch_id} OR added_readings = 0 THEN 'unchanged'
                 WHEN added_readings = reading_count THEN 'inserted'
                 ELSE 'updated' END AS action""",
    )
