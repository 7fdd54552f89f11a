"""Shared feature engineering helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, lag, trunc

from wattledger.functions.amounts import ERROR_VALUE, sum_kwh


def compute_monthly_rates(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute total consumption, the ``days`` it covers and ``log_rate`` per contract and month.

    Monthly totals are not comparable, since a month may contain four or five weekly readings, or
    one reading covering two months. ``log_rate`` is therefore the log of daily consumption. It is
    null in a contract's first month, and when the total is not positive or the month has
    ``errors``. ``extra_aggs`` are additional aggregations over the readings.
    """
    previous_date = lag("last_date").over(
        Window.partitionBy("contract_id").orderBy("month")
    )
    return (
        readings.groupBy("contract_id", trunc("reading_date", "month").alias("month"))
        .agg(
            sum_kwh("kwh_consumed").alias("total_kwh"),
            count("*").alias("reading_count"),
            F.max("reading_date").alias("last_date"),
            expr(f"count_if(kwh_consumed = {ERROR_VALUE}) AS errors"),
            *extra_aggs,
        )
        .withColumn("days", datediff("last_date", previous_date))
        .withColumn(
            "log_rate", expr("IF(errors = 0, ln(double(total_kwh) / days), NULL)")
        )
    )


def clip_sql(expression: str, bound: float) -> str:
    """Return SQL that clips ``expression`` to ``[-bound, bound]`` and replaces null with 0."""
    return f"least(greatest(coalesce({expression}, 0), -{bound}D), {bound}D)"
