"""Consumption per contract and month, the basis for billing and most reports.

Each reading is the delta since the previous one, so all readings are summed, including duplicates
and negative corrections. Aggregating before any join shrinks the largest table during the scan
and leaves even the highest-volume contract with one row per month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, trunc

from wattledger.functions import dates
from wattledger.functions.amounts import KWH_TOTAL, safe_ratio, sum_kwh
from wattledger.functions.tariffs import VOLUME_DISCOUNT_KWH


def compute_contract_totals(readings: DataFrame) -> DataFrame:
    """Return ``(contract_id, total_kwh)``, summed over all the input readings."""
    return readings.groupBy("contract_id").agg(
        sum_kwh("kwh_consumed").alias("total_kwh")
    )


def compute_monthly_totals(readings: DataFrame) -> DataFrame:
    """Return ``(contract_id, month, total_kwh, reading_count)``; ``month`` is the month's start."""
    return readings.groupBy(
        "contract_id", trunc("reading_date", "month").alias("month")
    ).agg(sum_kwh("kwh_consumed").alias("total_kwh"), count("*").alias("reading_count"))


def monthly_usage(readings: DataFrame, since: date | None = None) -> DataFrame:
    """Return each contract's consumption by ``yyyy-MM``. Months without readings are omitted."""
    if since is not None:
        readings = readings.filter(col("reading_date") >= since)
    return compute_monthly_totals(readings).select(
        "contract_id",
        dates.month_key("month").alias("month_key"),
        col("total_kwh").alias("total_month_kwh"),
        "reading_count",
    )


def with_period_consumption(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``total_kwh`` to rows of ``(contract_id, billing_period)``; null without readings."""
    return (
        orders.withColumn("month", dates.period_start(col("billing_period")))
        .join(compute_monthly_totals(readings), ["contract_id", "month"], "left")
        .drop("month", "reading_count")
    )


def compute_consumption_trend(readings: DataFrame) -> DataFrame:
    """Return monthly usage with previous-month, year-over-year and trailing 12-month figures."""
    # Range frames count calendar months, so a missing month yields null instead of an older value.
    month_window = Window.partitionBy("contract_id").orderBy("month_number")
    trailing_year = month_window.rangeBetween(-11, 0)
    kwh = F.sum("total_kwh")
    previous_year_kwh = col("previous_year_kwh")
    return (
        compute_monthly_totals(readings)
        .withColumn("month_number", dates.month_number("month"))
        .select(
            "contract_id",
            dates.month_key("month").alias("month_key"),
            "total_kwh",
            kwh.over(month_window.rangeBetween(-1, -1))
            .cast(KWH_TOTAL)
            .alias("previous_month_kwh"),
            kwh.over(month_window.rangeBetween(-12, -12))
            .cast(KWH_TOTAL)
            .alias("previous_year_kwh"),
            kwh.over(trailing_year).cast(KWH_TOTAL).alias("trailing_kwh"),
            count("*").over(trailing_year).alias("trailing_months"),
        )
        .withColumn(
            "year_change",
            safe_ratio(col("total_kwh") - previous_year_kwh, previous_year_kwh),
        )
    )


def find_discount_threshold_crossings(
    daily_totals: DataFrame, threshold: int = VOLUME_DISCOUNT_KWH
) -> DataFrame:
    """Find the first day on which each contract's month-to-date consumption exceeds ``threshold``.

    ``daily_totals`` has one or a few ``kwh_consumed`` rows per contract and ``reading_date``.
    Corrections can bring the monthly total back below the threshold, in which case the discount
    is not earned.
    """
    month = trunc("reading_date", "month")
    month_to_date = Window.partitionBy("contract_id", "month").orderBy("reading_date")
    crossed_on = f"IF(running_kwh > {threshold:d}, reading_date, NULL)"
    return (
        daily_totals.withColumn("month", month)
        .withColumn(
            "running_kwh", F.sum("kwh_consumed").over(month_to_date).cast(KWH_TOTAL)
        )
        .groupBy("contract_id", "month")
        .agg(
            expr(f"min({crossed_on}) AS crossed_on"),
            expr(f"min_by(running_kwh, {crossed_on}) AS kwh_at_crossing"),
            F.sum("kwh_consumed").cast(KWH_TOTAL).alias("month_kwh"),
        )
        .filter("crossed_on IS NOT NULL")
        .select(
            "contract_id",
            dates.month_key("month").alias("month_key"),
            "crossed_on",
            "kwh_at_crossing",
            "month_kwh",
            expr(f"month_kwh > {threshold:d} AS discount_earned"),
        )
    )


def summarise_readings_by_month(readings: DataFrame) -> DataFrame:
    """Return each month's reading count, contract count, total kWh and range of reading ids."""
    monthly_stats = readings.groupBy(
        trunc("reading_date", "month").alias("month_key")
    ).agg(
        count("*").alias("reading_count"),
        count_distinct("contract_id").alias("contract_count"),
        sum_kwh("kwh_consumed").alias("total_kwh"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return monthly_stats.withColumn("month_key", dates.month_key("month_key"))
