"""Data quality checks for meter readings: duplicates, gaps, outliers, sources and coverage."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lead,
    lit,
    lower,
    trim,
    trunc,
    when,
)

from wattledger.functions import dates
from wattledger.functions.amounts import KWH, sum_kwh, watt_hours_sql
from wattledger.operators.groups import SkewAwareGrouping, GroupOps, apply_per_group
from wattledger.operators.terms import get_active_contracts
from wattledger.sources.tables import Tables


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Find readings that would be double-billed, each with the id of the reading it duplicates.

    These are duplicates sent under a new id, and estimates for a day that has an actual reading.
    """
    return _find_redundant_readings(readings).drop("several_meters")


def find_removable_duplicates(readings: DataFrame) -> DataFrame:
    """Return ``(id, reason)`` for the duplicate readings that can safely be removed.

    Days with differing smart-meter values are skipped: they indicate multiple meters, two of
    which could legitimately report the same value.
    """
    removable = _find_redundant_readings(readings).filter("several_meters IS NOT TRUE")
    return removable.selectExpr("reading_id AS id", "finding AS reason")


def _find_redundant_readings(readings: DataFrame) -> DataFrame:
    # Only a hot contract can have a hot (contract, date) key, and counting by contract is far cheaper.
    hot_readings = SkewAwareGrouping(readings, ["contract_id"]).hot_rows(readings)
    daily_grouping = SkewAwareGrouping(hot_readings, ["contract_id", "reading_date"])
    return daily_grouping.apply(
        readings.drop("created_at"), _find_redundant_readings_per_day
    )


def _find_redundant_readings_per_day(readings: DataFrame, days: GroupOps) -> DataFrame:
    smart_meter_kwh = expr("IF(source = 'smart_meter', kwh_consumed, NULL)")
    with_daily_stats = days.totals(
        readings,
        first_real_id=expr("min(IF(source IN ('smart_meter', 'manual'), id, NULL))"),
        day_count=count("*"),
        least_metered=F.min(smart_meter_kwh),
        most_metered=F.max(smart_meter_kwh),
    )
    candidates = days.totals(
        with_daily_stats.filter("day_count > 1"),
        ["kwh_consumed", "source"],
        first_equal_id=F.min("id"),
    )
    return candidates.filter(
        "first_equal_id < id OR (source = 'estimate' AND first_real_id IS NOT NULL)"
    ).selectExpr(
        "id AS reading_id",
        "contract_id",
        "reading_date",
        "kwh_consumed",
        "IF(first_equal_id < id, 'repeat', 'replaced_estimate') AS finding",
        "IF(first_equal_id < id, first_equal_id, first_real_id) AS other_id",
        "least_metered < most_metered AS several_meters",
    )


def find_reading_gaps(
    tables: Tables, today: date, min_gap_days: int = 7, min_dates: int = 4
) -> DataFrame:
    """Find active contracts' reading gaps exceeding ``min_gap_days`` and twice their median interval.

    A gap still open as of ``today`` has a null ``next_date``. The windows run over distinct dates,
    so they hold at most one row per day regardless of how many meters a contract has.
    """
    contract_window = Window.partitionBy("contract_id")
    median_interval = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY datediff(next_date, last_date))"
    )
    readings = tables.readings.filter(col("reading_date") <= today)
    return (
        _get_distinct_reading_dates(readings, get_active_contracts(tables))
        .withColumnRenamed("reading_date", "last_date")
        .withColumn(
            "next_date", lead("last_date").over(contract_window.orderBy("last_date"))
        )
        .withColumns(
            {
                "gap_days": datediff(coalesce("next_date", lit(today)), "last_date"),
                "usual_days": median_interval.over(contract_window).cast("int"),
                "dates": count("*").over(contract_window),
            }
        )
        .filter(
            f"dates >= {min_dates:d} AND gap_days > greatest({min_gap_days:d}, 2 * usual_days)"
        )
        .drop("dates")
    )


def _get_distinct_reading_dates(readings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the distinct ``(contract_id, reading_date)`` pairs for the given contracts.

    Most pairs are already distinct, so dates are packed into 64-bit bitmaps to shrink the shuffle.
    """
    return (
        readings.selectExpr("contract_id", "unix_date(reading_date) AS day")
        .groupBy("contract_id", expr("day & -64 AS first_day"))
        .agg(expr("bit_or(shiftleft(1L, day & 63)) AS days"))
        .join(contracts, "contract_id", "left_semi")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(days, bit) = 1")
        .selectExpr(
            "contract_id", "date_from_unix_date(first_day + bit) AS reading_date"
        )
    )


def reading_outliers(
    readings: DataFrame, spreads: int = 10, min_readings: int = 8
) -> DataFrame:
    """Find readings whose daily usage is more than ``spreads`` MADs from their contract's median.

    The median and the MAD (median absolute deviation) are both exact. Unlike the mean and
    standard deviation, they are robust to the outliers being detected.
    """
    usage = readings.selectExpr(
        "id", "contract_id", "reading_date", f"{watt_hours_sql('kwh_consumed')} AS used"
    )
    detect_outliers = partial(
        _find_outliers, spreads=spreads, min_readings=min_readings
    )
    return apply_per_group(usage, ["contract_id"], detect_outliers)


def _find_outliers(
    usage: DataFrame, contracts: GroupOps, spreads: int, min_readings: int
) -> DataFrame:
    # Uses integer watt-hours. Adding half the divisor rounds ties away from zero.
    daily_usage = (
        contracts.previous_date(usage, "reading_date", "previous_date")
        .withColumn("days", datediff("reading_date", "previous_date"))
        .filter("days IS NOT NULL")
        .withColumn(
            "daily", expr("(2 * used + IF(used < 0, -days, days)) div (2 * days)")
        )
        .select("id", "contract_id", "daily")
    )
    daily_usage = contracts.median(
        contracts.totals(daily_usage, rated=count("*")), "daily", "middle"
    )
    daily_usage = daily_usage.withColumn("distance", expr("abs(daily - middle)"))
    return (
        contracts.median(daily_usage, "distance", "spread")
        .filter(f"rated >= {min_readings:d} AND distance > {spreads:d} * spread")
        .selectExpr(
            "id AS reading_id",
            "contract_id",
            f"CAST(daily * 0.001 AS {KWH}) AS daily_kwh",
            f"CAST(middle * 0.001 AS {KWH}) AS median_kwh",
            "CAST(spread * 0.001 AS DECIMAL(13,3)) AS spread_kwh",
            "IF(daily > middle, 'high', 'low') AS direction",
        )
    )


def summarise_reading_sources(readings: DataFrame, billing_hour: int = 3) -> DataFrame:
    """Summarise readings by month and source, including ingestion lag and late-arrival counts.

    A reading is late if it misses the first billing run, which starts at ``billing_hour`` on the
    first day of the next month.
    """
    billing_cutoff = (
        "CAST(date_add(last_day(reading_date), 1) AS TIMESTAMP_NTZ)"
        f" + INTERVAL {billing_hour:d} HOURS"
    )
    source_stats = readings.groupBy(
        trunc("reading_date", "month").alias("month"),
        lower(trim("source")).alias("source"),
    ).agg(
        count("*").alias("reading_count"),
        sum_kwh("kwh_consumed").alias("total_kwh"),
        expr(f"count_if(created_at > {billing_cutoff}) AS missed_billing"),
        expr("avg(datediff(date(created_at), reading_date)) AS mean_lag_days"),
    )
    monthly_count = F.sum("reading_count").over(Window.partitionBy("month"))
    return source_stats.select(
        dates.month_key("month").alias("month_key"),
        "source",
        "reading_count",
        "total_kwh",
        (col("reading_count") / monthly_count).alias("month_share"),
        "missed_billing",
        "mean_lag_days",
    )


def approx_reporting_contracts(readings: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct contracts reporting on each reading date and over the trailing ``days``.

    The readings are scanned once into a HyperLogLog sketch per day, with a standard error below
    one percent. The trailing count merges those sketches instead of rescanning the readings.
    """
    daily_sketches = readings.groupBy(col("reading_date").alias("day")).agg(
        count("*").alias("readings"),
        hll_sketch_agg("contract_id", 14).alias("contracts"),
    )
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS age")
        .groupBy(date_add("day", "age").alias("reading_date"))
        .agg(
            expr("max(IF(age = 0, readings, NULL)) AS reading_count"),
            F.max(when(col("age") == 0, _estimate_cardinality(col("contracts")))).alias(
                "contracts_day"
            ),
            _estimate_cardinality(hll_union_agg("contracts")).alias(
                f"contracts_{days}_days"
            ),
        )
        .filter("reading_count IS NOT NULL")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself for a deterministic result: an unmerged sketch's estimate
    # depends on insertion order, while a merged sketch's depends only on the set of ids.
    return hll_sketch_estimate(hll_union(sketch, sketch))
