"""Consumption reporting plans."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from wattledger.functions import dates
from wattledger.jobs import usage as stored_usage
from wattledger.operators import consumption, usage
from wattledger.plans.common import (
    AS_OF,
    Source,
    resolve_tables,
    create_scratch_warehouse,
)


def yearly_consumption(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Sum this year's consumption of active contracts by client name and tariff, largest first."""
    return consumption.yearly_consumption(resolve_tables(spark, sf_dir), now)


def yearly_consumption_by_contract(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Sum this year's consumption for each active contract, largest first."""
    return consumption.yearly_consumption_by_contract(
        resolve_tables(spark, sf_dir), now
    )


def country_consumption(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Return ES and PT active contract counts and mean monthly usage over the last six months."""
    return consumption.country_consumption(resolve_tables(spark, sf_dir), now)


def monthly_usage(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Aggregate consumption by contract and calendar month."""
    return usage.monthly_usage(resolve_tables(spark, sf_dir).readings)


def merge_monthly_usage(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Load monthly usage as of the start of last month, then incrementally merge newer readings."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    readings = warehouse.inputs.readings
    cutoff = dates.first_day(dates.previous_period(now)).cast("timestamp_ntz")
    is_new = col("created_at") >= cutoff
    stored_usage.merge_monthly_usage(
        warehouse, readings.filter(isnull("created_at") | ~is_new)
    )
    return stored_usage.merge_monthly_usage(warehouse, readings.filter(is_new))


def consumption_trend(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return monthly usage per contract with prior-month, prior-year and rolling 12-month sums."""
    return usage.compute_consumption_trend(resolve_tables(spark, sf_dir).readings)


def top_consumers(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return the top ten clients by consumption for each country and month."""
    return consumption.top_consumers(resolve_tables(spark, sf_dir))


def daily_portfolio_load(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Compute last year's daily load per country, for energy procurement."""
    tables = resolve_tables(spark, sf_dir)
    year = now.year - 1
    return consumption.compute_daily_portfolio_load(
        tables, date(year, 1, 1), date(year, 12, 31)
    )


def annual_estimate_review(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Compare each active contract's declared annual consumption with twelve months of readings."""
    return consumption.annual_estimate_review(resolve_tables(spark, sf_dir), now)
