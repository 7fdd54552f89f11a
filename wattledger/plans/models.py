"""Machine learning plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.dates import previous_period, shift_period
from wattledger.models import (
    annual,
    faults,
    forecast,
    missing_months,
    overdue,
    segments,
)
from wattledger.plans.common import AS_OF, Source, resolve_tables


def estimate_missing_months(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Impute consumption for each month of last year in which a contract has no readings."""
    return missing_months.estimate_missing_months(
        resolve_tables(spark, sf_dir), now.year - 1
    )


def consumption_forecast(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Backtest last month's forecast against actual consumption for each active contract."""
    return forecast.forecast_consumption(
        resolve_tables(spark, sf_dir), previous_period(now)
    )


def usage_profile_segments(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Cluster contracts into four segments by last year's seasonal consumption profile."""
    return segments.segment_usage_profiles(resolve_tables(spark, sf_dir), now.year - 1)


def overdue_risk(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Predict the probability that each invoice from the last five months becomes overdue."""
    last_period = previous_period(now)
    return overdue.predict_overdue_risk(
        resolve_tables(spark, sf_dir), shift_period(last_period, -4), last_period
    )


def annual_kwh_model(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Predict annual consumption for every contract and impute it where none was declared."""
    return annual.estimate_annual_kwh(resolve_tables(spark, sf_dir))


def meter_fault_scores(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Rank contracts by the likelihood of a meter fault or tampering."""
    return faults.score_meter_faults(resolve_tables(spark, sf_dir), now.date())
