"""Monitoring and data quality plans for meter readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import corrections
from wattledger.operators import metering, supply_points
from wattledger.plans.common import (
    AS_OF,
    Source,
    resolve_tables,
    create_scratch_warehouse,
)


def repeated_readings(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find duplicate readings and estimates superseded by an actual reading for the same day."""
    return metering.repeated_readings(resolve_tables(spark, sf_dir).readings)


def reading_gaps(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Find gaps much longer than an active meter's usual reading interval."""
    return metering.find_reading_gaps(resolve_tables(spark, sf_dir), now.date())


def readings_outside_contract(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find readings outside their contract's term, and the supply point's contract on that date."""
    return supply_points.find_readings_outside_contract(resolve_tables(spark, sf_dir))


def correct_meter_readings(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Drop error values and duplicates, reassign out-of-term readings, return monthly changes."""
    return corrections.correct_readings(create_scratch_warehouse(spark, sf_dir))


def reading_outliers(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find readings whose daily consumption is an outlier for their contract."""
    return metering.reading_outliers(resolve_tables(spark, sf_dir).readings)


def reading_source_mix(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Summarise readings by month and source, counting those that missed the first billing run."""
    return metering.summarise_reading_sources(resolve_tables(spark, sf_dir).readings)


def approx_reporting_contracts(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Approximate the distinct count of reporting contracts per day and rolling 30-day window."""
    return metering.approx_reporting_contracts(resolve_tables(spark, sf_dir).readings)
