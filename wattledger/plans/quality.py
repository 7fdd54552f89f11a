"""Plans that validate stored tables and staged rows against the integrity constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import publishing
from wattledger.operators import quality
from wattledger.plans.common import Source, resolve_tables, create_scratch_warehouse


def check_columns(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find missing required values, strings over the length limit and decimal overflows."""
    return quality.check_columns(resolve_tables(spark, sf_dir))


def check_domains(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find statuses and reading sources that are not among the allowed values."""
    return quality.check_domains(resolve_tables(spark, sf_dir))


def check_unique(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find duplicate ids, fiscal ids, tariff codes and invoices for the same contract and month."""
    return quality.check_unique(resolve_tables(spark, sf_dir))


def check_references(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find orphan rows that reference a missing client, tariff or contract."""
    return quality.check_references(resolve_tables(spark, sf_dir))


def publish_valid_tables(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Publish the six tables with constraints enforced, and return repaired or quarantined rows."""
    return publishing.publish_valid_tables(create_scratch_warehouse(spark, sf_dir))
