"""Shared plan helpers: the default as-of time, table resolution and scratch warehouses."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from wattledger.schemas import Table
from wattledger.session import new_work_folder
from wattledger.sources.tables import Tables
from wattledger.sources.warehouse import Warehouse

# Plans default to this fixed timestamp so that their results are reproducible.
AS_OF = datetime(2026, 3, 15, 12, tzinfo=timezone.utc)

# The retailer's first billing period.
FIRST_PERIOD = "2024-09"

# A path to a directory of tables, or a Tables instance such as a warehouse snapshot.
Source = str | Tables


def resolve_tables(spark: SparkSession, source: Source) -> Tables:
    """Return ``source`` as a ``Tables`` instance, opening the directory if it is a path."""
    return source if isinstance(source, Tables) else Tables.from_folder(spark, source)


def create_scratch_warehouse(
    spark: SparkSession, source: Source, *empty_tables: Table
) -> Warehouse:
    """Create a scratch warehouse backed by ``source``, with no rows in ``empty_tables``."""
    inputs = resolve_tables(spark, source)
    for table in empty_tables:
        inputs = inputs.replacing(table, table.empty(spark))
    return Warehouse(new_work_folder(spark, "warehouse"), inputs)
