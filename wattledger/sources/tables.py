"""Access to the input tables that operators read."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wattledger import schemas
from wattledger.schemas import Table
from wattledger.sources.spot_feed import get_usable_prices


def load_table(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or directory) using the declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}.parquet")


def _table_property(table: Table) -> property:
    return property(
        lambda tables: tables.read(table), doc=f"All rows of ``{table.name}``."
    )


class Tables:
    """The retailer's tables, loaded lazily by ``loader`` so that unused ones need not exist."""

    def __init__(self, spark: SparkSession, loader: Callable[[Table], DataFrame]):
        self.spark = spark
        self._load = cache(loader)

    @staticmethod
    def from_folder(spark: SparkSession, folder: str) -> Tables:
        """Load tables from a directory, deriving spot prices from the price feed documents."""

        def load(table: Table) -> DataFrame:
            if table is schemas.SPOT_PRICES:
                return get_usable_prices(load(schemas.SPOT_DOCUMENTS))
            return load_table(spark, table, folder)

        return Tables(spark, load)

    def replacing(self, table: Table, df: DataFrame) -> Tables:
        """Return a copy with ``table`` overridden by ``df``."""
        return Tables(
            self.spark, lambda target: df if target is table else self.read(target)
        )

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given month partitions."""
        df = self._load(table)
        return df if months is None else df.filter(table.in_months(months))

    clients = _table_property(schemas.CLIENTS)
    tariffs = _table_property(schemas.TARIFFS)
    contracts = _table_property(schemas.CONTRACTS)
    readings = _table_property(schemas.READINGS)
    invoices = _table_property(schemas.INVOICES)
    sync_log = _table_property(schemas.SYNC_LOG)
    spot_documents = _table_property(schemas.SPOT_DOCUMENTS)
    spot_prices = _table_property(schemas.SPOT_PRICES)
    vat_rates = _table_property(schemas.VAT_RATES)
    billing_requests = _table_property(schemas.BILLING_REQUESTS)
    sync_requests = _table_property(schemas.SYNC_REQUESTS)
    sync_responses = _table_property(schemas.SYNC_RESPONSES)
    staged_rows = _table_property(schemas.STAGED_ROWS)
