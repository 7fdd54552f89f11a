"""Jobs that load full tables or month partitions into the warehouse."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from wattledger.operators.control_totals import compute_control_totals
from wattledger.schemas import READINGS, SPOT_PRICES, Table
from wattledger.sources import spot_feed
from wattledger.sources.exports import read_files, writer_for
from wattledger.sources.tables import Tables
from wattledger.sources.warehouse import Transaction, Warehouse

# Gzip and multiline CSV are not splittable, so files must stay small.
_ROWS_PER_EXPORT_FILE = 1_000_000


def load_spot_prices(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Overwrite spot prices with the usable ones; return each document's price and usability.

    A month whose document is unusable or missing loses any previous price. Its indexed contracts
    are then rejected rather than billed at a stale price.
    """
    prices = spot_feed.get_usable_prices(documents)
    warehouse.transact(lambda transaction: transaction.replace(SPOT_PRICES, prices))
    return spot_feed.parse_spot_documents(documents)


def export_table(
    tables: Tables, table: Table, file_format: str, path: str, compression: str = "gzip"
) -> None:
    """Write a table as ``csv`` or ``json`` to a directory that must not already exist.

    Uncompressed output (``compression="none"``) is many times larger than the stored table.
    """
    options = {
        "maxRecordsPerFile": _ROWS_PER_EXPORT_FILE,
        "compression": compression,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer_for(tables.read(table), file_format).options(**options).save(path)


def load_export(
    warehouse: Warehouse, table: Table, file_format: str, path: str
) -> DataFrame:
    """Load a table from its export, and return control totals to reconcile with the source.

    The files may be compressed or uncompressed. Each task writes the rows it parsed, with no
    shuffle.
    """
    df = read_files(warehouse.spark, table, file_format, path)
    return overwrite_table(warehouse, table, df, gather=False)


def overwrite_table(
    warehouse: Warehouse, table: Table, df: DataFrame, gather: bool = True
) -> DataFrame:
    """Overwrite a stored table with ``df``, and return its control totals."""
    stored = warehouse.transact(
        lambda transaction: transaction.replace(table, df, gather=gather)
    )
    return compute_control_totals(stored, table)


def store_readings_by_month(
    warehouse: Warehouse, readings: DataFrame, months: Collection[str] | None = None
) -> None:
    """Write readings partitioned by month, overwriting either the whole table or only ``months``.

    Readings are clustered by contract within each month. In arrival order, every task would see
    each contract about once, so map-side aggregation would not reduce the shuffle.
    """
    df = readings if months is None else readings.filter(READINGS.in_months(months))
    warehouse.transact(
        lambda transaction: transaction.replace(READINGS, df, months, sort=True)
    )


def compact(warehouse: Warehouse, table: Table, min_folders: int = 2) -> None:
    """Compact months with at least ``min_folders`` folders, sorting and dropping old versions."""

    def rewrite(transaction: Transaction) -> None:
        if table.month_column is None:
            months = (
                None if len(transaction.folders(table) or []) >= min_folders else []
            )
        else:
            folder_counts = transaction.months(table)
            months = [
                month for month, count in folder_counts.items() if count >= min_folders
            ]
        if months != []:
            current_rows = table.current(transaction.read(table, months))
            transaction.replace(table, current_rows, months, sort=True)

    warehouse.transact(rewrite)
