"""Publish the database tables with all integrity constraints enforced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from wattledger.operators.validity import ParentFrames, validate_rows
from wattledger.schemas import DATABASE_TABLES, Table
from wattledger.sources.warehouse import Transaction, Warehouse

# For each table, the rows rejected during publishing, with their original values and the reason.
QUARANTINE_TABLES = {
    table: Table(f"quarantined_{table.name}", {**table.columns, "outcome": "string"})
    for table in DATABASE_TABLES
}


class RowCountMismatchError(RuntimeError):
    """Raised when a table's published and quarantined row counts do not sum to its source count."""


def publish_valid_tables(warehouse: Warehouse) -> DataFrame:
    """Repair nonstandard statuses, and quarantine invalid rows and all their dependent rows.

    Parent tables are validated before their children, and all six tables change in one commit.
    Returns ``(table_name, row_id, outcome, new_value)`` for each quarantined or repaired row.
    """

    def publish(transaction: Transaction) -> DataFrame:
        processed: dict[Table, ParentFrames] = {}
        reports = []
        for table in DATABASE_TABLES:
            source = transaction.read(table)
            validated = validate_rows(source, table, processed)
            valid = validated.filter("fault IS NULL")
            invalid = validated.filter("fault IS NOT NULL").selectExpr(
                "given.*", "fault AS outcome"
            )
            published = transaction.replace(table, valid, sort=True)
            quarantined = transaction.append(QUARANTINE_TABLES[table], invalid)
            if (
                published.select("id").union(quarantined.select("id")).count()
                != source.count()
            ):
                raise RowCountMismatchError(
                    f"The rows of {table.name} do not add up; nothing was published"
                )
            processed[table] = source, published

            key_exprs = [f"'{table.name}' AS table_name", "id AS row_id"]
            reports += [
                quarantined.selectExpr(
                    *key_exprs, "outcome", "string(NULL) AS new_value"
                ),
                valid.filter("new_value IS NOT NULL").selectExpr(
                    *key_exprs, "'REPAIRED'", "new_value"
                ),
            ]
        return reduce(DataFrame.union, reports)

    return warehouse.transact(publish)
