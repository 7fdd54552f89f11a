"""Jobs that import staged records into the warehouse tables.

Rejected records are quarantined and revalidated whenever they are resubmitted, since the rows
they reference may have arrived. Accepted records are tracked and never imported twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from wattledger.constraints import CONSTRAINTS
from wattledger.jobs.writes import append_missing, with_new_ids
from wattledger.operators import staging
from wattledger.operators.staging import ARRIVAL_ORDER, IS_ACCEPTED
from wattledger.schemas import (
    CLIENTS,
    CONTRACTS,
    INVOICES,
    READINGS,
    STAGED_ROWS,
    Table,
)
from wattledger.session import materialize
from wattledger.sources.warehouse import Transaction, Warehouse

QUARANTINE = Table("quarantine", {**STAGED_ROWS.columns, "outcome": "string"})

# Maps each accepted record to the id of its target row. Duplicates have the same arrival time,
# so an import only needs to read the month partitions in which its records arrived.
_ACCEPTED = {"record_id": "bigint", "received_at": "timestamp_ntz", "id": "bigint"}
IMPORTED_RECORDS = Table("imported_records", _ACCEPTED, month_column="received_at")
CONTRACT_VERSIONS = Table("contract_versions", _ACCEPTED)


@dataclass(frozen=True)
class ImportResult:
    """The output of an import job.

    Attributes:
        records: Each record not previously imported, with its ``outcome`` and the table's columns.
        created: The inserted rows, read back from the warehouse.
    """

    records: DataFrame
    created: DataFrame


def import_readings(
    warehouse: Warehouse, staged: DataFrame, now: datetime
) -> ImportResult:
    """Append valid readings for known contracts. Negative and duplicate readings are valid."""
    return _append_records(warehouse, staged, READINGS, now)


def import_clients(
    warehouse: Warehouse, staged: DataFrame, now: datetime
) -> ImportResult:
    """Append the first valid staged client for each tax number that is not already stored."""
    return _append_records(warehouse, staged, CLIENTS, now)


def append_invoices(
    warehouse: Warehouse, staged: DataFrame, now: datetime
) -> ImportResult:
    """Append the first valid staged invoice for each contract and period not yet invoiced."""
    return _append_records(warehouse, staged, INVOICES, now)


def upsert_contracts(
    warehouse: Warehouse, staged: DataFrame, now: datetime
) -> DataFrame:
    """Upsert the latest valid version of each contract; return all contracts with an ``action``.

    A late-arriving version is ignored if a newer one has already been merged.
    """

    def merge(transaction: Transaction) -> DataFrame:
        validated = materialize(
            staging.validate_staged_records(staged, CONTRACTS, transaction, now)
        )
        _quarantine(transaction, validated)
        versions = staging.get_latest_versions(
            validated, transaction.read(CONTRACT_VERSIONS)
        )
        transaction.append(CONTRACT_VERSIONS, versions)
        merged = materialize(staging.merge_contracts(transaction.contracts, versions))
        transaction.replace(CONTRACTS, merged)
        return merged

    return warehouse.transact(merge)


def write_rows_with_defaults(staged: DataFrame, path: str, now: datetime) -> DataFrame:
    """Apply defaults, write the records partitioned by target table, and read them back."""
    with_defaults = staging.apply_defaults(staged, now)
    with_defaults.write.partitionBy("target_table").parquet(path)
    return staged.sparkSession.read.schema(with_defaults.schema).parquet(path)


def _append_records(
    warehouse: Warehouse, staged: DataFrame, table: Table, now: datetime
) -> ImportResult:
    arrival_months = IMPORTED_RECORDS.months_of(staged)

    def append(transaction: Transaction) -> ImportResult:
        imported = transaction.read(IMPORTED_RECORDS, arrival_months)
        new_records = staged.join(imported, "record_id", "left_anti")
        records = staging.validate_staged_records(new_records, table, transaction, now)
        if unique_key := CONSTRAINTS[table].unique:
            records = materialize(records)
            existing = transaction.read(table, table.months_of(records))
            records = staging.reject_duplicates(records, existing, unique_key)
        records = with_new_ids(
            transaction, table, records, ARRIVAL_ORDER, only=IS_ACCEPTED
        )
        _quarantine(transaction, records)
        transaction.append(IMPORTED_RECORDS, records.filter(IS_ACCEPTED))
        return ImportResult(
            records, transaction.append(table, records.filter(IS_ACCEPTED))
        )

    warehouse.copy_in(table)
    return warehouse.transact(append)


def _quarantine(transaction: Transaction, validated: DataFrame) -> None:
    rejected = validated.filter(f"NOT {IS_ACCEPTED}")
    append_missing(transaction, QUARANTINE, rejected, ["record_id", "outcome"])
