"""Build small test tables. Rows specify only the relevant columns; the rest get defaults."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.comparison import as_tuples
from wattledger.schemas import INPUT_TABLES, Table

NOW = datetime(2026, 3, 15, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

# Names, tax IDs and addresses here and in all tests are fictional.
_COLUMN_DEFAULTS = {
    "energy_clients": {"fiscal_id": "NIF0", "full_name": "Alex Silva", "country": "ES"},
    "tariffs": {
        "code": "FIX_2024",
        "price_per_kwh": "0.145",
        "fixed_monthly": "9.90",
        "country": "ES",
        "active": True,
    },
    "contracts": {
        "client_id": 1,
        "tariff_id": 1,
        "cups": "CUPS1",
        "start_date": "2024-01-01",
        "status": "active",
    },
    "meter_readings": {
        "contract_id": 1,
        "reading_date": "2026-02-10",
        "kwh_consumed": 100,
        "source": "smart_meter",
    },
    "invoices": {"contract_id": 1, "billing_period": "2026-01", "status": "paid"},
    "sync_log": {
        "contract_id": 1,
        "status": "pending",
        "created_at": NOW,
        "updated_at": NOW,
    },
    "billing_requests": {
        "contract_id": 1,
        "billing_period": "2026-02",
        "requested_at": NOW,
    },
    "sync_requests": {"requested_at": NOW, "body": '{"contract_id": 1}'},
    "sync_responses": {"responded_at": NOW},
    "staged_rows": {"received_at": "2026-03-14 00:00:00"},
}


def seconds_after_now(offset: float) -> datetime:
    """Return the timestamp ``offset`` seconds after ``NOW``."""
    return NOW + timedelta(seconds=offset)


def staged(target: str, body: dict | str | None, **overrides: object) -> dict:
    """Build a staged record for the target table, serializing a dict body to JSON."""
    serialized_body = json.dumps(body) if isinstance(body, dict) else body
    return {"target_table": target, "body": serialized_body, **overrides}


def arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. An omitted first column is numbered from 1."""
    key_column = next(iter(table.columns))
    defaults = _COLUMN_DEFAULTS.get(table.name, {})
    filled_rows = [
        {key_column: row_number, **defaults, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row.get(name), sql_type) for row in filled_rows],
                _arrow_type(sql_type),
            )
            for name, sql_type in table.columns.items()
        }
    )


def write_tables(directory: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to ``directory`` as Parquet and return the directory path."""
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        table_data = arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(table_data, directory / f"{table.name}.parquet")
    return str(directory)


def collect_sorted_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect ``expressions`` (default: all columns) as sorted tuples, nulls first, with UTC timestamps."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    return sorted(
        as_tuples(selected_df.toArrow()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def _arrow_type(sql_type: str) -> pa.DataType:
    if sql_type.startswith("decimal"):
        return pa.decimal128(
            *map(int, sql_type.removeprefix("decimal").strip("()").split(","))
        )
    return _ARROW_TYPES[sql_type]


def _coerce_value(value: object, sql_type: str) -> object:
    if value is not None and sql_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and sql_type == "date":
        return date.fromisoformat(value)
    if isinstance(value, str) and sql_type.startswith("timestamp"):
        return datetime.fromisoformat(value)
    return value
