"""Test that imports enforce table constraints, quarantine invalid records and are idempotent."""

from __future__ import annotations

import pytest

from tests.rows import NOW, staged
from wattledger.jobs import imports
from wattledger.schemas import CLIENTS, CONTRACTS, INVOICES, READINGS

READING = {
    "contract_id": 1,
    "reading_date": "2026-02-03",
    "kwh_consumed": 1.5,
    "source": "manual",
}
CLIENT = {"fiscal_id": "NIF7", "full_name": "Ana", "country": "PT"}
INVOICE = {"contract_id": "1", "billing_period": "2026-02"}
CONTRACT = {
    "id": 1,
    "client_id": 1,
    "tariff_id": 1,
    "cups": "CUPS1",
    "start_date": "2024-01-01",
    "status": "active",
}


def test_rows_with_defaults_are_partitioned_by_target_table(make_tables, tmp_path):
    records = [
        staged("tariffs", {"code": "X", "active": None}),
        staged("invoices", '{"note": 1, "note": 1}'),
        staged("invoices", "not json"),
    ]
    output_dir = tmp_path / "completed"
    result = imports.write_rows_with_defaults(
        make_tables(staged_rows=records).staged_rows, str(output_dir), NOW
    )
    assert {row.target_table: row.fields for row in result.collect()} == {
        "tariffs": {"code": "X", "active": None, "fixed_monthly": "0"},
        "invoices": {
            "note": "1",
            "status": "draft",
            "created_at": "2026-03-15 12:00:00",
        },
    }
    assert len(list(output_dir.glob("target_table=*"))) == 2
