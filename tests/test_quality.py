"""Test that data quality checks detect injected violations and pass on valid tables."""

from __future__ import annotations

import pytest

from tests.rows import collect_sorted_rows, staged
from wattledger.operators import quality

CHECKS = [
    quality.check_columns,
    quality.check_domains,
    quality.check_unique,
    quality.check_references,
]


@pytest.mark.parametrize("check", CHECKS)
def test_valid_tables_have_no_violations(make_tables, check):
    table_names = [
        "energy_clients",
        "tariffs",
        "contracts",
        "meter_readings",
        "invoices",
        "sync_log",
    ]
    row = staged(
        "invoices", {"contract_id": 1, "billing_period": "2026-02"}, record_id=1
    )
    assert check(
        make_tables(**dict.fromkeys(table_names, [{}]), staged_rows=[row] * 2)
    ).isEmpty()


def test_detects_duplicates_among_consecutive_ids(make_tables):
    ids = [*range(-70, 200), -1, 63, 63, 64, 2**63 - 1, 2**63 - 1]
    tables = make_tables(
        meter_readings=[{"id": row_id} for row_id in ids], sync_log=[{"id": 63}]
    )
    assert collect_sorted_rows(
        quality.check_unique(tables), "table_name", "row_id", "sharing_rows"
    ) == [
        ("meter_readings", -1, 2),
        ("meter_readings", 63, 3),
        ("meter_readings", 64, 2),
        ("meter_readings", 2**63 - 1, 2),
    ]


def test_overflow_check_uses_full_precision_of_json_numbers(make_tables):
    amounts = ["99999999.994999999999", "99999999.995", "1e30"]
    body = '{{"contract_id": 1, "billing_period": "2026-02", "total_amount": {}}}'
    tables = make_tables(
        staged_rows=[staged("invoices", body.format(text)) for text in amounts]
    )
    assert collect_sorted_rows(quality.check_columns(tables), "rule", "row_id") == [
        ("overflow", 2)
    ]
