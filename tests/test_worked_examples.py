"""Tests for reports on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.rows import NOW, collect_sorted_rows, seconds_after_now
from wattledger.plans import accounts, consumption, metering, sync


def days_ago(days):
    return datetime(2026, 3, 15) - timedelta(days=days)


def test_finds_partially_and_never_invoiced_clients(spark, make_tables):
    tables = make_tables(
        energy_clients=[{"fiscal_id": letter} for letter in "ABCD"],
        contracts=[
            {"client_id": n, "status": "cancelled"} for n in (1, 1, 2, 2, 3, 99)
        ],
        invoices=[{"contract_id": n, "status": "draft"} for n in (1, 1, 5, 77)],
    )
    result = accounts.clients_with_uninvoiced_contracts(spark, tables)
    assert collect_sorted_rows(result) == [
        ("Alex Silva", "A", 1),
        ("Alex Silva", "B", 2),
    ]
    assert collect_sorted_rows(accounts.clients_never_invoiced(spark, tables)) == [
        (2, "Alex Silva", "B", 2)
    ]


def test_request_matches_latest_success_as_of_request_time(spark, make_tables):
    success = {"status": "success", "external_id": "E"}
    tables = make_tables(
        energy_clients=[{"country": "PT"}],
        contracts=[{}],
        sync_requests=[
            {"requested_at": seconds_after_now(offset)} for offset in (-1, 0, 9)
        ],
        sync_log=[
            success,
            {"status": "success"},
            {**success, "updated_at": seconds_after_now(5)},
        ]
        + [{"status": "Success", "updated_at": seconds_after_now(-9)}],
    )
    assert collect_sorted_rows(sync.already_synced_requests(spark, tables)) == [
        (1, 1, False, None, None, None),
        (2, 1, True, 2, NOW, None),
        (3, 1, True, 3, seconds_after_now(5), "E"),
    ]


def test_reconciliation_reports_each_finding_type(spark, make_tables):
    billed = [
        (2, 60),
        (2, 40),
        (3, 7),
        (4, None),
        (5, 105),
        (6, "105.001"),
        (7, "94.999"),
    ]
    tables = make_tables(
        meter_readings=[{"contract_id": n} for n in (1, 2, 4, 5, 6, 7)],
        invoices=[
            {"contract_id": n, "billing_period": "2026-02", "total_kwh": kwh}
            for n, kwh in billed
        ],
    )
    result = accounts.invoice_reconciliation(spark, tables)
    assert collect_sorted_rows(
        result, "contract_id", "invoice_count", "difference_kwh", "finding"
    ) == [
        (1, 0, None, "unbilled"),
        (2, 2, 0, "billed_twice"),
        (3, 1, None, "unmetered"),
        (4, 1, None, "no_total"),
        (5, 1, 5, "agrees"),
        (6, 1, Decimal("5.001"), "overbilled"),
        (7, 1, Decimal("-5.001"), "underbilled"),
    ]


def test_readings_are_late_only_if_created_strictly_after_invoice(spark, make_tables):
    arrivals = [(None, 1000), (days_ago(9), 100), (days_ago(8), 10), (days_ago(2), 1)]
    tables = make_tables(
        tariffs=[{}],
        contracts=[{}],
        meter_readings=[
            {"created_at": ts, "kwh_consumed": kwh} for ts, kwh in arrivals
        ],
        invoices=[
            {"billing_period": "2026-02", "created_at": ts}
            for ts in (days_ago(9), days_ago(5), days_ago(2), None)
        ],
    )
    assert collect_sorted_rows(accounts.late_reading_adjustments(spark, tables)) == [
        (1, 1, "2026-02", 2, 11, 1100, Decimal("1.60")),
        (2, 1, "2026-02", 1, 1, 1110, Decimal("0.15")),
    ]


def test_receivables_are_bucketed_by_age(spark, make_tables):
    ages_and_amounts = [
        (-3, 1),
        (30, 2),
        (31, 4),
        (60, 8),
        (61, 16),
        (90, 32),
        (91, -64),
    ]
    invoices = [
        *(
            {"issued_at": days_ago(age), "total_amount": amount}
            for age, amount in ages_and_amounts
        ),
        {"created_at": days_ago(200), "total_amount": 128, "status": "overdue"},
        {"total_amount": 256},
        {"issued_at": days_ago(1)},
        {"issued_at": days_ago(900), "total_amount": 512, "status": "paid"},
        {"issued_at": days_ago(900), "total_amount": 512, "contract_id": 9},
    ]
    tables = make_tables(
        contracts=[{}], invoices=[{"status": "issued", **row} for row in invoices]
    )
    assert collect_sorted_rows(accounts.receivables_aging(spark, tables)) == [
        (1, 10, 3, 12, 48, 64, 256, 383, 200)
    ]


def test_statement_carries_unpaid_balance_forward(spark, make_tables):
    invoices = [
        (1, "2025-12", "paid", 10),
        (1, "2025-12", "overdue", 20),
        (2, "2025-12", "issued", 40),
        (1, "2026-01", "issued", -5),
        (2, "2026-01", "draft", 99),
        (2, "2026-02", "paid", None),
    ]
    columns = ("contract_id", "billing_period", "status", "total_amount")
    tables = make_tables(
        energy_clients=[{}],
        contracts=[{}, {}],
        invoices=[dict(zip(columns, i)) for i in invoices],
    )
    assert collect_sorted_rows(accounts.client_statement(spark, tables)) == [
        (1, "2025-12", "NIF0", 2, 70, 10, 60),
        (1, "2026-01", "NIF0", 1, -5, 0, 55),
        (1, "2026-02", "NIF0", 1, 0, 0, 55),
    ]


def test_detects_gaps_longer_than_twice_the_typical_interval(spark, make_tables):
    ages = [70, 63, 56, 56, 49, 35, 20, -5]
    readings = [{"reading_date": days_ago(age).date()} for age in ages]
    gaps = metering.reading_gaps(
        spark, make_tables(contracts=[{}], meter_readings=readings)
    )
    assert collect_sorted_rows(gaps) == [
        (1, date(2026, 2, 8), date(2026, 2, 23), 15, 7),
        (1, date(2026, 2, 23), None, 20, 7),
    ]


def test_daily_load_prorates_readings_across_year_boundaries(spark, make_tables):
    readings = [
        *((1, "2024-12-01", 999), (1, "2024-12-29", 999), (1, "2025-01-02", 30)),
        *((1, "2025-01-02", 10), (2, "2025-01-02", 5), (3, "2025-12-30", 7)),
        *((3, "2026-01-03", 6), (3, "2026-01-03", 2), (3, "2026-01-09", 999)),
    ]
    columns = ("contract_id", "reading_date", "kwh_consumed")
    tables = make_tables(
        energy_clients=[{}],
        contracts=[{}] * 3,
        meter_readings=[dict(zip(columns, reading)) for reading in readings],
    )
    assert collect_sorted_rows(consumption.daily_portfolio_load(spark, tables)) == [
        ("ES", date(2025, 1, 1), 10, 1),
        ("ES", date(2025, 1, 2), 15, 2),
        ("ES", date(2025, 12, 30), 7, 1),
        ("ES", date(2025, 12, 31), 2, 1),
    ]


def test_out_of_contract_reading_matches_latest_covering_contract(spark, make_tables):
    terms = [
        ("01-10", "01-20"),
        ("01-01", "01-09"),
        ("01-21", None),
        ("01-25", "01-26"),
    ]
    days = ["2024-12-31", *(f"2025-01-{day:02}" for day in (9, 10, 20, 21, 26))]
    tables = make_tables(
        contracts=[
            {"start_date": f"2025-{start}", "end_date": end and f"2025-{end}"}
            for start, end in terms
        ],
        meter_readings=[{"reading_date": day} for day in days],
    )
    result = metering.readings_outside_contract(spark, tables)
    assert collect_sorted_rows(
        result, "reading_id", "side", "covering_contract_id"
    ) == [
        (1, "before_start", None),
        (2, "before_start", 2),
        (5, "after_end", 3),
        (6, "after_end", 4),
    ]


def test_outage_window_merges_consecutive_failing_slots(spark, make_tables):
    responses = [
        (0, 503),
        (1, 500),
        (299, 201),
        (300, 599),
        (600, 503),
        (601, 400),
        (900, 503),
    ]
    tables = make_tables(
        sync_responses=[
            {"responded_at": seconds_after_now(offset), "http_status": code}
            for offset, code in responses
        ]
    )
    windows = sync.sync_outage_windows(spark, tables)
    assert collect_sorted_rows(windows) == [
        (NOW, seconds_after_now(600), 4, 3, seconds_after_now(600))
    ]


def test_prorates_fixed_fee_for_unsupplied_days(spark, make_tables):
    tables = make_tables(
        tariffs=[{"fixed_monthly": 10}],
        contracts=[{"start_date": "2025-11-21", "end_date": "2026-01-30"}],
        invoices=[
            {"billing_period": p}
            for p in ("2025-11", "2025-12", "2026-01", "2026-02", "x")
        ],
    )
    fees = accounts.fees_for_unsupplied_days(spark, tables)
    assert collect_sorted_rows(
        fees, "billing_period", "supplied_days", "unearned_fee"
    ) == [
        ("2025-11", 10, Decimal("6.67")),
        ("2026-01", 30, Decimal("0.32")),
        ("2026-02", 0, 10),
    ]
