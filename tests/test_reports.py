"""Test reports with parameters other than the plan defaults."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.rows import collect_sorted_rows, seconds_after_now
from wattledger.operators import accounts, consumption, sync, sync_repeats, usage


@pytest.mark.parametrize(
    ("now", "expected"),
    [
        (datetime(2026, 8, 31), 110),
        (datetime(2026, 8, 31, 0, 0, 1), None),
        (datetime(2026, 8, 27), 111),
        (datetime(2026, 8, 27, 12), 110),
    ],
)
def test_cutoff_date_is_inclusive_only_at_midnight(make_tables, now, expected):
    kwh_by_day = {"2026-02-27": [1], "2026-02-28": [10, 100]}
    tables = make_tables(
        energy_clients=[{}],
        contracts=[{}, {}],
        meter_readings=[
            {"reading_date": day, "kwh_consumed": kwh}
            for day in kwh_by_day
            for kwh in kwh_by_day[day]
        ],
    )
    assert collect_sorted_rows(consumption.country_consumption(tables, now)) == [
        ("ES", 2, expected)
    ]


def test_country_consumption_accepts_custom_lookback_and_countries(make_tables):
    kwh_by_day = {"2025-01-01": 900, "2025-12-01": 1, "2026-01-01": 1, "2027-01-01": 0}
    tables = make_tables(
        energy_clients=[{"country": "FR"}, {"country": "ES"}],
        contracts=[{}, {"client_id": 2}],
        meter_readings=[
            {"reading_date": day, "kwh_consumed": kwh}
            for day, kwh in kwh_by_day.items()
        ],
    )
    report = consumption.country_consumption(tables, datetime(2026, 8, 1), 12, ["FR"])
    assert collect_sorted_rows(report) == [("FR", 1, Decimal("0.666667"))]


def test_yearly_report_uses_current_year_and_groups_by_client_name(make_tables):
    tables = make_tables(
        energy_clients=[{}, {}],
        tariffs=[{}],
        contracts=[{}, {"client_id": 2}],
        meter_readings=[{}, {"contract_id": 2, "reading_date": "2026-12-31"}],
    )
    for year, total in [(2026, 200), (2027, None)]:
        report = consumption.yearly_consumption(tables, datetime(year, 1, 1))
        assert collect_sorted_rows(report) == [("Alex Silva", "FIX_2024", total)]


def test_monthly_usage_supports_mid_month_start_date(make_tables):
    readings = make_tables(meter_readings=[{"reading_date": "2026-02-09"}, {}]).readings
    report = usage.monthly_usage(readings, since=date(2026, 2, 10))
    assert collect_sorted_rows(report) == [(1, "2026-02", 100, 1)]


def test_revenue_rollup_returns_grand_total_without_invoices(make_tables):
    report = accounts.build_revenue_rollup(make_tables())
    assert collect_sorted_rows(report) == [(0, "ALL", "ALL", "ALL", 0, 0, 0, 0, 0)]


def test_ignored_request_extends_session_but_not_lock(make_tables):
    tables = make_tables(
        sync_requests=[
            {"requested_at": seconds_after_now(6 * step)} for step in range(5)
        ]
    )
    requests = sync.parse_sync_requests(tables.sync_requests)
    interval = timedelta(seconds=10)
    locks = sync_repeats.resolve_sync_locks(
        requests, tables.sync_responses, timeout=interval
    )
    assert dict(collect_sorted_rows(locks, "request_id", "holder_request_id")) == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
        5: 5,
    }
    sessions = sync_repeats.sessionise_requests(requests, gap=interval)
    assert collect_sorted_rows(sessions, "request_id", "request_count") == [(1, 5)]
