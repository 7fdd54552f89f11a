"""Test invoice totals and rejection reasons against hand-calculated results."""

from __future__ import annotations

from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.rows import collect_sorted_rows
from wattledger import STANDARD_RULES, TariffRule, VatRates
from wattledger.functions.amounts import KWH, sum_kwh
from wattledger.operators import pricing
from wattledger.operators.invoicing import (
    LEGACY,
    LINEAR,
    STANDARD,
    quote_invoices,
    build_requested_orders,
)

# Tariff code -> (price per kWh, monthly fee, discount percentage).
TARIFFS = {
    "FIX_2024": ("0.145", "9.90", 0),
    "FIX_PROMO": ("0.15", "10", 10),
    "FIX_LOYAL": ("0.139999", "8.25", "12.5"),
    "FIX_UNPRICED": (None, "1", 0),
    "INDEX_PT": ("0.12", "5", 0),
    "INDEX_FIX": ("0.13", "7", 0),
    "FLAT_RATE": ("0", "45", 0),
    "ECO_FIX": ("0.16", "4", 0),
    "NIGHT": ("0.09", "3", 0),
}

# Tariff code, client country and kWh, then the expected linear, legacy and standard results.
CASES = [
    ("FIX_2024", "ES", 100, "24.40", "29.52", "29.52"),
    ("FIX_2024", "PT", 100, "24.40", "30.01", "30.01"),
    ("FIX_2024", "FR", 100, "24.40", "29.52", "29.52"),
    ("FIX_PROMO", "ES", 100, "25.00", "27.23", "27.23"),
    ("FIX_LOYAL", "PT", 100, "22.25", "27.37", "23.95"),
    ("INDEX_PT", "PT", 500, "65.00", "80.33", "80.33"),
    ("INDEX_PT", "PT", "500.001", "65.00", "76.32", "76.32"),
    ("FLAT_RATE", "ES", 900, "45.00", "54.45", "54.45"),
    ("INDEX_FIX", "PT", 100, "20.00", "24.60", "23.45"),
    ("ECO_FIX", "ES", 100, "20.00", "24.20", "UNKNOWN_TARIFF"),
    ("NIGHT", "ES", 100, "12.00", "UNKNOWN_TARIFF", "UNKNOWN_TARIFF"),
    ("FIX_2024", "ES", None, "NO_READINGS", "11.98", "11.98"),
    ("FIX_2024", "ES", 0, "9.90", "11.98", "11.98"),
    ("FIX_2024", "ES", -100, "NEGATIVE_CONSUMPTION", "-5.57", "-5.57"),
    ("FIX_2024", "ES", "999999999.999", *["AMOUNT_OVERFLOW"] * 3),
    ("FIX_UNPRICED", "ES", 100, *["TARIFF_NOT_CONFIGURED"] * 3),
    ("FIX_UNPRICED", "ES", -1, "NEGATIVE_CONSUMPTION", *["TARIFF_NOT_CONFIGURED"] * 2),
]

FEBRUARY_SPOT = [{"spot_month": "2026-02", "body": '{"avg_price": 0.120625}'}]


def get_quote_results(tables, calculator):
    quotes = quote_invoices(
        build_requested_orders(tables.billing_requests, tables), tables, calculator
    )
    result_expr = "coalesce(reason, string(total_amount))"
    return [
        result
        for *_, result in collect_sorted_rows(
            quotes, "contract_id", "billing_period", result_expr
        )
    ]


@pytest.fixture
def case_tables(make_tables):
    indexed_cases = list(enumerate(CASES, start=1))
    return make_tables(
        tariffs=[
            {
                "code": code,
                "price_per_kwh": price,
                "fixed_monthly": fee,
                "discount_pct": discount,
            }
            for code, (price, fee, discount) in TARIFFS.items()
        ],
        energy_clients=[{"country": case[1]} for case in CASES],
        contracts=[
            {"client_id": n, "tariff_id": list(TARIFFS).index(c[0]) + 1}
            for n, c in indexed_cases
        ],
        meter_readings=[
            {"contract_id": n, "kwh_consumed": c[2]}
            for n, c in indexed_cases
            if c[2] is not None
        ],
        spot_documents=FEBRUARY_SPOT,
        billing_requests=[{"contract_id": n} for n, _ in indexed_cases * 2],
    )


@pytest.mark.parametrize(
    ("calculator", "column"), [(LINEAR, 3), (LEGACY, 4), (STANDARD, 5)]
)
def test_quotes_match_hand_calculated_results(case_tables, calculator, column):
    assert get_quote_results(case_tables, calculator) == [
        case[column] for case in CASES
    ]


@pytest.mark.parametrize(
    ("calculator", "expected"),
    [
        (
            LINEAR,
            [
                "CONTRACT_NOT_ACTIVE",
                "ALREADY_INVOICED",
                "NO_READINGS",
                "CONTRACT_NOT_ACTIVE",
            ],
        ),
        (
            LEGACY,
            [
                "11.98",
                "SPOT_PRICE_MISSING",
                "TARIFF_NOT_CONFIGURED",
                "CONTRACT_NOT_FOUND",
            ],
        ),
        (
            STANDARD,
            [
                "CONTRACT_NOT_ACTIVE",
                "SPOT_PRICE_MISSING",
                "TARIFF_NOT_CONFIGURED",
                "CONTRACT_NOT_ACTIVE",
            ],
        ),
    ],
)
def test_each_calculator_applies_its_own_validation_rules(
    make_tables, calculator, expected
):
    tables = make_tables(
        tariffs=[{}, {"code": "INDEX_PT"}],
        contracts=[{"status": "cancelled"}, {"tariff_id": 2}, {"tariff_id": 99}],
        invoices=[{"contract_id": 2, "billing_period": "2026-02"}],
        billing_requests=[{"contract_id": contract_id} for contract_id in (1, 2, 3, 4)],
    )
    assert get_quote_results(tables, calculator) == expected


def test_calculator_supports_custom_rules_and_vat_rates(case_tables):
    rule = TariffRule(
        "night", col("tariff_code") == "NIGHT", col("kwh") * Decimal("0.05")
    )
    vat = VatRates({"ES": Decimal("0.10")}, default=Decimal(0))
    totals = get_quote_results(
        case_tables, replace(STANDARD, rules=[rule, *STANDARD_RULES], vat=vat)
    )
    assert (totals[0], totals[1], totals[10]) == ("26.84", "24.40", "5.50")


def test_empty_rule_list_rejects_all_tariffs(case_tables):
    rejection_reasons = set(get_quote_results(case_tables, replace(STANDARD, rules=[])))
    assert rejection_reasons == {"UNKNOWN_TARIFF", "TARIFF_NOT_CONFIGURED"}


def test_sum_kwh_is_exact_when_watt_hours_exceed_int64(spark):
    random_kwh_expr = "(xxhash64(id) % 1000000000000) * 0.001"
    readings = spark.range(10_300_000).selectExpr(
        "IF(id < 300000, id % 1000, -1) AS contract_id",
        f"CAST(IF(id < 300000, {random_kwh_expr}, 999999999.999) AS {KWH}) AS kwh",
    )
    totals = readings.groupBy("contract_id").agg(sum_kwh("kwh"), F.sum("kwh")).collect()
    assert all(actual == expected for _, actual, expected in totals)
    assert max(expected for *_, expected in totals) * 1000 > 2**63


def test_charges_keep_full_precision_until_rounding(spark):
    randrange = Random(4).randrange
    rows = [
        tuple(
            Decimal(randrange(10**precision)).scaleb(-scale)
            for precision, scale in specs
        )
        for specs in [((15, 3), (10, 6), (10, 2), (4, 2))] * 200
    ]
    schema = (
        "total_kwh decimal(22,3), price_per_kwh decimal(10,6), fixed_monthly decimal(10,2),"
        " discount_pct decimal(5,2)"
    )
    usage = spark.createDataFrame(rows, schema).selectExpr(
        "*", "'FIX' AS tariff_code", "0BD AS spot_price", "'PT' AS country"
    )
    with_vat = pricing.apply_vat(pricing.rate_with_rules(usage))
    result = with_vat.select(
        *usage.columns[:4], col("gross").alias("exact"), *pricing.in_cents("gross")
    )
    with localcontext(prec=60):
        for kwh, price, fee, discount, exact, rounded in result.collect():
            assert exact == (kwh * price + fee) * (1 - discount / 100) * Decimal("1.23")
            assert rounded == exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
