"""DuckDB reference queries for the pricing plans."""

from wattledger.plans.common_sql import (
    BILLABLE_NET,
    FAMILY,
    LEGACY_FAMILY,
    NET,
    PRICING,
)

_ENERGY_CHARGE = f"CASE {FAMILY} WHEN 'fixed' THEN kwh * price WHEN 'indexed' THEN kwh * spot ELSE 0 END"
_BILLABLE_MONTHS = (
    f"(SELECT *, {BILLABLE_NET} AS charge FROM months WHERE charge IS NOT NULL)"
)


def _round_money_sql(amount: str, alias: str, precision: int = 20) -> str:
    return f"round({amount}, 2)::DECIMAL({precision},2) AS {alias}"


CONTRACT_TERMS = f"""
    WITH {PRICING}
    SELECT contract_id, code AS tariff_code, price AS price_per_kwh, fee AS fixed_monthly,
           pct AS discount_pct, country, vat_rate,
           IF(code IS NULL, NULL, coalesce({FAMILY}, 'unknown')) AS rules_family,
           IF(code IS NULL, NULL, coalesce({LEGACY_FAMILY}, 'unknown')) AS legacy_family
    FROM terms
"""

CLASSIFY_TARIFFS = f"""
    WITH {PRICING}
    SELECT tariff_id, code AS tariff_code,
           IF(code IS NULL, NULL, coalesce({FAMILY}, 'unknown')) AS family,
           count(*) AS contract_count
    FROM terms GROUP BY ALL
"""

INVOICE_BREAKDOWN = f"""
    WITH {PRICING},
    facts AS (
        SELECT * REPLACE (coalesce(kwh, 0) AS kwh)
        FROM (SELECT *, '2026-02' AS month_key FROM terms WHERE status = 'active')
        LEFT JOIN usage USING (contract_id, month_key) LEFT JOIN spot USING (month_key))
    SELECT contract_id, {FAMILY} AS family, kwh AS total_kwh, {_round_money_sql(_ENERGY_CHARGE, "energy_charge")},
           fee, {_round_money_sql(f"{_ENERGY_CHARGE} + fee - charge", "discount")}, {_round_money_sql("charge", "net")},
           {_round_money_sql("charge * vat_rate", "vat")}, {_round_money_sql("charge * (1 + vat_rate)", "gross")}
    FROM (SELECT *, {BILLABLE_NET} AS charge FROM facts) WHERE charge IS NOT NULL
"""

RATE_WITH_RULES = f"""
    WITH {PRICING}
    SELECT contract_id, month_key, kwh AS total_kwh,
           CASE WHEN starts_with(code, 'FLAT_RATE') THEN 'capped_flat'
                WHEN code IN ('NOCTURNA', 'BIHORARIA') THEN 'night'
                ELSE {FAMILY} END AS rule_name,
           round(CASE rule_name WHEN 'capped_flat' THEN fee + IF(kwh > 400, 0.2 * (kwh - 400), 0)
                                WHEN 'night' THEN 0.8 * kwh * price + fee
                                ELSE {NET} END, 2)::DECIMAL(20,2) AS net
    FROM months
"""


def _family_charges_sql(family: str) -> str:
    return f"""
    WITH {PRICING}
    SELECT contract_id, month_key, kwh AS total_kwh, {_round_money_sql(_ENERGY_CHARGE, "energy_charge")},
           {_round_money_sql("fee", "fixed_monthly")}, {_round_money_sql(f"{_ENERGY_CHARGE} + fee - {NET}", "discount")},
           {_round_money_sql(NET, "net")}
    FROM months WHERE {FAMILY} = '{family}'
    """


RATE_FIXED = _family_charges_sql("fixed")
RATE_INDEXED = _family_charges_sql("indexed")
RATE_FLAT = _family_charges_sql("flat")

APPLY_VAT = f"""
    WITH {PRICING}
    SELECT contract_id, month_key, {_round_money_sql("charge", "net")}, vat_rate AS rate,
           {_round_money_sql("charge * rate", "vat")}, {_round_money_sql("charge * (1 + rate)", "gross")}
    FROM {_BILLABLE_MONTHS}
"""

APPLY_DATED_VAT = f"""
    WITH {PRICING},
    dated AS (
        SELECT contract_id, month_key, charge, coalesce(rate, 0.21) AS rate, valid_from
        FROM (SELECT *, (month_key || '-01')::DATE AS first_day FROM {_BILLABLE_MONTHS}) m
        ASOF LEFT JOIN vat_rates v ON v.country = m.country AND m.first_day >= v.valid_from)
    SELECT contract_id, month_key, {_round_money_sql("charge", "net")}, rate, valid_from,
           {_round_money_sql("charge * rate", "vat")}, {_round_money_sql("charge * (1 + rate)", "gross")}
    FROM dated
"""

CHEAPEST_TARIFF = f"""
    WITH {PRICING},
    year AS (FROM months WHERE status = 'active' AND month_key LIKE '2025-%' AND spot IS NOT NULL),
    own AS (
        SELECT contract_id, count(*) AS month_count, sum({BILLABLE_NET}) AS own_cost
        FROM year GROUP BY ALL),
    offers AS (
        SELECT contract_id, tariff_id, sum({BILLABLE_NET}) AS cost
        FROM (SELECT contract_id, country, kwh, spot FROM year)
        JOIN (SELECT prices.*, country FROM prices JOIN tariffs ON id = tariff_id WHERE active)
            USING (country)
        GROUP BY ALL)
    SELECT contract_id, month_count, tariff_id AS best_tariff_id, {_round_money_sql("cost", "best_cost")},
           {_round_money_sql("own_cost", "current_cost")}, {_round_money_sql("own_cost - cost", "saving")}
    FROM offers JOIN own USING (contract_id) WHERE cost IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY cost, tariff_id) = 1
"""

MARGIN_OVER_SPOT = f"""
    WITH {PRICING}
    SELECT tariff_id, month_key, count(*) AS contract_count, sum(kwh)::DECIMAL(22,3) AS total_kwh,
           {_round_money_sql("sum(charge)", "net_revenue", 22)}, {_round_money_sql("sum(kwh * spot)", "spot_cost", 22)},
           {_round_money_sql("sum(charge) - sum(kwh * spot)", "margin", 22)},
           count(*) FILTER (charge < kwh * spot) AS loss_contracts
    FROM {_BILLABLE_MONTHS} WHERE spot IS NOT NULL GROUP BY ALL
"""
