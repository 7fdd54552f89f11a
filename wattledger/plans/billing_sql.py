"""DuckDB reference queries that define the expected output of the billing plans."""

from wattledger.plans.common_sql import FAMILY, LEGACY_FAMILY, NET, PRICING, USAGE
from wattledger.plans.intake_sql import UPSERT_CONTRACTS, imported_readings

_REQUESTED_ORDERS = "SELECT DISTINCT contract_id, billing_period FROM billing_requests"
_ALL_CONTRACT_ORDERS = (
    "SELECT id AS contract_id, '2026-02' AS billing_period FROM contracts"
)
_ACTIVE_CONTRACT_ORDERS = f"{_ALL_CONTRACT_ORDERS} WHERE status = 'active'"
_UNBILLED_ORDERS = (
    f"{_ACTIVE_CONTRACT_ORDERS} EXCEPT SELECT contract_id, billing_period FROM invoices"
)

_NOT_ACTIVE = "WHEN status IS DISTINCT FROM 'active' THEN 'CONTRACT_NOT_ACTIVE'"
_NOT_CONFIGURED = "WHEN price IS NULL OR fee IS NULL THEN 'TARIFF_NOT_CONFIGURED'"

_ERROR_CODE = """CASE reason WHEN 'CONTRACT_NOT_ACTIVE' THEN 50001
                             WHEN 'ALREADY_INVOICED' THEN 50002
                             WHEN 'NO_READINGS' THEN 50003
                             WHEN 'TARIFF_NOT_CONFIGURED' THEN 50004
                             WHEN 'NEGATIVE_CONSUMPTION' THEN 50005 END"""


def _quotes_sql(
    orders_sql: str, gross_expr: str, checks: str, vat_expr: str = "vat_rate"
) -> str:
    return f"""
    WITH {PRICING},
    facts AS (
        SELECT o.*, terms.* EXCLUDE (contract_id), spot, usage.kwh AS metered,
               coalesce(usage.kwh, 0) AS kwh, {vat_expr} AS rate,
               EXISTS (FROM invoices i WHERE i.contract_id = o.contract_id
                                         AND i.billing_period = o.billing_period) AS invoiced
        FROM ({orders_sql}) o
        LEFT JOIN terms ON terms.contract_id = o.contract_id
        LEFT JOIN usage ON usage.contract_id = o.contract_id AND usage.month_key = billing_period
        LEFT JOIN spot ON spot.month_key = billing_period),
    judged AS (
        SELECT *, round({gross_expr}, 2) AS amount,
               CASE {checks} WHEN abs(kwh) >= 1000000000 OR abs(amount) >= 100000000
                    THEN 'AMOUNT_OVERFLOW' END AS reason,
               reason IS NULL AND NOT invoiced AS appended
        FROM facts)
    SELECT contract_id, billing_period, tariff_id, metered, reason, appended, rate,
           IF(reason IS NULL, kwh, NULL)::DECIMAL(12,3) AS total_kwh,
           IF(reason IS NULL, amount, NULL)::DECIMAL(10,2) AS total_amount,
           IF(reason IS NULL, 'draft', 'rejected') AS status,
           IF(appended, (SELECT coalesce(max(id), 0) FROM invoices) + row_number() OVER (
               PARTITION BY appended ORDER BY contract_id, billing_period), NULL) AS invoice_id
    FROM judged
    """


def _family_guards_sql(family_expr: str) -> str:
    return f"""{_NOT_CONFIGURED} WHEN {family_expr} IS NULL THEN 'UNKNOWN_TARIFF'
               WHEN {family_expr} = 'indexed' AND spot IS NULL THEN 'SPOT_PRICE_MISSING'"""


def _linear_quotes_sql(
    orders_sql: str, duplicate_check: str = "WHEN invoiced THEN 'ALREADY_INVOICED'"
) -> str:
    checks = f"""{_NOT_ACTIVE} {duplicate_check} WHEN metered IS NULL THEN 'NO_READINGS'
                 WHEN metered < 0 THEN 'NEGATIVE_CONSUMPTION' {_NOT_CONFIGURED}"""
    return _quotes_sql(orders_sql, "kwh * price + fee", checks)


def _legacy_quotes_sql(orders_sql: str) -> str:
    net_expr = f"IF(code LIKE '%FIX%', (kwh * price + fee) * IF(code = 'FIX_PROMO', 0.9, 1), {NET})"
    checks = f"WHEN status IS NULL THEN 'CONTRACT_NOT_FOUND' {_family_guards_sql(LEGACY_FAMILY)}"
    return _quotes_sql(orders_sql, f"{net_expr} * (1 + vat_rate)", checks)


def _rule_quotes_sql(orders_sql: str) -> str:
    return _quotes_sql(
        orders_sql,
        f"{NET} * (1 + vat_rate)",
        f"{_NOT_ACTIVE} {_family_guards_sql(FAMILY)}",
    )


_DRAFT_COLUMNS = (
    "contract_id, billing_period, invoice_id, total_kwh, total_amount, status"
)
_QUOTE_COLUMNS = "contract_id, billing_period, total_kwh, total_amount, reason"

MONTHLY_BILLING_RUN = (
    f"SELECT {_DRAFT_COLUMNS}, reason FROM ({_rule_quotes_sql(_UNBILLED_ORDERS)})"
)

LINEAR_INVOICES = f"""
    SELECT {_DRAFT_COLUMNS}, reason, {_ERROR_CODE} AS error_code FROM ({_linear_quotes_sql(_REQUESTED_ORDERS)})
"""

LEGACY_INVOICES = (
    f"SELECT {_QUOTE_COLUMNS}, appended FROM ({_legacy_quotes_sql(_REQUESTED_ORDERS)})"
)

RULE_INVOICES = (
    f"SELECT {_QUOTE_COLUMNS}, appended FROM ({_rule_quotes_sql(_REQUESTED_ORDERS)})"
)

_DATED_RATE = """coalesce(
    (SELECT arg_max(v.rate, valid_from) FROM vat_rates v WHERE v.country = terms.country
        AND valid_from <= TRY_CAST(o.billing_period || '-01' AS DATE)), 0.21)"""

_DATED_GUARDS = f"""
    WHEN NOT regexp_full_match(billing_period, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN 'BAD_PERIOD'
    {_NOT_ACTIVE} WHEN invoiced THEN 'ALREADY_INVOICED' {_family_guards_sql(FAMILY)}"""

DATED_VAT_BILLING = f"""
    SELECT contract_id, billing_period, invoice_id, total_kwh,
           IF(reason IS NULL, rate, NULL)::DECIMAL(5,4) AS vat_rate, total_amount, status, reason
    FROM ({_quotes_sql(_REQUESTED_ORDERS, f"{NET} * (1 + rate)", _DATED_GUARDS, _DATED_RATE)})
"""

NIGHTLY_LOAD_AND_BILL = f"""
    WITH merged AS ({UPSERT_CONTRACTS}),
    arrived AS (FROM ({imported_readings("merged")}) WHERE outcome = 'ACCEPTED'),
    all_readings AS (FROM meter_readings UNION ALL BY NAME FROM arrived)
    SELECT contract_id, tariff_id,
           (SELECT count(*) FROM arrived a WHERE a.contract_id = q.contract_id
               AND strftime(reading_date, '%Y-%m') = '2026-02') AS imported_readings,
           total_kwh, total_amount, reason
    FROM (WITH contracts AS (FROM merged), meter_readings AS (FROM all_readings)
          FROM ({_rule_quotes_sql(_UNBILLED_ORDERS)})) q
"""

_BACKFILL_ORDERS = """
    SELECT id AS contract_id, strftime(month, '%Y-%m') AS billing_period
    FROM contracts
    JOIN generate_series(DATE '2024-09-01', DATE '2026-02-01', INTERVAL 1 MONTH) calendar(month)
      ON month >= date_trunc('month', start_date) AND month <= coalesce(end_date, month)
    WHERE status = 'active'
    EXCEPT SELECT contract_id, billing_period FROM invoices
"""

BILLING_BACKFILL = (
    f"SELECT {_QUOTE_COLUMNS} FROM ({_rule_quotes_sql(_BACKFILL_ORDERS)})"
)

REFRESH_DRAFT_INVOICES = f"""
    WITH judged AS (
        SELECT i.*, q.total_kwh AS new_kwh, q.total_amount AS new_amount,
               CASE WHEN i.status != 'draft' THEN 'locked'
                    WHEN reason IS NOT NULL THEN 'rejected'
                    WHEN q.total_kwh = i.total_kwh AND q.total_amount = i.total_amount
                        THEN 'unchanged'
                    ELSE 'updated' END AS action
        FROM invoices i
        JOIN ({_rule_quotes_sql("SELECT DISTINCT contract_id, billing_period FROM invoices")}) q
            USING (contract_id, billing_period))
    SELECT id, contract_id, billing_period,
           IF(action = 'updated', new_kwh, total_kwh) AS total_kwh,
           IF(action = 'updated', new_amount, total_amount) AS total_amount, action
    FROM judged
"""

ADVANCE_INVOICE_STATUSES = """
    SELECT id, contract_id, billing_period, status AS old_status, 'overdue' AS status, issued_at
    FROM invoices
    WHERE status = 'issued' AND total_amount > 0
      AND DATE '2026-03-15' - coalesce(issued_at, created_at)::DATE > 30
    UNION ALL
    SELECT id, contract_id, billing_period, status, 'issued', TIMESTAMP '2026-03-15 12:00:00'
    FROM (FROM invoices QUALIFY count(*) OVER (PARTITION BY contract_id, billing_period) = 1)
    WHERE status = 'draft' AND total_kwh + total_amount IS NOT NULL
      AND regexp_full_match(billing_period, '[0-9]{4}-(0[1-9]|1[0-2])')
      AND billing_period < '2026-03' AND contract_id IN (SELECT id FROM contracts)
"""

UNBILLED_CONTRACTS = f"""
    SELECT u.*, client_id, tariff_id FROM ({_UNBILLED_ORDERS}) u JOIN contracts ON id = contract_id
"""

PERIOD_CONSUMPTION = f"""
    WITH {USAGE}
    SELECT r.*, kwh AS total_kwh
    FROM ({_REQUESTED_ORDERS}) r
    LEFT JOIN usage ON usage.contract_id = r.contract_id AND month_key = billing_period
"""

BILLING_ELIGIBILITY = f"""
    SELECT contract_id, metered AS total_kwh,
           coalesce(nullif(reason, 'AMOUNT_OVERFLOW'), 'ELIGIBLE') AS verdict,
           {_ERROR_CODE} AS error_code
    FROM ({_linear_quotes_sql(_ALL_CONTRACT_ORDERS)})
"""

BILLING_RUN_SUMMARY = f"""
    SELECT coalesce(reason, 'SUCCESS') AS outcome, count(*) AS contract_count,
           min(contract_id) AS first_contract_id, sum(total_kwh)::DECIMAL(22,3) AS total_kwh,
           sum(total_amount)::DECIMAL(20,2) AS total_amount
    FROM ({MONTHLY_BILLING_RUN}) GROUP BY ALL
"""

INVOICE_VARIANT_COMPARISON = f"""
    SELECT contract_id, a.total_amount AS linear_amount, b.total_amount AS legacy_amount,
           c.total_amount AS rules_amount,
           (rules_amount - legacy_amount)::DECIMAL(11,2) AS difference,
           CASE WHEN difference = 0 THEN 'same'
                WHEN difference != 0 THEN 'differs'
                WHEN legacy_amount IS NOT NULL THEN 'legacy_only'
                WHEN rules_amount IS NOT NULL THEN 'rules_only'
                ELSE 'both_reject' END AS verdict
    FROM ({_linear_quotes_sql(_ACTIVE_CONTRACT_ORDERS, "")}) a
    JOIN ({_legacy_quotes_sql(_ACTIVE_CONTRACT_ORDERS)}) b USING (contract_id)
    JOIN ({_rule_quotes_sql(_ACTIVE_CONTRACT_ORDERS)}) c USING (contract_id)
"""
