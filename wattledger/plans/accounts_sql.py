"""DuckDB reference queries for the invoice, receivables and contract plans."""

from wattledger.plans.common_sql import USAGE

_CLIENT_CONTRACTS = """
    SELECT client_id, full_name, fiscal_id, c.id IN (SELECT contract_id FROM invoices) AS invoiced
    FROM contracts c JOIN energy_clients k ON k.id = client_id
"""

CLIENTS_WITH_UNINVOICED_CONTRACTS = f"""
    SELECT full_name, fiscal_id, count(*) AS contract_count
    FROM ({_CLIENT_CONTRACTS}) WHERE NOT invoiced GROUP BY ALL
"""

CLIENTS_NEVER_INVOICED = f"""
    SELECT client_id, full_name, fiscal_id, count(*) AS contract_count
    FROM ({_CLIENT_CONTRACTS}) GROUP BY ALL HAVING NOT bool_or(invoiced)
"""

_PAID_AMOUNT = "coalesce(sum(total_amount) FILTER (status = 'paid'), 0)::DECIMAL(20,2) AS paid_amount"

REVENUE_ROLLUP = f"""
    WITH sent AS (
        SELECT i.*, coalesce(k.country, 'UNKNOWN') AS land, coalesce(t.code, 'UNKNOWN') AS code
        FROM invoices i
        LEFT JOIN contracts c ON c.id = contract_id
        LEFT JOIN energy_clients k ON k.id = client_id
        LEFT JOIN tariffs t ON t.id = tariff_id
        WHERE i.status IN ('issued', 'paid', 'overdue'))
    SELECT (3 - bit_count(grouping(land, billing_period, code)))::INT AS depth,
           coalesce(land, 'ALL') AS country, coalesce(billing_period, 'ALL') AS billing_period,
           coalesce(code, 'ALL') AS tariff_code, count(*) AS invoice_count,
           count(DISTINCT contract_id) AS contract_count,
           coalesce(sum(total_kwh), 0)::DECIMAL(22,3) AS total_kwh,
           coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS total_amount, {_PAID_AMOUNT}
    FROM sent GROUP BY ROLLUP (land, sent.billing_period, code)
"""


def _aging_bucket_sql(predicate: str, alias: str) -> str:
    return (
        f"coalesce(sum(total_amount) FILTER ({predicate}), 0)::DECIMAL(20,2) AS {alias}"
    )


RECEIVABLES_AGING = f"""
    SELECT client_id, count(*) AS open_invoices, {_aging_bucket_sql("age < 31", "amount_0_30")},
           {_aging_bucket_sql("age > 30 AND age < 61", "amount_31_60")},
           {_aging_bucket_sql("age > 60 AND age < 91", "amount_61_90")}, {_aging_bucket_sql("age > 90", "amount_over_90")},
           {_aging_bucket_sql("age IS NULL", "amount_undated")}, {_aging_bucket_sql("true", "open_amount")},
           max(age)::INT AS oldest_days
    FROM (SELECT *, DATE '2026-03-15' - coalesce(issued_at, created_at)::DATE AS age
          FROM invoices WHERE status IN ('issued', 'overdue'))
    JOIN contracts c ON c.id = contract_id GROUP BY ALL
"""

CLIENT_STATEMENT = f"""
    WITH lines AS (
        SELECT client_id, billing_period, fiscal_id, count(DISTINCT contract_id) AS contract_count,
               coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS invoiced_amount, {_PAID_AMOUNT}
        FROM invoices
        JOIN (SELECT id AS contract_id, client_id FROM contracts) USING (contract_id)
        JOIN energy_clients k ON k.id = client_id
        WHERE status IN ('issued', 'paid', 'overdue') GROUP BY ALL)
    SELECT *, (sum(invoiced_amount - paid_amount) OVER (
                  PARTITION BY client_id ORDER BY billing_period))::DECIMAL(22,2) AS balance
    FROM lines
"""

LINKED_CLIENT_GROUPS = """
    WITH RECURSIVE shares AS (
        SELECT id, 'email ' || lower(trim(email)) AS thing FROM energy_clients
        WHERE trim(email) != ''
        UNION
        SELECT client_id, 'cups ' || cups FROM contracts
        WHERE cups != '' AND client_id IN (SELECT id FROM energy_clients)),
    reach(client_id, other) AS (
        SELECT id, id FROM energy_clients
        UNION
        SELECT b.id, other FROM reach JOIN shares a ON a.id = client_id
        JOIN shares b ON b.thing = a.thing AND b.id > other),
    members AS (SELECT client_id, min(other) AS group_id FROM reach GROUP BY ALL),
    debts AS (
        SELECT client_id, sum(total_amount) AS debt
        FROM invoices i JOIN contracts c ON c.id = contract_id
        WHERE i.status = 'overdue' GROUP BY ALL)
    SELECT client_id, group_id, count(*) OVER whole AS group_size,
           coalesce(sum(debt) OVER whole, 0)::DECIMAL(20,2) AS group_overdue
    FROM members LEFT JOIN debts USING (client_id) WINDOW whole AS (PARTITION BY group_id)
"""

INVOICE_RECONCILIATION = f"""
    WITH {USAGE},
    billed AS (
        SELECT contract_id, billing_period AS month_key, count(*) AS n,
               sum(total_kwh)::DECIMAL(22,3) AS billed_kwh
        FROM invoices GROUP BY ALL)
    SELECT contract_id, month_key AS billing_period, coalesce(n, 0) AS invoice_count, billed_kwh,
           kwh AS metered_kwh, (billed_kwh - kwh)::DECIMAL(23,3) AS difference_kwh,
           CASE WHEN n IS NULL THEN 'unbilled'
                WHEN n > 1 THEN 'billed_twice'
                WHEN kwh IS NULL THEN 'unmetered'
                WHEN billed_kwh IS NULL THEN 'no_total'
                WHEN 20 * abs(difference_kwh) <= abs(kwh) THEN 'agrees'
                WHEN billed_kwh > kwh THEN 'overbilled'
                ELSE 'underbilled' END AS finding
    FROM billed FULL JOIN usage USING (contract_id, month_key)
"""

LATE_READING_ADJUSTMENTS = """
    WITH pairs AS (
        SELECT i.id AS invoice_id, i.contract_id, billing_period, kwh_consumed, price_per_kwh,
               coalesce(r.created_at > i.created_at, false) AS late
        FROM invoices i
        JOIN meter_readings r
          ON r.contract_id = i.contract_id AND strftime(reading_date, '%Y-%m') = billing_period
        LEFT JOIN contracts c ON c.id = i.contract_id
        LEFT JOIN tariffs t ON t.id = tariff_id)
    SELECT invoice_id, contract_id, billing_period, count(*) FILTER (late) AS late_readings,
           sum(IF(late, kwh_consumed, 0))::DECIMAL(22,3) AS late_kwh,
           sum(IF(late, 0, kwh_consumed))::DECIMAL(22,3) AS known_kwh,
           round(late_kwh * any_value(price_per_kwh), 2)::DECIMAL(20,2) AS late_value
    FROM pairs GROUP BY 1, 2, 3 HAVING bool_or(late)
"""

FEES_FOR_UNSUPPLIED_DAYS = """
    WITH months AS (
        SELECT *, TRY_CAST(billing_period || '-01' AS DATE) AS first_day FROM invoices
        WHERE regexp_full_match(billing_period, '[0-9]{4}-[0-9]{2}')),
    counted AS (
        SELECT d.id AS invoice_id, contract_id, billing_period,
               (100 * fixed_monthly)::BIGINT AS fee, count(*) AS days,
               count(*) FILTER (day >= start_date AND coalesce(day <= end_date, true)) AS supplied
        FROM (SELECT *, unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))
                  AS day FROM months) d
        JOIN contracts c ON c.id = contract_id LEFT JOIN tariffs t ON t.id = tariff_id
        GROUP BY ALL)
    SELECT invoice_id, contract_id, billing_period, supplied::INT AS supplied_days,
           (sign(fee) * ((2 * abs(fee) * (days - supplied) + days) // (2 * days))
               * 0.01)::DECIMAL(10,2) AS unearned_fee
    FROM counted WHERE supplied < days
"""

OVERLAPPING_CONTRACTS = """
    SELECT a.id AS contract_id, a.cups, count(*) AS overlap_count, min(b.id) AS first_other_id,
           min(greatest(a.start_date, b.start_date)) AS first_shared_date,
           bool_or(a.client_id != b.client_id) AS other_client
    FROM contracts a JOIN contracts b ON a.cups = b.cups AND a.id != b.id
    WHERE a.cups != ''
      AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date, DATE 'infinity')
    GROUP BY ALL
"""

TARIFF_SWITCHES = """
    WITH moves AS (
        SELECT c AS earlier, lead(c) OVER (PARTITION BY cups ORDER BY start_date, id) AS later
        FROM contracts c WHERE cups != '')
    SELECT earlier.tariff_id AS from_tariff_id, later.tariff_id AS to_tariff_id,
           a.code AS from_code, b.code AS to_code, count(*) AS move_count,
           count(*) FILTER (earlier.client_id = later.client_id) AS same_client_moves,
           sum(IF(later.start_date > earlier.end_date,
                  later.start_date - earlier.end_date - 1, 0))::BIGINT AS idle_days
    FROM moves
    LEFT JOIN tariffs a ON a.id = earlier.tariff_id
    LEFT JOIN tariffs b ON b.id = later.tariff_id
    WHERE later IS NOT NULL GROUP BY ALL
"""

PORTFOLIO_MOVEMENT = """
    WITH contract_months AS (
        SELECT *, unnest(generate_series(
                      DATE '2024-09-01', DATE '2026-02-01', INTERVAL 1 MONTH))::DATE AS month
        FROM contracts WHERE status != 'pending' AND coalesce(end_date >= start_date, true))
    SELECT tariff_id, strftime(month, '%Y-%m') AS month_key,
           count(*) FILTER (start_date < month AND coalesce(end_date >= month, true)) AS opening,
           count(*) FILTER (last_day(start_date) = last_day(month)) AS started,
           count(*) FILTER (last_day(end_date) = last_day(month)) AS ended,
           opening + started - ended AS closing, ended / nullif(opening, 0) AS churn_rate
    FROM contract_months GROUP BY 1, 2
"""
