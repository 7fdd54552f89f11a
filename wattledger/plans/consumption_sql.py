"""DuckDB reference queries that define the expected output of the consumption plans."""

from wattledger.plans.common_sql import USAGE

_THIS_YEAR = """
    FROM contracts c
    JOIN energy_clients k ON k.id = c.client_id
    JOIN tariffs t ON t.id = c.tariff_id
    LEFT JOIN (FROM usage WHERE month_key LIKE '2026-%') ON contract_id = c.id
    WHERE status = 'active'
"""

YEARLY_CONSUMPTION_BY_CONTRACT = f"""
    WITH {USAGE}
    SELECT c.id AS contract_id, full_name, code, sum(kwh)::DECIMAL(22,3) AS total_kwh {_THIS_YEAR}
    GROUP BY ALL ORDER BY total_kwh DESC NULLS LAST, full_name, code, c.id
"""

YEARLY_CONSUMPTION = f"""
    SELECT full_name, code, sum(total_kwh)::DECIMAL(22,3) AS total_kwh
    FROM ({YEARLY_CONSUMPTION_BY_CONTRACT}) GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1, 2
"""

COUNTRY_CONSUMPTION = """
    WITH totals AS (
        SELECT country, count(DISTINCT c.id) AS total_active_contracts,
               (sum(kwh_consumed) * 1000000)::HUGEINT AS millionths,
               count(DISTINCT (c.id, last_day(reading_date))) FILTER (r.id IS NOT NULL) AS n
        FROM contracts c
        JOIN energy_clients k ON k.id = c.client_id
        LEFT JOIN meter_readings r ON contract_id = c.id AND reading_date > DATE '2025-09-15'
        WHERE status = 'active' AND country IN ('ES', 'PT') GROUP BY ALL)
    SELECT country, total_active_contracts,
           ((sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::DECIMAL(25,0)
               * 0.000001)::DECIMAL(25,6) AS avg_monthly_consumption
    FROM totals
"""

MONTHLY_USAGE = f"""
    WITH {USAGE}
    SELECT contract_id, month_key, kwh AS total_month_kwh, readings AS reading_count FROM usage
"""

MERGE_MONTHLY_USAGE = """
    SELECT contract_id, strftime(reading_date, '%Y-%m') AS month_key,
           sum(kwh_consumed)::DECIMAL(22,3) AS total_kwh, count(*) AS reading_count,
           sum(IF(is_new, kwh_consumed, 0))::DECIMAL(22,3) AS added_kwh,
           CASE WHEN bool_and(is_new) THEN 'inserted'
                WHEN bool_or(is_new) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT *, coalesce(created_at >= '2026-02-01', false) AS is_new FROM meter_readings)
    GROUP BY ALL
"""

CONSUMPTION_TREND = f"""
    WITH {USAGE},
    pairs AS (
        SELECT u.*, o.kwh AS other_kwh,
               datediff('month', (o.month_key || '-01')::DATE, (u.month_key || '-01')::DATE) AS back
        FROM usage u JOIN usage o USING (contract_id))
    SELECT contract_id, month_key, kwh AS total_kwh,
           max(other_kwh) FILTER (back = 1) AS previous_month_kwh,
           max(other_kwh) FILTER (back = 12) AS previous_year_kwh,
           (sum(other_kwh) FILTER (back BETWEEN 0 AND 11))::DECIMAL(22,3) AS trailing_kwh,
           count(*) FILTER (back BETWEEN 0 AND 11) AS trailing_months,
           CASE WHEN previous_year_kwh > 0
                THEN (kwh - previous_year_kwh)::DOUBLE / previous_year_kwh END AS year_change
    FROM pairs GROUP BY contract_id, month_key, kwh
"""

TOP_CONSUMERS = f"""
    WITH {USAGE},
    clients AS (
        SELECT country, month_key, client_id, sum(kwh)::DECIMAL(22,3) AS total_kwh,
               count(*) AS contract_count
        FROM usage JOIN contracts c ON c.id = contract_id JOIN energy_clients k ON k.id = client_id
        GROUP BY ALL)
    SELECT country, month_key,
           (row_number() OVER (market ORDER BY total_kwh DESC, client_id))::INT AS place,
           client_id, total_kwh, contract_count,
           CASE WHEN sum(total_kwh) OVER market > 0
                THEN total_kwh::DOUBLE / sum(total_kwh) OVER market END AS share
    FROM clients WINDOW market AS (PARTITION BY country, month_key) QUALIFY place <= 10
"""

DAILY_PORTFOLIO_LOAD = """
    WITH spans AS (
        SELECT contract_id, reading_date, sum(kwh_consumed) AS kwh,
               coalesce(reading_date - lag(reading_date) OVER (
                   PARTITION BY contract_id ORDER BY reading_date), 1) AS days
        FROM meter_readings GROUP BY contract_id, reading_date),
    shares AS (
        SELECT contract_id, kwh::DOUBLE / days AS kwh,
               reading_date - unnest(range(days))::INT AS load_date
        FROM spans)
    SELECT country, load_date, fsum(kwh) AS load_kwh, count(*) AS contract_count
    FROM shares JOIN contracts c ON c.id = contract_id JOIN energy_clients k ON k.id = client_id
    WHERE year(load_date) = 2025 GROUP BY ALL
"""

ANNUAL_ESTIMATE_REVIEW = f"""
    WITH {USAGE}
    SELECT id AS contract_id, estimated_annual_kwh, sum(kwh)::DECIMAL(22,3) AS measured_kwh,
           count(kwh) AS months_read,
           CASE WHEN months_read < 6 THEN 'too_few_readings'
                WHEN estimated_annual_kwh IS NULL OR estimated_annual_kwh <= 0 THEN 'no_estimate'
                WHEN 4 * measured_kwh > 5 * estimated_annual_kwh THEN 'estimate_low'
                WHEN 4 * measured_kwh < 3 * estimated_annual_kwh THEN 'estimate_high'
                ELSE 'plausible' END AS verdict
    FROM contracts
    LEFT JOIN usage ON usage.contract_id = id AND month_key BETWEEN '2025-03' AND '2026-02'
    WHERE status = 'active' AND start_date <= '2025-03-01' GROUP BY id, estimated_annual_kwh
"""
