"""DuckDB reference queries that compute the streaming plans' final results from full tables."""

from wattledger.plans.billing_sql import RULE_INVOICES
from wattledger.plans.common_sql import SYNC

# Draft invoice ids are omitted because they depend on the micro-batch each request arrives in.
QUEUED_INVOICES_WITHOUT_IDS = f"""
    SELECT contract_id, billing_period, total_kwh, total_amount, 'draft' AS status
    FROM ({RULE_INVOICES}) WHERE appended
"""

STREAM_SYNC_REQUESTS = f"""
    WITH {SYNC}
    SELECT request_id, contract_id, result_code, nif, cups, tariff_code
    FROM admission LEFT JOIN registrations USING (contract_id)
"""

COLLAPSE_REPEAT_REQUESTS = f"""
    WITH {SYNC},
    marked AS (
        SELECT *, coalesce(requested_at - lag(requested_at) OVER (
                      PARTITION BY contract_id ORDER BY requested_at, request_id)
                      > INTERVAL 60 SECOND, true) AS opens
        FROM requests WHERE contract_id IS NOT NULL),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (
                      PARTITION BY contract_id ORDER BY requested_at, request_id) AS burst
        FROM marked)
    SELECT max(request_id) FILTER (opens) AS request_id, contract_id, min(requested_at) AS first_at,
           max(requested_at) AS last_at, count(*) AS request_count
    FROM numbered GROUP BY contract_id, burst
"""

STREAM_SYNC_OUTCOMES = f"""
    WITH {SYNC}
    SELECT a.request_id, contract_id, coalesce(verdict, 'timed_out') AS outcome, http_status,
           epoch_us(responded_at) - epoch_us(requested_at) AS latency_micros
    FROM admitted a
    LEFT JOIN replies r ON r.request_id = a.request_id AND responded_at
        BETWEEN requested_at - INTERVAL 5 MINUTE AND requested_at + INTERVAL 5 MINUTE
"""

STREAM_SYNC_ERROR_RATE = f"""
    WITH {SYNC}
    SELECT slot_start, replies, successes, outage_replies,
           outage_replies >= 2 AND outage_replies > replies / 2 AS pause_queue
    FROM slots
"""

STREAM_MONTHLY_USAGE = """
    SELECT contract_id, strftime(reading_date, '%Y-%m') AS month_key,
           sum(kwh_consumed)::DECIMAL(22,3) AS total_kwh, count(*) AS reading_count,
           sum(IF(source = 'estimate', kwh_consumed, 0))::DECIMAL(22,3) AS estimated_kwh,
           max(reading_date) AS last_reading_date,
           last(kwh_consumed ORDER BY reading_date, id) AS last_kwh
    FROM meter_readings GROUP BY ALL
"""

STREAM_DISCOUNT_ALERTS = """
    WITH running AS (
        SELECT contract_id, strftime(reading_date, '%Y-%m') AS month_key, reading_date,
               (sum(kwh_consumed) OVER (month ORDER BY reading_date))::DECIMAL(22,3) AS so_far,
               (sum(kwh_consumed) OVER month)::DECIMAL(22,3) AS month_kwh
        FROM meter_readings JOIN contracts c ON c.id = contract_id
        JOIN tariffs t ON t.id = tariff_id
        WHERE status = 'active' AND code LIKE '%INDEX%' AND code NOT LIKE 'FIX%'
        WINDOW month AS (PARTITION BY contract_id, last_day(reading_date)))
    SELECT contract_id, month_key, min(reading_date) AS crossed_on,
           arg_min(so_far, reading_date) AS kwh_at_crossing, month_kwh,
           month_kwh > 500 AS discount_earned
    FROM running WHERE so_far > 500 GROUP BY ALL
"""
