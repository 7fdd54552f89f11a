"""DuckDB reference queries that define the expected output of the metering plans."""

REPEATED_READINGS = """
    WITH compared AS (
        SELECT *,
               nullif(min(id) OVER (
                   PARTITION BY contract_id, reading_date, kwh_consumed, source), id) AS original,
               min(id) FILTER (source IN ('smart_meter', 'manual')) OVER (
                   PARTITION BY contract_id, reading_date) AS measured
        FROM meter_readings)
    SELECT id AS reading_id, contract_id, reading_date, kwh_consumed,
           IF(original IS NULL, 'replaced_estimate', 'repeat') AS finding,
           coalesce(original, measured) AS other_id
    FROM compared WHERE original IS NOT NULL OR (source = 'estimate' AND measured IS NOT NULL)
"""

READING_GAPS = """
    WITH days AS (
        SELECT contract_id, reading_date AS last_date,
               lead(reading_date) OVER (PARTITION BY contract_id ORDER BY reading_date) AS next_date
        FROM meter_readings
        WHERE reading_date <= '2026-03-15'
          AND contract_id IN (SELECT id FROM contracts WHERE status = 'active')
        GROUP BY contract_id, reading_date),
    usual AS (
        SELECT contract_id,
               list_sort(list(next_date - last_date))[(count(*) + 1) // 2]::INT AS usual_days
        FROM days WHERE next_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 3)
    SELECT days.*, (coalesce(next_date, DATE '2026-03-15') - last_date)::INT AS gap_days, usual_days
    FROM days JOIN usual USING (contract_id) WHERE gap_days > 7 AND gap_days > 2 * usual_days
"""

READINGS_OUTSIDE_CONTRACT = """
    SELECT r.id AS reading_id, contract_id, reading_date, kwh_consumed,
           IF(reading_date < own.start_date, 'before_start', 'after_end') AS side,
           (SELECT c.id FROM contracts c
            WHERE c.cups = own.cups AND c.cups != '' AND c.start_date <= reading_date
              AND coalesce(c.end_date >= reading_date, true)
            ORDER BY c.start_date DESC, c.id DESC LIMIT 1) AS covering_contract_id
    FROM meter_readings r JOIN contracts own ON own.id = contract_id
    WHERE reading_date NOT BETWEEN own.start_date AND coalesce(own.end_date, DATE 'infinity')
"""

CORRECT_METER_READINGS = f"""
    WITH measured AS (FROM meter_readings WHERE kwh_consumed != 999999999.999),
    placed AS (
        SELECT m.* REPLACE (coalesce(covering_contract_id, m.contract_id) AS contract_id),
               covering_contract_id
        FROM measured m LEFT JOIN ({READINGS_OUTSIDE_CONTRACT}) ON reading_id = id),
    several_meters AS (
        SELECT contract_id, reading_date FROM placed WHERE source = 'smart_meter'
        GROUP BY ALL HAVING count(DISTINCT kwh_consumed) > 1),
    repeats AS (WITH meter_readings AS (FROM placed) FROM ({REPEATED_READINGS})),
    clean AS (
        FROM placed WHERE id NOT IN (
            SELECT reading_id
            FROM repeats ANTI JOIN several_meters USING (contract_id, reading_date))),
    earlier AS (
        SELECT contract_id, strftime(reading_date, '%Y-%m') AS month_key, count(*) AS readings,
               sum(kwh_consumed) AS kwh,
               sum(kwh_consumed) FILTER (id NOT IN (SELECT id FROM clean)) AS removed
        FROM meter_readings GROUP BY ALL),
    later AS (
        SELECT contract_id, strftime(reading_date, '%Y-%m') AS month_key, count(*) AS readings,
               sum(kwh_consumed) AS kwh, count(covering_contract_id) AS moved
        FROM clean GROUP BY ALL)
    SELECT contract_id, month_key, coalesce(earlier.readings, 0) AS raw_count,
           coalesce(earlier.kwh, 0)::DECIMAL(22,3) AS raw_kwh,
           coalesce(later.readings, 0) AS clean_count,
           coalesce(later.kwh, 0)::DECIMAL(22,3) AS clean_kwh, coalesce(moved, 0) AS moved_in,
           coalesce(removed, 0)::DECIMAL(22,3) AS removed_kwh
    FROM earlier FULL JOIN later USING (contract_id, month_key)
"""

READING_OUTLIERS = """
    WITH spans AS (
        SELECT contract_id, reading_date, reading_date - lag(reading_date) OVER (
                   PARTITION BY contract_id ORDER BY reading_date) AS days
        FROM meter_readings GROUP BY contract_id, reading_date),
    rates AS (
        SELECT id AS reading_id, contract_id,
               (sign(kwh_consumed) * (((2000 * abs(kwh_consumed))::BIGINT + days) // (2 * days))
                   * 0.001)::DECIMAL(12,3) AS daily_kwh
        FROM meter_readings JOIN spans USING (contract_id, reading_date) WHERE days IS NOT NULL),
    medians AS (
        SELECT contract_id, list_sort(list(daily_kwh))[(count(*) + 1) // 2] AS median_kwh
        FROM rates GROUP BY ALL HAVING count(*) >= 8),
    spreads AS (
        SELECT contract_id, median_kwh,
               list_sort(list(abs(daily_kwh - median_kwh)))[(count(*) + 1) // 2] AS spread_kwh
        FROM rates JOIN medians USING (contract_id) GROUP BY ALL)
    SELECT rates.*, median_kwh, spread_kwh, IF(daily_kwh > median_kwh, 'high', 'low') AS direction
    FROM rates JOIN spreads USING (contract_id) WHERE abs(daily_kwh - median_kwh) > 10 * spread_kwh
"""

READING_SOURCE_MIX = """
    WITH tidied AS (
        SELECT * REPLACE (lower(trim(source, ' ')) AS source),
               strftime(reading_date, '%Y-%m') AS month_key
        FROM meter_readings)
    SELECT month_key, source, count(*) AS reading_count,
           sum(kwh_consumed)::DECIMAL(22,3) AS total_kwh,
           count(*) / sum(count(*)) OVER (PARTITION BY month_key) AS month_share,
           count(*) FILTER (created_at > last_day(reading_date) + INTERVAL 27 HOUR)
               AS missed_billing,
           avg(created_at::DATE - reading_date) AS mean_lag_days
    FROM tidied GROUP BY month_key, source
"""
