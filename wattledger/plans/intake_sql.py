"""DuckDB reference queries that define the expected output of the ingestion plans."""

from wattledger.plans.common_sql import (
    SPOT_DOCUMENT_PRICES,
    STAGED,
    field,
    has_field,
    typed_field,
)
from wattledger.schemas import DATABASE_TABLES

_CHECKSUM_EXPRESSIONS = {
    "string": "length({})",
    "boolean": "{}::INT",
    "date": "{} - DATE '1970-01-01'",
    "timestamp": "epoch_us({})",
    "timestamp_ntz": "epoch_us({})",
}

LOAD_TABLE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({name} IS NULL) AS null_count,
               coalesce(sum({_CHECKSUM_EXPRESSIONS.get(data_type, "{}").format(name)}), 0)::DECIMAL(38,6)
                   AS control_total
        FROM {table.name}"""
    for table in DATABASE_TABLES
    for name, data_type in table.columns.items()
)

LOAD_TABLE_EXPORTS = (
    f"SELECT unnest(['csv', 'json']) AS file_format, * FROM ({LOAD_TABLE})"
)

LOAD_SPOT_PRICES = (
    f"SELECT *, avg_price IS NOT NULL AS usable FROM ({SPOT_DOCUMENT_PRICES})"
)

STORE_READINGS_BY_MONTH = """
    SELECT strftime(reading_date, '%Y-%m') AS month_key, count(*) AS reading_count,
           count(DISTINCT contract_id) AS contract_count,
           sum(kwh_consumed)::DECIMAL(22,3) AS total_kwh, min(id) AS min_id, max(id) AS max_id
    FROM meter_readings GROUP BY ALL
"""


def _next_id_sql(table: str) -> str:
    return f"""(SELECT coalesce(max(id), 0) FROM {table})
               + row_number() OVER (ORDER BY received_at, record_id)"""


def imported_readings(contracts_table: str) -> str:
    """Return SQL for each staged reading's import outcome, checked against ``contracts_table``."""
    required_fields = ("contract_id", "reading_date", "kwh_consumed", "source")
    return f"""
    WITH {STAGED},
    judged AS (
        SELECT record_id, received_at,
               {typed_field("contract_id", "BIGINT")} AS contract_id,
               {typed_field("reading_date", "DATE")} AS reading_date,
               {typed_field("kwh_consumed", "DECIMAL(12,3)")} AS kwh_consumed,
               {field("source")} AS source,
               IF({has_field("created_at")}, {typed_field("created_at", "TIMESTAMP")},
                  TIMESTAMP '2026-03-15 12:00:00') AS created_at,
               CASE WHEN doc IS NULL THEN 'MALFORMED'
                    WHEN {" OR ".join(f"{field(name)} IS NULL" for name in required_fields)}
                        THEN 'MISSING_VALUE'
                    WHEN contract_id IS NULL OR reading_date IS NULL OR kwh_consumed IS NULL
                         OR source NOT IN ('smart_meter', 'manual', 'estimate')
                         OR ({field("created_at")} IS NOT NULL AND created_at IS NULL)
                        THEN 'BAD_VALUE' END AS fault
        FROM staged WHERE target_table = 'meter_readings'),
    accepted AS (
        SELECT record_id, {_next_id_sql("meter_readings")} AS reading_id,
               contract_id, reading_date, kwh_consumed, source, created_at
        FROM judged WHERE fault IS NULL AND contract_id IN (SELECT id FROM {contracts_table}))
    SELECT record_id,
           coalesce(fault, IF(reading_id IS NULL, 'UNKNOWN_CONTRACT', 'ACCEPTED')) AS outcome,
           accepted.* EXCLUDE (record_id)
    FROM judged LEFT JOIN accepted USING (record_id)
    """


IMPORT_METER_READINGS = imported_readings("contracts")

ASSIGN_IDS = f"""
    SELECT DISTINCT received_at, record_id, reading_id AS id
    FROM ({IMPORT_METER_READINGS}) JOIN staged_rows USING (record_id)
    WHERE outcome = 'ACCEPTED'
"""

IMPORT_CLIENTS = f"""
    WITH {STAGED},
    judged AS (
        SELECT record_id, received_at, {field("fiscal_id")} AS fiscal_id,
               {field("full_name")} AS full_name, {field("email")} AS email,
               {field("country")} AS country,
               CASE WHEN doc IS NULL THEN 'MALFORMED'
                    WHEN fiscal_id IS NULL OR full_name IS NULL OR country IS NULL
                        THEN 'MISSING_VALUE'
                    WHEN length(fiscal_id) > 20 OR length(full_name) > 200
                         OR length(email) > 150 OR length(country) > 2 THEN 'TOO_LONG' END AS fault
        FROM staged WHERE target_table = 'energy_clients'),
    firsts AS (
        SELECT * FROM judged ANTI JOIN energy_clients USING (fiscal_id) WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY fiscal_id ORDER BY received_at, record_id) = 1),
    accepted AS (
        SELECT record_id, {_next_id_sql("energy_clients")} AS client_id,
               fiscal_id, full_name, email, country
        FROM firsts)
    SELECT record_id, coalesce(fault, IF(client_id IS NULL, 'DUPLICATE', 'ACCEPTED')) AS outcome,
           accepted.* EXCLUDE (record_id)
    FROM judged LEFT JOIN accepted USING (record_id)
"""

APPEND_INVOICES = f"""
    WITH {STAGED},
    offered AS (
        SELECT *, {typed_field("contract_id", "BIGINT")} AS contract_id,
               {field("billing_period")} AS billing_period,
               {typed_field("total_kwh", "DECIMAL(12,3)")} AS total_kwh,
               {typed_field("total_amount", "DECIMAL(10,2)")} AS total_amount,
               IF({has_field("status")}, {field("status")}, 'draft') AS status
        FROM staged WHERE target_table = 'invoices'),
    firsts AS (
        SELECT * FROM offered ANTI JOIN invoices USING (contract_id, billing_period)
        WHERE contract_id IN (SELECT id FROM contracts) AND length(billing_period) <= 7
          AND (total_kwh IS NOT NULL OR {field("total_kwh")} IS NULL)
          AND (total_amount IS NOT NULL OR {field("total_amount")} IS NULL)
          AND status IN ('draft', 'issued', 'paid', 'overdue')
        QUALIFY row_number() OVER (
            PARTITION BY contract_id, billing_period ORDER BY received_at, record_id) = 1)
    SELECT {_next_id_sql("invoices")} AS id,
           contract_id, billing_period, total_kwh, total_amount, status, record_id
    FROM firsts
"""

UPSERT_CONTRACTS = f"""
    WITH {STAGED},
    offered AS (
        SELECT *, {typed_field("id", "BIGINT")} AS id,
               {typed_field("client_id", "BIGINT")} AS client_id,
               {typed_field("tariff_id", "BIGINT")} AS tariff_id, {field("cups")} AS cups,
               {typed_field("start_date", "DATE")} AS start_date,
               {typed_field("end_date", "DATE")} AS end_date, {field("status")} AS status
        FROM staged WHERE target_table = 'contracts'),
    winners AS (
        SELECT id, client_id, tariff_id, cups, start_date, end_date, status FROM offered
        WHERE id IS NOT NULL AND client_id IN (SELECT id FROM energy_clients)
          AND tariff_id IN (SELECT id FROM tariffs) AND length(cups) <= 25
          AND start_date IS NOT NULL AND (end_date IS NOT NULL OR {field("end_date")} IS NULL)
          AND status IN ('active', 'cancelled', 'pending')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record_id DESC) = 1),
    stored AS (SELECT id, client_id, tariff_id, cups, start_date, end_date, status FROM contracts),
    changes AS (SELECT * FROM winners EXCEPT SELECT * FROM stored)
    SELECT *, IF(id IN (SELECT id FROM stored), 'updated', 'inserted') AS action FROM changes
    UNION ALL
    SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING (id)
"""

_NOW = "2026-03-15 12:00:00"
_DEFAULTS = [
    ("energy_clients", "created_at", _NOW),
    ("tariffs", "fixed_monthly", "0"),
    ("tariffs", "active", "true"),
    ("contracts", "created_at", _NOW),
    ("meter_readings", "created_at", _NOW),
    ("invoices", "status", "draft"),
    ("invoices", "created_at", _NOW),
    ("sync_log", "status", "pending"),
    ("sync_log", "created_at", _NOW),
]

APPLY_DEFAULTS = f"WITH {STAGED}" + " UNION ALL ".join(
    f"""SELECT record_id, target_table AS table_name, '{name}' AS column_name,
               IF({has_field(name)}, {field(name)}, '{default}') AS column_value,
               NOT {has_field(name)} AS defaulted
        FROM staged WHERE target_table = '{table}' AND doc IS NOT NULL"""
    for table, name, default in _DEFAULTS
)
