"""SQL fragments shared by the DuckDB reference queries, which all assume the default ``AS_OF``."""

SPOT_DOCUMENT_PRICES = r"""
    SELECT spot_month,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(text AS DECIMAL(10,6)) END AS avg_price
    FROM (SELECT spot_month, TRY_CAST(body AS JSON) ->> '$.avg_price' AS text FROM spot_documents)
"""

USAGE = """
    usage AS (
        SELECT contract_id, strftime(reading_date, '%Y-%m') AS month_key,
               sum(kwh_consumed)::DECIMAL(22,3) AS kwh, count(*) AS readings
        FROM meter_readings GROUP BY ALL)
"""

PRICING = f"""
    {USAGE},
    spot AS (SELECT spot_month AS month_key, avg_price AS spot FROM ({SPOT_DOCUMENT_PRICES})),
    prices AS (
        SELECT id AS tariff_id, code, price_per_kwh AS price, fixed_monthly AS fee,
               discount_pct AS pct
        FROM tariffs),
    terms AS (
        SELECT c.id AS contract_id, c.status, c.tariff_id, code, price, fee, pct, k.country,
               IF(k.country = 'PT', 0.23, 0.21)::DECIMAL(5,4) AS vat_rate
        FROM contracts c
        LEFT JOIN prices USING (tariff_id)
        LEFT JOIN energy_clients k ON k.id = c.client_id),
    months AS (SELECT * FROM usage JOIN terms USING (contract_id) LEFT JOIN spot USING (month_key))
"""

FAMILY = """CASE WHEN code LIKE 'FIX%' THEN 'fixed'
                 WHEN code LIKE '%INDEX%' THEN 'indexed'
                 WHEN code = 'FLAT_RATE' THEN 'flat' END"""

LEGACY_FAMILY = f"IF(code LIKE '%FIX%', 'fixed', {FAMILY})"

NET = f"""CASE {FAMILY}
    WHEN 'fixed' THEN (kwh * price + fee) * IF(pct > 0, (100 - pct) * 0.01, 1)
    WHEN 'indexed' THEN (kwh * spot + fee) * IF(kwh > 500, 0.95, 1)
    WHEN 'flat' THEN fee END"""

BILLABLE_NET = f"CASE WHEN price IS NOT NULL AND fee IS NOT NULL THEN {NET} END"

SYNC = r"""
    requests AS (
        SELECT DISTINCT request_id, requested_at,
               CASE WHEN json_type(document, '$.contract_id') IN ('BIGINT', 'UBIGINT')
                    THEN nullif(TRY_CAST(document ->> '$.contract_id' AS BIGINT), 0)
               END AS contract_id
        FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM sync_requests)),
    admission AS (
        SELECT r.*, CASE WHEN r.contract_id IS NULL THEN 400
                         WHEN c.id IS NULL THEN 404
                         WHEN k.country IS DISTINCT FROM 'PT' THEN 422
                         ELSE 200 END AS result_code
        FROM requests r
        LEFT JOIN contracts c ON c.id = r.contract_id
        LEFT JOIN energy_clients k ON k.id = c.client_id),
    admitted AS (SELECT * EXCLUDE (result_code) FROM admission WHERE result_code = 200),
    registrations AS (
        SELECT c.id AS contract_id, k.fiscal_id AS nif, cups, street, city, postal_code,
               t.code AS tariff_code, start_date::VARCHAR AS start_date, estimated_annual_kwh
        FROM contracts c
        JOIN energy_clients k ON k.id = c.client_id AND k.country = 'PT'
        LEFT JOIN tariffs t ON t.id = c.tariff_id),
    replies AS (
        SELECT request_id, responded_at, http_status, error,
               IF(error IS NULL AND http_status IN (201, 409), 'success', 'failed') AS verdict,
               coalesce(error IS NOT NULL OR http_status BETWEEN 500 AND 599, false) AS outage,
               CASE WHEN error IS NULL AND http_status = 201 THEN document ->> '$.erse_id'
                    WHEN error IS NULL AND http_status = 409 THEN document ->> '$.existing_id'
               END AS number,
               CASE WHEN error IS NOT NULL THEN 'exception'
                    WHEN json_type(document) IN ('OBJECT', 'ARRAY') THEN 'json'
                    ELSE 'raw_response' END AS kind,
               CASE kind WHEN 'exception' THEN json_object('exception', error)::VARCHAR
                         WHEN 'json' THEN body
                         ELSE json_object('raw_response', coalesce(body, ''))::VARCHAR END AS logged
        FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS document FROM sync_responses)),
    slots AS (
        SELECT to_timestamp(floor(epoch(responded_at) / 300) * 300) AS slot_start,
               count(*) AS replies, count(*) FILTER (verdict = 'success') AS successes,
               count(*) FILTER (outage) AS outage_replies,
               max(responded_at) FILTER (outage) AS last_outage_at
        FROM replies GROUP BY ALL)
"""

STAGED = """
    staged AS (
        SELECT record_id, target_table, received_at,
               CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                    THEN TRY_CAST(body AS JSON) END AS doc
        FROM (SELECT DISTINCT * FROM staged_rows))
"""


def field(name: str) -> str:
    """Return SQL that extracts a staged record's JSON field as text."""
    return f"(doc ->> '$.{name}')"


def has_field(name: str) -> str:
    """Return SQL that checks whether a staged record has the field, even if its value is null."""
    return f"list_contains(json_keys(doc), '{name}')"


def is_plain_decimal(text_expr: str) -> str:
    """Return SQL that checks whether ``text_expr`` is a number with no comma or exponent."""
    return rf"regexp_full_match({text_expr}, '[+-]?(\d+\.?\d*|\.\d+)')"


def typed_field(name: str, sql_type: str) -> str:
    """Return SQL that strictly casts a staged field to ``sql_type``, giving null if malformed."""
    text_expr = field(name)
    patterns = {
        "BIGINT": r"[+-]?\d+",
        "DATE": r"\d{4}-\d\d-\d\d",
        "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d",
    }
    format_check = (
        f"regexp_full_match({text_expr}, '{patterns[sql_type]}')"
        if sql_type in patterns
        else is_plain_decimal(text_expr)
    )
    return f"CASE WHEN {format_check} THEN TRY_CAST({text_expr} AS {sql_type}) END"
