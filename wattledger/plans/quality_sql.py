"""DuckDB reference queries for the data quality checks, using one row per checked value."""

from wattledger.plans.common_sql import STAGED, field, has_field, is_plain_decimal


def _values(table: str, column: str) -> str:
    return f"""(
        SELECT 'stored' AS origin, id AS row_id, {column}::VARCHAR AS text, true AS given
        FROM {table}
        UNION ALL
        SELECT 'staged', record_id, {field(column)}, {has_field(column)}
        FROM staged WHERE target_table = '{table}' AND doc IS NOT NULL)"""


def _violations_sql(
    rule: str, conditions: dict[str, str], extra_columns: str = ""
) -> str:
    """Build a query for values matching the violation condition for their ``table.column``."""
    selects = []
    for qualified_name, condition in conditions.items():
        table, column = qualified_name.split(".")
        selects.append(f"""SELECT origin, '{table}' AS table_name, '{rule}' AS rule,
                       '{column}' AS column_name, row_id {extra_columns}
                FROM {_values(table, column)} WHERE {condition}""")
    return " UNION ALL ".join(selects)


_REQUIRED_COLUMNS = """
    energy_clients.fiscal_id energy_clients.full_name energy_clients.country
    tariffs.code tariffs.price_per_kwh tariffs.country
    contracts.client_id contracts.tariff_id contracts.cups contracts.start_date contracts.status
    meter_readings.contract_id meter_readings.reading_date meter_readings.kwh_consumed
    meter_readings.source invoices.contract_id invoices.billing_period sync_log.contract_id
""".split()
_NOT_NULL_IF_PRESENT_COLUMNS = (
    "tariffs.fixed_monthly tariffs.active invoices.status sync_log.status".split()
)

_MAX_LENGTHS = {
    "energy_clients.fiscal_id": 20,
    "energy_clients.full_name": 200,
    "energy_clients.email": 150,
    "energy_clients.country": 2,
    "tariffs.code": 20,
    "tariffs.description": 200,
    "tariffs.country": 2,
    "contracts.cups": 25,
    "contracts.status": 20,
    "meter_readings.source": 20,
    "invoices.billing_period": 7,
    "invoices.status": 20,
    "sync_log.external_id": 50,
    "sync_log.status": 20,
}

_DECIMAL_PRECISION_SCALE = {
    "tariffs.price_per_kwh": "10,6",
    "tariffs.fixed_monthly": "10,2",
    "meter_readings.kwh_consumed": "12,3",
    "invoices.total_kwh": "12,3",
    "invoices.total_amount": "10,2",
}
_OVERFLOW_CONDITIONS = {
    name: f"{is_plain_decimal('text')} AND TRY_CAST(text AS DECIMAL({precision_scale})) IS NULL"
    for name, precision_scale in _DECIMAL_PRECISION_SCALE.items()
}

CHECK_COLUMNS = f"""
    WITH {STAGED}
    {_violations_sql("required", dict.fromkeys(_REQUIRED_COLUMNS, "text IS NULL"))}
    UNION ALL {_violations_sql("required", dict.fromkeys(_NOT_NULL_IF_PRESENT_COLUMNS, "text IS NULL AND given"))}
    UNION ALL {_violations_sql("too_long", {name: f"length(text) > {n}" for name, n in _MAX_LENGTHS.items()})}
    UNION ALL {_violations_sql("overflow", _OVERFLOW_CONDITIONS)}
"""

_DOMAIN_VIOLATION_CONDITIONS = {
    "contracts.status": "text NOT IN ('active', 'cancelled', 'pending')",
    "meter_readings.source": "text NOT IN ('smart_meter', 'manual', 'estimate')",
    "invoices.status": "text NOT IN ('draft', 'issued', 'paid', 'overdue')",
    "sync_log.status": "text NOT IN ('pending', 'success', 'failed')",
}

CHECK_DOMAINS = f"WITH {STAGED} {_violations_sql('domain', _DOMAIN_VIOLATION_CONDITIONS, ', text AS found_value')}"

_PARSED_ID = (
    r"CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN TRY_CAST(text AS BIGINT) END"
)
_PARENT_TABLES = {
    "contracts.client_id": "energy_clients",
    "contracts.tariff_id": "tariffs",
    "meter_readings.contract_id": "contracts",
    "invoices.contract_id": "contracts",
    "sync_log.contract_id": "contracts",
}
_ORPHAN_CONDITIONS = {
    name: f"{_PARSED_ID} IS NOT NULL AND {_PARSED_ID} NOT IN (SELECT id FROM {parent})"
    for name, parent in _PARENT_TABLES.items()
}

CHECK_REFERENCES = f"WITH {STAGED} {_violations_sql('reference', _ORPHAN_CONDITIONS, f', {_PARSED_ID} AS missing_id')}"

_STORED_IDS = " UNION ALL ".join(
    f"SELECT 'stored', '{table}', 'id', id, id::VARCHAR, '' FROM {table}"
    for table in "energy_clients tariffs contracts meter_readings invoices sync_log".split()
)

CHECK_UNIQUE = f"""
    WITH {STAGED},
    keyed(origin, table_name, column_name, row_id, first_part, second_part) AS (
        SELECT origin, 'energy_clients', 'fiscal_id', row_id, text, ''
        FROM {_values("energy_clients", "fiscal_id")}
        UNION ALL
        SELECT origin, 'tariffs', 'code', row_id, text, '' FROM {_values("tariffs", "code")}
        UNION ALL
        SELECT origin, 'invoices', 'contract_id,billing_period', row_id, a.text, b.text
        FROM {_values("invoices", "contract_id")} a
        JOIN {_values("invoices", "billing_period")} b USING (origin, row_id)
        UNION ALL {_STORED_IDS})
    SELECT origin, table_name, 'unique' AS rule, column_name, row_id,
           count(*) OVER (PARTITION BY table_name, column_name, first_part, second_part)
               AS sharing_rows
    FROM keyed WHERE first_part IS NOT NULL AND second_part IS NOT NULL QUALIFY sharing_rows > 1
"""


def _judged(table: str, unique_key: str = "id") -> str:
    """Build the ``<table>_judged`` CTE with each row's ``id``, ``fault`` and ``new_value``."""

    def get_table_rules(rules: dict) -> dict:
        return {
            name.split(".")[1]: v
            for name, v in rules.items()
            if name.split(".")[0] == table
        }

    required_columns = get_table_rules(
        dict.fromkeys(_REQUIRED_COLUMNS + _NOT_NULL_IF_PRESENT_COLUMNS)
    )
    column_violations = [f"{name} IS NULL" for name in required_columns]
    column_violations += [
        f"length({name}) > {max_length}"
        for name, max_length in get_table_rules(_MAX_LENGTHS).items()
    ]
    source_sql = f"SELECT *, NULL::VARCHAR AS new_value FROM {table}"
    domain_violation = "false"
    for name, condition in get_table_rules(_DOMAIN_VIOLATION_CONDITIONS).items():
        normalised = f"lower(trim({name}, ' '))"
        domain_violation = condition.replace("text", name)
        source_sql = f"SELECT * REPLACE ({normalised} AS {name}), nullif({normalised}, {name}) new_value FROM {table}"
    foreign_key_cases = [
        f"WHEN {name} NOT IN (SELECT id FROM {parent}_judged WHERE {parent_filter}) THEN '{error_code}'"
        for error_code, parent_filter in (
            ("NO_PARENT", "true"),
            ("PARENT_QUARANTINED", "fault IS NULL"),
        )
        for name, parent in get_table_rules(_PARENT_TABLES).items()
    ]
    return f"""{table}_judged AS (
        SELECT '{table}' AS table_name, id, new_value,
               IF(flaw IS NULL AND id > min(id) OVER (PARTITION BY flaw, {unique_key}),
                  'DUPLICATE', flaw) AS fault
        FROM (SELECT *, CASE WHEN {" OR ".join(column_violations)} THEN 'BAD_COLUMN'
                             WHEN {domain_violation} THEN 'BAD_DOMAIN' {" ".join(foreign_key_cases)} END AS flaw
              FROM ({source_sql})))"""


PUBLISH_VALID_TABLES = f"""
    WITH {_judged("energy_clients", "fiscal_id")}, {_judged("tariffs", "code")},
         {_judged("contracts")}, {_judged("meter_readings")},
         {_judged("invoices", "contract_id, billing_period")}, {_judged("sync_log")}
    SELECT table_name, id AS row_id, coalesce(fault, 'REPAIRED') AS outcome,
           IF(fault IS NULL, new_value, NULL) AS new_value
    FROM (FROM energy_clients_judged UNION ALL FROM tariffs_judged UNION ALL FROM contracts_judged
          UNION ALL FROM meter_readings_judged UNION ALL FROM invoices_judged
          UNION ALL FROM sync_log_judged)
    WHERE coalesce(fault, new_value) IS NOT NULL
"""
