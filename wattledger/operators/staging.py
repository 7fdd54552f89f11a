"""Validation of staged records: raw JSON rows waiting to be loaded into a target table.

Values are parsed from their text, whether or not they are quoted. Validation adds typed columns
and an ``outcome``, which is ``ACCEPTED`` or the first rule violated. Bad records never raise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    create_map,
    expr,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    max_by,
    struct,
    when,
)

from wattledger.constraints import CONSTRAINTS, get_column_defaults
from wattledger.functions.choice import first_match
from wattledger.functions.json_text import prevent_inlining, parse_object_fields
from wattledger.functions.text import parse_as
from wattledger.operators.joins import anti_join
from wattledger.schemas import CLIENTS, CONTRACTS, INVOICES, READINGS, Table
from wattledger.sources.tables import Tables

ARRIVAL_ORDER = ["received_at", "record_id"]
IS_ACCEPTED = "outcome = 'ACCEPTED'"

# The contract columns that a staged record overwrites on upsert.
CONTRACT_VALUE_COLUMNS = (
    "client_id",
    "tariff_id",
    "cups",
    "start_date",
    "end_date",
    "status",
)

# The columns that determine whether a record is accepted. Others become null if unparseable.
_CHECKED_COLUMNS = {
    CLIENTS: ("fiscal_id", "full_name", "email", "country"),
    CONTRACTS: ("id", *CONTRACT_VALUE_COLUMNS),
    READINGS: ("contract_id", "reading_date", "kwh_consumed", "source", "created_at"),
    INVOICES: ("contract_id", "billing_period", "total_kwh", "total_amount", "status"),
}


def with_fields(staged: DataFrame) -> DataFrame:
    """Add ``fields``, the body parsed as a string map, or null if it is not a JSON object."""
    return staged.select(
        "*", prevent_inlining(parse_object_fields(col("body"))).alias("fields")
    )


def apply_defaults(staged: DataFrame, now: datetime) -> DataFrame:
    """Fill in defaults for the omitted fields of each parseable record, keeping explicit nulls.

    The result has the completed ``fields`` and a ``defaulted`` map, which tells for each target
    column with a default whether that default was applied.
    """
    defaults = first_match(
        (
            col("target_table") == table.name,
            _literal_map(get_column_defaults(table, now)),
        )
        for table in CONSTRAINTS
    )
    return (
        with_fields(staged.distinct())
        .withColumn("defaults", defaults)
        .filter("fields IS NOT NULL AND defaults IS NOT NULL")
        .withColumn("names", array_union(map_keys("fields"), map_keys("defaults")))
        .selectExpr(
            "record_id",
            "target_table",
            "received_at",
            """map_from_arrays(names, transform(names, name ->
                   IF(map_contains_key(fields, name), fields[name], defaults[name]))) AS fields""",
            """transform_values(defaults, (name, text) ->
                   NOT map_contains_key(fields, name)) AS defaulted""",
        )
    )


def validate_staged_records(
    staged: DataFrame, table: Table, tables: Tables, now: datetime
) -> DataFrame:
    """Return the distinct records staged for ``table``, with typed columns and an ``outcome``.

    The outcome is the first that applies of ``MALFORMED``, ``MISSING_VALUE``, ``BAD_VALUE``,
    ``TOO_LONG``, a foreign key violation such as ``UNKNOWN_CONTRACT``, and ``ACCEPTED``.
    """
    defaults = get_column_defaults(table, now)
    raw_values = {name: _field_text(name, defaults.get(name)) for name in table.columns}
    records = (
        with_fields(staged.filter(col("target_table") == table.name).distinct())
        .withColumns({f"{name}_text": text for name, text in raw_values.items()})
        .withColumns(
            {
                name: parse_as(col(f"{name}_text"), dtype)
                for name, dtype in table.columns.items()
            }
        )
    )
    checks = [("fields IS NULL", "MALFORMED"), *_build_value_checks(table)]
    for column, parent in CONSTRAINTS[table].parents.items():
        parent_keys = tables.read(parent).selectExpr(
            f"id AS {column}", f"true AS {column}_known"
        )
        records = records.join(parent_keys, column, "left")
        error_code = f"UNKNOWN_{column.removesuffix('_id').upper()}"
        checks.append((f"{column}_known IS NULL", error_code))
    outcome = first_match(checks, otherwise="ACCEPTED")
    return records.select(*staged.columns, *table.columns, outcome.alias("outcome"))


def reject_duplicates(
    validated: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Mark an accepted record as ``DUPLICATE`` if its key is stored or was accepted earlier.

    The first record per key is found by aggregation and joined back on the record id, so a hot
    key with millions of records never ends up in a single task.
    """
    first_arrival = F.min(struct(*ARRIVAL_ORDER)).alias("first")
    first_per_key = validated.filter(IS_ACCEPTED).groupBy(*key).agg(first_arrival)
    new_records = anti_join(first_per_key, stored, key).selectExpr(
        "first.record_id", "true AS is_first"
    )
    outcome = expr(f"IF({IS_ACCEPTED} AND is_first IS NULL, 'DUPLICATE', outcome)")
    flagged = validated.join(new_records, "record_id", "left").withColumn(
        "outcome", outcome
    )
    return flagged.drop("is_first")


def get_latest_versions(validated: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest accepted record per ``id``, if newer than all its ``applied`` versions."""
    arrival_order = struct(*ARRIVAL_ORDER)
    return (
        validated.filter(IS_ACCEPTED)
        .drop("body")
        .groupBy("id")
        .agg(
            max_by(struct("*"), arrival_order).alias("record"),
            F.max(arrival_order).alias("arrival"),
        )
        .join(
            applied.groupBy("id").agg(F.max(arrival_order).alias("last_applied")),
            "id",
            "left",
        )
        .filter("last_applied IS NULL OR arrival > last_applied")
        .select("record.*")
    )


def merge_contracts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per id) and return every contract with an ``action``.

    Inserts take all their columns from the staged record. Updates overwrite only the
    ``CONTRACT_VALUE_COLUMNS`` and keep the stored address, estimate and creation time.
    """
    row_struct = f"struct({', '.join(CONTRACTS.columns)})"
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in CONTRACT_VALUE_COLUMNS
    )
    merged_columns = [
        (
            f"IF(new IS NULL, old, new).{name} AS {name}"
            if name in CONTRACT_VALUE_COLUMNS
            else f"IF(old IS NULL, new, old).{name} AS {name}"
        )
        for name in CONTRACTS.columns
    ]
    return (
        stored.selectExpr("id", f"{row_struct} AS old")
        .join(updates.selectExpr("id", f"{row_struct} AS new"), "id", "full")
        .selectExpr(
            *merged_columns,
            f"""CASE WHEN old IS NULL THEN 'inserted'
                     WHEN new IS NULL OR ({is_unchanged}) THEN 'unchanged'
                     ELSE 'updated' END AS action""",
        )
    )


def _field_text(name: str, default: str | None) -> Column:
    text = expr(f"fields['{name}']")
    if default is None:
        return text
    return when(map_contains_key("fields", name), text).otherwise(default)


def _build_value_checks(table: Table) -> list[tuple[Column, str]]:
    rules = CONSTRAINTS[table]
    columns = _CHECKED_COLUMNS[table]
    missing = [
        isnull(f"{name}_text") for name in columns if name in ("id", *rules.required)
    ]
    unparseable = [
        expr(f"{name}_text IS NOT NULL AND {name} IS NULL") for name in columns
    ]
    disallowed = [~col(name).isin(*values) for name, values in rules.allowed.items()]
    too_long = [
        expr(f"length({name}) > {width}") for name, width in rules.widths.items()
    ]
    return [
        (reduce(or_, missing), "MISSING_VALUE"),
        (reduce(or_, unparseable + disallowed), "BAD_VALUE"),
        (reduce(or_, too_long), "TOO_LONG"),
    ]


def _literal_map(values: dict[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(values.items())))
