"""Data quality checks for constraint violations in stored tables and staged records.

Each check returns ``(origin, table_name, rule, column_name, row_id)`` and at most one detail
column. ``origin`` is ``stored`` or ``staged``, and ``row_id`` is the id or the record id,
respectively. Staged records that are not JSON objects are skipped. Staged records are
deduplicated after the check, so their bodies are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    shiftright,
    struct,
    when,
)

from wattledger.constraints import CONSTRAINTS
from wattledger.functions.choice import as_column, first_match
from wattledger.functions.text import is_plain_decimal, parse_as
from wattledger.operators.staging import with_fields
from wattledger.schemas import Table
from wattledger.session import materialize, stage
from wattledger.sources.tables import Tables

_FINDING_COLUMNS = ["origin", "table_name", "rule", "column_name", "row_id"]


@dataclass(frozen=True)
class _RowAccessor:
    """Builds SQL expressions that read a stored row's columns or a staged record's fields."""

    table: Table
    staged: bool

    def value(self, name: str) -> str:
        return f"fields['{name}']" if self.staged else name

    def has(self, name: str) -> str:
        return f"map_contains_key(fields, '{name}')" if self.staged else "true"


@dataclass(frozen=True, eq=False)
class _RowCheck:
    """A check for one rule and column that reports ``detail`` for rows matching ``condition``."""

    rule: str
    column_name: str
    condition: Column | str
    detail: Column | str = "true"

    def hit(self) -> Column:
        """Return a ``(rule, column_name, detail)`` struct if the row matches, otherwise null."""
        labels = [
            expr(f"'{self.rule}' AS rule"),
            expr(f"'{self.column_name}' AS column_name"),
        ]
        finding = struct(*labels, as_column(self.detail).alias("detail"))
        return when(as_column(self.condition), finding)


_RowCheckFactory = Callable[[_RowAccessor], Iterator[_RowCheck]]


def check_columns(tables: Tables) -> DataFrame:
    """Find missing ``required`` values, text that is ``too_long`` and decimal ``overflow``."""
    violations = _find_staged_violations(tables, _build_column_checks).unionByName(
        _find_stored_violations(tables, _build_column_checks)
    )
    return violations.select(_FINDING_COLUMNS)


def check_domains(tables: Tables) -> DataFrame:
    """Find statuses and sources that do not exactly match an allowed value."""
    violations = _find_staged_violations(tables, _build_domain_checks).unionByName(
        _find_stored_violations(tables, _build_domain_checks)
    )
    return violations.selectExpr(*_FINDING_COLUMNS, "detail AS found_value")


def violates_column_rule(table: Table) -> Column:
    """Return a predicate for the stored rows that :func:`check_columns` would report."""
    return _fails_any_check(table, _build_column_checks)


def violates_domain(table: Table) -> Column:
    """Return a predicate for the stored rows that :func:`check_domains` would report."""
    return _fails_any_check(table, _build_domain_checks)


def _fails_any_check(table: Table, build_checks: _RowCheckFactory) -> Column:
    return first_match(
        ((check.condition, True) for check in build_checks(_RowAccessor(table, False))),
        False,
    )


def _build_column_checks(row: _RowAccessor) -> Iterator[_RowCheck]:
    rules = CONSTRAINTS[row.table]
    for name in rules.required:
        no_default_applies = row.has(name) if name in rules.defaults else "true"
        yield _RowCheck(
            "required", name, f"{row.value(name)} IS NULL AND {no_default_applies}"
        )
    for name, width in rules.widths.items():
        yield _RowCheck("too_long", name, f"length({row.value(name)}) > {width}")
    for name in rules.decimals:
        value = expr(row.value(name))
        is_number = is_plain_decimal(value) if row.staged else value.isNotNull()
        fits_type = value.try_cast(row.table.columns[name]).isNotNull()
        yield _RowCheck("overflow", name, is_number & ~fits_type)


def _build_domain_checks(row: _RowAccessor) -> Iterator[_RowCheck]:
    for name, allowed in CONSTRAINTS[row.table].allowed.items():
        value = expr(row.value(name))
        yield _RowCheck("domain", name, ~value.isin(*allowed), detail=value)


def check_unique(tables: Tables) -> DataFrame:
    """Find duplicate natural keys across stored and staged rows, and duplicate stored ids."""

    def build_checks(row: _RowAccessor) -> Iterator[_RowCheck]:
        if key := CONSTRAINTS[row.table].unique:
            key_not_null = " AND ".join(
                f"{row.value(name)} IS NOT NULL" for name in key
            )
            key_values = ", ".join(f"string({row.value(name)})" for name in key)
            yield _RowCheck(
                "unique", ",".join(key), key_not_null, detail=f"array({key_values})"
            )

    keyed_rows = materialize(_find_staged_violations(tables, build_checks)).unionByName(
        _find_stored_violations(tables, build_checks)
    )
    duplicate_keys = stage(
        keyed_rows.groupBy("table_name", "detail").count().filter("count > 1")
    )
    ids = [
        _as_findings(tables.read(table), table, "unique", "id") for table in CONSTRAINTS
    ]
    return (
        _find_duplicate_ids(reduce(DataFrame.unionByName, ids))
        .unionByName(
            keyed_rows.join(duplicate_keys, ["table_name", "detail"]).drop("detail")
        )
        .selectExpr(*_FINDING_COLUMNS, "count AS sharing_rows")
    )


def check_references(tables: Tables) -> DataFrame:
    """Find rows whose foreign key refers to a client, tariff or contract that is not stored."""

    def build_checks(row: _RowAccessor) -> Iterator[_RowCheck]:
        for name in CONSTRAINTS[row.table].parents:
            parent_id = parse_as(expr(row.value(name)), "bigint")
            yield _RowCheck("reference", name, parent_id.isNotNull(), detail=parent_id)

    staged = materialize(_find_staged_violations(tables, build_checks))
    parents = {
        name: target
        for rules in CONSTRAINTS.values()
        for name, target in rules.parents.items()
    }
    orphans = []
    for name, parent in parents.items():
        stored = [
            _as_findings(
                tables.read(table), table, "reference", name, f"{name} AS detail"
            )
            for table, rules in CONSTRAINTS.items()
            if name in rules.parents
        ]
        children = reduce(
            DataFrame.unionByName, stored, staged.filter(col("column_name") == name)
        )
        orphans.append(_find_orphans(children, tables.read(parent)))
    return reduce(DataFrame.unionByName, orphans).selectExpr(
        *_FINDING_COLUMNS, "detail AS missing_id"
    )


def _find_duplicate_ids(ids: DataFrame) -> DataFrame:
    # Ids are mostly consecutive, so shuffle them as one bitmap per block of 64. Only blocks with
    # more rows than set bits contain duplicates, and only those need a count per id.
    blocks = ids.withColumn("block", shiftright("row_id", 6))
    distinct_count = "bit_count(bit_or(shiftleft(1L, int(row_id & 63))))"
    block_flags = blocks.groupBy("table_name", "block").agg(
        expr(f"count(*) > {distinct_count} AS crowded")
    )
    candidates = blocks.join(
        stage(block_flags.filter("crowded")), ["table_name", "block"]
    )
    return candidates.groupBy(_FINDING_COLUMNS).count().filter("count > 1")


def _find_orphans(children: DataFrame, parents: DataFrame) -> DataFrame:
    # Anti-join only the distinct foreign keys to the parents. The missing ids are normally few
    # enough for Spark to broadcast, which avoids shuffling the child rows.
    referenced_ids = children.select("detail").distinct()
    missing_ids = stage(
        referenced_ids.join(parents.selectExpr("id AS detail"), "detail", "left_anti")
    )
    return children.join(missing_ids, "detail", "left_semi")


def _as_findings(
    df: DataFrame, table: Table, rule: str, column: str, *extra_exprs: str
) -> DataFrame:
    labels = {
        "origin": "stored",
        "table_name": table.name,
        "rule": rule,
        "column_name": column,
    }
    literals = [f"'{text}' AS {name}" for name, text in labels.items()]
    return df.selectExpr(*literals, "id AS row_id", *extra_exprs)


def _find_stored_violations(
    tables: Tables, build_checks: _RowCheckFactory
) -> DataFrame:
    """Return the check matches in the stored tables, scanning each table once."""
    violations = []
    for table in CONSTRAINTS:
        if check_exprs := [
            check.hit() for check in build_checks(_RowAccessor(table, staged=False))
        ]:
            matched = tables.read(table).filter(coalesce(*check_exprs).isNotNull())
            violations.append(
                _explode_violations(
                    matched, array(*check_exprs), "stored", f"'{table.name}'", "id"
                )
            )
    return reduce(DataFrame.unionByName, violations)


def _find_staged_violations(
    tables: Tables, build_checks: _RowCheckFactory
) -> DataFrame:
    """Return the check matches in the staged records, parsing each body once."""
    checks_by_table = {
        table.name: array(*check_exprs)
        for table in CONSTRAINTS
        if (
            check_exprs := [
                check.hit() for check in build_checks(_RowAccessor(table, staged=True))
            ]
        )
    }
    violations = first_match(
        (f"target_table = '{name}'", checks) for name, checks in checks_by_table.items()
    )
    records = with_fields(
        tables.staged_rows.filter(col("target_table").isin(*checks_by_table))
    )
    parsed = records.filter("fields IS NOT NULL")
    return _explode_violations(
        parsed, violations, "staged", "target_table", "record_id"
    ).distinct()


def _explode_violations(
    df: DataFrame, violations: Column, origin: str, table_name: str, row_id: str
) -> DataFrame:
    source_exprs = [
        f"'{origin}' AS origin",
        f"{table_name} AS table_name",
        f"{row_id} AS row_id",
    ]
    exploded = df.withColumn("hit", explode(violations)).filter("hit IS NOT NULL")
    return exploded.selectExpr(*source_exprs, "hit.*")
