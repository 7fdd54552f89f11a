"""Validate stored rows against integrity constraints, so that only valid rows are published.

The foreign key and uniqueness checks first reduce a table to its few violating keys. These are
usually small enough to broadcast, which avoids shuffling the full rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, struct, trim

from wattledger.constraints import CONSTRAINTS
from wattledger.functions.choice import first_match
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.quality import violates_column_rule, violates_domain
from wattledger.schemas import Table
from wattledger.session import stage

# A parent table as (all source rows, published rows).
ParentFrames = tuple[DataFrame, DataFrame]


def validate_rows(
    df: DataFrame, table: Table, parents: Mapping[Table, ParentFrames]
) -> DataFrame:
    """Normalise the status or source column and add three validation columns.

    ``given`` is the original row, ``new_value`` the normalised text if it changed, and ``fault``
    the first reason to quarantine the row, or null.
    """
    rules = CONSTRAINTS[table]
    normalised = {column: lower(trim(column)) for column in rules.allowed}
    new_value = first_match(
        (value != col(column), value) for column, value in normalised.items()
    )
    validated = df.withColumns(
        {
            "given": struct(*table.columns),
            "new_value": new_value.cast("string"),
            **normalised,
        }
    )
    for column, parent in rules.parents.items():
        violations = stage(_find_foreign_key_violations(df, column, *parents[parent]))
        validated = skew_safe_join(validated, violations, [column], ["id"], "left")
    checks = [
        (violates_column_rule(table), "BAD_COLUMN"),
        (violates_domain(table), "BAD_DOMAIN"),
        *((f"NOT {column}_is_given", "NO_PARENT") for column in rules.parents),
        *((f"{column}_is_given", "PARENT_QUARANTINED") for column in rules.parents),
    ]
    validated = validated.select(
        *table.columns, "given", "new_value", first_match(checks).alias("fault")
    )
    return _flag_duplicates(validated, rules.unique) if rules.unique else validated


def _find_foreign_key_violations(
    df: DataFrame, column: str, source_parent: DataFrame, published_parent: DataFrame
) -> DataFrame:
    """Find values of ``column`` with no published parent, flagging those with a source parent."""
    orphan_keys = (
        df.select(col(column).alias("id"))
        .distinct()
        .join(published_parent, "id", "left_anti")
    )
    source_keys = source_parent.selectExpr("id", "true AS known").distinct()
    return orphan_keys.join(source_keys, "id", "left").selectExpr(
        f"id AS {column}", f"known IS NOT NULL AS {column}_is_given"
    )


def _flag_duplicates(validated: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Flag valid rows as duplicates if a valid row with a lower id has the same ``key``."""
    valid_by_key = validated.filter("fault IS NULL").groupBy(*key)
    duplicate_keys = valid_by_key.agg(
        expr("IF(count(*) > 1, min(id), NULL) AS first_id")
    ).dropna()
    fault = expr("coalesce(fault, IF(id > first_id, 'DUPLICATE', NULL))")
    joined = skew_safe_join(validated, stage(duplicate_keys), key, ["id"], "left")
    return joined.withColumn("fault", fault).drop("first_id")
