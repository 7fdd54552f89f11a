"""Helpers for building CASE WHEN expressions."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when


def first_match(
    cases: Iterable[tuple[Column | str, Any]], otherwise: Any = None
) -> Column:
    """Return the value paired with the first true condition, or ``otherwise`` if none matches.

    Each condition is a column or a SQL expression. A null condition does not match.
    """
    case_expr = None
    for condition, value in cases:
        predicate = as_column(condition)
        case_expr = (
            when(predicate, value)
            if case_expr is None
            else case_expr.when(predicate, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def as_column(expression: Column | str) -> Column:
    """Convert a SQL expression to a column, or return an existing column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression
