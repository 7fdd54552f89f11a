"""Strict conversion of strings to typed values.

Spark's casts trim whitespace and accept lenient formats such as ``2026-3-1``. Input must match the
expected format exactly, so each conversion validates it first. Unparseable values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

_PLAIN_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"

# Accepted string format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "decimal": _PLAIN_DECIMAL,
    "date": _DATE,
    "timestamp_ntz": _DATE + r" \d{2}:\d{2}:\d{2}",
}


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_plain_decimal(text: Column) -> Column:
    """Return whether the text is a number with no comma or exponent."""
    return _matches_pattern(text, _PLAIN_DECIMAL)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``. Decimals are rounded to scale and become null on overflow."""
    if data_type == "string":
        return text
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return when(_matches_pattern(text, pattern), text.try_cast(data_type))


def parse_number(text: Column, decimal_type: str) -> Column:
    """Parse a decimal like :func:`parse_as`, but also accept scientific notation."""
    pattern = _PLAIN_DECIMAL + r"(?:[eE][+-]?0*\d{1,4})?"
    return when(_matches_pattern(text, pattern), text.try_cast(decimal_type))
