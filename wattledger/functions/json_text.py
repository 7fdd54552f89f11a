"""Strict parsing of JSON from external systems. Malformed documents yield null, never an error.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing text, and parses fractional
numbers as doubles. These functions reject such input and preserve numeric precision.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform_values,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER = r"-?\d++(?![.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# From the end of the previous match, skip strings and integers up to the next value with a
# fraction or an exponent. There is no backtracking, so matching runs in linear time.
_NEXT_FRACTION = rf'\G((?:[^"\d-]++|{_STRING}|{_INTEGER})*+)({_NUMBER})(?=\s*+[,}}\]])'
# Cheap pre-check that lets most documents skip the regex above.
_MAY_HAVE_FRACTION = r":\s*+-?\d++[.eE]"
# These numbers are quoted before parsing. An unguessable marker distinguishes them from strings.
_NUMBER_MARKER = f"n{uuid.uuid4().hex}"

_SENTINEL_KEY = "end_of_document"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":0}}'


def _parse_single_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value, returning null for anything else.

    The text is wrapped as ``[text, sentinel]``, which parses to exactly those two elements only
    if the value is complete and has no trailing content.
    """

    def is_well_formed(items: Column) -> Column:
        last = get(items, 1)
        is_sentinel = (
            last == _SENTINEL_JSON
            if data_type == "string"
            else last[_SENTINEL_KEY].isNotNull()
        )
        return (size(items) == 2) & is_sentinel

    wrapped = concat(lit("["), text, lit(f",{_SENTINEL_JSON}]"))
    parsed = from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    return get(get(F.filter(array(parsed), is_well_formed), 0), 0)


def parse_object_fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map, or return null for other input.

    Numeric fields keep their original digits. An explicit null becomes a key with a null value,
    which distinguishes it from a missing field.
    """
    quoted = regexp_replace(text, _NEXT_FRACTION, f'$1"{_NUMBER_MARKER}$2"')
    preprocessed = when(text.rlike(_MAY_HAVE_FRACTION), quoted).otherwise(text)

    def unquote_numbers(_: Column, value: Column) -> Column:
        restored = regexp_replace(value, f'"?{_NUMBER_MARKER}({_NUMBER})"?', "$1")
        return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)

    return transform_values(
        _parse_single_value(preprocessed, "map<string,string>"), unquote_numbers
    )


def get_integer_field(text: Column, name: str) -> Column:
    """Extract a top-level 64-bit integer field, or null for values such as ``"7"`` or ``7.0``."""
    return _parse_single_value(text, f"struct<`{name}`:bigint, {_SENTINEL_KEY}:int>")[
        name
    ]


def is_object_or_array(text: Column) -> Column:
    """Return whether the text is a single complete JSON object or array. Never null."""
    return text.rlike(r"\A\s*+[{\[]") & _parse_single_value(text, "string").isNotNull()


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive ``select`` expression so it is evaluated only once per row.

    The optimizer inlines a projected expression into each downstream filter that references it,
    which would parse a document once per field tested. It cannot push these filters past a generator.
    """
    return explode(array(expression))
