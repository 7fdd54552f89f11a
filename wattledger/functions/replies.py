"""Expressions for classifying regulator responses by ``http_status``, ``body`` and ``error``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    try_element_at,
    when,
)

from wattledger.functions.choice import first_match
from wattledger.functions.json_text import parse_object_fields

# HTTP statuses that confirm a registration (created or already exists), mapped to the body field
# that holds the registration number.
REGISTRATION_FIELDS = {201: "erse_id", 409: "existing_id"}


def is_success() -> Column:
    """Return whether the response confirms a registration. HTTP 200 does not. Never null."""
    is_registered = col("http_status").isin(*REGISTRATION_FIELDS)
    return isnull("error") & coalesce(is_registered, lit(False))


def is_outage() -> Column:
    """Return whether the response is a retryable transport or server error. Never null."""
    return isnotnull("error") | coalesce(
        is_server_error(col("http_status")), lit(False)
    )


def is_server_error(http_status: Column) -> Column:
    """Return whether an HTTP status is a 5xx server error."""
    return http_status.between(500, 599)


def extract_registration_number() -> Column:
    """Return the contract's registration number, or null on failure or if the body lacks it."""
    status = col("http_status")
    field = first_match(
        (status == code, name) for code, name in REGISTRATION_FIELDS.items()
    )
    return when(is_success(), try_element_at(parse_object_fields(col("body")), field))
