"""Decimal types for energy and money.

Charges stay exact until they are displayed or stored, and are then rounded once, half away from
zero. Spark silently reduces the scale of a result whose precision exceeds 38 digits, so the
intermediate types are sized to keep ``(kwh * price + fee) * discount * (1 + vat)`` within that limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

KWH = "decimal(12,3)"
KWH_TOTAL = "decimal(22,3)"
UNIT_PRICE = "decimal(10,6)"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
MONEY_GRAND_TOTAL = "decimal(22,2)"
RATE = "decimal(5,4)"

# Intermediate types for a tariff formula's energy input and its unrounded charge.
RATED_KWH = "decimal(20,3)"
EXACT_MONEY = "decimal(31,13)"

# Sentinel value that a meter reports when a measurement fails.
ERROR_VALUE = "999999999.999"


def round_to_cents(amount: Column, money_type: str = MONEY_TOTAL) -> Column:
    """Round an amount to cents, returning null if it overflows ``money_type``."""
    return amount.try_cast(money_type)


def watt_hours_sql(column: str) -> str:
    """Return SQL that converts a ``KWH`` column to integer watt-hours.

    The conversion is lossless because a double has enough precision for all twelve digits.
    """
    return f"bigint(rint(double({column}) * 1000))"


def sum_kwh(column: str) -> Column:
    """Sum a ``KWH`` column exactly as a ``KWH_TOTAL``, at about half the cost of ``sum``.

    Spark sums decimals of this precision as objects. Summing watt-hours uses primitive integers
    instead, split into high and low bits so neither sum overflows below trillions of rows per group.
    """
    high = f"sum(shiftright({watt_hours_sql(column)}, 20))"
    low = f"sum({watt_hours_sql(column)} & {2**20 - 1})"
    return expr(f"CAST(({high} * {2**20}BD + {low}) * 0.001 AS {KWH_TOTAL})")


def sum_or_zero(column: Column | str, result_type: str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0)).cast(result_type)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    return when(
        denominator > 0,
        try_divide(numerator.cast("double"), denominator.cast("double")),
    )
