"""Rules that map tariff codes to pricing formulas for monthly consumption."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from wattledger.functions.amounts import EXACT_MONEY, RATE
from wattledger.functions.choice import as_column, first_match


@dataclass(frozen=True, eq=False)
class TariffRule:
    """Pricing rule for a tariff family. Rules are evaluated in order and the first match applies.

    The expressions are columns or Spark SQL over ``tariff_code``, ``kwh``, ``price_per_kwh``,
    ``fixed_monthly``, ``discount_pct`` and ``spot_price``. SQL literals such as ``0.95`` are exact
    decimals; in a column expression use ``Decimal``, since a float makes the whole formula inexact.

    Attributes:
        name: Tariff family name used in reports.
        condition: Predicate that determines whether the rule applies.
        formula: Monthly charge before VAT.
        energy: Energy component shown on an itemised invoice, before any discount.
    """

    name: str
    condition: Column | str
    formula: Column | str
    energy: Column | str = "kwh * price_per_kwh"

    @property
    def needs_spot_price(self) -> bool:
        """Whether the formula references the spot price."""
        return "spot_price" in str(self.formula).lower()


# Above this monthly consumption, indexed tariffs apply the factor to the whole charge, fee included.
VOLUME_DISCOUNT_KWH = 500
VOLUME_DISCOUNT_FACTOR = "0.95"

LINEAR = TariffRule(
    "linear", condition="true", formula="kwh * price_per_kwh + fixed_monthly"
)

FIXED = TariffRule(
    "fixed",
    condition="startswith(tariff_code, 'FIX')",
    formula=f"({LINEAR.formula}) * CAST(1 - greatest(discount_pct, 0) * 0.01 AS {RATE})",
)

INDEXED = TariffRule(
    "indexed",
    condition="contains(tariff_code, 'INDEX')",
    formula=(
        "(kwh * spot_price + fixed_monthly)"
        f" * IF(kwh > {VOLUME_DISCOUNT_KWH}, {VOLUME_DISCOUNT_FACTOR}, 1.00)"
    ),
    energy="kwh * spot_price",
)

FLAT = TariffRule(
    "flat", condition="tariff_code = 'FLAT_RATE'", formula="fixed_monthly", energy="0"
)

# Before tariffs had their own discount column, FIX matched anywhere in the code and only
# FIX_PROMO was discounted.
LEGACY_FIXED = TariffRule(
    "fixed",
    condition="contains(tariff_code, 'FIX')",
    formula=f"({LINEAR.formula}) * IF(tariff_code = 'FIX_PROMO', 0.9, 1.0)",
)

STANDARD_RULES = (FIXED, INDEXED, FLAT)
LEGACY_RULES = (LEGACY_FIXED, INDEXED, FLAT)


def rule_name(rules: Sequence[TariffRule]) -> Column:
    """Return the name of the first matching rule, or null if none matches."""
    return first_match((rule.condition, rule.name) for rule in rules).cast("string")


def net_charge(rules: Sequence[TariffRule]) -> Column:
    """Return the matched rule's unrounded charge, or null if none matches or an input is missing."""
    return _exact_amount([(rule.condition, rule.formula) for rule in rules])


def lacks_input(rules: Sequence[TariffRule]) -> Column:
    """Return whether the matched rule's formula is null before casting, ignoring cast overflow."""
    cases = ((rule.condition, as_column(rule.formula).isNull()) for rule in rules)
    return first_match(cases, otherwise=False)


def needs_spot_price(rules: Sequence[TariffRule]) -> Column:
    """Return whether the matched rule's formula references the spot price."""
    return first_match(
        ((rule.condition, rule.needs_spot_price) for rule in rules), otherwise=False
    )


def energy_charge(rules: Sequence[TariffRule]) -> Column:
    """Return the unrounded energy component of the matched rule's charge."""
    return _exact_amount([(rule.condition, rule.energy) for rule in rules])


def _exact_amount(cases: Sequence[tuple[Column | str, Column | str]]) -> Column:
    # Cast each branch separately, since implicit coercion to a common type could lose scale.
    amounts = (
        (condition, as_column(amount).try_cast(EXACT_MONEY))
        for condition, amount in cases
    )
    return first_match(amounts).cast(EXACT_MONEY)
