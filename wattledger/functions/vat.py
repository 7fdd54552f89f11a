"""Constant and effective-dated VAT rates by client country."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame

from wattledger.functions.amounts import RATE
from wattledger.functions.choice import first_match


@dataclass(frozen=True)
class VatRates:
    """VAT rates as fractions with up to four decimal places.

    ``default`` applies when the country is unlisted or null.
    """

    by_country: Mapping[str, Decimal]
    default: Decimal

    def rate_for(self, country: Column) -> Column:
        """Look up the VAT rate by exact match on the country code."""
        cases = ((country == code, rate) for code, rate in self.by_country.items())
        return first_match(cases, otherwise=self.default).cast(RATE)


# Standard VAT rates for Spain and Portugal.
STANDARD_VAT = VatRates(
    {"ES": Decimal("0.21"), "PT": Decimal("0.23")}, default=Decimal("0.21")
)
NO_VAT = VatRates({}, default=Decimal(0))


@dataclass(frozen=True, eq=False)
class DatedVatRates:
    """Effective-dated VAT rates, as rows of ``(country, valid_from, rate)``.

    Each month is taxed at the rate in effect on its first day. ``default`` applies when the
    country is unlisted or null, and to months before a country's first rate.
    """

    rates: DataFrame
    default: Decimal = STANDARD_VAT.default
