"""Billing, consumption analytics and regulator sync for an electricity retailer, on Spark."""

from wattledger.functions.tariffs import STANDARD_RULES, TariffRule
from wattledger.functions.vat import STANDARD_VAT, DatedVatRates, VatRates
from wattledger.session import build_session
from wattledger.sources.tables import Tables

__all__ = [
    "STANDARD_RULES",
    "STANDARD_VAT",
    "DatedVatRates",
    "Tables",
    "TariffRule",
    "VatRates",
    "build_session",
]
