"""Plans that price consumption without persisting invoices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions import tariffs
from wattledger.functions.dates import previous_period
from wattledger.functions.tariffs import STANDARD_RULES, TariffRule
from wattledger.operators import pricing, tariff_analysis
from wattledger.operators.pricing import in_cents
from wattledger.operators.terms import get_all_contracts, with_client, with_tariff
from wattledger.plans.common import AS_OF, Source, resolve_tables
from wattledger.sources.tables import Tables

# Rules for products not covered by the standard rules: flat rates with a fair-use cap, and
# time-of-day tariffs.
EXTRA_RULES = (
    TariffRule(
        "capped_flat",
        condition="startswith(tariff_code, 'FLAT_RATE')",
        formula="fixed_monthly + 0.20 * greatest(kwh - 400, 0)",
        energy="0.20 * greatest(kwh - 400, 0)",
    ),
    TariffRule(
        "night",
        condition="tariff_code IN ('NOCTURNA', 'BIHORARIA')",
        formula="0.8 * kwh * price_per_kwh + fixed_monthly",
    ),
)

_MONTH = ["contract_id", "month_key"]


def contract_terms(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return each contract's prices, VAT rate, and standard and legacy tariff families."""
    return pricing.build_contract_terms(resolve_tables(spark, sf_dir))


def classify_tariffs(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return the family and contract count per tariff in use, to spot codes matching no rule."""
    tables = resolve_tables(spark, sf_dir)
    contract_counts = tables.contracts.groupBy("tariff_id").count()
    return pricing.classify_tariffs(with_tariff(contract_counts, tables)).selectExpr(
        "tariff_id", "tariff_code", "family", "count AS contract_count"
    )


def invoice_breakdown(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Itemise last month's charge per active contract: energy, fee, discount, net, VAT, gross."""
    return pricing.invoice_breakdown(
        resolve_tables(spark, sf_dir), previous_period(now)
    )


def rate_with_rules(
    spark: SparkSession, sf_dir: Source, rules: Sequence[TariffRule] = EXTRA_RULES
) -> DataFrame:
    """Compute monthly net charges, with ``rules`` taking precedence over the standard rules."""
    usage = _get_contract_months(resolve_tables(spark, sf_dir))
    rated = pricing.rate_with_rules(usage, [*rules, *STANDARD_RULES])
    return rated.select(*_MONTH, "total_kwh", "rule_name", *in_cents("net"))


def rate_fixed(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Compute itemised monthly net charges for usage on fixed-price tariffs."""
    return _compute_family_charges(resolve_tables(spark, sf_dir), tariffs.FIXED)


def rate_indexed(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Compute itemised monthly net charges for usage on spot-indexed tariffs."""
    return _compute_family_charges(resolve_tables(spark, sf_dir), tariffs.INDEXED)


def rate_flat(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Compute itemised monthly net charges for usage on the flat-rate tariff."""
    return _compute_family_charges(resolve_tables(spark, sf_dir), tariffs.FLAT)


def apply_vat(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Apply the standard VAT rate of the client's country to each monthly net charge."""
    taxed = pricing.apply_vat(_get_taxable_months(resolve_tables(spark, sf_dir)))
    return taxed.select(*_MONTH, *in_cents("net"), "rate", *in_cents("vat", "gross"))


def apply_dated_vat(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Apply VAT to each net charge at the rate effective that month in the client's country."""
    tables = resolve_tables(spark, sf_dir)
    taxed = pricing.apply_dated_vat(_get_taxable_months(tables), tables.vat_rates)
    return taxed.select(
        *_MONTH, *in_cents("net"), "rate", "valid_from", *in_cents("vat", "gross")
    )


def cheapest_tariff(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Find the cheapest available tariff for each active contract, based on last year's usage."""
    return tariff_analysis.cheapest_tariff(resolve_tables(spark, sf_dir), now.year - 1)


def margin_over_spot(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Compare each tariff's monthly net revenue with its energy cost at the spot price."""
    return tariff_analysis.compute_margin_over_spot(resolve_tables(spark, sf_dir))


def approx_usage_quantiles(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Compute approximate percentiles of monthly consumption by tariff and month."""
    return tariff_analysis.approx_usage_quantiles(resolve_tables(spark, sf_dir))


def _get_contract_months(tables: Tables) -> DataFrame:
    return pricing.contract_months(
        with_tariff(get_all_contracts(tables), tables), tables
    )


def _get_taxable_months(tables: Tables) -> DataFrame:
    terms = with_client(with_tariff(get_all_contracts(tables), tables), tables)
    return pricing.rate_billable_usage(pricing.contract_months(terms, tables))


def _compute_family_charges(tables: Tables, rule: TariffRule) -> DataFrame:
    return pricing.rate_family(_get_contract_months(tables), rule).select(
        *_MONTH,
        "total_kwh",
        *in_cents("energy_charge", "fixed_monthly", "discount", "net"),
    )
