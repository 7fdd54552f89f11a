"""Compute unrounded net charges, VAT and gross amounts from monthly consumption."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lead, lit, when

from wattledger.functions import dates, tariffs
from wattledger.functions.amounts import KWH_TOTAL, RATE, RATED_KWH, round_to_cents
from wattledger.functions.tariffs import LEGACY_RULES, STANDARD_RULES, TariffRule
from wattledger.functions.vat import STANDARD_VAT, VatRates
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.terms import (
    get_active_contracts,
    get_all_contracts,
    with_client,
    with_tariff,
)
from wattledger.operators.usage import compute_contract_totals, compute_monthly_totals
from wattledger.schemas import READINGS
from wattledger.sources.tables import Tables


def classify_tariffs(
    terms: DataFrame,
    rules: Sequence[TariffRule] = STANDARD_RULES,
    output_col: str = "family",
) -> DataFrame:
    """Add the tariff family: ``unknown`` if no rule matches, or null if there is no tariff."""
    family = coalesce(tariffs.rule_name(rules), lit("unknown"))
    return terms.withColumn(output_col, when(isnotnull("tariff_code"), family))


def build_contract_terms(tables: Tables, vat: VatRates = STANDARD_VAT) -> DataFrame:
    """Return each contract's prices, VAT rate, and standard and legacy tariff families."""
    terms = with_client(with_tariff(get_all_contracts(tables), tables), tables).select(
        "contract_id",
        "tariff_code",
        "price_per_kwh",
        "fixed_monthly",
        "discount_pct",
        "country",
        vat.rate_for(col("country")).alias("vat_rate"),
    )
    terms = classify_tariffs(terms, STANDARD_RULES, "rules_family")
    return classify_tariffs(terms, LEGACY_RULES, "legacy_family")


def with_spot_price(
    rows: DataFrame, spot_prices: DataFrame, period_column: str, how: str = "left"
) -> DataFrame:
    """Add the ``spot_price`` for the month in ``period_column``."""
    prices = spot_prices.selectExpr(
        f"spot_month AS {period_column}", "avg_price AS spot_price"
    )
    return rows.join(broadcast_if_small(prices), period_column, how)


def with_spot_price_of(
    rows: DataFrame, spot_prices: DataFrame, period: str
) -> DataFrame:
    """Add one month's ``spot_price`` to every row, using a scalar subquery to avoid a cross join."""
    price = spot_prices.filter(col("spot_month") == period).select("avg_price")
    return rows.withColumn("spot_price", price.scalar())


def contract_months(terms: DataFrame, tables: Tables) -> DataFrame:
    """Build the rating input: one row per contract in ``terms`` and month with readings."""
    usage = compute_monthly_totals(tables.readings).withColumn(
        "month_key", dates.month_key("month")
    )
    return with_spot_price(
        usage.join(terms, "contract_id"), tables.spot_prices, "month_key"
    )


def rate_with_rules(
    usage: DataFrame, rules: Sequence[TariffRule] = STANDARD_RULES
) -> DataFrame:
    """Add ``rule_name`` and ``net`` to rows with ``total_kwh``, tariff terms and a spot price.

    A null ``total_kwh`` is rated as zero consumption. The rules are combined into one expression,
    so adding rules does not add passes over the data.
    """
    kwh = expr(f"try_cast(coalesce(total_kwh, 0) AS {RATED_KWH})")
    return usage.withColumn("kwh", kwh).withColumns(
        {"rule_name": tariffs.rule_name(rules), "net": tariffs.net_charge(rules)}
    )


def rate_family(
    usage: DataFrame, rule: TariffRule, rules: Sequence[TariffRule] = STANDARD_RULES
) -> DataFrame:
    """Rate and itemise the rows for which ``rule`` is the first match in ``rules``."""
    rated = rate_with_rules(usage, rules).filter(col("rule_name") == rule.name)
    return itemise(rated, [rule])


def itemise(
    rated: DataFrame, rules: Sequence[TariffRule] = STANDARD_RULES
) -> DataFrame:
    """Add ``energy_charge`` and ``discount`` (energy charge plus fixed fee, minus ``net``)."""
    return rated.withColumn("energy_charge", tariffs.energy_charge(rules)).withColumn(
        "discount", expr("energy_charge + fixed_monthly - net")
    )


def apply_vat(rated: DataFrame, vat: VatRates = STANDARD_VAT) -> DataFrame:
    """Add ``rate``, ``vat`` and ``gross`` to rows with ``net`` and ``country`` columns."""
    return _with_vat_amounts(rated, vat.rate_for(col("country")))


def apply_dated_vat(
    rated: DataFrame, vat_rates: DataFrame, default_rate: Decimal = STANDARD_VAT.default
) -> DataFrame:
    """Like :func:`apply_vat`, but use the rate effective on ``month`` and add its ``valid_from``.

    Each rate's validity period ends where the next begins, so a row matches at most one rate.
    """
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("country").orderBy("valid_from")
    )
    rate_periods = vat_rates.withColumn(
        "valid_until", next_valid_from
    ).withColumnRenamed("country", "taxed_in")
    join_condition = expr(
        "country = taxed_in AND month >= valid_from"
        " AND (valid_until IS NULL OR month < valid_until)"
    )
    joined = rated.join(broadcast_if_small(rate_periods), join_condition, "left").drop(
        "taxed_in", "valid_until"
    )
    return _with_vat_amounts(joined, coalesce("rate", lit(default_rate).cast(RATE)))


def invoice_breakdown(
    tables: Tables,
    period: str,
    rules: Sequence[TariffRule] = STANDARD_RULES,
    vat: VatRates = STANDARD_VAT,
) -> DataFrame:
    """Return itemised charges for each active contract that can be priced for ``period``.

    Each amount is rounded independently, so the line items may differ from their total by a cent.
    """
    totals = compute_contract_totals(tables.read(READINGS, [period]))
    usage = get_active_contracts(tables).join(totals, "contract_id", "left")
    usage = with_client(with_tariff(usage, tables), tables)
    rated = rate_billable_usage(
        with_spot_price_of(usage, tables.spot_prices, period), rules
    )
    return apply_vat(itemise(rated, rules), vat).select(
        "contract_id",
        col("rule_name").alias("family"),
        col("kwh").cast(KWH_TOTAL).alias("total_kwh"),
        *in_cents("energy_charge"),
        col("fixed_monthly").alias("fee"),
        *in_cents("discount", "net", "vat", "gross"),
    )


def rate_billable_usage(
    usage: DataFrame, rules: Sequence[TariffRule] = STANDARD_RULES
) -> DataFrame:
    """Rate ``usage`` and keep the billable rows: those with a configured tariff and non-null ``net``."""
    configured = usage.filter("price_per_kwh IS NOT NULL AND fixed_monthly IS NOT NULL")
    return rate_with_rules(configured, rules).filter("net IS NOT NULL")


def in_cents(*amount_cols: str) -> list[Column]:
    """Round the given amount columns to cents for display."""
    return [round_to_cents(col(name)).alias(name) for name in amount_cols]


def _with_vat_amounts(rated: DataFrame, rate: Column) -> DataFrame:
    return rated.withColumn("rate", rate).withColumns(
        {"vat": expr("net * rate"), "gross": expr("net * (rate + 1BD)")}
    )
