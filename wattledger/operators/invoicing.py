"""Compute an invoice total or a rejection reason for each contract and billing period.

An *order* is a ``(contract_id, billing_period)`` row with the contract's columns, which are null
if the contract does not exist. Rejections are returned as rows, so a bad contract never fails a run.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    trunc,
    xxhash64,
)

from wattledger.functions import dates, tariffs
from wattledger.functions.amounts import KWH, MONEY, round_to_cents
from wattledger.functions.choice import first_match
from wattledger.functions.tariffs import TariffRule
from wattledger.functions.vat import NO_VAT, STANDARD_VAT, DatedVatRates, VatRates
from wattledger.operators import pricing
from wattledger.operators.joins import get_broadcast_threshold, anti_join
from wattledger.operators.terms import (
    IS_ACTIVE,
    get_active_contracts,
    get_all_contracts,
    with_client,
    with_tariff,
)
from wattledger.operators.usage import compute_contract_totals, with_period_consumption
from wattledger.schemas import INVOICES, OTHER_MONTH, READINGS
from wattledger.sources.pruning import MAX_IN_LIST_IDS, build_contract_filter
from wattledger.sources.tables import Tables

ORDER_KEY = ["contract_id", "billing_period"]

# Broadcast size of one request: a row header and three fixed-width values.
_REQUEST_BYTES = 32


@dataclass(frozen=True)
class Guard:
    """An invoice rejection reason, the SQL condition that triggers it, and its error code."""

    reason: str
    condition: str
    error_code: int | None = None


# Invoice rejection reasons, with the error codes used by the billing database.
NOT_ACTIVE = Guard("CONTRACT_NOT_ACTIVE", f"({IS_ACTIVE}) IS NOT TRUE", 50001)
ALREADY_INVOICED = Guard("ALREADY_INVOICED", "invoiced", 50002)
NO_READINGS = Guard("NO_READINGS", "total_kwh IS NULL", 50003)
NOT_CONFIGURED = Guard(
    "TARIFF_NOT_CONFIGURED", "price_per_kwh + fixed_monthly IS NULL", 50004
)
NEGATIVE_CONSUMPTION = Guard("NEGATIVE_CONSUMPTION", "total_kwh < 0", 50005)
NOT_FOUND = Guard("CONTRACT_NOT_FOUND", "status IS NULL")
UNKNOWN_TARIFF = Guard("UNKNOWN_TARIFF", "rule_name IS NULL")
BAD_PERIOD = Guard("BAD_PERIOD", "month IS NULL")
NO_SPOT_PRICE = Guard(
    "SPOT_PRICE_MISSING", "lacks_input AND needs_spot AND spot_price IS NULL"
)
# Any other missing formula input, such as a discount that the tariff does not define.
NO_INPUT = Guard("TARIFF_NOT_CONFIGURED", "lacks_input AND kwh IS NOT NULL", 50004)
OVERFLOW = Guard("AMOUNT_OVERFLOW", "billed_kwh IS NULL OR total_amount IS NULL")

ELIGIBILITY_GUARDS = (
    NOT_ACTIVE,
    ALREADY_INVOICED,
    NO_READINGS,
    NEGATIVE_CONSUMPTION,
    NOT_CONFIGURED,
)
_PRICING_GUARDS = (NOT_CONFIGURED, UNKNOWN_TARIFF, NO_SPOT_PRICE, NO_INPUT, OVERFLOW)


@dataclass(frozen=True)
class Calculator:
    """An invoice calculation strategy. The first matching guard sets the rejection reason.

    Spot prices are read only if the guards include ``NO_SPOT_PRICE``, and clients are read
    only if the VAT rate depends on the country.
    """

    name: str
    rules: Sequence[TariffRule]
    vat: VatRates | DatedVatRates
    guards: Sequence[Guard]


# One formula for all tariffs, without VAT. Rejects months with no readings or a negative total.
LINEAR = Calculator(
    "linear", (tariffs.LINEAR,), NO_VAT, (*ELIGIBILITY_GUARDS, OVERFLOW)
)
# Matches tariff families by substring, for contracts of any status.
LEGACY = Calculator(
    "legacy", tariffs.LEGACY_RULES, STANDARD_VAT, (NOT_FOUND, *_PRICING_GUARDS)
)
# Ordered tariff rules with per-tariff discounts, for active contracts.
STANDARD = Calculator(
    "rules", tariffs.STANDARD_RULES, STANDARD_VAT, (NOT_ACTIVE, *_PRICING_GUARDS)
)

CALCULATORS = (LINEAR, LEGACY, STANDARD)


def dated_vat_calculator(
    vat_rates: DataFrame, rules: Sequence[TariffRule] = tariffs.STANDARD_RULES
) -> Calculator:
    """Build a ``STANDARD`` variant with effective-dated VAT that prices or rejects every order."""
    guards = (BAD_PERIOD, NOT_ACTIVE, ALREADY_INVOICED, *_PRICING_GUARDS)
    return Calculator("dated", rules, DatedVatRates(vat_rates), guards)


def prune_tables_to_requests(
    requests: DataFrame, tables: Tables, request_counts: Mapping[str, int]
) -> Tables:
    """Filter the readings and invoices in ``tables`` to those requested, where this is cheap.

    ``request_counts`` holds the number of requests per month. Requests for the least requested
    months are broadcast, up to the session's broadcast threshold, to filter the two large tables
    at scan time. The remaining months are aggregated in full.
    """
    sorted_months = sorted(request_counts, key=request_counts.get)
    threshold = get_broadcast_threshold(tables.spark)
    cumulative_bytes = accumulate(
        request_counts[month] * _REQUEST_BYTES for month in sorted_months
    )
    sparse_months = [
        month
        for month, size in zip(sorted_months, cumulative_bytes)
        if size <= threshold
    ]
    if not sparse_months:
        return tables
    dense_months = sorted_months[len(sparse_months) :]
    month = dates.period_start(col("billing_period"))
    keys = requests.filter(INVOICES.in_months(sparse_months))
    keys = keys.select("contract_id", month, xxhash64("billing_period"))
    broadcast_keys = broadcast(
        keys.toDF("wanted_contract", "wanted_month", "wanted_period")
    )
    contract_condition = expr("contract_id = wanted_contract")
    period_conditions = {
        READINGS: expr("trunc(reading_date, 'month') = wanted_month"),
        INVOICES: expr("xxhash64(billing_period) = wanted_period"),
    }
    use_in_list = (
        sum(request_counts[month] for month in sparse_months) <= MAX_IN_LIST_IDS
    )
    contract_filter = build_contract_filter(keys) if use_in_list else lit(True)
    pruned_tables = tables
    for table, period_condition in period_conditions.items():
        sparse_rows = tables.read(table, sparse_months).filter(contract_filter)
        sparse_rows = sparse_rows.join(
            broadcast_keys, contract_condition & period_condition, "left_semi"
        )
        dense_rows = (
            tables.read(table, dense_months)
            if dense_months
            else table.empty(tables.spark)
        )
        pruned_tables = pruned_tables.replacing(table, sparse_rows.union(dense_rows))
    return pruned_tables


def build_requested_orders(
    requests: DataFrame, tables: Tables, months: Collection[str] | None = None
) -> DataFrame:
    """Build one order per distinct requested contract and period, with an ``invoiced`` flag.

    ``months``, if given, must cover all requests; only invoices for those months are read.
    """
    orders = with_invoiced_flag(requests.select(ORDER_KEY).distinct(), tables, months)
    return orders.join(get_all_contracts(tables), "contract_id", "left")


def with_invoiced_flag(
    orders: DataFrame, tables: Tables, months: Collection[str] | None
) -> DataFrame:
    """Add ``invoiced``: whether an invoice of any status exists for the contract and period."""
    invoiced_keys = (
        tables.read(INVOICES, months)
        .selectExpr(*ORDER_KEY, "true AS invoiced")
        .distinct()
    )
    return orders.join(invoiced_keys, ORDER_KEY, "left").withColumn(
        "invoiced", isnotnull("invoiced")
    )


def unbilled_contracts(tables: Tables, period: str) -> DataFrame:
    """Return an order per active contract not invoiced for ``period``, ignoring contract dates."""
    unbilled = anti_join(
        get_active_contracts(tables), tables.read(INVOICES, [period]), ["contract_id"]
    )
    return unbilled.withColumns({"billing_period": lit(period), "invoiced": lit(False)})


def find_unbilled_months(
    tables: Tables, first_period: str, last_period: str
) -> DataFrame:
    """Return an order per uninvoiced month in the range in which an active contract was in effect."""
    range_start = greatest(trunc("start_date", "month"), dates.first_day(first_period))
    range_end = least("end_date", dates.first_day(last_period))
    offsets = sequence(
        lit(0), dates.month_number(range_end) - dates.month_number(range_start)
    )
    invoices = tables.read(INVOICES, dates.periods_between(first_period, last_period))
    contract_periods = (
        get_active_contracts(tables)
        .filter(range_start <= range_end)
        .withColumn("offset", explode(offsets))
        .withColumn(
            "billing_period", dates.month_key(add_months(range_start, "offset"))
        )
        .drop("offset")
    )
    return anti_join(contract_periods, invoices, ORDER_KEY).withColumn(
        "invoiced", lit(False)
    )


def quote_invoices(
    orders: DataFrame,
    tables: Tables,
    calculator: Calculator = STANDARD,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Compute each order's kWh, amount and ``vat_rate``, or its rejection ``reason`` and code.

    ``months``, if given, must cover all orders; only readings for those months are read.
    """
    return _price_and_validate(
        _join_billing_inputs(orders, tables, calculator, months), calculator
    ).selectExpr(
        *ORDER_KEY,
        "tariff_id",
        "invoiced",
        "billed_kwh AS total_kwh",
        "IF(reason IS NULL, rate, NULL) AS vat_rate",
        "total_amount",
        "reason",
        "error_code",
    )


def billing_eligibility(tables: Tables, period: str) -> DataFrame:
    """Report each contract's consumption and first failing eligibility guard, as a dry run."""
    orders = get_all_contracts(tables).withColumn("billing_period", lit(period))
    enriched = _join_billing_inputs(
        with_invoiced_flag(orders, tables, [period]), tables, LINEAR, [period]
    )
    return _with_first_failure(enriched, ELIGIBILITY_GUARDS).selectExpr(
        "contract_id",
        "total_kwh",
        "coalesce(reason, 'ELIGIBLE') AS verdict",
        "error_code",
    )


def billing_run_summary(quotes: DataFrame) -> DataFrame:
    """Aggregate contract counts and totals by outcome: ``SUCCESS`` or the rejection reason."""
    return quotes.groupBy(expr("coalesce(reason, 'SUCCESS') AS outcome")).agg(
        count("*").alias("contract_count"),
        F.min("contract_id").alias("first_contract_id"),
        F.sum("total_kwh").alias("total_kwh"),
        F.sum("total_amount").alias("total_amount"),
    )


def invoice_variant_comparison(tables: Tables, period: str) -> DataFrame:
    """Compare each active contract's invoice amount across calculators in a single pass."""
    orders = get_active_contracts(tables).withColumns(
        {"billing_period": lit(period), "invoiced": lit(False)}
    )
    enriched = _join_billing_inputs(orders, tables, STANDARD, [period])
    amount_cols = [f"{calculator.name}_amount" for calculator in CALCULATORS]
    for calculator, amount_col in zip(CALCULATORS, amount_cols):
        enriched = _price_and_validate(enriched, calculator).withColumnRenamed(
            "total_amount", amount_col
        )
    return enriched.selectExpr(
        "contract_id",
        *amount_cols,
        "rules_amount - legacy_amount AS difference",
        """CASE WHEN legacy_amount IS NULL AND rules_amount IS NULL THEN 'both_reject'
                WHEN rules_amount IS NULL THEN 'legacy_only'
                WHEN legacy_amount IS NULL THEN 'rules_only'
                WHEN legacy_amount = rules_amount THEN 'same'
                ELSE 'differs' END AS verdict""",
    )


def reprice_drafts(
    drafts: DataFrame,
    tables: Tables,
    calculator: Calculator = STANDARD,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Reprice the given invoices and add an ``action``; ``updated`` rows get the new totals."""
    orders = (
        drafts.selectExpr(*ORDER_KEY, "false AS invoiced")
        .distinct()
        .join(get_all_contracts(tables), "contract_id")
    )
    quotes = quote_invoices(orders, tables, calculator, months).selectExpr(
        *ORDER_KEY, "total_kwh AS new_kwh", "total_amount AS new_amount"
    )
    action = """CASE WHEN new_amount IS NULL THEN 'rejected'
                     WHEN new_kwh = total_kwh AND new_amount = total_amount THEN 'unchanged'
                     ELSE 'updated' END"""
    updates = {
        "action": expr(action),
        "total_kwh": coalesce("new_kwh", "total_kwh"),
        "total_amount": coalesce("new_amount", "total_amount"),
    }
    return (
        drafts.join(quotes, ORDER_KEY, "left")
        .withColumns(updates)
        .drop("new_kwh", "new_amount")
    )


def _join_billing_inputs(
    orders: DataFrame,
    tables: Tables,
    calculator: Calculator,
    months: Collection[str] | None,
) -> DataFrame:
    readings = tables.read(READINGS, months)
    # For a single month, the readings can be aggregated directly by the join key.
    if months is not None and len(months) == 1 and OTHER_MONTH not in months:
        enriched = orders.join(compute_contract_totals(readings), "contract_id", "left")
        with_spot_price = partial(pricing.with_spot_price_of, period=min(months))
    else:
        enriched = with_period_consumption(orders, readings)
        with_spot_price = partial(
            pricing.with_spot_price, period_column="billing_period"
        )
    enriched = with_tariff(enriched, tables)
    if isinstance(calculator.vat, DatedVatRates) or calculator.vat.by_country:
        enriched = with_client(enriched, tables)
    if NO_SPOT_PRICE in calculator.guards:
        enriched = with_spot_price(enriched, tables.spot_prices)
    return enriched


def _price_and_validate(df: DataFrame, calculator: Calculator) -> DataFrame:
    rules, vat = calculator.rules, calculator.vat
    rated = pricing.rate_with_rules(df, rules).withColumns(
        {
            "month": dates.period_start(col("billing_period")),
            "lacks_input": isnull("net") & tariffs.lacks_input(rules),
            "needs_spot": tariffs.needs_spot_price(rules),
        }
    )
    if isinstance(vat, DatedVatRates):
        taxed = pricing.apply_dated_vat(rated, vat.rates, vat.default)
    else:
        taxed = pricing.apply_vat(rated, vat)
    priced = taxed.withColumns(
        {
            "billed_kwh": col("kwh").try_cast(KWH),
            "total_amount": round_to_cents(col("gross"), MONEY),
        }
    )
    total_cols = ("billed_kwh", "total_amount")
    return _with_first_failure(priced, calculator.guards).withColumns(
        {name: expr(f"IF(reason IS NULL, {name}, NULL)") for name in total_cols}
    )


def _with_first_failure(df: DataFrame, guards: Sequence[Guard]) -> DataFrame:
    reason = first_match((guard.condition, guard.reason) for guard in guards)
    error_code = first_match((guard.condition, guard.error_code) for guard in guards)
    return df.withColumns(
        {"reason": reason.cast("string"), "error_code": error_code.cast("int")}
    )
