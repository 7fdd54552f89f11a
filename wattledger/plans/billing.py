"""Plans that run or preview contract billing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.dates import previous_period
from wattledger.jobs import billing, nightly
from wattledger.operators import invoicing, usage
from wattledger.operators.invoicing import ORDER_KEY
from wattledger.plans.common import (
    AS_OF,
    FIRST_PERIOD,
    Source,
    resolve_tables,
    create_scratch_warehouse,
)
from wattledger.schemas import INVOICES

_QUOTE = [*ORDER_KEY, "total_kwh", "total_amount", "reason"]


def monthly_billing_run(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Bill active contracts not yet invoiced for last month; return drafts and rejects."""
    result = billing.run_monthly_billing(create_scratch_warehouse(spark, sf_dir), now)
    return result.drafts_and_rejects().drop("error_code")


def linear_invoices(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Bill the queued requests at kWh times price plus fee; return drafts and error codes."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    requests = warehouse.inputs.billing_requests
    return billing.bill_requests(
        warehouse, requests, now, invoicing.LINEAR
    ).drafts_and_rejects()


def legacy_invoices(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Bill the queued requests with the legacy tariff families and VAT."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    requests = warehouse.inputs.billing_requests
    result = billing.bill_requests(warehouse, requests, now, invoicing.LEGACY)
    return result.quotes.selectExpr(*_QUOTE, "id IS NOT NULL AS appended")


def rule_invoices(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Bill the queued requests with the standard tariff rules and VAT."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    result = billing.bill_with_rules(warehouse, warehouse.inputs.billing_requests, now)
    return result.quotes.selectExpr(*_QUOTE, "id IS NOT NULL AS appended")


def dated_vat_billing(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Bill queued requests at effective-dated VAT rates; return invoices or rejection reasons."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    inputs = warehouse.inputs
    return billing.bill_at_dated_vat(
        warehouse, inputs.billing_requests, now, inputs.vat_rates
    )


def nightly_load_and_bill(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Load spot prices, contract changes and new readings, then bill last month."""
    return nightly.load_and_bill(create_scratch_warehouse(spark, sf_dir), now)


def billing_backfill(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Bill every past month in which an active contract was in effect but not invoiced."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    last_period = previous_period(now)
    return billing.backfill(warehouse, FIRST_PERIOD, last_period, now).quotes.select(
        _QUOTE
    )


def refresh_draft_invoices(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Reprice drafts from current readings; return all invoices, marking non-drafts as locked."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    actions = billing.refresh_drafts(warehouse).select("id", "action")
    return (
        warehouse.read(INVOICES)
        .join(actions, "id", "left")
        .fillna({"action": "locked"})
        .select("id", *ORDER_KEY, "total_kwh", "total_amount", "action")
    )


def advance_invoice_statuses(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Issue valid drafts and mark invoices unpaid for 30 days overdue; return the updated rows."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    status_changes = billing.advance_statuses(warehouse, now).select("id", "old_status")
    updated_invoices = warehouse.read(INVOICES).join(status_changes, "id")
    return updated_invoices.select(
        "id", *ORDER_KEY, "old_status", "status", "issued_at"
    )


def unbilled_contracts(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Find active contracts that have no invoice for last month."""
    orders = invoicing.unbilled_contracts(
        resolve_tables(spark, sf_dir), previous_period(now)
    )
    return orders.select(*ORDER_KEY, "client_id", "tariff_id")


def period_consumption(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return consumption for each requested contract and period; null without readings."""
    tables = resolve_tables(spark, sf_dir)
    orders = tables.billing_requests.select(ORDER_KEY).distinct()
    return usage.with_period_consumption(orders, tables.readings)


def billing_eligibility(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Return each contract's consumption last month and its first failed eligibility check."""
    return invoicing.billing_eligibility(
        resolve_tables(spark, sf_dir), previous_period(now)
    )


def billing_run_summary(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Preview the monthly run's billed totals and rejected contract counts by reason."""
    tables = resolve_tables(spark, sf_dir)
    period = previous_period(now)
    orders = invoicing.unbilled_contracts(tables, period)
    return invoicing.billing_run_summary(
        invoicing.quote_invoices(orders, tables, months=[period])
    )


def invoice_variant_comparison(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Compare each active contract's charge for last month across the three calculators."""
    tables = resolve_tables(spark, sf_dir)
    return invoicing.invoice_variant_comparison(tables, previous_period(now))
