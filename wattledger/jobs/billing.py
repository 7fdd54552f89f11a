"""Jobs that create and update invoices.

Each job checks for existing invoices and writes its drafts in the same transaction, so no
contract is billed twice for a period, even if jobs are rerun, restarted or run concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wattledger.functions import dates
from wattledger.functions.amounts import KWH_TOTAL, MONEY_TOTAL
from wattledger.functions.tariffs import STANDARD_RULES, TariffRule
from wattledger.functions.vat import STANDARD_VAT, DatedVatRates, VatRates
from wattledger.jobs.writes import append_missing, upsert, with_new_ids
from wattledger.operators import invoicing
from wattledger.operators.accounts import find_due_status_transitions
from wattledger.operators.invoicing import (
    ALREADY_INVOICED,
    ORDER_KEY,
    STANDARD,
    Calculator,
)
from wattledger.schemas import INVOICES, Table
from wattledger.session import materialize
from wattledger.sources.warehouse import Transaction, Warehouse

# Billing rejections by contract and period, each recorded on its first occurrence.
BILLING_REJECTS = Table(
    "billing_rejects",
    {
        "contract_id": "bigint",
        "billing_period": "string",
        "calculator": "string",
        "reason": "string",
        "error_code": "int",
        "rejected_at": "timestamp",
    },
    month_column="billing_period",
    sort_columns=("contract_id",),
)

# Success and failure metrics for each monthly run.
BILLING_RUNS = Table(
    "billing_runs",
    {
        "run_at": "timestamp",
        "billing_period": "string",
        "instalment": "int",
        "outcome": "string",
        "contract_count": "bigint",
        "first_contract_id": "bigint",
        "total_kwh": KWH_TOTAL,
        "total_amount": MONEY_TOTAL,
    },
)


@dataclass(frozen=True)
class BillingResult:
    """The output of a billing job.

    Attributes:
        quotes: Every order with its totals or rejection reason, and its new invoice ``id``, if any.
        invoices: The created invoices, read back from the warehouse.
    """

    quotes: DataFrame
    invoices: DataFrame

    def drafts_and_rejects(self) -> DataFrame:
        """Return the created invoices and the rejected orders, which get status ``rejected``."""
        drafts = self.invoices.selectExpr(
            *ORDER_KEY, "id AS invoice_id", "total_kwh", "total_amount", "status"
        )
        rejects = self.quotes.filter("reason IS NOT NULL").selectExpr(
            *ORDER_KEY, "'rejected' AS status", "reason", "error_code"
        )
        return drafts.unionByName(rejects, allowMissingColumns=True)

    def answers(self) -> DataFrame:
        """Return every order with its stored invoice and ``vat_rate``, or its rejection reason."""
        drafts = self.invoices.select(
            "id", *ORDER_KEY, "total_kwh", "total_amount", "status"
        )
        orders = self.quotes.select(*ORDER_KEY, "vat_rate", "reason")
        return orders.join(drafts, ORDER_KEY, "left").selectExpr(
            *ORDER_KEY,
            "id AS invoice_id",
            "total_kwh",
            "IF(id IS NULL, NULL, vat_rate) AS vat_rate",
            "total_amount",
            "coalesce(status, 'rejected') AS status",
            f"IF(id IS NULL, coalesce(reason, '{ALREADY_INVOICED.reason}'), NULL) AS reason",
        )

    def union(self, other: BillingResult) -> BillingResult:
        """Return the union of this result and ``other``."""
        return BillingResult(
            self.quotes.union(other.quotes), self.invoices.union(other.invoices)
        )


def run_monthly_billing(
    warehouse: Warehouse,
    now: datetime,
    calculator: Calculator = STANDARD,
    instalments: int = 1,
) -> BillingResult:
    """Bill every active contract that has no invoice for the month before ``now``.

    The run is split into ``instalments`` batches. If it fails, completed batches stay committed.
    """
    return reduce(
        BillingResult.union,
        iter_monthly_billing_batches(warehouse, now, calculator, instalments),
    )


def iter_monthly_billing_batches(
    warehouse: Warehouse,
    now: datetime,
    calculator: Calculator = STANDARD,
    instalments: int = 1,
) -> Iterator[BillingResult]:
    """Run monthly billing one batch of contracts at a time, yielding each result after commit."""
    if instalments < 1:
        raise ValueError("A run needs at least one instalment")
    period = dates.previous_period(now)

    def bill(batch_index: int, transaction: Transaction) -> BillingResult:
        orders = invoicing.unbilled_contracts(transaction, period)
        if instalments > 1:
            orders = orders.filter(
                pmod(xxhash64("contract_id"), instalments) == batch_index
            )
        quotes = invoicing.quote_invoices(orders, transaction, calculator, [period])
        result = _append_draft_invoices(transaction, quotes, calculator, now, [period])
        run_metadata = {
            "run_at": dates.instant(now),
            "billing_period": lit(period),
            "instalment": lit(batch_index),
        }
        summary = invoicing.billing_run_summary(result.quotes)
        transaction.append(BILLING_RUNS, summary.withColumns(run_metadata))
        return result

    warehouse.copy_in(INVOICES)
    for batch_index in range(instalments):
        yield warehouse.transact(partial(bill, batch_index))


def bill_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    now: datetime,
    calculator: Calculator = STANDARD,
) -> BillingResult:
    """Bill each distinct ``(contract_id, billing_period)`` in ``requests`` that has no invoice."""
    warehouse.copy_in(INVOICES)
    bill = partial(bill_batch, requests=requests, now=now, calculator=calculator)
    return warehouse.transact(bill)


def bill_with_rules(
    warehouse: Warehouse,
    requests: DataFrame,
    now: datetime,
    rules: Sequence[TariffRule] = STANDARD_RULES,
    vat: VatRates | DatedVatRates = STANDARD_VAT,
) -> BillingResult:
    """Run :func:`bill_requests` for active contracts with the given tariff rules and VAT rates."""
    return bill_requests(
        warehouse, requests, now, replace(STANDARD, rules=rules, vat=vat)
    )


def bill_at_dated_vat(
    warehouse: Warehouse,
    requests: DataFrame | tuple[int, str],
    now: datetime,
    vat_rates: DataFrame,
    rules: Sequence[TariffRule] = STANDARD_RULES,
) -> DataFrame:
    """Bill one or more ``(contract_id, billing_period)`` requests using effective-dated VAT rates.

    Returns each distinct request with its stored invoice or its rejection reason.
    """
    if isinstance(requests, tuple):
        requests = create_single_request(warehouse.spark, *requests)
    calculator = invoicing.dated_vat_calculator(vat_rates, rules)
    return bill_requests(warehouse, requests, now, calculator).answers()


def create_single_request(
    spark: SparkSession, contract_id: int | str, period: str
) -> DataFrame:
    """Create a DataFrame containing a single billing request."""
    return spark.sql(
        "SELECT bigint(?) AS contract_id, ? AS billing_period", [contract_id, period]
    )


def bill_batch(
    transaction: Transaction, requests: DataFrame, now: datetime, calculator: Calculator
) -> BillingResult:
    """Bill requests within a transaction, reading only the requested month partitions."""
    requests = materialize(requests.select(ORDER_KEY))
    month_counts = dict(requests.groupBy(INVOICES.month()).count().collect())
    months = sorted(month_counts)
    tables = invoicing.prune_tables_to_requests(requests, transaction, month_counts)
    orders = invoicing.build_requested_orders(requests, tables, months)
    quotes = invoicing.quote_invoices(orders, tables, calculator, months)
    return _append_draft_invoices(transaction, quotes, calculator, now, months)


def backfill(
    warehouse: Warehouse,
    first_period: str,
    last_period: str,
    now: datetime,
    calculator: Calculator = STANDARD,
) -> BillingResult:
    """Bill active contracts for each uninvoiced month in the range when they were in effect."""
    months = dates.periods_between(first_period, last_period)

    def bill(transaction: Transaction) -> BillingResult:
        orders = invoicing.find_unbilled_months(transaction, first_period, last_period)
        quotes = invoicing.quote_invoices(orders, transaction, calculator, months)
        return _append_draft_invoices(transaction, quotes, calculator, now, months)

    warehouse.copy_in(INVOICES)
    return warehouse.transact(bill)


def refresh_drafts(
    warehouse: Warehouse, calculator: Calculator = STANDARD
) -> DataFrame:
    """Reprice the stored drafts from the current readings, and return each with its ``action``."""

    def refresh(transaction: Transaction) -> DataFrame:
        drafts = transaction.invoices.filter("status = 'draft'")
        months = INVOICES.months_of(drafts)
        repriced = materialize(
            invoicing.reprice_drafts(drafts, transaction, calculator, months)
        )
        upsert(transaction, INVOICES, repriced.filter("action = 'updated'"), ["id"])
        return repriced

    warehouse.copy_in(INVOICES)
    return warehouse.transact(refresh)


def advance_statuses(
    warehouse: Warehouse, now: datetime, payment_days: int = 30
) -> DataFrame:
    """Issue valid drafts for past months, mark unpaid invoices overdue, and return the changes."""

    def update_statuses(transaction: Transaction) -> DataFrame:
        changes = materialize(
            find_due_status_transitions(transaction, now, payment_days)
        )
        upsert(transaction, INVOICES, changes, ["id"])
        return changes

    warehouse.copy_in(INVOICES)
    return warehouse.transact(update_statuses)


def _append_draft_invoices(
    transaction: Transaction,
    quotes: DataFrame,
    calculator: Calculator,
    now: datetime,
    months: Sequence[str],
) -> BillingResult:
    quotes = with_new_ids(
        transaction, INVOICES, quotes, ORDER_KEY, only="reason IS NULL AND NOT invoiced"
    )
    drafts = quotes.filter("id IS NOT NULL").withColumns(
        {
            "status": lit("draft"),
            "issued_at": lit(None),
            "created_at": dates.utc_ntz_literal(now),
        }
    )
    rejects = quotes.filter("reason IS NOT NULL").withColumns(
        {"calculator": lit(calculator.name), "rejected_at": dates.instant(now)}
    )
    key = [*ORDER_KEY, "calculator", "reason"]
    existing = transaction.read(BILLING_REJECTS, months)
    append_missing(transaction, BILLING_REJECTS, rejects, key, existing)
    return BillingResult(quotes, transaction.append(INVOICES, drafts))
