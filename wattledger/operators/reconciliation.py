"""Reconciliation of invoices against meter readings and contract terms."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    trunc,
)

from wattledger.functions import dates
from wattledger.functions.amounts import KWH_TOTAL, MONEY, MONEY_TOTAL, sum_kwh
from wattledger.operators.groups import GroupOps, apply_per_group
from wattledger.operators.invoicing import ORDER_KEY
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.terms import get_all_contracts, with_tariff
from wattledger.operators.usage import monthly_usage
from wattledger.session import materialize, stage
from wattledger.sources.tables import Tables

_CONTRACT_MONTH_KEY = ["contract_id", "month"]


def reconcile_invoices(
    tables: Tables, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Compare billed and metered energy per contract and period, adding a ``finding`` to each."""
    billed = tables.invoices.groupBy(ORDER_KEY).agg(
        count("*").alias("invoice_count"), F.sum("total_kwh").alias("billed_kwh")
    )
    metered = monthly_usage(tables.readings).selectExpr(
        "contract_id", "month_key AS billing_period", "total_month_kwh AS metered_kwh"
    )
    return (
        billed.join(metered, ORDER_KEY, "full")
        .fillna({"invoice_count": 0})
        .selectExpr("*", "billed_kwh - metered_kwh AS difference_kwh")
        .selectExpr(
            "*",
            f"""CASE WHEN invoice_count = 0 THEN 'unbilled'
                     WHEN invoice_count > 1 THEN 'billed_twice'
                     WHEN metered_kwh IS NULL THEN 'unmetered'
                     WHEN billed_kwh IS NULL THEN 'no_total'
                     WHEN abs(difference_kwh) <= {tolerance:f} * abs(metered_kwh) THEN 'agrees'
                     WHEN difference_kwh > 0 THEN 'overbilled'
                     ELSE 'underbilled' END AS finding""",
        )
    )


def compare_invoice_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each contract's invoice counts before and after a run, and its totals after it."""
    counts_before = before.groupBy("contract_id").count()
    return (
        after.groupBy("contract_id")
        .agg(
            count("*").alias("invoices_after"),
            F.sum("total_kwh").alias("total_kwh"),
            F.sum("total_amount").alias("total_amount"),
        )
        .join(counts_before, "contract_id", "left")
        .selectExpr(
            "contract_id",
            "coalesce(count, 0) AS invoices_before",
            "invoices_after",
            "total_kwh",
            "total_amount",
        )
    )


def find_fees_for_unsupplied_days(tables: Tables) -> DataFrame:
    """Find invoices whose billing month is not fully covered by the contract term.

    Billing ignores contract dates and charges the full monthly fee. ``unearned_fee`` is the
    prorated fee for days without supply, before discounts and VAT, or null if there is no fee.
    """
    month = dates.period_start(col("billing_period"))
    covered_days = (
        "datediff(least(end_date, last_day(month)), greatest(start_date, month)) + 1"
    )
    return (
        tables.invoices.select("id", *ORDER_KEY, month.alias("month"))
        .join(with_tariff(get_all_contracts(tables), tables), "contract_id")
        .selectExpr(
            "*",
            "day(last_day(month)) AS days",
            f"greatest({covered_days}, 0) AS supplied_days",
        )
        .filter("supplied_days < days")
        .selectExpr(
            "id AS invoice_id",
            *ORDER_KEY,
            "supplied_days",
            f"CAST(fixed_monthly * (days - supplied_days) / days AS {MONEY}) AS unearned_fee",
        )
    )


def compute_late_reading_adjustments(tables: Tables) -> DataFrame:
    """Return invoices with late-arriving readings for their month, and those readings' value.

    To avoid joining invoices to readings, both are unioned into one timeline per contract and
    month, sorted newest first. An invoice's late readings are then the ones that precede it.
    """
    month = dates.period_start(col("billing_period")).alias("month")
    invoices = tables.invoices.select("contract_id", month, "created_at", "id").dropna()
    arrivals = stage(_aggregate_readings_by_arrival(tables))
    late_candidates = arrivals.filter("created_at IS NOT NULL")
    affected_keys = stage(late_candidates.select(_CONTRACT_MONTH_KEY).distinct())
    timeline = late_candidates.unionByName(
        invoices.join(affected_keys, _CONTRACT_MONTH_KEY), allowMissingColumns=True
    )
    totals = arrivals.groupBy(_CONTRACT_MONTH_KEY).agg(F.sum("kwh").alias("month_kwh"))
    prices = with_tariff(get_all_contracts(tables), tables).select(
        "contract_id", "price_per_kwh"
    )
    return (
        apply_per_group(
            materialize(timeline),
            _CONTRACT_MONTH_KEY,
            _find_invoices_with_late_readings,
        )
        .join(totals, _CONTRACT_MONTH_KEY)
        .join(prices, "contract_id", "left")
        .withColumn("billing_period", dates.month_key("month"))
        .selectExpr(
            "id AS invoice_id",
            *ORDER_KEY,
            "late_readings",
            "late_kwh",
            f"CAST(month_kwh - late_kwh AS {KWH_TOTAL}) AS known_kwh",
            f"try_cast(late_kwh * price_per_kwh AS {MONEY_TOTAL}) AS late_value",
        )
    )


def _aggregate_readings_by_arrival(tables: Tables) -> DataFrame:
    """Aggregate readings by contract, month and arrival time.

    Most readings arrive before the earliest invoice for their month, so they cannot be late.
    Their arrival time is set to null, which collapses them into one row per contract and month.
    """
    first_invoices = (
        tables.invoices.groupBy("billing_period")
        .agg(F.min("created_at").alias("first_invoice_at"))
        .withColumn("month", dates.period_start(col("billing_period")))
    )
    arrival_time = expr(
        "IF(created_at > first_invoice_at, created_at, NULL) AS created_at"
    )
    return (
        tables.readings.withColumn("month", trunc("reading_date", "month"))
        .join(broadcast_if_small(stage(first_invoices)), "month")
        .groupBy("contract_id", "month", arrival_time)
        .agg(sum_kwh("kwh_consumed").alias("kwh"), count("*").alias("readings"))
    )


def _find_invoices_with_late_readings(
    timeline: DataFrame, months: GroupOps
) -> DataFrame:
    running_totals = months.preceding(
        timeline,
        [desc_nulls_last("created_at"), asc_nulls_last("id")],
        late_readings=(F.sum, col("readings")),
        late_kwh=(F.sum, col("kwh")),
    )
    return running_totals.filter("id IS NOT NULL AND late_readings > 0").withColumn(
        "late_kwh", col("late_kwh").cast(KWH_TOTAL)
    )
