"""Reports on client invoicing, payments and outstanding balances."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, expr, lit, row_number

from wattledger.functions import dates
from wattledger.functions.amounts import (
    KWH_TOTAL,
    MONEY_GRAND_TOTAL,
    MONEY_TOTAL,
    sum_or_zero,
)
from wattledger.operators.graphs import connected_components
from wattledger.operators.groups import SkewAwareGrouping, with_group_totals
from wattledger.operators.terms import with_client, with_tariff
from wattledger.sources.tables import Tables

_ISSUED_ON = "date(coalesce(issued_at, created_at))"

_AGE_BUCKETS = {
    "amount_0_30": "age <= 30",
    "amount_31_60": "age BETWEEN 31 AND 60",
    "amount_61_90": "age BETWEEN 61 AND 90",
    "amount_over_90": "age > 90",
    "amount_undated": "age IS NULL",
}


def find_clients_with_uninvoiced_contracts(tables: Tables) -> DataFrame:
    """Return clients with contracts that have no invoices, and the count of those contracts."""
    uninvoiced = _get_contract_clients(tables).join(
        _get_invoiced_contracts(tables), "contract_id", "left_anti"
    )
    return (
        with_client(uninvoiced.groupBy("client_id").count(), tables, "inner")
        .groupBy("full_name", "fiscal_id")
        .agg(F.sum("count").alias("contract_count"))
    )


def find_clients_never_invoiced(tables: Tables) -> DataFrame:
    """Return clients who have contracts but no invoices on any of them."""
    never_invoiced = (
        _get_contract_clients(tables)
        .join(_get_invoiced_contracts(tables), "contract_id", "left")
        .groupBy("client_id")
        .agg(
            count("*").alias("contract_count"),
            count("invoiced").alias("invoiced_count"),
        )
        .filter("invoiced_count = 0")
    )
    return with_client(never_invoiced, tables, "inner").select(
        "client_id", "full_name", "fiscal_id", "contract_count"
    )


def build_revenue_rollup(tables: Tables) -> DataFrame:
    """Roll up invoiced energy and amounts by country, period and tariff, with a grand total.

    A contract has one country and one tariff, so flagging one of its periods makes distinct
    contract counts additive at every level. This avoids a distinct aggregation over the invoices.
    """
    dimensions = ["country", "billing_period", "tariff_code"]
    measures = {
        "invoice_count": "bigint",
        "in_period": "bigint",
        "in_any_period": "bigint",
        "total_kwh": KWH_TOTAL,
        "total_amount": MONEY_TOTAL,
        "paid_amount": MONEY_TOTAL,
    }
    agg_exprs = [
        sum_or_zero(name, data_type).alias(name) for name, data_type in measures.items()
    ]
    period_rank = row_number().over(
        Window.partitionBy("contract_id").orderBy("billing_period")
    )
    base_totals = (
        _aggregate_issued_invoices(tables)
        .withColumns(
            {"in_period": lit(1), "in_any_period": (period_rank == 1).cast("int")}
        )
        .join(
            with_client(with_tariff(_get_contract_clients(tables), tables), tables),
            "contract_id",
            "left",
        )
        .fillna("UNKNOWN", ["country", "tariff_code"])
        .groupBy(dimensions)
        .agg(*agg_exprs)
    )
    depth = expr(f"int({len(dimensions)} - bit_count(grouping_id())) AS depth")
    # A placeholder row ensures a grand total on empty input; its other rollup rows are dropped.
    placeholder = tables.spark.sql("SELECT 0L AS invoice_count")
    return (
        base_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(dimensions)
        .agg(depth, *agg_exprs)
        .filter("depth = 0 OR invoice_count > 0")
        .fillna("ALL", dimensions)
        .selectExpr(
            "depth",
            *dimensions,
            "invoice_count",
            "IF(depth >= 2, in_period, in_any_period) AS contract_count",
            "total_kwh",
            "total_amount",
            "paid_amount",
        )
    )


def compute_receivables_aging(tables: Tables, today: date) -> DataFrame:
    """Compute each client's outstanding balance, bucketed by days since invoice issue."""
    contract_balances = (
        tables.invoices.filter("status IN ('issued', 'overdue')")
        .withColumn("age", datediff(lit(today), expr(_ISSUED_ON)))
        .groupBy("contract_id")
        .agg(
            count("*").alias("open_invoices"),
            *(
                expr(f"sum(total_amount) FILTER (WHERE {predicate}) AS {bucket}")
                for bucket, predicate in _AGE_BUCKETS.items()
            ),
            F.sum("total_amount").alias("open_amount"),
            F.max("age").alias("oldest_days"),
        )
    )
    return (
        contract_balances.join(_get_contract_clients(tables), "contract_id")
        .groupBy("client_id")
        .agg(
            F.sum("open_invoices").alias("open_invoices"),
            *(
                sum_or_zero(x, MONEY_TOTAL).alias(x)
                for x in (*_AGE_BUCKETS, "open_amount")
            ),
            F.max("oldest_days").alias("oldest_days"),
        )
    )


def find_due_status_transitions(
    tables: Tables, now: datetime, payment_days: int = 30
) -> DataFrame:
    """Return invoices due for a status transition, with their updated values and ``old_status``.

    A draft is issued once its month has ended, unless it needs manual review: a total is missing,
    its contract is unknown, or the contract has another invoice for that month. An issued invoice
    with a positive amount becomes overdue more than ``payment_days`` after its issue date, falling
    back to its creation date if that is null.
    """
    invoices = tables.invoices
    period = col("billing_period")
    unique_drafts = (
        invoices.filter(dates.is_period(period) & (period < dates.period_of(now)))
        .groupBy("contract_id", "billing_period")
        .agg(
            F.min("id").alias("id"),
            expr("count(*) = 1 AND every(status = 'draft') AS ready"),
        )
        .filter("ready")
        .join(_get_contract_clients(tables), "contract_id", "left_semi")
    )
    to_issue = (
        invoices.filter(
            "status = 'draft' AND total_kwh IS NOT NULL AND total_amount IS NOT NULL"
        )
        .join(unique_drafts, "id", "left_semi")
        .withColumn("issued_at", dates.utc_ntz_literal(now))
    )
    receivables = invoices.filter("status = 'issued' AND total_amount > 0")
    past_due = receivables.filter(date_add(expr(_ISSUED_ON), payment_days) < now.date())
    return to_issue.unionByName(past_due).withColumns(
        {
            "old_status": col("status"),
            "status": expr("IF(status = 'draft', 'issued', 'overdue')"),
        }
    )


def build_client_statement(tables: Tables) -> DataFrame:
    """Aggregate invoices per client and period across contracts, with a running unpaid balance."""
    statement_lines = (
        _aggregate_issued_invoices(tables)
        .join(_get_contract_clients(tables), "contract_id")
        .groupBy("client_id", "billing_period")
        .agg(
            count("*").alias("contract_count"),
            sum_or_zero("total_amount", MONEY_TOTAL).alias("invoiced_amount"),
            sum_or_zero("paid_amount", MONEY_TOTAL).alias("paid_amount"),
        )
    )
    running_window = Window.partitionBy("client_id").orderBy("billing_period")
    balance = expr("sum(invoiced_amount - paid_amount)").over(running_window)
    return with_client(statement_lines, tables, "inner").select(
        "client_id",
        "billing_period",
        "fiscal_id",
        "contract_count",
        "invoiced_amount",
        "paid_amount",
        balance.cast(MONEY_GRAND_TOTAL).alias("balance"),
    )


def group_linked_clients(tables: Tables) -> DataFrame:
    """Group clients linked transitively by supply point or email, with each group's overdue total.

    Clients that share an identifier are linked to the smallest id among them rather than pairwise,
    so an address shared by millions adds only one edge per client.
    """
    clients = tables.clients.selectExpr(
        "id AS client_id", "lower(trim(email)) AS email"
    )
    email_keys = clients.selectExpr("client_id", "'email' AS kind", "email AS shared")
    supply_point_keys = tables.contracts.join(
        clients, "client_id", "left_semi"
    ).selectExpr("client_id", "'cups' AS kind", "cups AS shared")
    match_keys = email_keys.unionByName(supply_point_keys).filter("shared != ''")
    edges = with_group_totals(match_keys, ["kind", "shared"], other=F.min("client_id"))
    components = connected_components(
        edges.filter("other < client_id").withColumnRenamed("client_id", "node")
    )

    overdue_totals = (
        tables.invoices.filter("status = 'overdue'")
        .groupBy("contract_id")
        .agg(F.sum("total_amount").alias("overdue"))
        .join(_get_contract_clients(tables), "contract_id")
        .groupBy("client_id")
        .agg(F.sum("overdue").alias("overdue"))
    )
    linked_clients = components.selectExpr("node AS client_id", "root AS group_id")
    members = (
        clients.join(linked_clients, "client_id", "left")
        .selectExpr("client_id", "coalesce(group_id, client_id) AS group_id")
        .join(overdue_totals, "client_id", "left")
    )
    grouping = SkewAwareGrouping(linked_clients, ["group_id"])
    return grouping.totals(
        members, group_size=count("*"), debt=F.sum("overdue")
    ).selectExpr(
        "client_id",
        "group_id",
        "group_size",
        f"CAST(coalesce(debt, 0) AS {MONEY_TOTAL}) AS group_overdue",
    )


def _get_contract_clients(tables: Tables) -> DataFrame:
    return tables.contracts.selectExpr("id AS contract_id", "client_id", "tariff_id")


def _get_invoiced_contracts(tables: Tables) -> DataFrame:
    return tables.invoices.selectExpr("contract_id", "true AS invoiced").distinct()


def _aggregate_issued_invoices(tables: Tables) -> DataFrame:
    """Aggregate issued, paid and overdue invoices by contract and period, excluding drafts."""
    return (
        tables.invoices.filter("status IN ('issued', 'paid', 'overdue')")
        .groupBy("contract_id", "billing_period")
        .agg(
            count("*").alias("invoice_count"),
            F.sum("total_kwh").alias("total_kwh"),
            F.sum("total_amount").alias("total_amount"),
            expr("sum(total_amount) FILTER (WHERE status = 'paid') AS paid_amount"),
        )
    )
