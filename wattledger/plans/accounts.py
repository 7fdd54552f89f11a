"""Plans that report on invoices, receivables and the contract portfolio."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.dates import previous_period
from wattledger.operators import accounts, reconciliation, supply_points
from wattledger.plans.common import AS_OF, FIRST_PERIOD, Source, resolve_tables


def clients_with_uninvoiced_contracts(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find clients with contracts that have never been invoiced, and count those contracts."""
    return accounts.find_clients_with_uninvoiced_contracts(
        resolve_tables(spark, sf_dir)
    )


def clients_never_invoiced(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find clients who have contracts but no invoices."""
    return accounts.find_clients_never_invoiced(resolve_tables(spark, sf_dir))


def revenue_rollup(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Aggregate invoiced energy and revenue by country, month and tariff, with subtotals."""
    return accounts.build_revenue_rollup(resolve_tables(spark, sf_dir))


def receivables_aging(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Return each client's outstanding balance, bucketed by invoice age."""
    return accounts.compute_receivables_aging(resolve_tables(spark, sf_dir), now.date())


def client_statement(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return one statement line per client and month, with the running unpaid balance."""
    return accounts.build_client_statement(resolve_tables(spark, sf_dir))


def linked_client_groups(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Group clients transitively by shared supply point or email, with overdue totals per group."""
    return accounts.group_linked_clients(resolve_tables(spark, sf_dir))


def invoice_reconciliation(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Reconcile billed and metered energy to find missing, duplicate and incorrect invoices."""
    return reconciliation.reconcile_invoices(resolve_tables(spark, sf_dir))


def late_reading_adjustments(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find invoices created before all their readings arrived, and price the late readings."""
    return reconciliation.compute_late_reading_adjustments(
        resolve_tables(spark, sf_dir)
    )


def fees_for_unsupplied_days(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Compute unearned fees on invoices for months partly or wholly outside the contract term."""
    return reconciliation.find_fees_for_unsupplied_days(resolve_tables(spark, sf_dir))


def overlapping_contracts(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find contracts with overlapping date ranges on the same supply point."""
    return supply_points.overlapping_contracts(resolve_tables(spark, sf_dir).contracts)


def tariff_switches(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Count tariff transitions between consecutive contracts on the same supply point."""
    return supply_points.count_tariff_switches(resolve_tables(spark, sf_dir))


def portfolio_movement(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Return opening, started, ended and closing contract counts by tariff and month."""
    contracts = resolve_tables(spark, sf_dir).contracts
    return supply_points.compute_portfolio_movement(
        contracts, FIRST_PERIOD, previous_period(now)
    )
