"""Enrich contracts with tariff and client attributes.

Joins default to left joins, so contracts with a dangling foreign key are kept for reporting. The
clients table grows with the business and is never forced to broadcast; adaptive query execution
splits the skewed partition of a client with many contracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.operators.joins import broadcast_if_small
from wattledger.sources.tables import Tables

# Statuses must match exactly: 'Active' is not billed, and the data quality checks report it.
IS_ACTIVE = "status = 'active'"


def get_all_contracts(tables: Tables) -> DataFrame:
    """Return all contracts, keyed by ``contract_id``."""
    return tables.contracts.withColumnRenamed("id", "contract_id").drop("created_at")


def get_active_contracts(tables: Tables) -> DataFrame:
    """Return contracts whose status is active, regardless of their start and end dates."""
    return get_all_contracts(tables).filter(IS_ACTIVE)


def select_tariff_terms(tariffs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select tariff columns, aliased to the names that tariff rules expect."""
    return tariffs.selectExpr(
        "id AS tariff_id",
        "code AS tariff_code",
        "price_per_kwh",
        "fixed_monthly",
        "discount_pct",
        *extra_columns,
    )


def with_tariff(contracts: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add the tariff's code, price, fee and discount, even if the tariff is inactive."""
    return contracts.join(
        broadcast_if_small(select_tariff_terms(tables.tariffs)), "tariff_id", how
    )


def with_client(contracts: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add the client's name, tax id and country. The country determines VAT and the regulator."""
    clients = tables.clients.selectExpr(
        "id AS client_id", "full_name", "fiscal_id", "country"
    )
    return contracts.join(clients, "client_id", how)
