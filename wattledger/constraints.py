"""Integrity constraints of the billing database.

File storage does not enforce them, so quality checks report violations and imports reject them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from wattledger.functions.dates import to_utc
from wattledger.schemas import (
    CLIENTS,
    CONTRACTS,
    INVOICES,
    READINGS,
    SYNC_LOG,
    TARIFFS,
    Table,
)


@dataclass(frozen=True)
class Constraints:
    """Constraints on a table, in addition to its unique ``id``.

    Attributes:
        required: Non-nullable columns. Those with a default may be omitted.
        widths: Maximum length of each string column, in Unicode code points.
        decimals: Columns whose values must fit their declared precision.
        allowed: Allowed values for each column.
        defaults: Default value, as a string, for each column that is omitted.
        unique: Columns that together form a unique key.
        parents: Foreign key columns, mapped to the table whose ``id`` they reference.
    """

    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    decimals: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)


CONSTRAINTS = {
    CLIENTS: Constraints(
        required=("fiscal_id", "full_name", "country"),
        widths={"fiscal_id": 20, "full_name": 200, "email": 150, "country": 2},
        unique=("fiscal_id",),
    ),
    TARIFFS: Constraints(
        required=("code", "price_per_kwh", "fixed_monthly", "country", "active"),
        widths={"code": 20, "description": 200, "country": 2},
        decimals=("price_per_kwh", "fixed_monthly"),
        defaults={"fixed_monthly": "0", "active": "true"},
        unique=("code",),
    ),
    CONTRACTS: Constraints(
        required=("client_id", "tariff_id", "cups", "start_date", "status"),
        widths={"cups": 25, "status": 20},
        allowed={"status": ("active", "cancelled", "pending")},
        parents={"client_id": CLIENTS, "tariff_id": TARIFFS},
    ),
    READINGS: Constraints(
        required=("contract_id", "reading_date", "kwh_consumed", "source"),
        widths={"source": 20},
        decimals=("kwh_consumed",),
        allowed={"source": ("smart_meter", "manual", "estimate")},
        parents={"contract_id": CONTRACTS},
    ),
    INVOICES: Constraints(
        required=("contract_id", "billing_period", "status"),
        widths={"billing_period": 7, "status": 20},
        decimals=("total_kwh", "total_amount"),
        allowed={"status": ("draft", "issued", "paid", "overdue")},
        defaults={"status": "draft"},
        unique=("contract_id", "billing_period"),
        parents={"contract_id": CONTRACTS},
    ),
    SYNC_LOG: Constraints(
        required=("contract_id", "status"),
        widths={"external_id": 50, "status": 20},
        allowed={"status": ("pending", "success", "failed")},
        defaults={"status": "pending"},
        parents={"contract_id": CONTRACTS},
    ),
}


def get_column_defaults(table: Table, now: datetime) -> dict[str, str]:
    """Return a table's defaults as strings, using ``now`` for ``created_at`` if present."""
    defaults = dict(CONSTRAINTS[table].defaults)
    if "created_at" in table.columns:
        defaults["created_at"] = f"{to_utc(now):%Y-%m-%d %H:%M:%S}"
    return defaults
