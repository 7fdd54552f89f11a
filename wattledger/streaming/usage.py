"""Streaming usage aggregates. Late readings always count toward the month of their reading date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions import dates, tariffs
from wattledger.functions.amounts import KWH, KWH_TOTAL, sum_kwh
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.terms import get_active_contracts, select_tariff_terms
from wattledger.operators.usage import find_discount_threshold_crossings
from wattledger.schemas import Table
from wattledger.session import stage
from wattledger.sources.pruning import build_contract_filter
from wattledger.sources.tables import Tables
from wattledger.sources.warehouse import Snapshot, Transaction, Warehouse
from wattledger.streaming.runner import get_batch_id, start_stream
from wattledger.streaming.versions import VersionedTable

_CONTRACT_MONTH = ("contract_id", "month_key")
_ALERT_STREAM = "discount_alerts"

LIVE_USAGE = VersionedTable(
    "live_usage",
    {
        "contract_id": "bigint",
        "month_key": "string",
        "total_kwh": KWH_TOTAL,
        "reading_count": "bigint",
        "estimated_kwh": KWH_TOTAL,
        "last_reading_date": "date",
        "last_reading_id": "bigint",
        "last_kwh": KWH,
    },
    month_column="month_key",
    sort_columns=("contract_id",),
    key=_CONTRACT_MONTH,
    version="reading_count",
)

# Per-batch daily usage increments for indexed contracts. Used to recompute alerts when
# readings arrive late.
INDEXED_DAYS = Table(
    "indexed_daily_usage",
    {"contract_id": "bigint", "reading_date": "date", "kwh_consumed": KWH_TOTAL},
    month_column="reading_date",
    sort_columns=("contract_id",),
)

DISCOUNT_ALERTS = VersionedTable(
    "discount_alerts",
    {
        "contract_id": "bigint",
        "month_key": "string",
        "crossed_on": "date",
        "kwh_at_crossing": KWH_TOTAL,
        "month_kwh": KWH_TOTAL,
        "discount_earned": "boolean",
        "batch": "bigint",
    },
    month_column="month_key",
    key=_CONTRACT_MONTH,
    version="batch",
    deleted="crossed_on IS NULL",
)


def stream_monthly_usage(
    warehouse: Warehouse, readings: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each contract's monthly totals and latest reading. See :func:`live_usage`."""
    return start_stream(
        warehouse, "monthly_usage", readings.drop("created_at"), _add_usage, every
    )


def live_usage(tables: Snapshot) -> DataFrame:
    """Return the current usage for each contract and month with at least one reading."""
    return LIVE_USAGE.current(tables.read(LIVE_USAGE))


def _add_usage(transaction: Transaction, readings: DataFrame) -> None:
    partials_df = readings.selectExpr(
        "contract_id",
        "kwh_consumed AS total_kwh",
        "1L AS reading_count",
        "IF(source = 'estimate', kwh_consumed, 0) AS estimated_kwh",
        "reading_date AS last_reading_date",
        "id AS last_reading_id",
        "kwh_consumed AS last_kwh",
    )
    new_df = stage(_aggregate_usage(partials_df))
    existing_df = transaction.read(LIVE_USAGE, LIVE_USAGE.months_of(new_df))
    matched_df = existing_df.filter(build_contract_filter(new_df)).join(
        new_df, [*_CONTRACT_MONTH], "semi"
    )
    transaction.append(
        LIVE_USAGE, _aggregate_usage(new_df.unionByName(LIVE_USAGE.current(matched_df)))
    )


def _aggregate_usage(df: DataFrame) -> DataFrame:
    monthly_df = df.groupBy(
        "contract_id", trunc("last_reading_date", "month").alias("month")
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_kwh", "reading_count", "estimated_kwh")
        ),
        expr("max(struct(last_reading_date, last_reading_id, last_kwh)) AS latest"),
    )
    flattened_df = monthly_df.select(
        "*", "latest.*", dates.month_key("month").alias("month_key")
    )
    return LIVE_USAGE.conform(flattened_df)


def stream_discount_alerts(
    warehouse: Warehouse, readings: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Track the date on which each active indexed contract crosses its discount threshold.

    A late reading can change an alert's date, and a negative reading can retract the alert.
    Read the alerts with :func:`discount_alerts`.
    """
    usage_df = readings.select(*INDEXED_DAYS.columns)
    return start_stream(warehouse, _ALERT_STREAM, usage_df, _update_alerts, every)


def discount_alerts(tables: Snapshot) -> DataFrame:
    """Return the current discount alerts."""
    return DISCOUNT_ALERTS.current(tables.read(DISCOUNT_ALERTS)).drop("batch")


def _update_alerts(transaction: Transaction, readings: DataFrame) -> None:
    new_df = (
        readings.groupBy("contract_id", "reading_date")
        .agg(sum_kwh("kwh_consumed").alias("kwh_consumed"))
        .join(_get_indexed_contracts(transaction), "contract_id", "left_semi")
    )
    appended_df = transaction.append(INDEXED_DAYS, new_df)
    month = trunc("reading_date", "month").alias("month")
    keys_df = appended_df.select("contract_id", month).distinct()
    stored_df = transaction.read(INDEXED_DAYS, INDEXED_DAYS.months_of(appended_df))
    daily_df = stored_df.filter(build_contract_filter(appended_df)).select("*", month)
    alerts_df = find_discount_threshold_crossings(
        daily_df.join(keys_df, keys_df.columns, "semi")
    )
    batch_id = lit(get_batch_id(transaction, _ALERT_STREAM))
    versions_df = keys_df.withColumns(
        {"month_key": dates.month_key("month"), "batch": batch_id}
    )
    transaction.append(
        DISCOUNT_ALERTS, versions_df.join(alerts_df, [*_CONTRACT_MONTH], "left")
    )


def _get_indexed_contracts(tables: Tables) -> DataFrame:
    rule_name = tariffs.rule_name(tariffs.STANDARD_RULES)
    indexed_df = select_tariff_terms(tables.tariffs).filter(
        rule_name == tariffs.INDEXED.name
    )
    return get_active_contracts(tables).join(
        broadcast_if_small(indexed_df), "tariff_id", "left_semi"
    )
