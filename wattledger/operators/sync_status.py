"""Per-contract status reports from the sync log. Attempts are ordered by creation time, then id.

These use aggregations rather than windows, so a contract with many attempts is partially
aggregated during the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from wattledger.functions import dates
from wattledger.functions.replies import is_server_error
from wattledger.operators.groups import with_group_totals
from wattledger.operators.sync import get_regulated_contracts
from wattledger.operators.terms import IS_ACTIVE, with_tariff
from wattledger.sources.tables import Tables

RETRY_DELAY = timedelta(minutes=5)

# Payload fields that may be missing from the source tables.
_OPTIONAL_FIELDS = (
    "street",
    "city",
    "postal_code",
    "tariff_code",
    "estimated_annual_kwh",
)


def contract_sync_status(log: DataFrame) -> DataFrame:
    """Return each contract's attempt counts, latest status and whether it is registered."""
    return (
        log.groupBy("contract_id")
        .agg(
            count("*").alias("attempts"),
            expr("count_if(status = 'failed') AS failed_attempts"),
            expr("max(struct(created_at, id, status)) AS latest"),
            expr("bool_or(status = 'success') AS already_synced"),
            expr(
                """max(struct(created_at, id, external_id))
                   FILTER (WHERE status = 'success' AND external_id IS NOT NULL) AS numbered"""
            ),
        )
        .selectExpr(
            "contract_id",
            "attempts",
            "failed_attempts",
            "latest.id AS latest_attempt_id",
            "latest.status AS latest_status",
            "latest.created_at AS latest_created_at",
            "already_synced",
            "numbered.external_id AS external_id",
        )
    )


def failed_in_outage() -> Column:
    """Check whether an attempt failed with a server error or a transport error (no HTTP status)."""
    http_status = col("http_status")
    return expr("status = 'failed'") & (
        http_status.isNull() | is_server_error(http_status)
    )


def get_sync_retry_backlog(
    log: DataFrame, now: datetime, delay: timedelta = RETRY_DELAY
) -> DataFrame:
    """Find unregistered contracts whose latest attempt failed in an outage at least ``delay`` ago.

    Other failures, such as a rejected payload, are not retryable.
    """
    retry_at = dates.add_duration("updated_at", delay)
    return (
        log.withColumns({"outage": failed_in_outage(), "retry_at": retry_at})
        .groupBy("contract_id")
        .agg(
            expr(
                "max(struct(created_at, id, http_status, retry_at, outage)) AS latest"
            ),
            expr("bool_or(status = 'success') AS registered"),
            count_if("outage").alias("outage_attempts"),
        )
        .filter("NOT registered AND latest.outage")
        .filter(col("latest.retry_at") <= dates.instant(now))
        .selectExpr(
            "contract_id",
            "latest.id AS attempt_id",
            "latest.http_status AS http_status",
            "latest.retry_at AS retry_at",
            "outage_attempts",
        )
    )


def compute_regulator_coverage(tables: Tables) -> DataFrame:
    """Return the sync state and missing payload fields of each active regulated contract."""
    history = tables.sync_log.groupBy("contract_id").agg(
        count("*").alias("attempts"),
        expr("max_by(status, struct(created_at, id)) AS latest_status"),
        expr("min(updated_at) FILTER (WHERE status = 'success') AS registered_at"),
    )
    missing_field_exprs = [
        f"IF(string({name}) != '', NULL, '{name}')" for name in _OPTIONAL_FIELDS
    ]
    return (
        with_tariff(get_regulated_contracts(tables).filter(IS_ACTIVE), tables)
        .join(history, "contract_id", "left")
        .selectExpr(
            "contract_id",
            "coalesce(attempts, 0) AS attempts",
            """CASE WHEN attempts IS NULL THEN 'never_sent'
                    WHEN registered_at IS NOT NULL THEN 'registered'
                    WHEN latest_status = 'pending' THEN 'waiting'
                    ELSE 'failing' END AS sync_state""",
            "registered_at",
            f"concat_ws(',', {', '.join(missing_field_exprs)}) AS missing_fields",
        )
    )


def find_external_id_conflicts(log: DataFrame) -> DataFrame:
    """Find registrations where ``contract_id`` and ``external_id`` do not map one-to-one."""
    pairs = (
        log.filter("status = 'success' AND external_id IS NOT NULL")
        .groupBy("contract_id", "external_id")
        .agg(count("*").alias("attempts"), F.min("updated_at").alias("first_seen_at"))
    )
    pairs = with_group_totals(pairs, ["contract_id"], ids_of_contract=count("*"))
    pairs = with_group_totals(pairs, ["external_id"], contracts_of_id=count("*"))
    return pairs.filter("ids_of_contract > 1 OR contracts_of_id > 1").select(
        "contract_id",
        "external_id",
        "ids_of_contract",
        "contracts_of_id",
        "attempts",
        "first_seen_at",
    )
