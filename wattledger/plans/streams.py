"""Plans that replay a table through a streaming job, stopping and resuming it between batches."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.jobs.sync import OUTBOX, REFUSED_REQUESTS
from wattledger.plans.common import AS_OF, Source, create_scratch_warehouse
from wattledger.schemas import (
    BILLING_REQUESTS,
    INVOICES,
    READINGS,
    SYNC_LOG,
    SYNC_REQUESTS,
    SYNC_RESPONSES,
)
from wattledger.streaming import billing, replies, requests, usage
from wattledger.streaming.replay import replay

_READINGS = {READINGS: "created_at"}
_REQUESTS = {SYNC_REQUESTS: "requested_at"}
_RESPONSES = {SYNC_RESPONSES: "responded_at"}


def stream_billing_queue(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Process queued billing requests as they arrive, and return the new invoices."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    start_query = partial(billing.stream_billing_queue, warehouse, clock=lambda: now)
    replay(warehouse.inputs, {BILLING_REQUESTS: "requested_at"}, start_query)
    max_existing_id = warehouse.inputs.invoices.selectExpr(
        "coalesce(max(id), 0)"
    ).scalar()
    new_invoices = warehouse.read(INVOICES).filter(col("id") > max_existing_id)
    return new_invoices.selectExpr(
        "contract_id",
        "billing_period",
        "id AS invoice_id",
        "total_kwh",
        "total_amount",
        "status",
    )


def stream_sync_requests(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Process the sync queue from an empty log, and return the exported and rejected requests."""
    warehouse = create_scratch_warehouse(spark, sf_dir, SYNC_LOG)
    replay(
        warehouse.inputs, _REQUESTS, partial(requests.stream_sync_requests, warehouse)
    )
    exported = warehouse.read(OUTBOX).selectExpr(
        "request_id",
        "contract_id",
        "200 AS result_code",
        "payload.nif",
        "payload.cups",
        "payload.tariff_code",
    )
    rejected = warehouse.read(REFUSED_REQUESTS).drop("requested_at")
    return exported.unionByName(rejected, allowMissingColumns=True)


def collapse_repeat_requests(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Deduplicate requests, such as double clicks, keeping the first per contract and session."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    replay(
        warehouse.inputs, _REQUESTS, partial(requests.stream_request_bursts, warehouse)
    )
    return requests.read_deduplicated_requests(warehouse.snapshot()).drop("closed")


def stream_sync_outcomes(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Join the request and response streams, and return each request's outcome or timeout."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    start_query = partial(replies.stream_sync_outcomes, warehouse)
    replay(warehouse.inputs, _REQUESTS | _RESPONSES, start_query)
    return replies.read_sync_outcomes(warehouse.snapshot()).drop("requested_at")


def stream_sync_error_rate(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Count responses per five-minute window, and flag windows in which the queue should pause."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    replay(
        warehouse.inputs, _RESPONSES, partial(replies.stream_sync_error_rate, warehouse)
    )
    return replies.read_error_rate_windows(warehouse.snapshot())


def stream_monthly_usage(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Update each contract's monthly consumption and latest reading as readings arrive."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    replay(warehouse.inputs, _READINGS, partial(usage.stream_monthly_usage, warehouse))
    return usage.live_usage(warehouse.snapshot()).drop("last_reading_id")


def stream_discount_alerts(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Stream readings to find the date each indexed contract qualifies for the volume discount."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    replay(
        warehouse.inputs, _READINGS, partial(usage.stream_discount_alerts, warehouse)
    )
    return usage.discount_alerts(warehouse.snapshot())
