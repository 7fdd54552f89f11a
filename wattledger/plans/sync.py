"""Plans that register contracts with the regulator and report on sync status."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import delivery
from wattledger.jobs import sync as jobs
from wattledger.operators import sync, sync_health, sync_repeats, sync_status
from wattledger.plans.common import (
    AS_OF,
    Source,
    resolve_tables,
    create_scratch_warehouse,
)
from wattledger.schemas import SYNC_LOG


def regulator_sync_run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Run a full sync from an empty log: admit, log, export, apply responses and return results."""
    warehouse = create_scratch_warehouse(spark, sf_dir, SYNC_LOG)
    inputs = warehouse.inputs
    return jobs.run_sync(warehouse, inputs.sync_requests, inputs.sync_responses)


def guarded_sync_run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Run a full sync, skipping contracts that are registered or have a request in flight."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    inputs = warehouse.inputs
    return jobs.run_guarded_sync(warehouse, inputs.sync_requests, inputs.sync_responses)


def write_outbox(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Export each admitted request's payload, and return the payloads read back from the outbox."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    return jobs.write_outbox(warehouse, warehouse.inputs.sync_requests).select(
        "request_id",
        "payload.nif",
        "payload.cups",
        "payload.supply_address.*",
        "payload.tariff_code",
        "payload.start_date",
        "payload.estimated_annual_kwh",
    )


def append_sync_log(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Append each attempt's pending and final versions to the log, and return the latest."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    inputs = warehouse.inputs
    latest_versions = jobs.append_sync_log(
        warehouse, inputs.sync_requests, inputs.sync_responses
    )
    return latest_versions.select(
        "id",
        "contract_id",
        "status",
        "external_id",
        "created_at",
        "updated_at",
        "version_count",
    )


def close_sync_attempts(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Merge responses into the sync log, and return the log with newly closed attempts flagged."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    closed = jobs.close_attempts(warehouse, warehouse.inputs.sync_responses)
    sync_log = warehouse.read(SYNC_LOG).join(
        closed.select("id", "payload_kind"), "id", "left"
    )
    return sync_log.selectExpr(
        "id",
        "contract_id",
        "status",
        "external_id",
        "http_status",
        "payload_kind",
        "response_payload",
        "updated_at",
        "payload_kind IS NOT NULL AS closed_now",
    )


def requeue_failed_syncs(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Open a new attempt and export a payload for each contract whose sync failed in an outage."""
    return jobs.requeue_failed(create_scratch_warehouse(spark, sf_dir), now).selectExpr(
        "contract_id",
        "id AS attempt_id",
        "failed_attempt_id",
        "status",
        "created_at",
        "payload.nif",
        "payload.cups",
        "payload.tariff_code",
    )


def sync_retry_delivery(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Enqueue failed syncs and pending requests, and return the delivery schedule."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    retries = jobs.requeue_failed(warehouse, now).selectExpr(
        "id attempt_id", "failed_attempt_id"
    )
    warehouse.transact(
        partial(jobs.accept_requests, requests=warehouse.inputs.sync_requests)
    )
    return delivery.build_delivery_schedule(warehouse.snapshot(), now).join(
        retries, "attempt_id", "left"
    )


def expire_sync_attempts(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Mark attempts with no response after a day as failed, so that they can be retried."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    expired = jobs.expire_attempts(warehouse, warehouse.inputs.sync_responses, now)
    expired_log_rows = warehouse.read(SYNC_LOG).join(expired, "id", "left_semi")
    return expired_log_rows.drop("external_id", "http_status")


def parse_sync_requests(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Parse the contract id from each queued request, returning null if the body is invalid."""
    return sync.parse_sync_requests(resolve_tables(spark, sf_dir).sync_requests)


def admit_sync_requests(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return each queued request with a result code marking it as admitted or rejected."""
    tables = resolve_tables(spark, sf_dir)
    return sync.admit_sync_requests(
        sync.parse_sync_requests(tables.sync_requests), tables
    )


def regulator_payloads(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Build the JSON payload for each admitted request without exporting it."""
    tables = resolve_tables(spark, sf_dir)
    payloads = sync.build_regulator_payloads(
        sync.parse_sync_requests(tables.sync_requests), tables
    )
    return payloads.select(
        "request_id", "contract_id", sync.payload_json().alias("payload")
    )


def open_sync_attempts(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Build the pending sync log row for each admitted request without persisting it."""
    tables = resolve_tables(spark, sf_dir)
    return sync.open_sync_attempts(
        sync.get_admitted_requests(tables.sync_requests, tables)
    )


def decode_sync_responses(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return the JSON to log for each response, wrapping plain text and transport errors."""
    decoded = sync.decode_sync_responses(
        resolve_tables(spark, sf_dir).sync_responses.distinct()
    )
    return decoded.select("request_id", "payload_kind", "response_payload")


def classify_sync_responses(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Classify each response as a success or failure, and extract its external registration id."""
    decoded = sync.decode_sync_responses(
        resolve_tables(spark, sf_dir).sync_responses.distinct()
    )
    classified = sync.classify_sync_responses(decoded)
    return classified.select("request_id", "http_status", "status", "external_id")


def sync_request_results(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return each queued request's result, joined to its attempt in the current sync log."""
    sync_log = resolve_tables(spark, sf_dir).sync_log
    return sync.build_sync_request_results(admit_sync_requests(spark, sf_dir), sync_log)


def contract_sync_status(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return each contract's attempt count, latest attempt status and registration status."""
    return sync_status.contract_sync_status(resolve_tables(spark, sf_dir).sync_log)


def sync_retry_backlog(
    spark: SparkSession, sf_dir: Source, now: datetime = AS_OF
) -> DataFrame:
    """Find unregistered contracts whose last attempt hit an outage and whose backoff has ended."""
    return sync_status.get_sync_retry_backlog(
        resolve_tables(spark, sf_dir).sync_log, now
    )


def regulator_coverage(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Report registration status and missing payload fields per active Portuguese contract."""
    return sync_status.compute_regulator_coverage(resolve_tables(spark, sf_dir))


def external_id_conflicts(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Find contracts with multiple external ids, and external ids shared by multiple contracts."""
    return sync_status.find_external_id_conflicts(
        resolve_tables(spark, sf_dir).sync_log
    )


def already_synced_requests(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Flag admitted requests whose contract was already registered at request time."""
    tables = resolve_tables(spark, sf_dir)
    admitted = sync.get_admitted_requests(tables.sync_requests, tables)
    return sync_repeats.find_already_synced_requests(admitted, tables.sync_log)


def sync_lock_admission(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Determine which admitted requests acquire their contract's lock and which are skipped."""
    tables = resolve_tables(spark, sf_dir)
    admitted = sync.get_admitted_requests(tables.sync_requests, tables)
    return sync_repeats.resolve_sync_locks(admitted, tables.sync_responses)


def sync_outage_windows(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Detect regulator outages from the responses, and report when the queue could resume."""
    return sync_health.find_sync_outage_windows(
        resolve_tables(spark, sf_dir).sync_responses
    )


def approx_reply_latency(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Compute approximate daily percentiles of the regulator's response latency."""
    tables = resolve_tables(spark, sf_dir)
    return sync_health.approx_reply_latency(tables.sync_requests, tables.sync_responses)
