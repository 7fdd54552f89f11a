"""Jobs that log contract registration attempts, export their payloads and apply the responses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wattledger.functions import dates
from wattledger.functions.amounts import KWH
from wattledger.jobs.writes import append_missing, upsert
from wattledger.operators import sync
from wattledger.operators.numbering import assign_ids
from wattledger.operators.sync_repeats import apply_request_guards
from wattledger.operators.sync_status import RETRY_DELAY, get_sync_retry_backlog
from wattledger.schemas import SYNC_LOG, Table
from wattledger.session import materialize, stage
from wattledger.sources.pruning import BatchTimeRanges
from wattledger.sources.warehouse import Transaction, Warehouse

_REQUEST = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "contract_id": "bigint",
}

# Stored as JSON Lines, with one regulator payload and its originating request per line.
OUTBOX = Table(
    "outbox",
    {
        **_REQUEST,
        "payload": f"""struct<
            nif: string,
            cups: string,
            supply_address: struct<street: string, city: string, postal_code: string>,
            tariff_code: string,
            start_date: string,
            estimated_annual_kwh: {KWH}>""",
    },
    month_column="requested_at",
    file_format="json",
)

# Index of outbox keys, for lookups that avoid parsing the JSON.
EXPORTED_REQUESTS = Table(
    "exported_sync_requests", _REQUEST, month_column="requested_at"
)

REFUSED_REQUESTS = Table(
    "refused_sync_requests",
    {**_REQUEST, "result_code": "int"},
    month_column="requested_at",
)

# The result returned for each request in a guarded run.
SYNC_ANSWERS = Table(
    "sync_answers",
    {
        **_REQUEST,
        "outcome": "string",
        "refusal_code": "int",
        "attempt_id": "bigint",
        "sync_status": "string",
        "external_id": "string",
    },
    month_column="requested_at",
)

# Append-only variant of the sync log: closing an attempt adds a row instead of updating one.
SYNC_JOURNAL = Table("sync_journal", SYNC_LOG.columns, month_column="created_at")

# An attempt reuses its request's id. Retries have no request, so their ids come from a reserved
# range that request ids will not reach.
RETRY_IDS_ABOVE = 10**15

# Maximum difference between the timestamps of a request and an attempt logged by another system.
_LOGGING_DELAY = timedelta(minutes=5)


def run_sync(
    warehouse: Warehouse, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Accept the requests, apply the responses, and return the result of each request."""
    validated = warehouse.transact(
        lambda transaction: accept_requests(transaction, requests)
    )
    close_attempts(warehouse, responses)
    return sync.build_sync_request_results(validated, warehouse.read(SYNC_LOG))


def run_guarded_sync(
    warehouse: Warehouse, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Like :func:`run_sync`, but skip contracts that are already registered or in flight.

    Each request gets one result in ``SYNC_ANSWERS``. Returns the stored results for ``requests``.
    """

    def accept(transaction: Transaction) -> None:
        validated = stage(
            sync.admit_with_payloads(sync.parse_sync_requests(requests), transaction)
        )
        admitted = validated.filter(sync.IS_ADMITTED).select(*_REQUEST)
        decisions = apply_request_guards(admitted, responses, transaction.sync_log)
        results = stage(
            validated.join(decisions, "request_id", "left")
            .fillna({"outcome": "refused"})
            .withColumn(
                "refusal_code", expr(f"IF({sync.IS_ADMITTED}, NULL, result_code)")
            )
        )
        sent = results.filter("outcome = 'sent'")
        append_missing(transaction, SYNC_LOG, sync.open_sync_attempts(sent), ["id"])
        _export_new_payloads(transaction, sent)
        append_missing(transaction, SYNC_ANSWERS, results, ["request_id"])

    warehouse.transact(accept)
    results = warehouse.read(SYNC_ANSWERS).join(requests, "request_id", "semi")
    sent = results.filter("outcome = 'sent'")
    close_attempts(warehouse, responses.join(sent, "request_id", "semi"))
    return results.drop("requested_at")


def accept_requests(
    transaction: Transaction, requests: DataFrame, search_whole_log: bool = True
) -> DataFrame:
    """Create any missing attempts and payloads for admitted requests, and record rejected ones.

    The writes commit atomically, so a payload is never exported without its attempt. Duplicate
    requests have the same timestamp, so lookups of existing rows are pruned to the batch's time
    ranges. The sync log is pruned too, unless ``search_whole_log`` is set. Returns each distinct
    request with its ``result_code``.
    """
    parsed = sync.parse_sync_requests(requests)
    validated = materialize(sync.admit_with_payloads(parsed, transaction))
    time_ranges = BatchTimeRanges.of(validated, "requested_at", _LOGGING_DELAY)
    admitted = validated.filter(sync.IS_ADMITTED)
    rejected = validated.filter("result_code != 200")
    existing_rejects = time_ranges.read(transaction, REFUSED_REQUESTS)
    append_missing(
        transaction, REFUSED_REQUESTS, rejected, ["request_id"], existing_rejects
    )
    existing_attempts = (
        None if search_whole_log else time_ranges.read(transaction, SYNC_LOG)
    )
    append_missing(
        transaction,
        SYNC_LOG,
        sync.open_sync_attempts(admitted),
        ["id"],
        existing_attempts,
    )
    _export_new_payloads(
        transaction, admitted, time_ranges.read(transaction, EXPORTED_REQUESTS)
    )
    return validated.drop("payload")


def write_outbox(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Export payloads for admitted requests not yet in the outbox, and return the appended rows."""

    def export(transaction: Transaction) -> DataFrame:
        parsed = sync.parse_sync_requests(requests)
        return _export_new_payloads(
            transaction, sync.build_regulator_payloads(parsed, transaction)
        )

    return warehouse.transact(export)


def close_attempts(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Close pending attempts that have a response, and return them with their ``payload_kind``."""

    def close(transaction: Transaction) -> DataFrame:
        closed = materialize(sync.close_sync_attempts(transaction.sync_log, responses))
        upsert(transaction, SYNC_LOG, closed, ["id"])
        return closed

    warehouse.copy_in(SYNC_LOG)
    return warehouse.transact(close)


def expire_attempts(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime,
    timeout: timedelta = timedelta(days=1),
) -> DataFrame:
    """Mark attempts that still have no response after ``timeout`` as failed, and return them.

    A pending attempt excludes its contract from the retry backlog, so a lost response would
    otherwise leave the contract permanently unregistered.
    """
    timeout_responses = sync.build_timeout_responses(
        warehouse.read(SYNC_LOG), responses, now, timeout
    )
    return close_attempts(warehouse, timeout_responses)


def append_sync_log(
    warehouse: Warehouse, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Append a pending version per admitted request and a final one per response to the journal.

    Existing rows are never updated. Returns the current version of every attempt in the journal.
    """

    def append(transaction: Transaction) -> None:
        pending = sync.open_sync_attempts(
            sync.get_admitted_requests(requests, transaction)
        )
        append_missing(transaction, SYNC_JOURNAL, pending, ["id"])
        journal = transaction.read(SYNC_JOURNAL)
        open_attempts = journal.join(
            journal.filter("status != 'pending'"), "id", "left_anti"
        )
        transaction.append(
            SYNC_JOURNAL, sync.close_sync_attempts(open_attempts, responses)
        )

    warehouse.transact(append)
    return sync.get_current_versions(warehouse.read(SYNC_JOURNAL))


def requeue_failed(
    warehouse: Warehouse, now: datetime, retry_delay: timedelta = RETRY_DELAY
) -> DataFrame:
    """Open a new attempt and export a new payload for each regulated contract due for a retry.

    Returns the stored attempts, each with its ``payload`` and ``failed_attempt_id``.
    """

    def requeue(transaction: Transaction) -> DataFrame:
        sync_log = transaction.sync_log
        # A failed attempt dated after `now` remains the latest, and would be retried on every run.
        pending_retries = sync_log.filter(
            f"id > {RETRY_IDS_ABOVE} AND status = 'pending'"
        )
        already_retried = pending_retries.filter(
            col("created_at") == dates.instant(now)
        )
        backlog = (
            get_sync_retry_backlog(sync_log, now, retry_delay)
            .join(already_retried, "contract_id", "left_anti")
            .selectExpr("contract_id", "attempt_id AS failed_attempt_id")
        )
        retries = assign_ids(
            sync.build_regulator_payloads(backlog, transaction),
            sync_log,
            ["contract_id"],
            above=RETRY_IDS_ABOVE,
        ).withColumns({"request_id": col("id"), "requested_at": dates.instant(now)})
        attempts = transaction.append(SYNC_LOG, sync.open_sync_attempts(retries))
        exported = _append_to_outbox(transaction, retries).selectExpr(
            "request_id AS id", "payload"
        )
        return attempts.join(exported, "id").join(
            retries.select("id", "failed_attempt_id"), "id"
        )

    warehouse.copy_in(SYNC_LOG)
    return warehouse.transact(requeue)


def _export_new_payloads(
    transaction: Transaction,
    payloads: DataFrame,
    exported_keys: DataFrame | None = None,
) -> DataFrame:
    """Append and return the payloads not in ``exported_keys`` (by default, all outbox keys)."""
    exported_keys = (
        transaction.read(EXPORTED_REQUESTS) if exported_keys is None else exported_keys
    )
    return _append_to_outbox(
        transaction, payloads.join(exported_keys, "request_id", "left_anti")
    )


def _append_to_outbox(transaction: Transaction, payloads: DataFrame) -> DataFrame:
    appended = transaction.append(OUTBOX, payloads)
    transaction.append(EXPORTED_REQUESTS, appended)
    return appended
