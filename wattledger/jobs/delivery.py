"""Deliver outbox messages to the regulator, with retries and exponential backoff."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from wattledger.functions import dates
from wattledger.functions.replies import is_outage
from wattledger.jobs.sync import EXPORTED_REQUESTS, OUTBOX, close_attempts
from wattledger.operators.groups import SkewAwareGrouping
from wattledger.operators.joins import skew_safe_join
from wattledger.operators.sync import payload_json
from wattledger.operators.sync_status import RETRY_DELAY, failed_in_outage
from wattledger.schemas import SYNC_LOG, SYNC_RESPONSES, Table
from wattledger.session import materialize, stage
from wattledger.sources.warehouse import Snapshot, Warehouse

_log = logging.getLogger(__name__)

# All delivery responses, including those that triggered a retry.
DELIVERY_REPLIES = Table("delivery_replies", SYNC_RESPONSES.columns)

# Takes rows of (request_id, JSON payload, send count) and returns at most one response per row,
# in the SYNC_RESPONSES schema. A message with no response stays in the queue.
Transport = Callable[[DataFrame], DataFrame]


class DeliveryIncompleteError(RuntimeError):
    """Raised when a run reaches its pass limit with messages still in the queue."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and backoff settings for outbox delivery.

    Attributes:
        delay: Delay before retrying isolated failures while the regulator is otherwise healthy.
        pause: Initial backoff after a pass in which most messages failed. Doubles on each repeat.
        longest_pause: Maximum backoff.
        outage_failures: Number of consecutive logged failures that indicate an outage.
        passes: If set, the run fails when the queue is not drained after this many passes.
    """

    delay: timedelta = timedelta(seconds=30)
    pause: timedelta = RETRY_DELAY
    longest_pause: timedelta = timedelta(hours=1)
    outage_failures: int = 3
    passes: int | None = None

    def wait_after(self, failed_passes: int) -> timedelta:
        """Return the delay after this many consecutive passes in which most messages failed."""
        if failed_passes == 0:
            return self.delay
        return self.pause * min(
            2 ** (failed_passes - 1), self.longest_pause / self.pause
        )


def get_remaining_backoff(
    sync_log: DataFrame, now: datetime, policy: RetryPolicy = RetryPolicy()
) -> timedelta:
    """Return the remaining backoff for the whole queue, based on responses logged up to ``now``.

    If the log ends in an outage, the backoff starts at the last failure and equals the outage's
    duration so far, clamped to the policy's bounds. This mirrors exponential backoff.
    """
    completed = sync_log.filter("status IN ('success', 'failed')")
    completed = completed.filter(col("updated_at") <= dates.instant(now))
    last_healthy_at = (
        completed.filter(~failed_in_outage()).agg(F.max("updated_at")).scalar()
    )
    after_last_healthy = coalesce(col("updated_at") > last_healthy_at, lit(True))
    age = unix_micros(dates.instant(now)) - unix_micros("updated_at")
    failure_count, max_age, min_age = (
        completed.filter(failed_in_outage() & after_last_healthy)
        .agg(count("*"), F.max(age), F.min(age))
        .first()
    )
    if failure_count < policy.outage_failures:
        return timedelta(0)
    backoff = min(
        max(timedelta(microseconds=max_age - min_age), policy.pause),
        policy.longest_pause,
    )
    return max(backoff - timedelta(microseconds=min_age), timedelta(0))


def build_delivery_schedule(
    tables: Snapshot, now: datetime, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each attempt :func:`deliver_outbox` would send, with its message id and send time."""
    backoff = get_remaining_backoff(tables.sync_log, now, policy)
    return _with_outcomes(stage(_get_pending_attempts(tables)), tables).select(
        col("id").alias("attempt_id"),
        "contract_id",
        col("request_id").alias("message_id"),
        "sends",
        lit(bool(backoff)).alias("queue_paused"),
        dates.instant(now + backoff).alias("next_send_at"),
    )


def deliver_outbox(
    warehouse: Warehouse,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Send each pending attempt's payload, retrying through outages, then close the attempt.

    Attempts with the same payload, such as double clicks, share one message and its response.
    After each pass, responses are stored, completed attempts are closed and new ones are queued,
    so a failing message does not block the others. If a run crashes, the next one resumes it and
    may resend a payload. This is safe because the regulator returns the existing registration.

    Returns the current state of the attempts that were pending at the start, with their ``sends``.

    Raises:
        DeliveryIncompleteError: If messages remain after the policy's pass limit is reached.
    """
    initial_attempts = stage(_get_pending_attempts(warehouse.snapshot()))
    queue = _close_answered_attempts(warehouse, initial_attempts)
    queue_size = queue.count()
    passes = 0
    failed_passes = 0
    while queue_size:
        if passes == policy.passes:
            raise DeliveryIncompleteError(
                f"{queue_size} messages are still queued after {passes} passes"
            )
        if passes:
            sleep(policy.wait_after(failed_passes).total_seconds())
        _send_and_record(warehouse, transport, queue)
        queue = _close_answered_attempts(
            warehouse, stage(_get_pending_attempts(warehouse.snapshot()))
        )
        sent_count = queue_size
        queue_size = queue.count()
        passes = passes + 1
        failed_passes = failed_passes + 1 if 2 * queue_size > sent_count else 0
        _log.info(
            "Pass %d: %d of %d messages are still undelivered",
            passes,
            queue_size,
            sent_count,
        )
    send_counts = _with_outcomes(initial_attempts, warehouse.snapshot()).select(
        "id", "sends"
    )
    return warehouse.read(SYNC_LOG).join(send_counts, "id")


def _get_pending_attempts(tables: Snapshot) -> DataFrame:
    """Return each pending attempt's ``id``, ``payload`` and the ``request_id`` of its message."""
    pending = tables.sync_log.filter("status = 'pending'")
    keys = tables.read(EXPORTED_REQUESTS).join(
        pending, expr("request_id = id"), "left_semi"
    )
    exported = tables.read(OUTBOX, OUTBOX.months_of(keys)).select(
        col("request_id").alias("id"), "contract_id", payload_json().alias("payload")
    )
    return SkewAwareGrouping(pending, ["contract_id"]).apply(
        exported.join(pending, "id", "left_semi"),
        lambda df, grouping: grouping.totals(df, ["payload"], request_id=F.min("id")),
    )


def _send_and_record(
    warehouse: Warehouse, transport: Transport, queue: DataFrame
) -> None:
    # Send outside the transaction so that a retry after a commit conflict does not resend.
    responses = materialize(transport(queue))
    warehouse.transact(
        lambda transaction: transaction.append(DELIVERY_REPLIES, responses)
    )


def _close_answered_attempts(warehouse: Warehouse, attempts: DataFrame) -> DataFrame:
    """Close the attempts that have a non-outage response, and return the remaining messages."""
    outcomes = stage(_with_outcomes(attempts, warehouse.snapshot()))
    responses = outcomes.filter("answer IS NOT NULL").selectExpr(
        "id AS request_id", "answer.*"
    )
    if not responses.isEmpty():
        close_attempts(warehouse, responses)
    undelivered = outcomes.filter("answer IS NULL AND id = request_id")
    return undelivered.select("request_id", "payload", "sends")


def _with_outcomes(attempts: DataFrame, tables: Snapshot) -> DataFrame:
    """Add each message's send count (``sends``) and first non-outage response (``answer``)."""
    response = struct("responded_at", "http_status", "body", "error")
    first_response = min_by(response, when(~is_outage(), col("responded_at")))
    outcomes = (
        tables.read(DELIVERY_REPLIES)
        .join(attempts.filter("id = request_id"), "request_id", "left_semi")
        .groupBy("request_id")
        .agg(count("*").alias("sends"), first_response.alias("answer"))
    )
    joined = skew_safe_join(attempts, stage(outcomes), ["request_id"], ["id"], "left")
    return joined.fillna({"sends": 0})
