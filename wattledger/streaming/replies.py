"""Streaming jobs that match regulator responses to requests and detect outages."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from wattledger.jobs.writes import append_missing
from wattledger.operators import sync, sync_health
from wattledger.schemas import Table
from wattledger.sources.pruning import BatchTimeRanges
from wattledger.sources.warehouse import Snapshot, Transaction, Warehouse
from wattledger.streaming.runner import start_stream
from wattledger.streaming.versions import VersionedTable

_REPLY_FACTS = {
    "request_id": "bigint",
    "responded_at": "timestamp",
    "http_status": "int",
    "success": "boolean",
    "outage": "boolean",
}
# Each stream has its own deduplication state, so the two can run independently.
COUNTED_REPLIES = Table("counted_replies", _REPLY_FACTS, month_column="responded_at")
MATCHABLE_REPLIES = Table(
    "matchable_replies", _REPLY_FACTS, month_column="responded_at"
)

REPLY_SLOTS = VersionedTable(
    "reply_slots",
    {
        "slot_start": "timestamp",
        "replies": "bigint",
        "successes": "bigint",
        "outage_replies": "bigint",
        "pause_queue": "boolean",
    },
    month_column="slot_start",
    key=("slot_start",),
    version="replies",
)

# A request whose response arrives in a later batch gets two versions: timed out, then answered.
SYNC_OUTCOMES = VersionedTable(
    "sync_outcomes",
    {
        "request_id": "bigint",
        "contract_id": "bigint",
        "requested_at": "timestamp",
        "outcome": "string",
        "http_status": "int",
        "latency_micros": "bigint",
        "answered": "boolean",
    },
    month_column="requested_at",
    key=("request_id",),
    version="answered",
)


def stream_sync_outcomes(
    warehouse: Warehouse,
    requests: DataFrame,
    responses: DataFrame,
    *,
    timeout: timedelta = sync_health.REPLY_TIMEOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one outcome per admitted request. Read them with :func:`read_sync_outcomes`.

    A request stays ``timed_out`` until a response timestamped within ``timeout`` of it is seen.
    The request and response may arrive in either order, with any delay between them.
    """
    events_df = requests.selectExpr(
        "requested_at AS at", "struct(*) AS request"
    ).unionByName(
        responses.drop("body").selectExpr("responded_at AS at", "struct(*) AS reply"),
        allowMissingColumns=True,
    )
    return start_stream(
        warehouse,
        "sync_outcomes",
        events_df,
        partial(_update_sync_outcomes, timeout=timeout),
        every,
    )


def read_sync_outcomes(tables: Snapshot) -> DataFrame:
    """Return the latest outcome of each admitted request, including unanswered ones."""
    return SYNC_OUTCOMES.current(tables.read(SYNC_OUTCOMES)).drop("answered")


def _update_sync_outcomes(
    transaction: Transaction, batch: DataFrame, timeout: timedelta
) -> None:
    # Duplicates share a timestamp, and a matching request or response is within the timeout.
    time_ranges = BatchTimeRanges.of(batch, "at", timeout)
    requests = batch.filter("request IS NOT NULL").select("request.*")
    facts_df = sync_health.extract_response_facts(
        batch.filter("reply IS NOT NULL").select("reply.*")
    )
    existing_df = time_ranges.read(transaction, MATCHABLE_REPLIES)
    new_df = append_missing(
        transaction, MATCHABLE_REPLIES, facts_df, ["request_id"], existing_df
    )

    admitted_df = sync.get_admitted_requests(requests, transaction)
    unanswered_df = (
        admitted_df.unionByName(
            time_ranges.read(transaction, SYNC_OUTCOMES), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("contract_id", "requested_at", "answered")
            )
        )
        .filter("answered IS NOT TRUE")
    )
    outcomes_df = sync_health.classify_request_outcomes(
        unanswered_df, existing_df.union(new_df), timeout
    )
    is_answered = col("outcome") != "timed_out"
    changes_df = outcomes_df.filter(is_answered | isnull("answered"))
    transaction.append(SYNC_OUTCOMES, changes_df.withColumn("answered", is_answered))


def stream_sync_error_rate(
    warehouse: Warehouse,
    responses: DataFrame,
    *,
    min_outage_replies: int = 2,
    every: str | None = None,
) -> StreamingQuery:
    """Count responses per five-minute window and flag windows that should pause the queue.

    Read the results with :func:`read_error_rate_windows`.
    """
    should_pause = (
        f"outage_replies >= {min_outage_replies:d} AND {sync_health.IS_MAJORITY_OUTAGE}"
    )
    metrics = ("replies", "successes", "outage_replies")

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        time_ranges = BatchTimeRanges.of(batch, "responded_at", sync_health.SLOT_LENGTH)
        facts_df = sync_health.extract_response_facts(batch)
        existing_df = time_ranges.read(transaction, COUNTED_REPLIES)
        new_df = append_missing(
            transaction, COUNTED_REPLIES, facts_df, ["request_id"], existing_df
        )
        existing_windows_df = REPLY_SLOTS.current(
            time_ranges.read(transaction, REPLY_SLOTS)
        )
        windows_df = (
            sync_health.reply_slots(new_df)
            .withColumn("changed", lit(True))
            .unionByName(existing_windows_df, allowMissingColumns=True)
            .groupBy("slot_start")
            .agg(
                *(F.sum(name).alias(name) for name in metrics),
                F.max("changed").alias("changed"),
            )
            .filter("changed")
        )
        transaction.append(
            REPLY_SLOTS, windows_df.withColumn("pause_queue", expr(should_pause))
        )

    return start_stream(
        warehouse, "sync_error_rate", responses.drop("body"), process_batch, every
    )


def read_error_rate_windows(tables: Snapshot) -> DataFrame:
    """Return the latest counts for each window with at least one response."""
    return REPLY_SLOTS.current(tables.read(REPLY_SLOTS))
