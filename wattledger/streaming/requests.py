"""Streaming jobs that accept sync requests and deduplicate bursts of repeated requests."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions import dates
from wattledger.jobs.sync import accept_requests
from wattledger.jobs.writes import append_missing
from wattledger.operators import sync
from wattledger.operators.sync_repeats import BURST_GAP, sessionise_requests
from wattledger.schemas import Table
from wattledger.sources.pruning import BatchTimeRanges
from wattledger.sources.warehouse import Snapshot, Transaction, Warehouse
from wattledger.streaming.runner import start_stream
from wattledger.streaming.versions import VersionedTable

_BURST = {
    "request_id": "bigint",
    "contract_id": "bigint",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "request_count": "bigint",
}
# When a burst is extended or merged, a tombstone (absorbed) is appended with its replacement.
BURSTS = VersionedTable(
    "request_bursts",
    {**_BURST, "absorbed": "boolean"},
    month_column="last_at",
    key=("request_id", "request_count"),
    version="absorbed",
    deleted="absorbed",
)
COLLAPSED_REQUESTS = Table(
    "collapsed_requests",
    {"request_id": "bigint", "requested_at": "timestamp", "contract_id": "bigint"},
    month_column="requested_at",
)

# Progress key for the watermark, in epoch microseconds. Bursts that end before it are closed.
_CLOSING = "closing bursts"


def stream_sync_requests(
    warehouse: Warehouse, requests: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Log and export each admitted request once, and record each rejected one with its code."""
    process_batch = partial(accept_requests, search_whole_log=False)
    return start_stream(warehouse, "sync_requests", requests, process_batch, every)


def stream_request_bursts(
    warehouse: Warehouse,
    requests: DataFrame,
    *,
    gap: timedelta = BURST_GAP,
    lateness: timedelta = timedelta(days=10),
    every: str | None = None,
) -> StreamingQuery:
    """Keep the first request of each burst. Read them with :func:`read_deduplicated_requests`.

    A burst stays open until a request is timestamped more than ``gap`` plus ``lateness`` after its
    end. Requests behind the watermark are not dropped: they update the closed bursts they affect.
    """
    process_batch = partial(_deduplicate_requests, gap=gap, lateness=lateness)
    return start_stream(warehouse, "request_bursts", requests, process_batch, every)


def read_deduplicated_requests(tables: Snapshot) -> DataFrame:
    """Return one row per burst, with a ``closed`` flag."""
    watermark = tables.progress(_CLOSING) or 0
    bursts_df = BURSTS.current(tables.read(BURSTS)).drop("absorbed")
    return bursts_df.withColumn("closed", unix_micros("last_at") < watermark)


def _deduplicate_requests(
    transaction: Transaction, requests: DataFrame, gap: timedelta, lateness: timedelta
) -> None:
    time_ranges = BatchTimeRanges.of(requests, "requested_at", gap)
    if not time_ranges.spans:
        return
    parsed_df = sync.parse_sync_requests(requests)
    existing_df = time_ranges.read(transaction, COLLAPSED_REQUESTS)
    new_df = append_missing(
        transaction, COLLAPSED_REQUESTS, parsed_df, ["request_id"], existing_df
    )

    months = [
        month
        for month in transaction.months(BURSTS)
        if month >= min(time_ranges.months)
    ]
    overlap_df = transaction.read(BURSTS, months).filter(
        time_ranges.overlaps("first_at", "last_at")
    )
    existing_bursts_df = BURSTS.current(overlap_df).drop("absorbed")
    updated_bursts_df = sessionise_requests(new_df, gap, existing_bursts_df)
    changes_df = (
        updated_bursts_df.withColumn("absorbed", lit(False))
        .unionByName(existing_bursts_df.withColumn("absorbed", lit(True)))
        .groupBy(*_BURST)
        .agg(F.max("absorbed").alias("absorbed"), count("*").alias("sides"))
        .filter("sides = 1")
    )
    transaction.append(BURSTS, changes_df)
    max_event_time = time_ranges.spans[-1][1] - dates.micros(gap)
    transaction.claim(_CLOSING, max_event_time - dates.micros(gap + lateness))
