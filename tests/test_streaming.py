"""Test that streams converge to batch results despite out-of-order data, duplicates and crashes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.rows import arrow_table, collect_sorted_rows, seconds_after_now
from wattledger import Tables
from wattledger.jobs.loading import compact
from wattledger.plans import streams, streams_sql
from wattledger.schemas import BILLING_REQUESTS, READINGS, SYNC_REQUESTS, SYNC_RESPONSES
from wattledger.streaming import replies
from wattledger.streaming.runner import read_queue


def deliver(spark, folder, table, rows):
    """Write rows to a new Parquet file in the table's queue and return the queue as a stream."""
    queue_dir = folder / table.name
    queue_dir.mkdir(exist_ok=True)
    pq.write_table(rows, queue_dir / f"{len(list(queue_dir.iterdir()))}.parquet")
    return read_queue(spark, table, str(queue_dir), files_per_batch=1)


def assert_queue_is_billed_once(spark, folder):
    invoices = streams.stream_billing_queue(spark, folder)
    assert_matches_sql(
        invoices.drop("invoice_id"), streams_sql.QUEUED_INVOICES_WITHOUT_IDS, folder
    )
    ((max_id,),) = collect_sorted_rows(
        Tables.from_folder(spark, folder).invoices, "max(id)"
    )
    id_offsets = [
        invoice_id - max_id
        for (invoice_id,) in collect_sorted_rows(invoices, "invoice_id")
    ]
    assert id_offsets == list(range(1, len(id_offsets) + 1))


def test_billing_queue_creates_each_invoice_exactly_once(spark, sample_folder):
    assert_queue_is_billed_once(spark, sample_folder)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that enqueues rows and runs a streaming query until they are processed."""
    return lambda start_query, table, rows: start_query(
        deliver(spark, tmp_path, table, arrow_table(table, rows))
    ).awaitTermination()


def make_hourly_rows(column, count, **fields):
    """Build queue rows with timestamps one hour apart, all within the same month."""
    return [
        {"request_id": n, column: seconds_after_now(3600 * n), **fields}
        for n in range(count)
    ]


_READINGS = [
    {"id": n, "contract_id": n % 200 + 1, "kwh_consumed": 600} for n in range(401)
]
_ORDERS = [{"request_id": n, "contract_id": n + 1} for n in range(200)]
_REQUESTS = make_hourly_rows("requested_at", 200)
_REPLIES = make_hourly_rows("responded_at", 200, http_status=201)


def stream_outcomes(warehouse, requests):
    empty_responses = requests.filter("false").selectExpr(
        "request_id",
        "requested_at AS responded_at",
        "0 AS http_status",
        "body",
        "body AS error",
    )
    return replies.stream_sync_outcomes(warehouse, requests, empty_responses)
