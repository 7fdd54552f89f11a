"""Tests that sync jobs log and export each request once and retry until the regulator responds."""

from __future__ import annotations

import json
from datetime import timedelta
from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import expr, lit

from tests.rows import NOW, collect_sorted_rows, seconds_after_now
from wattledger.functions.dates import instant
from wattledger.jobs.delivery import (
    RetryPolicy,
    deliver_outbox,
    build_delivery_schedule,
    get_remaining_backoff,
)
from wattledger.schemas import SYNC_LOG
from wattledger.sources.regulator import HttpTransport

CLIENTS_AND_CONTRACTS = {
    "energy_clients": [{"country": "PT", "fiscal_id": "007"}, {"country": "ES"}],
    "contracts": [
        {"street": 'Rua "A"\n2.º', "postal_code": "", "estimated_annual_kwh": "1200.5"},
        {"client_id": 2},
    ],
}


def make_fake_transport(*statuses):
    """Build a fake transport that uses the next SQL expression as the HTTP status on each call."""
    status_iter = iter(statuses)
    return lambda messages: messages.select(
        "request_id",
        instant(NOW).alias("responded_at"),
        expr(next(status_iter)).alias("http_status"),
        lit('{"erse_id": "E9"}').alias("body"),
        expr("string(NULL) AS error"),
    )


@pytest.mark.parametrize(
    ("failed_seconds_ago", "expected"),
    [
        ((30, 20, 10), 290),
        ((1210, 20, 10), 1190),
        ((8000, 20, 10), 3590),
        ((9999, 20, 10), 0),
        ((330, 320, 310), 0),
        ((20, 10, -10), 0),
    ],
)
def test_remaining_backoff_is_derived_from_sync_log(
    make_tables, failed_seconds_ago, expected
):
    failures = [
        {"status": "failed", "updated_at": seconds_after_now(-age)}
        for age in failed_seconds_ago
    ]
    client_error = {
        "status": "failed",
        "http_status": 400,
        "updated_at": seconds_after_now(-9000),
    }
    log = make_tables(
        sync_log=[client_error, *failures, {"status": "pending"}]
    ).sync_log
    assert get_remaining_backoff(log, NOW) == timedelta(seconds=expected)


def test_backoff_doubles_up_to_max_delay():
    delays = [
        RetryPolicy().wait_after(failures) / timedelta(minutes=1)
        for failures in range(7)
    ]
    assert delays == [0.5, 5, 10, 20, 40, 60, 60]


def test_http_transport_returns_responses_and_errors_as_rows(spark):
    def opener(request, timeout):
        # The URL and token are dummy values, and no connection is opened.
        assert (request.get_method(), request.get_header("Authorization")) == (
            "POST",
            "Bearer t0",
        )
        if request.data == b"slow":
            raise TimeoutError("no answer")
        if request.data == b"known":
            raise HTTPError(request.full_url, 409, "Conflict", {}, BytesIO(b"again"))
        return addinfourl(BytesIO(request.data), {}, request.full_url, 201)

    def post(payloads, connections):
        messages = spark.createDataFrame(
            enumerate(payloads), "request_id long, payload string"
        )
        messages = messages.withColumn("sends", lit(0))
        transport = HttpTransport(
            "https://regulator.example/contracts", "t0", connections, opener=opener
        )
        return collect_sorted_rows(transport(messages), "http_status", "body", "error")

    timeout = (None, None, "TimeoutError: no answer")
    assert post(["é", "known", "slow"], 2) == [
        timeout,
        (201, "é", None),
        (409, "again", None),
    ]
    assert post(["slow"] * 20, 1) == [timeout] * 5
