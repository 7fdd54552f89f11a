"""Streaming job that bills contracts as billing requests arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattledger.jobs.billing import bill_batch
from wattledger.operators.invoicing import ORDER_KEY, STANDARD, Calculator
from wattledger.schemas import INVOICES
from wattledger.sources.warehouse import Transaction, Warehouse
from wattledger.streaming.runner import start_stream


def stream_billing_queue(
    warehouse: Warehouse,
    requests: DataFrame,
    *,
    calculator: Calculator = STANDARD,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
    every: str | None = None,
) -> StreamingQuery:
    """Write a draft invoice for each requested, unbilled contract and period, and record rejects.

    Requests are deduplicated against the invoice table itself, so a request redelivered in a
    later batch, or to another job, does not create a second invoice.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        bill_batch(transaction, batch, clock(), calculator)

    warehouse.copy_in(INVOICES)
    return start_stream(
        warehouse, "billing_queue", requests.select(ORDER_KEY), process_batch, every
    )
