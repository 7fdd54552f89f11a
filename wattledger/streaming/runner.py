"""Read file-based queues and apply each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.schemas import Table
from wattledger.sources.warehouse import Transaction, Warehouse


def read_queue(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using the table's schema."""
    options = {
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": files_per_batch,
        # By default, files more than a week older than the newest file are silently skipped.
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(table.ddl).options(**options).parquet(folder)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that processes each micro-batch of ``stream`` in its own transaction.

    The batch ID is committed atomically with the batch's writes, so a committed batch that Spark
    retries after a failure is skipped. The checkpoint is stored in the warehouse under ``name``,
    and restarting with the same name resumes from it.

    Args:
        every: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the query
            processes all available data and then stops.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        def claim_and_process(transaction: Transaction) -> None:
            if transaction.claim(f"stream {name}", batch_id):
                process_batch(transaction, batch)

        warehouse.transact(claim_and_process)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", warehouse.folder.path(f"streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def get_batch_id(transaction: Transaction, name: str) -> int:
    """Return the ID of the micro-batch that the stream ``name`` is processing."""
    return transaction.progress(f"stream {name}")
