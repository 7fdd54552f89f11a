"""Replay stored tables through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.choice import first_match
from wattledger.schemas import Table
from wattledger.session import new_work_folder
from wattledger.sources.paths import Folder
from wattledger.sources.tables import Tables
from wattledger.streaming.runner import read_queue


def replay(
    tables: Tables,
    time_columns: Mapping[Table, str],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Enqueue all rows of the given tables in batches, unchanged, running a job after each batch.

    The job is stopped and resumed from its checkpoint each time, as a scheduled stream would be.

    Args:
        time_columns: Maps each table to replay to the time column that orders its rows.
        start_query: Starts the job, given one stream per table. The job must terminate once it
            has processed all available data.
    """
    spark = tables.spark
    folder = Folder(spark, new_work_folder(spark, "replay"))
    for table, column in time_columns.items():
        batched_df = _assign_batch_numbers(tables.read(table), column, num_batches)
        batched_df.write.partitionBy("delivery").parquet(
            folder.path(f"waiting/{table.name}")
        )
        folder.make(f"queue/{table.name}")

    for batch_number in range(num_batches):
        for table in time_columns:
            pending_path = f"waiting/{table.name}/delivery={batch_number}"
            queue_path = f"queue/{table.name}/{batch_number}"
            if folder.exists(pending_path) and not folder.rename(
                pending_path, queue_path
            ):
                raise OSError(f"Could not deliver {folder.path(pending_path)}")
        streams = [
            read_queue(spark, t, folder.path(f"queue/{t.name}")) for t in time_columns
        ]
        start_query(*streams).awaitTermination()


def _assign_batch_numbers(df: DataFrame, column: str, num_batches: int) -> DataFrame:
    """Bucket rows by time into batches of roughly equal size. Null times go in the last batch."""
    seconds = unix_seconds(col(column).cast("timestamp"))
    percentiles = [
        (batch_number + 1) / num_batches for batch_number in range(num_batches)
    ]
    upper_bounds = df.agg(percentile_approx(seconds, percentiles, 100)).first()[0] or []
    cases = (
        (seconds <= bound, batch_number)
        for batch_number, bound in enumerate(upper_bounds)
    )
    return df.withColumn("delivery", first_match(cases, otherwise=num_batches - 1))
