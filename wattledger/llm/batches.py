"""Helpers for running vectorised code on Arrow text batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.session import ship_package

# Several copies of each batch and its result are held outside the executor heap. At Spark's
# default of 64 MB, text batches would use hundreds of megabytes per core.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 2**20

# Small enough that the working set for one chunk's words fits in the CPU cache.
CHUNK_BYTES = 2**20

# Maps column names to arrays or lists of equal length.
Columns = Mapping[str, object]


def with_computed_columns(
    df: DataFrame,
    ddl: str,
    func: Callable[[pa.Array], Columns],
    input_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``ddl`` by applying ``func`` to chunks of a string or binary column.

    Only ``input_col`` is sent to Python, and its nulls are replaced with empty values. Existing
    columns with the same names as the new ones are overwritten.
    """
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(chunk), arrow_schema)
            for chunk in iter_chunks(values, chunk_bytes)
        ]
        return (
            batches[0] if len(batches) == 1 else pa.concat_batches(batches)
        ).to_struct_array()

    _prepare_workers(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    compute_udf = arrow_udf(compute_batch, spark_schema).asNondeterministic()
    struct_col = spark_schema.names[0]
    computed_df = df.withColumn(struct_col, compute_udf(input_col))
    return computed_df.withColumns(
        {name: col(struct_col)[name] for name in spark_schema.names}
    )


def map_batches(
    df: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, using ``ddl`` as the output schema."""
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that divide ``values`` into chunks of roughly equal byte size.

    Values are never split, so a chunk may exceed ``chunk_bytes``, but by less than the size of
    its last value.
    """
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    total_bytes = end_offsets[-1] if len(end_offsets) else 0
    split_points = np.linspace(0, total_bytes, total_bytes // chunk_bytes + 2)[1:-1]
    stops = np.unique([*(np.searchsorted(end_offsets, split_points) + 1), len(values)])
    return [slice(start, stop) for start, stop in pairwise([0, *stops.tolist()])]


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield the chunks defined by :func:`chunk_slices`, replacing nulls with empty values."""
    return (values[span].fill_null("") for span in chunk_slices(values, chunk_bytes))


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` of ``text`` each."""
    return (
        batch[span]
        for batch in batches
        for span in chunk_slices(batch["text"], chunk_bytes)
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array that shares memory with ``data``.

    This is the inverse of :func:`to_bytes_and_offsets`.
    """
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an array with no nulls to NumPy. String and binary values become Python objects."""
    return values.to_numpy(zero_copy_only=False)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and limit the Arrow batch size, unless already set."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
