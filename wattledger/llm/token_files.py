"""Store token ids in ORC files that support parallel reads and lookups by document id."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from wattledger.llm.batches import (
    Columns,
    to_bytes_and_offsets,
    map_batches,
    iter_text_chunks,
)
from wattledger.llm.segments import SHARED_BYTES, pack_ids, unpack_ids
from wattledger.llm.tokenizer import TextEncoder
from wattledger.operators.groups import with_preceding_sum
from wattledger.session import stage

_TOKEN_COLUMNS = "doc_id long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Write ``(doc_id, n_tokens, ids)`` per document to a new directory, in ascending id order.

    Integers are run-length encoded. Each stripe can be read by a separate task, and every
    ``index_stride`` documents have an index entry with their id range and a Bloom filter. Texts
    are sorted before encoding, so token ids are never shuffled and nothing is encoded twice.

    ``ids`` ends with ``end_id``; a null or empty text yields only that id. Long texts are not
    truncated. Null document ids sort first, duplicate rows are all written, and other columns are
    dropped. Empty input produces a directory that reads back as an empty DataFrame.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_chunks(batches, SHARED_BYTES):
            row_offset = 0
            for ids in map(unpack_ids, encoder.encode_in_chunks(batch["text"], end_id)):
                doc_ids = batch["doc_id"].slice(row_offset, len(ids))
                yield {
                    "doc_id": doc_ids,
                    "n_tokens": pc.list_value_length(ids),
                    "ids": ids,
                }
                row_offset += len(ids)

    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id")
    )
    options = {
        "compression": "zstd",
        # Higher levels spend their time searching for long repeats, which are rare in token ids.
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        # The default of 5000 suits small rows; with documents, stripes would far exceed their size.
        "orc.rows.between.memory.checks": 256,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(sorted_df, _TOKEN_COLUMNS, encode).write.options(**options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids``, skipping non-matching files, stripes and strides."""
    tokens_df = spark.read.schema(_TOKEN_COLUMNS).orc(path)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def compute_token_checksums(tokens_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_crc32)`` per row. The checksum covers the packed ids."""

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = to_bytes_and_offsets(pack_ids(batch["ids"]))
            checksums = [
                zlib.crc32(data[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": batch["n_tokens"],
                "ids_crc32": checksums,
            }

    return map_batches(
        tokens_df, "doc_id long, n_tokens long, ids_crc32 long", compute_checksums
    )


def build_token_index(tokens_df: DataFrame) -> DataFrame:
    """Drop ``ids`` and add ``start``, the total token count of all preceding documents.

    Rows that share a ``doc_id`` are ordered by ascending token count.
    """
    counts_df = stage(tokens_df.drop("ids"))
    return with_preceding_sum(
        counts_df, "start", col("n_tokens"), ["doc_id", "n_tokens"]
    )
