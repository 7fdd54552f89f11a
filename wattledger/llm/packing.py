"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) counts the open windows at each
fill level and places each item to minimise the sum of the squared counts. This keeps gaps of many
sizes available, so most windows are closed by an item that fits exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, pmod, xxhash64

from wattledger.llm.batches import Columns, map_batches, iter_text_chunks
from wattledger.llm.segments import ID_TYPE, SHARED_BYTES
from wattledger.llm.tokenizer import TextEncoder
from wattledger.session import get_shuffle_partitions

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_ID_BYTES = ID_TYPE.itemsize
_SEQUENCES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous slice of binary-encoded token ids from a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


Window = list[Piece]


class LevelPacker:
    """Online sum-of-squares bin packer that tracks open windows by fill level."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]
        self.open_windows = 0

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens minimises the sum of squares.

        Ties go to the highest level, and level 0 means a new window. Empty and full windows are
        excluded from the sum.
        """
        source_counts = self._counts[: self._capacity - length + 1]
        target_counts = self._counts[length:]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self._counts[level] += 1
        self.open_windows += 1
        return None

    def close_fullest(self) -> Window:
        """Remove and return the open window that needs the least padding."""
        return self._take(np.flatnonzero(self._counts)[-1])

    def _take(self, level: int) -> Window:
        self._counts[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()


def pack_documents(
    docs_df: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = 1024,
    documents_per_lane: int = 8192,
) -> DataFrame:
    """Pack documents into ``(sequence_id, n_tokens, ids, pieces)`` rows.

    Each document is tokenized and terminated with ``end_id``, and every token is output exactly
    once. Only documents longer than ``capacity`` are split, into full windows plus a remainder.
    ``ids`` is binary-encoded, and padded to ``capacity`` with ``end_id`` unless ``n_tokens`` is a
    power of two.

    Documents are hash-partitioned into lanes. Each lane is packed independently in hash order, with
    at most ``documents_per_lane`` open windows, so the result does not depend on input order or
    task retries. Sequence ids are unique but not consecutive.

    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are all
    packed, other columns are ignored, and empty input produces no sequences.
    """
    num_lanes = max(1, math.ceil(docs_df.count() / documents_per_lane))
    doc_hash = xxhash64("doc_id", "text")
    partitioned_df = (
        docs_df.select(col("doc_id").cast("long"), "text")
        .withColumn("lane", pmod(doc_hash, num_lanes).cast("int"))
        .repartitionById(
            min(num_lanes, get_shuffle_partitions(docs_df.sparkSession)), "lane"
        )
        .sortWithinPartitions("lane", doc_hash, "doc_id", "text")
    )

    def iter_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, object]]:
        for lane, group in groupby(
            _iter_pieces(batches, encoder, end_id, capacity), itemgetter(0)
        ):
            windows = pack_windows(
                (piece for _, piece in group), capacity, documents_per_lane
            )
            for sequence_id, window in zip(count(lane, num_lanes), windows):
                yield _build_sequence_row(sequence_id, window, capacity, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in batched(iter_sequences(batches), _SEQUENCES_PER_BATCH):
            yield {name: [row[name] for row in rows] for name in rows[0]}

    return map_batches(partitioned_df, _SEQUENCE_SCHEMA, pack_partition)


def explode_sequence_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and its binary ``ids``."""
    pieces_df = sequences_df.select("sequence_id", inline("pieces"), "ids")
    piece_ids_expr = (
        f"substring(ids, int({_ID_BYTES} * offset + 1), int({_ID_BYTES} * length))"
    )
    return pieces_df.withColumn("ids", expr(piece_ids_expr))


def pack_windows(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[Window]:
    """Pack pieces into windows, yielding each window as soon as it is closed.

    At the end of the input, all free space in open windows would become padding. To reduce it,
    the pieces in those windows are repacked once, longest first.
    """
    packer = LevelPacker(capacity)
    for piece in pieces:
        if full_window := packer.place(piece):
            yield full_window
        elif packer.open_windows > max_open:
            yield packer.close_fullest()
    remaining = [
        piece for _ in range(packer.open_windows) for piece in packer.close_fullest()
    ]
    remaining.sort(key=lambda piece: -piece.length)
    yield from filter(None, map(packer.place, remaining))
    while packer.open_windows:
        yield packer.close_fullest()


def _iter_pieces(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, capacity: int
) -> Iterator[tuple[int, Piece]]:
    """Tokenize and split each document, yielding ``(lane, piece)`` pairs in input order."""
    for chunk in iter_text_chunks(batches, SHARED_BYTES):
        lanes = chunk["lane"].to_pylist()
        doc_ids = chunk["doc_id"].to_pylist()
        encoded = chain.from_iterable(encoder.encode_in_chunks(chunk["text"], end_id))
        for lane, doc_id, ids in zip(lanes, doc_ids, encoded, strict=True):
            yield from (
                (lane, piece)
                for piece in _split_document(doc_id, ids.as_py(), capacity)
            )


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    doc_tokens = len(ids) // _ID_BYTES
    for start in range(0, doc_tokens, capacity):
        stop = min(start + capacity, doc_tokens)
        yield Piece(
            doc_id,
            start,
            stop - start,
            doc_tokens,
            ids[_ID_BYTES * start : _ID_BYTES * stop],
        )


def _build_sequence_row(
    sequence_id: int, window: Window, capacity: int, pad_id: int
) -> dict[str, object]:
    pieces, n_tokens = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, ID_TYPE
    )
    ids = b"".join([*(piece.ids for piece in window), padding.tobytes()])
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids,
        "pieces": pieces,
    }
