"""Byte-level BPE implemented as SQL queries that each task runs in an embedded DuckDB.

Spark distributes the texts. Each task splits its batch into words and passes the uncached ones to
a recursive CTE as one row per byte. Decoding joins the ids to the vocabulary and aggregates the
bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wattledger.llm.batches import (
    Columns,
    as_numpy,
    to_binary_array,
    to_bytes_and_offsets,
    with_computed_columns,
)
from wattledger.llm.long_words import merge_in_pieces
from wattledger.llm.segments import (
    ID_TYPE,
    SHARED_BYTES,
    SPLIT_PATTERN,
    SegmentTranslator,
    unpack_ids,
    word_cuts,
)

# The recursive CTE runs one iteration per merge, so longer words are processed in pieces.
LONG_WORD_BYTES = 512

# Each iteration joins a word's adjacent tokens to the merge table and merges the lowest-ranked
# pair, the leftmost on a tie. A word with no mergeable pair is marked done and exits the recursion.
# Rank and position are packed into one integer so that a single min() finds both.
_MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE merging(word, place, token, following, done) AS (
    SELECT word, place, token, following, false FROM symbols
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) + place) AS pair
            FROM merging JOIN merges ON left_id = token AND right_id = following
            WHERE NOT done
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INTEGER AS merged, (pair & 4294967295)::INTEGER AS spot
            FROM lowest
        )
        SELECT word,
               CASE WHEN place > spot THEN place - 1 ELSE place END,
               CASE WHEN place = spot + 1 THEN merged ELSE token END,
               CASE WHEN place = spot - 1 THEN merged ELSE following END,
               spot IS NULL
        FROM merging LEFT JOIN chosen USING (word)
        WHERE NOT done AND place IS DISTINCT FROM spot
    )
)
SELECT word, token FROM merging WHERE done ORDER BY place
"""

_DECODE_SQL = """
SELECT unhex(string_agg(coalesce(digits, hex('�')), '' ORDER BY place)) AS bytes
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY run
ORDER BY run
"""


@dataclass(frozen=True)
class RankFile:
    """The contents of a ``.tiktoken`` file: one base64-encoded token and its rank per line."""

    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: Path | str) -> RankFile:
        """Load a local file. It does not need to exist on the executors."""
        return cls(Path(path).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from each token to its rank, which is also its id."""
        lines = (line.split(b" ") for line in self.content.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(docs: DataFrame, vocabulary: RankFile) -> DataFrame:
    """Add ``ids``, the packed token ids of the full ``text``, without special tokens.

    A null or empty text has no ids. All rows are kept, including duplicates, with no shuffle.
    An existing ``ids`` column is replaced. A word longer than ``LONG_WORD_BYTES`` goes through
    the same query in pieces and gets the same ids as if it were encoded whole.
    """

    def encode(texts: pa.Array) -> Columns:
        return {"ids": _get_codec(vocabulary).encode(texts)}

    return with_computed_columns(docs, "ids binary", encode, chunk_bytes=SHARED_BYTES)


def decode_ids(encoded_df: DataFrame, vocabulary: RankFile) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``ids``: empty for null, U+FFFD for unknown ids."""

    def decode(ids: pa.Array) -> Columns:
        return {"decoded": _get_codec(vocabulary).decode(ids)}

    return with_computed_columns(
        encoded_df, "decoded binary", decode, "ids", SHARED_BYTES
    )


def encode_and_decode(docs: DataFrame, vocabulary: RankFile) -> DataFrame:
    """Apply :func:`encode_texts` then :func:`decode_ids` in one Python worker instead of two."""

    def round_trip(texts: pa.Array) -> Columns:
        ids = _get_codec(vocabulary).encode(texts)
        return {"ids": ids, "decoded": _get_codec(vocabulary).decode(ids)}

    return with_computed_columns(
        docs, "ids binary, decoded binary", round_trip, chunk_bytes=SHARED_BYTES
    )


class SqlCodec:
    """A BPE codec backed by an in-memory database holding one vocabulary and its merge table."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._word_openers = [
            rank for token, rank in ranks.items() if token[:1] in b" \n.,"
        ]
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._encoder = SegmentTranslator(word_cuts, self._encode_segments)
        self._decoder = SegmentTranslator(self._run_cuts, self._decode_runs)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left_ids, right_ids, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        self._register("pairs", left_id=left_ids, right_id=right_ids, rank=merged_ids)
        self._register(
            "entries", token=np.fromiter(ranks.values(), np.int32), bytes=list(ranks)
        )
        self._database.execute("CREATE TABLE merges AS SELECT * FROM pairs")
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS digits FROM entries"
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed ids."""
        return pa.concat_arrays(list(self._encoder.apply(texts)))

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        """Decode each value of packed ids to bytes. Identical runs of ids are decoded once."""
        return pa.concat_arrays(list(self._decoder.apply(ids)))

    def _encode_segments(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        matches = [
            self._split(segment.decode(errors="replace"))
            for segment in as_numpy(segments)
        ]
        words = [match.encode() for match in chain.from_iterable(matches)]
        word_indices, token_ids = self._fixpoint(*self._symbols(words))
        starts = np.searchsorted(word_indices, np.cumsum([0, *map(len, matches)]))
        return to_binary_array(token_ids, starts * ID_TYPE.itemsize)

    def _merge_spans(self, spans: Sequence[bytes]) -> list[list[bytes]]:
        span_indices, token_ids = self._fixpoint(*self._bytes(spans))
        tokens = [self._tokens[rank] for rank in token_ids.tolist()]
        starts = np.searchsorted(span_indices, np.arange(len(spans) + 1))
        return [tokens[start:stop] for start, stop in pairwise(starts)]

    def _fixpoint(
        self, word_indices: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain and return the resulting word indices and token ids."""
        next_ids = np.where(
            np.diff(word_indices, append=-1) == 0, np.roll(token_ids, -1), np.int32(-1)
        )
        positions = np.arange(len(token_ids), dtype=np.int32)
        self._register(
            "symbols",
            word=word_indices,
            place=positions,
            token=token_ids,
            following=next_ids,
        )
        merged = pa.table(self._database.sql(_MERGE_UNTIL_FIXPOINT))
        return merged["word"].to_numpy(), merged["token"].to_numpy()

    def _bytes(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and token id of each byte."""
        data, offsets = to_bytes_and_offsets(pa.array(words, pa.binary()))
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        return word_indices, self._byte_ranks[data]

    def _symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and token id of each initial row of the CTE, one row per byte.

        A word that is itself in the vocabulary starts as that token, even if no merges produce it.
        A long word starts as the tokens obtained by merging it in pieces.
        """
        long_words = [word for word in words if len(word) > LONG_WORD_BYTES]
        long_word_tokens = dict(
            zip(long_words, merge_in_pieces(long_words, self._merge_spans))
        )
        (word_indices, token_ids), start = self._bytes(words), 0
        for word in words:
            if tokens := [word] if word in self._ranks else long_word_tokens.get(word):
                ids = [self._ranks[token] for token in tokens]
                token_ids[start : start + len(word)] = ids + [-1] * (
                    len(word) - len(ids)
                )
            start += len(word)
        return word_indices[token_ids >= 0], token_ids[token_ids >= 0]

    def _run_cuts(self, ids: pa.Array) -> np.ndarray:
        is_word_start = np.isin(
            to_bytes_and_offsets(ids)[0].view(ID_TYPE), self._word_openers, kind="table"
        )
        return np.flatnonzero(is_word_start) * ID_TYPE.itemsize

    def _decode_runs(self, runs: pa.BinaryArray) -> pa.BinaryArray:
        id_lists = unpack_ids(runs)
        token_ids = id_lists.flatten()
        run_indices = pc.list_parent_indices(id_lists)
        self._register(
            "tokens", run=run_indices, place=np.arange(len(token_ids)), token=token_ids
        )
        decoded = pa.table(self._database.sql(_DECODE_SQL))
        return decoded["bytes"].combine_chunks().cast(pa.binary())

    def _register(self, name: str, **columns: object) -> None:
        self._database.register(name, pa.table(columns))


@lru_cache(maxsize=2)
def _get_codec(vocabulary: RankFile) -> SqlCodec:
    return SqlCodec(vocabulary.ranks())
