"""Tests that packing follows the sum-of-squares rule, preserves all tokens and limits padding."""

from __future__ import annotations

from collections import Counter
from random import Random

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, unpacked
from tests.rows import collect_sorted_rows
from wattledger.llm.packing import (
    LevelPacker,
    Piece,
    pack_windows,
    pack_documents,
    explode_sequence_pieces,
)


def piece(length):
    return Piece(doc_id=1, start=0, length=length, doc_tokens=length, ids=b"")


def test_placement_minimizes_sum_of_squares():
    capacity, rng = 20, Random(1)
    packer, level_counts = LevelPacker(capacity), Counter()

    def simulate_placement(level, length):
        counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter(
            {fill: count for fill, count in counts.items() if fill < capacity}
        )

    for _ in range(2000):
        length = rng.choice([rng.randint(1, capacity), 13])
        candidates = [
            level for level in (0, *level_counts) if level + length <= capacity
        ]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n**2 for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        assert (packer.place(piece(length)) is not None) == (
            best_level + length == capacity
        )
        level_counts = simulate_placement(best_level, length)


def test_mixed_lengths_leave_little_padding():
    lengths = Random(2).choices(range(1, 700), k=3000)
    windows = list(pack_windows(map(piece, lengths), capacity=1024, max_open=8192))
    assert sum(lengths) / (1024 * len(windows)) > 0.98


def test_flushes_window_when_max_open_is_exceeded():
    pieces = map(piece, [6] * 100)
    next(pack_windows(pieces, capacity=10, max_open=5))
    assert len(list(pieces)) == 94


def test_edge_case_tokens_are_packed_exactly_once(odd_docs, encoder, library_ids):
    sequences = pack_documents(
        odd_docs, encoder, end_id=0, capacity=100, documents_per_lane=6
    )
    pieces = collect_sorted_rows(
        explode_sequence_pieces(sequences), "doc_id", "doc_tokens", "start", "ids"
    )
    expected = [
        (doc_id, len(ids), start, ids[start : start + 100])
        for doc_id, ids in ((n, [*library_ids(text), 0]) for n, text in EDGE_CASE_ROWS)
        for start in range(0, len(ids), 100)
    ]
    assert sort_rows(
        [(*metadata, unpacked(ids)) for *metadata, ids in pieces]
    ) == sort_rows(expected)

    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        end_offsets = [part.offset + part.length for part in row.pieces]
        assert [part.offset for part in row.pieces] + [row.n_tokens] == [
            0,
            *end_offsets,
        ]


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encoder):
    docs = documents(spark, [(1, "a" + " a" * 6), (2, "a" + " a" * 5)])
    sequences = collect_sorted_rows(
        pack_documents(docs, encoder, end_id=9, capacity=10), "n_tokens", "ids"
    )
    assert [(n, unpacked(ids)[n - 1 :]) for n, ids in sequences] == [
        (7, [9] * 4),
        (8, [9]),
    ]


def test_packing_is_independent_of_input_order(spark, encoder):
    def pack_rows(rows):
        sequences = pack_documents(
            documents(spark, rows), encoder, 0, 256, documents_per_lane=40
        )
        return collect_sorted_rows(explode_sequence_pieces(sequences))

    rows = [(n, prose(n, 5 + n)) for n in range(100)]
    assert pack_rows(rows) == pack_rows(rows[::-1])


def test_empty_input_produces_no_sequences(no_docs, encoder):
    assert explode_sequence_pieces(pack_documents(no_docs, encoder, end_id=0)).isEmpty()
