"""Tests that piecewise BPE merging matches whole-word merging for any merge ranks."""

from __future__ import annotations

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from wattledger.llm.long_words import PIECE_BYTES, merge_in_pieces


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    while True:
        pairs = [left + right for left, right in pairwise(tokens)]
        candidates = [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairs)
            if pair in merges
        ]
        if not candidates:
            return tokens
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [pairs[pos]]


REPEATED_SUBSTRINGS = st.builds(
    str.__mul__, st.text("ab", min_size=1, max_size=3), st.integers(1, 20)
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    merges=st.lists(
        st.text("ab", min_size=2, max_size=4).map(str.encode), min_size=4, unique=True
    ),
    words=st.lists(
        st.lists(REPEATED_SUBSTRINGS, min_size=1, max_size=6)
        .map("".join)
        .map(str.encode),
        max_size=3,
    ),
    piece_bytes=st.integers(1, 30),
)
def test_piecewise_merge_matches_whole_word_merge(merges, words, piece_bytes):
    def merge(spans):
        return [reference_bpe_merge(span, merges) for span in spans]

    assert merge_in_pieces(words, merge, piece_bytes) == merge(words)


def test_last_byte_can_change_all_preceding_tokens():
    word = bytes(range(41))
    merges = [word[pos : pos + 2] for pos in reversed(range(40))]
    tokens = merge_in_pieces(
        [word], lambda spans: [reference_bpe_merge(s, merges) for s in spans], 40
    )
    assert tokens == [[word[:1], *(word[pos : pos + 2] for pos in range(1, 41, 2))]]


def test_misaligned_piece_boundaries_require_few_short_spans():
    requested_spans = []

    def merge(spans):
        requested_spans.extend(spans)
        return [reference_bpe_merge(span, [b"aa", b"aaaa"]) for span in spans]

    assert merge_in_pieces([b"b" + b"a" * 100_000], merge) == [
        [b"b", *[b"aaaa"] * 25_000]
    ]
    assert len(requested_spans) < 20 and max(map(len, requested_spans)) <= PIECE_BYTES
