"""Exact byte-pair encoding (BPE) of very long words by merging only short spans.

BPE takes one step per merged pair and scans the whole word at each step, so its cost is quadratic
in word length. However, a token sequence is the encoding of its bytes if and only if every adjacent
pair is the encoding of that pair's bytes (van Antwerpen and Neubeck, "So many tokens, so little
time", 2024). A word can therefore be merged in pieces, with only the boundaries re-merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import batched, chain, pairwise

PIECE_BYTES = 128

# Initial number of tokens to re-merge on each side of a piece boundary.
_REACH = 4
_SPANS_PER_CALL = 2048

Tokens = list[bytes]


def merge_in_pieces(
    words: Sequence[bytes],
    merge: Callable[[Sequence[bytes]], list[Tokens]],
    piece_bytes: int = PIECE_BYTES,
) -> list[Tokens]:
    """Return the same tokens as ``merge(words)`` by calling ``merge`` on short spans.

    Words must be non-empty. All pieces are merged in batches, followed by all boundaries. A
    boundary needs extra calls only if its changes propagate, and within a run of one repeated
    character those calls soon hit the cache.
    """
    cache: dict[bytes, Tokens] = {}

    def populate_cache(spans: Iterable[bytes]) -> None:
        for uncached in batched(
            {span for span in spans if span not in cache}, _SPANS_PER_CALL
        ):
            cache.update(zip(uncached, merge(uncached), strict=True))

    def remerge(tokens: Tokens) -> Tokens:
        populate_cache([span := b"".join(tokens)])
        return cache[span]

    split_words = [list(map(bytes, batched(word, piece_bytes))) for word in words]
    populate_cache(chain.from_iterable(split_words))
    merged = [[cache[piece] for piece in pieces] for pieces in split_words]
    boundaries = chain.from_iterable(map(pairwise, merged))
    populate_cache(
        b"".join(left[-_REACH:] + right[:_REACH]) for left, right in boundaries
    )
    return [_splice_pieces(pieces, remerge) for pieces in merged]


def _splice_pieces(pieces: list[Tokens], remerge: Callable[[Tokens], Tokens]) -> Tokens:
    """Concatenate pieces, re-merging outwards from each boundary until both edge tokens are stable."""
    tokens = list(pieces[0])
    for remaining in pieces[1:]:
        while remaining:
            lookahead = remaining[:_REACH]
            remaining = remaining[_REACH:]
            lookback = _REACH
            remerged = remerge(tokens[-lookback:] + lookahead)
            while lookback < len(tokens) and remerged[0] != tokens[-lookback]:
                lookback *= 2
                remerged = remerge(tokens[-lookback:] + lookahead)
            tokens[-lookback:] = remerged
            if remerged[-1] == lookahead[-1]:
                break
        tokens += remaining
    return tokens
