"""The segment cache avoids repeated work within its size limit and never changes the output."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from wattledger.llm.segments import SegmentTranslator, word_cuts


def make_uppercase_translator(cache_bytes):
    """Return a function that uppercases texts by segment, and a list recording its cache misses."""
    cache_misses = []

    def translate(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [segment.upper() for segment in segments.to_pylist()], pa.binary()
        )

    translator = SegmentTranslator(word_cuts, translate, cache_bytes)

    def uppercase(texts):
        return pa.concat_arrays(
            list(translator.apply(pa.array(texts, pa.string())))
        ).to_pylist()

    return uppercase, cache_misses


@pytest.mark.parametrize("cache_bytes", [0, 2000, 2**24])
def test_cache_size_does_not_affect_results(cache_bytes):
    uppercase, _ = make_uppercase_translator(cache_bytes)
    for texts in [
        *([prose(n % 5, 30), prose(n % 3, 10)] for n in range(12)),
        [],
        EDGE_CASE_TEXTS,
    ] * 2:
        assert uppercase(texts) == [(text or "").encode().upper() for text in texts]


def test_cache_evicts_least_recently_used_segments():
    three_entry_bytes = 3 * (len(" a") + len(" A") + 8)
    uppercase, cache_misses = make_uppercase_translator(three_entry_bytes)
    for text in (" a b a", " c", " a", " d", " a c d", " b"):
        uppercase([text])
    assert b"".join(cache_misses) == b" a b c d b"


def test_segments_with_shared_prefix_are_cached_separately_and_translated_once():
    shared_prefix_words = [
        " " + "a" * n + suffix
        for n in range(1, 20)
        for suffix in ("", "b", "\0", "\0\0")
    ]
    words = [*shared_prefix_words, *(f" w{n}" for n in range(40_000))]
    uppercase, cache_misses = make_uppercase_translator(2**24)
    for texts in (words[::2], words, words[::-1]):
        assert uppercase(texts) == [text.encode().upper() for text in texts]
    assert sorted(cache_misses) == sorted(word.encode() for word in words)


def test_word_is_translated_once_regardless_of_trailing_punctuation():
    uppercase, cache_misses = make_uppercase_translator(2**24)
    uppercase([" café, café# tea) tea# 2×,"])
    assert sorted(map(bytes.decode, cache_misses)) == [
        " 2×,",
        " café",
        " tea",
        "#",
        ")",
        ",",
    ]
