"""Split texts at boundaries no token can cross, so that each distinct word is encoded only once.

Token ids are passed between the modules of this package as *packed ids*: a binary value of
little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.batches import (
    as_numpy,
    to_binary_array,
    chunk_slices,
    iter_chunks,
    to_bytes_and_offsets,
)

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern. Byte-level vocabularies encode each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text whose words are deduplicated together. Larger values trade memory for speed.
SHARED_BYTES = 8 * 2**20

# Size limit of a translator's LRU cache of segments and their translations.
CACHE_BYTES = 16 * 2**20

# Bytes of distinct segments translated per call.
_CALL_BYTES = 2**18

# A segment shorter than this fits, with its length, into a key of two 64-bit integers.
_KEY_BYTES = 16
_LOW_MASKS = np.array([256 ** min(n, 8) - 1 for n in range(_KEY_BYTES + 1)], np.uint64)
_HIGH_MASKS = _LOW_MASKS[np.clip(np.arange(_KEY_BYTES + 1) - 8, 0, 7)]

# Segments per lookup batch, sized so that their keys stay in the CPU cache.
_LOOKUP_SEGMENTS = 2**15

# Lookup tables for whitespace bytes, and bytes that may start a whitespace character in UTF-8.
_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_MAYBE_SPACE = (np.arange(256) <= 0x20) | np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# The UTF-8 lead byte and continuation bytes of the letters from À to ÿ.
_ACCENTED_LEAD_BYTE = 0xC3
_ACCENTED_CONTINUATION_BYTES = np.array(
    [0x80 <= n < 0xC0 and chr(n + 0x40).isalpha() for n in range(256)]
)


def word_cuts(texts: pa.Array) -> np.ndarray:
    """Return byte offsets where texts can be split without changing any ``SPLIT_PATTERN`` match.

    Boundaries fall before the last whitespace character preceding a word, also after that
    character unless it is a space, and between a word and its trailing punctuation.
    """
    data, offsets = to_bytes_and_offsets(texts)
    raw = data.tobytes()

    def match_bytes(byte_class: np.ndarray) -> np.ndarray:
        # Several times faster than byte_class[data], which first widens every byte to an index.
        return np.frombuffer(raw.translate(byte_class.tobytes()), bool)

    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = match_bytes(_SPACE)[:-1] & ~match_bytes(_MAYBE_SPACE)[1:]
    is_word_start[offsets] = False
    in_word = match_bytes(_ALPHANUMERIC).copy()
    in_word[1:] |= (data[:-1] == _ACCENTED_LEAD_BYTE) & match_bytes(
        _ACCENTED_CONTINUATION_BYTES
    )[1:]
    is_boundary = is_word_start[1:].copy()
    is_boundary[1:] |= is_word_start[1:-1] & (data[:-1] != ord(" "))
    is_boundary[1:] |= in_word[:-1] & match_bytes(_PUNCTUATION)[1:]
    return np.flatnonzero(is_boundary)


class SegmentTranslator:
    """Splits values into segments, translates each distinct one, and concatenates the results.

    Most words in a batch also occur in earlier batches, so segments are kept in an LRU cache of up
    to ``cache_bytes`` plus one key per entry. Caching affects only performance, never the result.
    """

    def __init__(
        self,
        find_cuts: Callable[[pa.Array], np.ndarray],
        translate: Callable[[pa.BinaryArray], pa.BinaryArray],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._find_cuts = find_cuts
        self._translate = translate
        self._cache_bytes = cache_bytes
        self._segments = self._translations = pa.array([], pa.binary())
        self._keys = np.empty((2, 0), np.uint64)

    def apply(self, values: pa.Array) -> Iterator[pa.BinaryArray]:
        """Yield the translated values in input order, in small chunks."""
        data, offsets = to_bytes_and_offsets(values)
        chunks = chunk_slices(values)
        starts = (
            offsets[chunk.start] + self._segment_starts(values[chunk])
            for chunk in chunks
        )
        segment_offsets = np.concatenate([*starts, offsets[-1:]])
        first_segment_indices = np.searchsorted(segment_offsets, offsets)
        translations, codes = self._translate_distinct(
            to_binary_array(data, segment_offsets)
        )
        for chunk in chunks:
            bounds = first_segment_indices[chunk.start : chunk.stop + 1]
            joined, ends = to_bytes_and_offsets(
                translations.take(codes[bounds[0] : bounds[-1]])
            )
            yield to_binary_array(joined, ends[bounds - bounds[0]])

    def _segment_starts(self, values: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(values)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = is_start[self._find_cuts(values)] = True
        return np.flatnonzero(is_start[:-1]).astype(np.int32)

    def _translate_distinct(
        self, segments: pa.BinaryArray
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the cached and new translations, and each input segment's index into them."""
        codes, unindexed = _lookup_short_segments(segments, self._keys)
        misses = np.flatnonzero(codes < 0)
        # Cached segments are distinct, so they come first in the dictionary, followed by new ones.
        remaining = pa.concat_arrays(
            [self._segments.take(unindexed), segments.take(misses)]
        )
        dict_array = remaining.dictionary_encode()
        new_segments = dict_array.dictionary[len(unindexed) :]
        indices = np.concatenate(
            [unindexed, len(self._segments) + np.arange(len(new_segments))]
        )
        codes[misses] = indices[as_numpy(dict_array.indices)[len(unindexed) :]]
        new_translations = map(self._translate, iter_chunks(new_segments, _CALL_BYTES))
        translations = pa.concat_arrays([self._translations, *new_translations])
        self._remember(new_segments, translations, codes)
        # Arrow's allocator would otherwise retain the memory of each stale copy of the cache.
        pa.default_memory_pool().release_unused()
        return translations, codes

    def _remember(
        self, new_segments: pa.Array, translations: pa.Array, used_indices: np.ndarray
    ) -> None:
        """Move the entries at ``used_indices`` to the front of the cache and evict any overflow."""
        segments = pa.concat_arrays([self._segments, new_segments])
        is_unused = np.ones(len(segments), bool)
        is_unused[used_indices] = False
        order = np.argsort(is_unused, stable=True)
        retained = order[
            np.cumsum(_entry_bytes(segments, translations)[order]) <= self._cache_bytes
        ]
        self._segments, self._translations, self._keys = (
            segments.take(retained),
            translations.take(retained),
            np.hstack([self._keys, _segment_keys(new_segments)]).take(retained, axis=1),
        )


def _lookup_short_segments(
    segments: pa.Array, cached_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's index in ``cached_keys`` (-1 on a miss) and the indices not searched.

    Entries are not searched if their segment is too long or was displaced by a hash collision.
    """
    codes = np.full(len(segments), -1, np.int32)
    indices = np.arange(cached_keys.shape[1], dtype=np.int32)
    if not len(indices):
        return codes, indices
    bits = len(indices).bit_length() + 2
    hash_table = np.full(2**bits, -1, np.int32)
    slots = _hash_slots(*cached_keys, bits)
    # Insert in reverse so that, on a collision, the most recently used segment is written last.
    short_indices = np.flatnonzero(cached_keys[1] >> 56 < _KEY_BYTES)[::-1]
    hash_table[slots[short_indices]] = short_indices
    for start in range(0, len(segments), _LOOKUP_SEGMENTS):
        chunk = slice(start, start + _LOOKUP_SEGMENTS)
        low, high = _segment_keys(segments[chunk])
        candidates = hash_table.take(_hash_slots(low, high, bits))
        is_hit = (cached_keys[0].take(candidates) == low) & (
            cached_keys[1].take(candidates) == high
        )
        codes[chunk] = np.where(is_hit, candidates, -1)
    return codes, np.flatnonzero(hash_table.take(slots) != indices)


def _segment_keys(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Build keys: the first 8 bytes, and the next 7 with the length capped at ``_KEY_BYTES``."""
    data, offsets = to_bytes_and_offsets(segments)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    offsets = offsets.astype(np.int64)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    low = uint64_windows[starts] & _LOW_MASKS.take(lengths)
    high = uint64_windows[starts + 8] & _HIGH_MASKS.take(lengths)
    return low, high | (lengths.view(np.uint64) << 56)


def _hash_slots(low: np.ndarray, high: np.ndarray, bits: int) -> np.ndarray:
    """Return a multiplicative hash of each key in the range ``[0, 2 ** bits)``."""
    mixed = low * np.uint64(0x9E3779B97F4A7C15) + high * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> (64 - bits)).view(np.int64)


def _entry_bytes(segments: pa.Array, translations: pa.Array) -> np.ndarray:
    """Return the size in bytes of each cache entry, including its two 32-bit offsets."""
    return (
        as_numpy(pc.binary_length(segments))
        + as_numpy(pc.binary_length(translations))
        + 8
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Convert packed ids to lists of integers."""
    data, offsets = to_bytes_and_offsets(packed)
    return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view("<i4"))


def pack_ids(ids: pa.Array) -> pa.Array:
    """Convert lists of 32-bit integers to packed ids."""
    offsets = ids.offsets.to_numpy()
    return to_binary_array(
        ids.flatten().to_numpy(), (offsets - offsets[0]) * ID_TYPE.itemsize
    )
