"""Encode texts using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from wattledger.llm.batches import as_numpy, to_bytes_and_offsets
from wattledger.llm.segments import ID_TYPE, SegmentTranslator, pack_ids, word_cuts

# A segment of this form is a single match of the split pattern, so it needs no pre-tokenization.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    unused_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return "".join(
        chr(byte if is_visible[byte] else next(unused_code_points))
        for byte in range(256)
    )


_BYTE_ALPHABET = _byte_alphabet()

# This byte never occurs in UTF-8, so a vocabulary trained on text has no merges across it.
_SEPARATOR = 0xFF

# Balances the library's fixed overhead per input against slower merges on longer inputs.
_WORDS_PER_RUN = 64


@dataclass(frozen=True)
class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, but faster.

    It stores the tokenizer file's contents, so the file does not need to exist on the executors.
    """

    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, path: Path | str) -> TextEncoder:
        """Load an encoder from a local ``tokenizer.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array, end_id: int) -> pa.BinaryArray:
        """Encode each full text as packed ids followed by ``end_id``. Null is treated as empty."""
        return pa.concat_arrays(list(self.encode_in_chunks(texts, end_id)))

    def encode_in_chunks(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[pa.BinaryArray]:
        """Yield the result of :meth:`encode` in small chunks."""
        end_bytes = np.array(end_id, ID_TYPE).tobytes()
        for ids in _get_translator(self.definition).apply(texts):
            yield pc.binary_join_element_wise(ids, end_bytes, b"")


@lru_cache(maxsize=2)
def _get_translator(definition: str) -> SegmentTranslator:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    separator_id = _separator_id(tokenizer)
    if separator_id is None:
        translate = partial(_encode_each, tokenizer)
    else:
        translate = partial(
            _encode_segments, tokenizer, Tokenizer(tokenizer.model), separator_id
        )
    return SegmentTranslator(partial(_find_segment_boundaries, tokenizer), translate)


def _find_segment_boundaries(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    if not _splits_by_pattern(tokenizer):
        return np.empty(0, np.int64)
    boundaries, (data, offsets) = word_cuts(texts), to_bytes_and_offsets(texts)
    # The library extracts added tokens before pre-tokenizing, so don't split texts containing them.
    for token in tokenizer.get_added_tokens_decoder().values():
        if token.content.encode() in data.tobytes():
            has_token = pc.match_substring(texts, token.content).fill_null(False)
            boundaries = boundaries[
                ~as_numpy(has_token)[np.searchsorted(offsets, boundaries, "right") - 1]
            ]
    return boundaries


def _encode_segments(
    tokenizer: Tokenizer, merger: Tokenizer, separator_id: int, segments: pa.BinaryArray
) -> pa.BinaryArray:
    is_word = as_numpy(
        pc.match_substring_regex(segments.view(pa.string()), _LATIN_WORD)
    )
    word_ids = _merge_words(merger, separator_id, segments.filter(is_word))
    other_ids = _encode_each(tokenizer, segments.filter(~is_word))
    indices = (
        np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word)) - 1
    )
    return pa.concat_arrays([word_ids, other_ids]).take(indices)


def _merge_words(
    merger: Tokenizer, separator_id: int, words: pa.BinaryArray
) -> pa.BinaryArray:
    """Encode pre-tokenized words in a single call to a tokenizer that only applies merges."""
    if not len(words):
        return words
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words, bytes([_SEPARATOR]), b"")
    )
    symbols, _ = codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)
    bounds = [*offsets[:-1:_WORDS_PER_RUN].tolist(), len(symbols)]
    runs = [symbols[start:stop] for start, stop in pairwise(bounds)]
    (encoding,) = merger.encode_batch_fast(
        [runs], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.int32)
    is_separator = ids == separator_id
    end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
    return pack_ids(
        pa.ListArray.from_arrays(np.append(0, end_offsets), ids[~is_separator])
    )


def _encode_each(tokenizer: Tokenizer, segments: pa.BinaryArray) -> pa.BinaryArray:
    ids, offsets = [], [0]
    for segment in as_numpy(segments):
        ids += tokenizer.encode(
            segment.decode(errors="replace"), add_special_tokens=False
        ).ids
        offsets.append(len(ids))
    return pack_ids(pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())))


def _separator_id(tokenizer: Tokenizer) -> int | None:
    """Return the id of ``_SEPARATOR``, or None if joining words with it could change their ids."""
    model = tokenizer.model
    symbol = _BYTE_ALPHABET[_SEPARATOR]
    is_safe_separator = (
        _splits_by_pattern(tokenizer)
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and [token for token in tokenizer.get_vocab() if symbol in token] == [symbol]
    )
    return model.token_to_id(symbol) if is_safe_separator else None


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    """Return whether the byte-level split pattern is the tokenizer's only step before merging."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.content.strip().isalpha() for token in added_tokens)
    )
