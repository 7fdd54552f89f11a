"""Tokenize a chunk of texts into flat arrays of lines and words."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.batches import as_numpy, to_bytes_and_offsets


class TokenizedTexts:
    """Texts split into lines on line feeds and into words on ASCII whitespace.

    Attributes:
        lines: Every line of every text, in order.
        line_text: For each line, the index of its text.
        distinct: The vocabulary. May include the empty string, which no code refers to.
        codes: For each word of each text, in order, its index in ``distinct``.
        word_line: For each word, the index of its line.
        word_text: For each word, the index of its text.
    """

    def __init__(self, texts: pa.Array):
        self._text_count = len(texts)
        lines = pc.split_pattern(texts, "\n")
        self.lines = lines.flatten()
        self.line_text = as_numpy(pc.list_parent_indices(lines))
        tokens = pc.ascii_split_whitespace(self.lines)
        encoded = tokens.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        codes = as_numpy(encoded.indices)
        is_word = codes != pc.index(self.distinct, "").as_py()
        self.codes = codes[is_word].astype(np.int64)
        self.word_line = as_numpy(pc.list_parent_indices(tokens))[is_word]
        self.word_text = self.line_text[self.word_line]

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word ``values`` by text, or count each text's words if ``values`` is None."""
        return np.bincount(self.word_text, values, self._text_count)

    def per_line(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word ``values`` by line, or count each line's words if ``values`` is None."""
        return np.bincount(self.word_line, values, len(self.lines))

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return as_numpy(pc.utf8_length(self.distinct))[self.codes]

    def count_characters(self, characters: str) -> np.ndarray:
        """Count the occurrences of the given ASCII characters in each word."""
        data, offsets = to_bytes_and_offsets(self.distinct)
        byte_mask = np.isin(np.arange(256), list(characters.encode("ascii")))
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))[
            self.codes
        ]

    def in_repeated_window(self, width: int = 3) -> np.ndarray:
        """Flag each word that belongs to an n-gram of ``width`` words repeated within its text."""
        last_offset = width - 1
        starts = np.arange(len(self.codes) - last_offset)
        starts = starts[self.word_text[starts] == self.word_text[starts + last_offset]]
        # Pack the text index and word codes as digits of one integer for a collision-free key.
        keys = self.word_text[starts]
        base = len(self.distinct)
        for shift in range(width):
            if (int(keys.max(initial=0)) + 1) * base >= 2**63:
                keys = pd.factorize(keys)[0]
            keys = keys * base + self.codes[starts + shift]
        duplicate_starts = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
        in_duplicate = np.zeros(len(self.codes), bool)
        for shift in range(width):
            in_duplicate[duplicate_starts + shift] = True
        return in_duplicate

    def repeats_earlier_line(self) -> np.ndarray:
        """Flag each non-blank line that duplicates an earlier line of the same text."""
        keys = self.line_text * len(self.lines) + as_numpy(
            self.lines.dictionary_encode().indices
        )
        return pd.Series(keys).duplicated().to_numpy() & (self.per_line() > 0)
