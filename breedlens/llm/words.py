"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from breedlens.functions.scrambling import GOLDEN_GAMMA, mix64
from breedlens.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    expand_runs,
    flatten_bytes,
)

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Byte translation tables that map every delimiter to a space. Only ASCII bytes are treated as
# delimiters or lowercased, so the tables are safe to apply to UTF-8.
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


@dataclass
class Words:
    """A tokenized batch of texts, stored as offsets into a byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize ``texts`` with one of the translation tables above. Nulls produce no words."""
        raw, text_bounds = flatten_bytes(texts)
        delimited = np.insert(raw, text_bounds[:-1], _SPACE).tobytes()
        data = np.frombuffer(
            delimited.translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = text_bounds + np.arange(1, len(text_bounds) + 1)
        return cls(data, edges, np.searchsorted(edges[::2], text_starts), text_starts)

    def __len__(self) -> int:
        return len(self.edges) // 2

    def __getitem__(self, place: int) -> bytes:
        return self.data[self.edges[2 * place] : self.edges[2 * place + 1]].tobytes()

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, indices, side="right") - 1

    def take(self, indices: np.ndarray) -> pa.Array:
        words_and_gaps = to_binary_array(
            self.data, self.edges if len(self) else np.zeros(1)
        )
        return words_and_gaps.take(2 * indices)

    def numbered(self) -> pa.DictionaryArray:
        """Return all words as a dictionary-encoded array."""
        return self.take(np.arange(len(self))).dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        starts = self.starts
        lengths = self.ends - self.starts
        prefixes = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        run_idx, block_idx = expand_runs(n_tail_blocks)
        word_idx = long_idx[run_idx]
        offsets = 8 * block_idx + 8
        tail = (
            u64_view[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail = mix64(tail - offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(
            tail, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` words, including those that span texts."""
        n_windows = max(len(self) - width + 1, 0)
        rolling_hashes = self.hashes[:n_windows].copy()
        for offset in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += self.hashes[offset : offset + n_windows]
        return rolling_hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window.

        A text with at least one but fewer than ``width`` words produces a single window.
        """
        text_idx, offsets = expand_runs(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )
        return text_idx, self.bounds[text_idx] + offsets

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each window from ``windows``."""
        text_idx, start_idx = self.windows(width)
        counts = self.counts
        is_full_width = (counts >= width)[text_idx]
        hashes = np.zeros(len(start_idx), np.uint64)
        hashes[is_full_width] = self.window_hashes(width)[start_idx[is_full_width]]
        short_idx = np.flatnonzero(~is_full_width)
        for offset in range(width - 1):
            short_idx = short_idx[counts[text_idx[short_idx]] > offset]
            hashes[short_idx] = (
                hashes[short_idx] * GOLDEN_GAMMA
                + self.hashes[start_idx[short_idx] + offset]
            )
        return text_idx, start_idx, hashes
