"""Encode batches of texts as packed token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from breedlens.llm.arrays import to_binary_array, flatten_bytes
from breedlens.llm.words import WHITESPACE_TABLE, Words

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_TEXT = 64
_MARK = "`"


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


class Encoder:
    """Encodes texts as little-endian uint16 token ids, or uint32 if the vocabulary requires it."""

    def __init__(self, definition: str) -> None:
        # Each task has one core; Spark handles parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._mark = self._encode([_MARK])[0].tobytes()
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self.id_type) for encoding in encodings]

    def whole_texts(self, texts: pa.Array) -> list[bytes]:
        return [ids.tobytes() for ids in self._encode(_as_list(texts))]

    def word_by_word(self, texts: pa.Array) -> list[bytes]:
        """Like ``whole_texts``, but cached per word. Requires a tokenizer that drops whitespace."""
        words = Words.of(texts, WHITESPACE_TABLE)
        indexed = words.numbered()
        data, word_offsets = flatten_bytes(
            self._recall(indexed.dictionary).take(indexed.indices)
        )
        return _as_list(to_binary_array(data, word_offsets[words.bounds]))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Encode distinct words through the cache, evicting entries unused for a full generation."""
        if 2 * len(self._recent) > _REMEMBERED_WORDS:
            self._older, self._recent = self._recent, {}
        packed = pa.array(
            list(map(self._recent.get, _as_list(words))), pa.large_binary()
        )
        is_miss = packed.is_null()
        misses = {
            word: self._older.pop(word, None)
            for word in _as_list(words.filter(is_miss))
        }
        if uncached := [word for word, ids in misses.items() if ids is None]:
            misses.update(
                zip(uncached, self._each_word([word.decode() for word in uncached]))
            )
        self._recent.update(misses)
        return pc.replace_with_mask(
            packed, is_miss, pa.array(misses.values(), packed.type)
        )

    def _each_word(self, words: list[str]) -> list[bytes]:
        """Encode words in groups joined by a rare separator, which is faster than one at a time."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        groups = [words[start : start + _WORDS_PER_TEXT] for start in starts]
        packed = []
        for group, ids in zip(
            groups, self._encode([f" {_MARK} ".join(group) for group in groups])
        ):
            parts = ids.tobytes().split(self._mark) if self._mark else []
            # Separator bytes inside a word make the split unreliable, so encode words individually.
            if len(parts) != len(group) or any(
                len(part) % ids.itemsize for part in parts
            ):
                parts = [token_ids.tobytes() for token_ids in self._encode(group)]
            packed += parts
        return packed


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
