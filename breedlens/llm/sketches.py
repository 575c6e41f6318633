"""Per-task routines for near-duplicate detection: sketching and exact comparison of candidates.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from breedlens.functions.scrambling import GOLDEN_GAMMA, mix64
from breedlens.llm.arrays import lengths_to_offsets, to_list_array
from breedlens.llm.words import WHITESPACE_LOWER_TABLE, Words

_EMPTY = np.iinfo(np.uint64).max
_ROUND_BITS = 16
_MAX_BAND_WIDTH = 16
_BAND_MATCH_PROBABILITY = 0.3
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``shingle_words``) and Jaccard threshold (``percent``) for matching texts.

    LSH bands are sized so that a pair exactly at the threshold shares no band with probability at
    most ``miss_chance``. This false negative rate falls steeply above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"no such similarity: {self}")

    @property
    def band_width(self) -> int:
        match_probs = (
            (self.percent / 100) ** width for width in range(2, _MAX_BAND_WIDTH + 1)
        )
        return 1 + sum(prob >= _BAND_MATCH_PROBABILITY for prob in match_probs)

    @property
    def n_bands(self) -> int:
        mismatch_prob = 1 - (self.percent / 100) ** self.band_width
        return (
            math.ceil(math.log(self.miss_chance, mismatch_prob)) if mismatch_prob else 1
        )


def compute_sketches(
    set_idx: np.ndarray, elements: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Sketch each set into ``n_bins`` bins; the fraction of equal bins estimates Jaccard similarity.

    Each round hashes every element into a bin, which keeps the minimum by round and then by hash.
    A set is skipped once all its bins are filled. Each round in the second half targets one fixed
    bin, so even a single-element set fills every bin.
    """
    bins = np.full((n_sets, n_bins), _EMPTY, np.uint64)
    is_active = np.bincount(set_idx, minlength=n_sets) > 0
    for round_idx, salt in enumerate(
        np.arange(2 * n_bins, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        if not len(elements):
            break
        hashes = mix64(elements + salt)
        bin_idx = ((hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
        cells = set_idx * n_bins + (
            bin_idx if round_idx < n_bins else round_idx - n_bins
        )
        np.minimum.at(
            bins.reshape(-1),
            cells,
            hashes >> _ROUND_BITS | round_idx << 64 - _ROUND_BITS,
        )
        still_active = (bins[is_active] == _EMPTY).any(axis=1)
        if not still_active.all():
            is_active[np.flatnonzero(is_active)] = still_active
            element_mask = is_active[set_idx]
            set_idx = set_idx[element_mask]
            elements = elements[element_mask]
    return bins


def _hashed_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, shingle hash) pairs as two arrays."""
    text_idx, _, shingles = Words.of(texts, WHITESPACE_LOWER_TABLE).shingles(width)
    for start, stop in pairwise(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:stop].sort()
    distinct = np.ones(len(text_idx), bool)
    distinct[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[distinct], shingles[distinct]


def shingle_hashes(similarity: SimilarityConfig, texts: pa.Array) -> list:
    """Return the hashes of each text's distinct shingles."""
    text_idx, shingles = _hashed_shingle_sets(texts, similarity.shingle_words)
    return [
        to_list_array(
            shingles.view(np.int64),
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        )
    ]


def sketch_bands(similarity: SimilarityConfig, texts: pa.Array) -> list:
    """Return each text's distinct shingle count and the LSH band hashes of its sketch."""
    text_idx, shingles = _hashed_shingle_sets(texts, similarity.shingle_words)
    n_bands = similarity.n_bands
    width = similarity.band_width
    sizes = np.bincount(text_idx, minlength=len(texts))
    bins = compute_sketches(text_idx, shingles, len(texts), n_bands * width)[sizes > 0]
    bands = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for offset in range(width):
        bands = mix64(bands + bins[:, offset::width])
    return [
        sizes,
        to_list_array(
            bands.ravel().view(np.int64), lengths_to_offsets(n_bands * (sizes > 0))
        ),
    ]


def _exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle id, text index) pairs. Unlike hashes, ids never collide."""
    words = Words.of(texts, WHITESPACE_LOWER_TABLE)
    text_idx, starts = words.windows(width)
    word_ids = words.numbered().indices.to_numpy() + 1
    n_words = words.counts[text_idx]
    shingle_ids = word_ids[starts].astype(np.int64)
    for step in range(1, width):
        next_ids = np.where(
            step < n_words, word_ids.take(starts + step, mode="clip"), 0
        )
        shingle_ids = pd.factorize(shingle_ids * (len(words) + 1) + next_ids)[0]
    pairs = np.sort(shingle_ids * len(texts) + text_idx)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))


def find_similar_pairs(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs in a bounded batch of texts whose exact Jaccard similarity meets the threshold."""
    shingle_ids, text_idx = _exact_shingle_sets(texts, similarity.shingle_words)
    sizes = np.bincount(text_idx, minlength=len(texts))
    shared = np.bincount(shingle_ids)[shingle_ids] > 1
    # Prune texts with too many unshared shingles to reach the threshold with any other text.
    is_candidate = (
        100 * np.bincount(text_idx[shared], minlength=len(texts))
        >= similarity.percent * sizes
    )
    mask = shared & is_candidate[text_idx]
    row = (np.cumsum(is_candidate) - 1)[text_idx[mask]]
    column = pd.factorize(shingle_ids[mask])[0]
    candidates = np.flatnonzero(is_candidate)
    sizes = sizes[is_candidate]

    overlap = np.zeros((len(candidates), len(candidates)))
    n_columns = column.max(initial=-1) + 1
    step = _MATRIX_CELLS // (len(candidates) + 1)
    for start in range(0, n_columns, step):
        block = slice(*np.searchsorted(column, [start, start + step]))
        incidence = np.zeros(
            (len(candidates), min(step, n_columns - start)), np.float32
        )
        incidence[row[block], column[block] - start] = 1
        overlap += incidence @ incidence.T
    is_similar = (
        100 + similarity.percent
    ) * overlap >= similarity.percent * np.add.outer(sizes, sizes)
    left, right = np.nonzero(np.triu(is_similar, 1))
    return candidates[left], candidates[right]
