"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash index. Each task hashes the n-grams of its own
documents, looks them up and verifies every match word by word, so the corpus is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.llm.arrays import lengths_to_offsets, expand_runs, to_list_array
from breedlens.llm.batches import with_arrow_columns
from breedlens.llm.columns import unique_column_name, let, null_to_empty
from breedlens.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from breedlens.runtime import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 32 * 2**20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, hit_items array<string>"
)


def _words_equal(
    left: Words, left_starts, right: Words, right_starts, widths: np.ndarray
) -> np.ndarray:
    """Check whether the ``widths`` words at each pair of start positions are equal."""
    pair_idx, offset = expand_runs(widths)
    is_equal = pc.equal(
        left.take(left_starts[pair_idx] + offset),
        right.take(right_starts[pair_idx] + offset),
    )
    return (
        np.bincount(
            pair_idx[~is_equal.to_numpy(zero_copy_only=False)], minlength=len(widths)
        )
        == 0
    )


@dataclass(frozen=True)
class NgramIndex:
    """Hash index of the distinct n-grams in a set of benchmark items.

    Hash ``h`` maps to the n-grams ``window_bounds[h]:window_bounds[h + 1]`` (more than one only on
    a collision). N-gram ``w`` occurs in ``items[item_bounds[w]:item_bounds[w + 1]]``.
    """

    words: Words
    hashes: pd.Index
    window_bounds: np.ndarray
    first_word: np.ndarray
    width: np.ndarray
    distinct_widths: list[int]
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> NgramIndex:
        words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        item_idx, starts, hashes = words.shingles(window)
        order = np.argsort(hashes)
        item_idx = item_idx[order]
        starts = starts[order]
        hashes = hashes[order]
        width = np.minimum(words.counts, window)[item_idx]

        candidates = np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (width[1:] == width[:-1])
        )
        is_new = np.ones(len(hashes), bool)
        is_new[candidates + 1] = ~_words_equal(
            words, starts[candidates], words, starts[candidates + 1], width[candidates]
        )
        unique_idx = np.flatnonzero(is_new)
        unique_hashes, ngram_counts = np.unique(hashes[unique_idx], return_counts=True)
        return cls(
            words=words,
            hashes=pd.Index(unique_hashes),
            window_bounds=lengths_to_offsets(ngram_counts),
            first_word=starts[unique_idx].astype(np.int32),
            width=width[unique_idx].astype(np.int32),
            distinct_widths=np.unique(width).tolist(),
            item_bounds=np.append(unique_idx, len(item_idx)),
            items=item_idx.astype(np.int32),
            item_ids=item_ids,
        )

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``words`` and the n-gram index of every verified match."""
        matches = [np.zeros((2, 0), np.int64)]
        for width in self.distinct_widths:
            buckets = self.hashes.get_indexer(words.window_hashes(width))
            positions = np.flatnonzero(buckets >= 0)
            positions = positions[
                positions + width <= words.bounds[words.text_of(positions) + 1]
            ]
            bucket_starts = self.window_bounds[buckets[positions]]
            hit_idx, offset = expand_runs(
                self.window_bounds[buckets[positions] + 1] - bucket_starts
            )
            pairs = np.stack([positions[hit_idx], bucket_starts[hit_idx] + offset])
            word_idx, ngram_idx = pairs = pairs[:, self.width[pairs[1]] == width]
            starts = self.first_word[ngram_idx]
            widths = self.width[ngram_idx]
            matches.append(
                pairs[:, _words_equal(words, word_idx, self.words, starts, widths)]
            )
        return tuple(np.concatenate(matches, axis=1))

    def items_by_text(
        self, text: np.ndarray, window: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        text, window = np.divmod(np.unique(text << 32 | window), 2**32)
        hit_idx, offset = expand_runs(
            self.item_bounds[window + 1] - self.item_bounds[window]
        )
        item_idx = self.items[self.item_bounds[window[hit_idx]] + offset]
        text, item_idx = np.divmod(np.unique(text[hit_idx] << 32 | item_idx), 2**32)
        return to_list_array(
            self.item_ids.take(item_idx),
            lengths_to_offsets(np.bincount(text, minlength=n_texts)),
        )


def _spans_to_word_ranges(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text byte spans back to index ranges into ``words``."""
    text_offsets = np.repeat(
        words.text_starts[:-1], pc.list_value_length(spans).to_numpy()
    )
    start, end = (
        text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return np.searchsorted(words.starts, start), np.searchsorted(words.starts, end)


def _scan_texts(
    windows: Broadcast, texts: pa.Array, spans: pa.ListArray, items: pa.ListArray
) -> list:
    """Find matches in ``texts`` and merge in the ``spans`` and ``items`` from earlier blocks."""
    words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
    positions, ngram_idx = windows.value.find(words)
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    for start, stop in (
        positions,
        positions + windows.value.width[ngram_idx],
    ), _spans_to_word_ranges(words, spans):
        np.add.at(coverage_deltas, start, 1)
        np.subtract.at(coverage_deltas, stop, 1)
    hit_words = np.flatnonzero(np.cumsum(coverage_deltas))
    text_idx = words.text_of(hit_words)

    is_span_start = np.diff(hit_words + text_idx, prepend=-2) > 1
    text_offsets = words.text_starts[text_idx[is_span_start]]
    span_bounds = [
        words.starts[hit_words[is_span_start]] - text_offsets,
        words.ends[hit_words[np.roll(is_span_start, -1)]] - text_offsets,
    ]
    n_spans = np.bincount(text_idx[is_span_start], minlength=len(texts))
    new_items = windows.value.items_by_text(
        words.text_of(positions), ngram_idx, len(texts)
    )
    return [
        words.counts,
        np.bincount(text_idx, minlength=len(texts)),
        to_list_array(
            pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
            lengths_to_offsets(n_spans),
        ),
        [
            sorted({*old, *new} - {None})
            for old, new in zip(items.tolist(), new_items.tolist())
        ],
    ]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An item's
    n-grams are its runs of ``window`` words, or all its words if it has fewer. The new columns,
    which replace any of the same name, are ``n_words``, ``n_hit`` (words covered by a matching
    n-gram), ``hit_spans`` (runs of those words, as zero-based, end-exclusive UTF-8 byte offsets)
    and ``hit_items`` (the ids of the matching items as sorted, distinct strings).

    The benchmark's size is computed first. If it exceeds ``block_bytes``, it is processed in blocks
    and each pass is materialized before the next, so only one block is broadcast at a time.

    Null and empty texts have no words in either input, and long texts are scanned in full. An item
    with a null id still matches but isn't listed. Rows are processed independently, so duplicates
    get identical results. An empty benchmark matches nothing, and empty input returns no rows.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    item_bytes = F.octet_length("text") + F.octet_length(null_to_empty("item_id")) + 16
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    previous_hits = [F.array().cast(_SPANS_TYPE), F.array().cast("array<string>")]
    for block_idx in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        ).distinct()
        ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            NgramIndex.of(ids, texts, window)
        )
        docs = with_arrow_columns(
            docs,
            partial(_scan_texts, broadcast_index),
            _FINDINGS_SCHEMA,
            null_to_empty(text),
            *previous_hits,
        )
        if block_idx < n_blocks - 1:
            docs = materialize(docs)
            previous_hits = [F.col("hit_spans"), F.col("hit_items")]
            broadcast_index.destroy()
    return docs


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_clean_segments(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = spans["start"]
        return F.zip_with(
            starts,
            F.array_append(ends, F.octet_length(text_bytes)),
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    cleaned_text = F.array_join(let(text.cast("binary"), extract_clean_segments), "")
    return F.when(F.size(spans) > 0, cleaned_text).otherwise(text)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_hit_share: float = 0,
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds ``max_hit_share``.

    Matched spans are removed from the rest, so 0 drops every contaminated document and 1 only
    removes spans. The columns of ``docs`` are preserved, whatever their names. See
    ``mark_contamination`` for ``options`` and edge cases.
    """
    row_col = unique_column_name(docs, "row")
    packed = docs.select(F.struct("*").alias(row_col))
    marked = mark_contamination(packed, benchmark, text=f"{row_col}.{text}", **options)
    cleaned_row = F.col(row_col).withField(
        text, _remove_spans(F.col(row_col)[text], F.col("hit_spans"))
    )
    filtered = marked.where(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    return filtered.select(cleaned_row.alias(row_col)).select(f"{row_col}.*")
