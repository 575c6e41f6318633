"""Template-based detection of license names, notices and texts in documents, without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from breedlens.llm.batches import with_arrow_columns
from breedlens.llm.columns import null_to_empty
from breedlens.llm.license_templates import TEMPLATES, Template
from breedlens.llm.token_automata import TokenAutomaton
from breedlens.llm.words import ALPHANUMERIC_LOWER_TABLE, Words

_FINDINGS_SCHEMA = (
    "n_words bigint, licenses array<struct<"
    "first_word: bigint, n_words: bigint, label: string, kind: string, confidence: double>>"
)
_UNCERTAINTY_HALF_LIFE_WORDS = 3


class _LicenseScanner:
    """Finds each template's anchor (leading words) by hash and runs its automaton only there."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._anchored: dict[int, dict[int, list]] = defaultdict(dict)
        for template in templates:
            automaton = TokenAutomaton(template.markup)
            anchor = Words.of(
                pa.array([b" ".join(automaton.anchor)]), ALPHANUMERIC_LOWER_TABLE
            )
            anchor_hash = anchor.window_hashes(len(anchor)).item()
            self._anchored[len(anchor)].setdefault(anchor_hash, []).append(
                (template, automaton)
            )

    def _openings(self, words: Words) -> Iterator[tuple[int, int, list]]:
        for width, templates_by_hash in self._anchored.items():
            hashes = words.window_hashes(width)
            positions = np.flatnonzero(
                pd.Index(templates_by_hash, np.uint64).get_indexer(hashes) >= 0
            )
            candidates = map(templates_by_hash.get, hashes[positions].tolist())
            yield from zip(
                positions.tolist(), words.text_of(positions).tolist(), candidates
            )

    def __call__(self, texts: pa.Array) -> list:
        words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        offsets = words.bounds.tolist()
        findings = [[] for _ in range(len(texts))]
        for start, text_idx, candidates in self._openings(words):
            for (label, kind, _), automaton in candidates:
                if length := automaton.match(
                    words[i] for i in range(start, offsets[text_idx + 1])
                ):
                    confidence = 1 - 0.5 ** (
                        automaton.n_mandatory / _UNCERTAINTY_HALF_LIFE_WORDS
                    )
                    findings[text_idx].append(
                        (start - offsets[text_idx], length, label, kind, confidence)
                    )
        return [words.counts, [sorted(matches) for matches in findings]]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, *, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, which lists every match of a template's mandatory wording.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Each match has
    a zero-based ``first_word``, its ``n_words``, the template's ``label`` and ``kind``, and a
    ``confidence`` that approaches 1 as the number of mandatory words grows. Matches may overlap
    and are sorted by position, then by length.

    Null and empty texts have no words and no matches, and long texts are not truncated. Rows are
    processed independently, so duplicates get identical results and empty input gives empty output.
    Existing ``n_words`` and ``licenses`` columns are replaced; all other columns pass through.
    """
    return with_arrow_columns(
        docs, _LicenseScanner(templates), _FINDINGS_SCHEMA, null_to_empty(text)
    )
