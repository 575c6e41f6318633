import random

import numpy as np
import pyarrow as pa
import pytest

from breedlens.llm import queries
from breedlens.llm.contamination import (
    BLOCK_BYTES,
    NgramIndex,
    decontaminate,
    mark_contamination,
)
from breedlens.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from tests.comparing import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    alphanumeric_words,
    create_df,
    run_corpus_sql,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def compute_expected_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        width = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[n : n + width]) for n in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 250])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(3)

    def generate_random_text(n_words: int) -> str:
        separators = rng.choices([" ", ", ", "\n"], k=n_words)
        return "".join(rng.choice("aAbcÉé") + separator for separator in separators)

    items = [(n, generate_random_text(2 + n % 6)) for n in range(15)] + [
        (None, "a a"),
        (20, None),
        (21, "?!"),
    ]
    items += [items[3], (22, items[3][1]), (23, "one")]
    docs = [
        *((100 + n, generate_random_text(n % 30)) for n in range(90)),
        *EDGE_CASE_DOCS,
    ]
    result = mark_contamination(
        add_conflicting_columns(create_df(spark, docs), "n_words", "hit_spans"),
        create_df(spark, items, ITEMS_SCHEMA),
        window=4,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, *compute_expected_contamination(text, items, 4))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "hit_items"), expected
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.zeros(len(words), np.uint64))
    )
    index = NgramIndex.of(pa.array(["1", "2"]), pa.array(["a b c", "d"]), window=2)
    positions, _ = index.find(
        Words.of(pa.array(["b a b x d a", "b"]), ALPHANUMERIC_LOWER_TABLE)
    )
    assert sorted(positions) == [1, 4]


def test_removes_spans_or_drops_documents_based_on_threshold(spark):
    items_df = create_df(spark, [(1, "What is two plus two?")], ITEMS_SCHEMA)
    contaminated_rows = [
        (1, "Été: WHAT is two-plus-two, she asked him twice. Four."),
        (2, "what is two plus two"),
    ]
    clean_rows = [(3, "What is two"), (4, None), (None, "")]
    docs_df = add_conflicting_columns(
        create_df(spark, contaminated_rows + clean_rows), "n_hit", "hit_spans"
    )
    redacted_row = (1, "Été: , she asked him twice. Four.")
    for threshold, expected in {
        0: [],
        0.5: [redacted_row],
        1: [redacted_row, (2, "")],
    }.items():
        result = decontaminate(docs_df, items_df, max_hit_share=threshold)
        assert result.columns == docs_df.columns
        assert_rows_equal(result.select("doc_id", "text"), expected + clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            create_df(spark, [(1, "a")]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        decontaminate(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql_without_shuffle(spark, small_dir):
    result = queries.benchmark_contamination(spark, small_dir)
    expected = run_corpus_sql(queries.BENCHMARK_CONTAMINATION_SQL, small_dir)
    assert "Exchange" not in get_executed_plan(result)
    assert result.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_rows_equal(result, collect_sorted_rows(expected))
