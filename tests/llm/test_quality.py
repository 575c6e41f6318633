import re
from collections import Counter

import numpy as np
import pytest

from breedlens.llm import queries
from breedlens.llm.quality import (
    BAD,
    LabelModel,
    filter_by_quality,
    score_quality,
    measure_quality,
)
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_df,
    generate_text,
    spaced_words,
    read_stored_rows,
    add_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_indices = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_edge_case_counts_match_reference_without_python_udfs_or_shuffle(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x A b c",
        "x\n\n \nx\nx \n \n#<é>",
        "go on " * 100_000,
    ]
    docs = [*EDGE_CASE_DOCS, *enumerate(repetitive_texts, 20)]
    input_df = add_conflicting_columns(create_df(spark, docs), "n_words")
    counts_df = measure_quality(input_df).select("doc_id", *COUNT_COLUMNS)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(counts_df))
    assert_rows_equal(
        counts_df, [(doc_id, *compute_expected_counts(text)) for doc_id, text in docs]
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.95, 0.9], [0.9, 0.6], [0.7, 0.8], [0.6, 0.55]])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 4)) < np.where(is_good, *accuracies.T)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 4)) < 0.8)
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 4)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(model.accuracies, accuracies, atol=0.02)
    assert model.probability([1, 0, -1, -1]) > 0.5 > model.probability([-1, 0, 0, 1])
    assert model.probability([0, 0, 0, 0]) == pytest.approx(model.good_share)


def test_rejects_low_quality_docs_but_tolerates_single_bad_vote(spark):
    clean_texts = [generate_text(n, 80) for n in range(60)]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_texts = [
        corrupt(generate_text(-n, 80).replace(".", ""))
        for n in range(1, 5)
        for corrupt in (
            lambda text: text.upper().replace(" ", "!! "),
            lambda text: text.replace(" ", " | "),
            lambda text: text.replace(" ", "### "),
        )
    ]
    docs = create_df(
        spark,
        enumerate([generate_text("loud", 80).upper(), *clean_texts, *corrupted_texts]),
    )
    rows = score_quality(measure_quality(docs)).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * 61 + [False] * 12
    assert rows[0].votes.count(BAD) == 1 and not any(row.base_failed for row in rows)


def test_filter_preserves_schema_and_valid_edge_case_rows(spark):
    docs = add_conflicting_columns(
        create_df(spark, EDGE_CASE_DOCS), "kept", "quality", "n_words"
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, "mine")
        for doc_id, text in EDGE_CASE_DOCS
        if len(spaced_words(text)) >= 50
    ]
    assert_rows_equal(filtered_df.select("doc_id", "text", "kept"), expected)
    assert filter_by_quality(create_df(spark, [])).collect() == []


def test_quality_rules_query_matches_reference_counts_and_held_out_labels(
    spark, small_dir
):
    result = queries.quality_rules(spark, small_dir).toArrow()
    docs = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected_counts = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in docs
    ]
    expected = [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected_counts
    ]
    assert_rows_equal(
        result.select(["doc_id", *COUNT_COLUMNS, "base_failed"]), expected
    )
    labels = dict(read_stored_rows(small_dir, "labels", "doc_id", "quality"))
    assert not any(row["kept"] for row in result.to_pylist() if row["base_failed"])
    labelled_rows = [row for row in result.to_pylist() if row["doc_id"] in labels]
    base_passed_rows = [row for row in labelled_rows if not row["base_failed"]]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]] for row in base_passed_rows])
        > 0.99
    )
