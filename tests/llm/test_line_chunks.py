import re
from os.path import commonprefix

from pyspark.sql import functions as F

from breedlens.llm import line_chunks, queries
from breedlens.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_df,
    generate_text,
    spaced_words,
    add_conflicting_columns,
)


def lines(seed: object, n_lines: int) -> list[str]:
    return [generate_text((seed, i), 6) for i in range(n_lines)]


def get_deduplicated_texts(spark, rows, config=ChunkingConfig()) -> dict:
    result = remove_repeated_chunks(create_df(spark, rows), config).collect()
    return {row.doc_id: row.text for row in result}


def meets_match_threshold(*chunks: str) -> bool:
    word_counts = [
        len(spaced_words(line)) for chunk in chunks for line in chunk.split("\n")
    ]
    return len(word_counts) - word_counts.count(0) > 1 or max(word_counts) > 50


def find_repeated_passage_lines(doc_lines: list[str], occurrences: dict) -> set[int]:
    """Return the indices of lines in repeated passages of more than 50 words.

    Each match with an earlier identical line is extended as far as possible.
    This document's lines are added to ``occurrences`` in place.
    """
    repeated_indices = set()
    for start, line in enumerate(doc_lines):
        for other_lines, other_start in (
            occurrences.setdefault(line, []) if spaced_words(line) else ()
        ):
            shared = commonprefix([doc_lines[start:], other_lines[other_start:]])
            while not spaced_words(shared[-1]):
                shared = shared[:-1]
            if len(spaced_words(" ".join(shared))) > 50:
                repeated_indices.update(range(start, start + len(shared)))
        occurrences.setdefault(line, []).append((doc_lines, start))
    return repeated_indices


def test_line_dedup_query_matches_reference_implementation(spark, small_dir):
    docs = queries.read_corpus(spark, small_dir, "documents").orderBy("doc_id")
    seen, occurrences, expected = set(), {}, []
    chunked_df = docs.select("doc_id", "text", ChunkingConfig().chunks(F.col("text")))
    for doc_id, text, chunks in chunked_df.collect():
        assert "\n".join(chunk.text for chunk in chunks) == text
        doc_lines, line_to_chunk = text.split("\n"), []
        removed = find_repeated_passage_lines(doc_lines, occurrences)
        for chunk_index, chunk in enumerate(chunks):
            match_texts = (chunk.text,)
            neighbour_offset = None
            if not meets_match_threshold(chunk.text) and len(chunks) > 1:
                neighbour_offset = -1 if chunk_index else 1
                match_texts += (chunks[chunk_index + neighbour_offset].text,)
            start = len(line_to_chunk)
            line_to_chunk += [chunk_index] * (chunk.text.count("\n") + 1)
            if (
                meets_match_threshold(*match_texts)
                and (match_texts, neighbour_offset) in seen
            ):
                removed.update(range(start, len(line_to_chunk)))
            seen.add((match_texts, neighbour_offset))
        retained_lines = [line for i, line in enumerate(doc_lines) if i not in removed]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len({line_to_chunk[i] for i in removed}),
                len(removed),
            )
        )
    assert sum(row[2] for row in expected) > 100
    result = queries.line_dedup(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    assert_rows_equal(result, expected)


def test_deduplicates_passage_at_different_line_offsets(spark):
    passage = lines("passage", 60)
    contexts = {
        doc_id: (lines(("before", doc_id), doc_id), lines(("after", doc_id), 3))
        for doc_id in range(1, 6)
    }
    rows = [
        (doc_id, "\n".join(before + passage + after))
        for doc_id, (before, after) in contexts.items()
    ]
    result = get_deduplicated_texts(spark, rows)
    assert result.pop(1) == rows[0][1]
    for doc_id, text in result.items():
        assert [line for line in text.split("\n") if line not in passage] == sum(
            contexts[doc_id], []
        )
        assert not set(text.split("\n")) & set(passage[15:45])


def test_fully_removes_repeated_multiline_passages_in_new_contexts(spark):
    word_count_cases = [[50 // n + 1] * n for n in range(2, 11)]
    word_count_cases += [
        [1] * 51,
        [2, 30, 30, 2],
        [50, 1],
        [3, 60, 3],
        [26, 0, 0, 25],
        [60, 0, 0, 0, 0, 60],
    ]
    rows, expected = [], {}
    for word_counts in word_count_cases:
        passage = [
            generate_text((word_counts, i), n_words)
            for i, n_words in enumerate(word_counts)
        ]
        for copy_index in range(4):
            doc_id = len(rows)
            before = lines(("before", doc_id), 1 + copy_index)
            after = lines(("after", doc_id), 2)
            rows.append((doc_id, "\n".join(before + passage + after)))
            expected[doc_id] = "\n".join(before + after) if copy_index else rows[-1][1]
    assert get_deduplicated_texts(spark, rows) == expected


def test_removes_single_repeated_line_only_above_passage_threshold(spark):
    short = generate_text("short", 50)
    long = generate_text("long", 51)
    rows = [(1, f"{short}\n{long}\n{long}"), (None, long), (2, f"{long}\n{short}")]
    assert get_deduplicated_texts(spark, rows) == {
        1: f"{short}\n{long}",
        2: short,
        None: "",
    }
    assert (
        get_deduplicated_texts(
            spark, [(1, long), (2, long)], ChunkingConfig(passage_words=None)
        )[2]
        == long
    )


def test_empties_duplicate_document_but_keeps_common_lines_in_new_contexts(spark):
    heading, remark = lines("short", 2)
    article = "\n".join(
        [
            heading,
            generate_text(1, 60),
            remark,
            generate_text(2, 60),
            "",
            generate_text(3, 60),
            remark,
        ]
    )
    other_article = "\n".join([heading, generate_text(4, 60), remark])
    rows = [(1, article), (2, article), (3, other_article), (4, heading), (5, heading)]
    assert get_deduplicated_texts(spark, rows) == dict(rows) | {2: ""}


def test_preserves_short_documents_and_empties_their_duplicates(spark):
    texts = ["\n".join(lines(doc_id, 2 + doc_id % 5)) for doc_id in range(100)]
    assert get_deduplicated_texts(spark, list(enumerate(texts * 2))) == dict(
        enumerate(texts + [""] * 100)
    )


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(
        line_chunks.F, "xxhash64", lambda *columns: F.lit(1).cast("bigint")
    )
    rows = [
        (1, generate_text(1, 60)),
        (2, generate_text(2, 60)),
        (3, generate_text(2, 60)),
    ]
    assert get_deduplicated_texts(spark, rows) == {1: rows[0][1], 2: rows[1][1], 3: ""}


def test_edge_case_rows_are_unchanged(spark):
    docs = add_conflicting_columns(
        create_df(spark, [*EDGE_CASE_DOCS, (9, "\n" * 100_000)]),
        "n_removed_lines",
        "place",
    )
    result = remove_repeated_chunks(docs).select(
        "doc_id", "text", "n_removed_lines", "spared"
    )
    assert_rows_equal(
        result, [(*row, 0, "mine") for row in [*EDGE_CASE_DOCS, (9, "\n" * 100_000)]]
    )
    assert remove_repeated_chunks(create_df(spark, [])).collect() == []
