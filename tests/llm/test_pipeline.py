import pytest

import corpus_pipeline
from breedlens.llm.pieces import decode_pieces
from breedlens.runtime import materialize
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_df,
    generate_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text("question", 20)


def documents(spark, rows):
    rows_with_metadata = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in rows
    ]
    return create_df(spark, rows_with_metadata, DOCUMENTS_SCHEMA)


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    benchmark_df = create_df(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, corpus_dir, piece_model):
    story = generate_text("story", 300)
    passage = generate_text("passage", 60)
    expected_texts = {
        1: story,
        2: f"{generate_text(2, 70)}\n{passage}",
        3: generate_text(3, 70),
    }
    input_texts = {
        **expected_texts,
        3: f"{passage}\n{expected_texts[3]}",
        4: generate_text("short", 20),
        5: generate_text("junk", 90).replace(" ", "$$$ "),
        6: story,
        7: f"{story} The end.",
        8: f"{generate_text(8, 70)} {QUESTION.upper()}",
    }
    documents(spark, input_texts.items()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    result = decode_pieces(corpus_pipeline.run(spark, corpus_dir), piece_model)
    expected = [
        (doc_id, text, len(text), True) for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(
        result.select("doc_id", "decoded", "n_chars", "lossless"), expected
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("quality_rules", 5),
        ("line_dedup", 12),
        ("near_dedup", 11),
        ("decontamination", 12),
        ("sentencepiece_encoding", 12),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, name, n_kept):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "rest", "kept", "n_removed_chunks", "n_hit"
    )
    result = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir))
    assert result.count() == n_kept
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
