import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from breedlens.llm import queries
from breedlens.llm.piece_lattice import Vocabulary, sample, decode_to_bytes
from breedlens.llm.pieces import decode_pieces, encode_pieces
from tests.comparing import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    create_df,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(piece_model):
    return Vocabulary.load(piece_model, alpha=0.15)


def enumerate_segmentations(text: bytes, piece_to_id: dict[bytes, int]):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                (piece_to_id[text[:end]], *rest)
                for rest in enumerate_segmentations(text[end:], piece_to_id)
            )


def test_segmentation_frequencies_match_weights(vocabulary, piece_model):
    model = SentencePieceProcessor(model_file=piece_model)
    n_samples = 60_000
    piece_to_id = {
        surface: i
        for i, surface in enumerate(vocabulary.surfaces)
        if not model.is_byte(i)
    }
    paths = enumerate_segmentations(" théine to".encode(), piece_to_id)
    weights = {
        path: math.exp(vocabulary.log_weights[list(path)].sum()) for path in paths
    }
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n_samples)
    texts = pa.array(["théine to"] * n_samples)
    observed = Counter(map(tuple, sample(vocabulary, texts, seeds).tolist()))
    assert len(observed) > 20 and observed.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 2


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.none() | st.text() | st.text("a ▁\n"), min_size=1, max_size=6))
def test_arbitrary_text_round_trips(vocabulary, texts):
    encoded = sample(vocabulary, pa.array(texts, pa.string()), np.arange(len(texts)))
    assert decode_to_bytes(vocabulary, encoded).cast(pa.string()).tolist() == texts


def test_ids_decode_with_sentencepiece_and_use_byte_fallback_only_when_needed(
    vocabulary, piece_model
):
    model = SentencePieceProcessor(model_file=piece_model)
    text = generate_text(1, 200) + " été\n𒀀"
    (ids,) = sample(vocabulary, pa.array([text]), np.array([5])).tolist()
    assert model.decode(ids) == text
    assert sum(map(model.is_byte, ids)) == len("\n𒀀".encode())


def test_sampling_depends_on_doc_id_and_seed_but_not_partitioning(spark, piece_model):
    docs = create_df(spark, [(doc_id, generate_text(0, 100)) for doc_id in range(6)])
    baseline = collect_sorted_rows(encode_pieces(docs, piece_model))
    assert (
        collect_sorted_rows(encode_pieces(docs.repartition(3), piece_model)) == baseline
    )
    assert collect_sorted_rows(encode_pieces(docs, piece_model, seed=1)) != baseline
    assert len({tuple(ids) for *_, ids in baseline}) == 6


def test_edge_case_rows_round_trip(spark, piece_model):
    docs = add_conflicting_columns(
        create_df(spark, [*EDGE_CASE_DOCS, (9, "a" * 20_000)]), "piece_ids", "decoded"
    )
    rows = decode_pieces(
        encode_pieces(docs, piece_model, verify=True), piece_model
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1
    assert all(
        row.decoded == row.text and row.lossless and row.fields == "mine"
        for row in rows
    )
    assert {row.doc_id: row.piece_ids for row in rows if row.doc_id in (1, 2)} == {
        1: None,
        2: [],
    }
    assert len({tuple(row.piece_ids) for row in rows if row.doc_id == 7}) == 2
    assert (
        decode_pieces(
            encode_pieces(create_df(spark, []), piece_model), piece_model
        ).collect()
        == []
    )


def test_decoding_skips_control_ids_and_replaces_invalid_ids(spark, piece_model):
    invalid_byte_id = 3 + 0xFF
    df = create_df(
        spark,
        [([1, 2],), ([None, -1, 10**6, 0, invalid_byte_id],)],
        "piece_ids array<int>",
    )
    assert_rows_equal(
        decode_pieces(df, piece_model).select("decoded"), [("",), ("�" * 5,)]
    )


def test_sampled_pieces_query_is_lossless_and_encodes_once_without_shuffle(
    spark, tiny_dir
):
    result = queries.sampled_pieces(spark, tiny_dir)
    plan = get_executed_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids) for row in result.collect()
    )
