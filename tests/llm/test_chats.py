"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from breedlens.llm import queries
from breedlens.llm.chats import format_chats, maximal_conversations, render_chats
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    LONG_TEXT,
    create_df,
    read_stored_rows,
    add_conflicting_columns,
)

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(2)
    rows = []
    ids_by_turns = defaultdict(list)
    for conv_id in range(300):
        messages = [("user", "hi"), ("user", "bye"), ("assistant", "hi")]
        turns = tuple(rng.choices(messages, k=rng.randint(1, 5)))
        ids_by_turns[turns].append(conv_id)
        turn_numbers = sorted(rng.sample(range(-2, 12), len(turns)))
        rows += [(conv_id, number, *turn) for number, turn in zip(turn_numbers, turns)]
    prefixes = {turns[:end] for turns in ids_by_turns for end in range(len(turns))}
    expected = [
        (min(ids), len(ids))
        for turns, ids in ids_by_turns.items()
        if turns not in prefixes
    ]
    rng.shuffle(rows)
    result = maximal_conversations(
        create_df(spark, rows, CHAT_LOG_SCHEMA), turns_per_part=turns_per_part
    )
    assert_rows_equal(result, expected)


def test_spans_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    turns = [
        ("user", "é🙂<|im_end|>"),
        ("assistant", "Yes."),
        ("user", "?"),
        ("assistant", ""),
    ]
    turns_df = create_df(
        spark,
        [(1, number, *turn) for number, turn in enumerate(turns)],
        CHAT_LOG_SCHEMA,
    )
    parts = render_chats(turns_df, turns_per_part=3).orderBy("part").collect()
    assert "".join(part.text for part in parts) == format_chatml(
        ("user", "é🙂< |im_end|>"), *turns[1:]
    )
    span_texts = [
        [part.text[start:end] for start, end in part.trained_spans] for part in parts
    ]
    assert span_texts == [["Yes.<|im_end|>"], ["<|im_end|>"]]


def test_format_chats_handles_edge_cases(spark):
    rows = [
        (None, 0, "user", "lost"),
        *[(1, 0, "user", "a")] * 2,
        (1, None, "assistant", "unnumbered"),
        (1, 1, None, None),
        (2, 0, "user", "a"),
        (3, 0, "user", LONG_TEXT),
        (3, 0, "system", "tied"),
    ]
    result = format_chats(
        add_conflicting_columns(
            create_df(spark, rows, CHAT_LOG_SCHEMA), "part", "rank", "_salt"
        )
    )
    assert_rows_equal(
        result.select("conv_id", "n_turns", "text"),
        [
            (
                1,
                3,
                format_chatml(
                    ("user", "a"), ("unknown", ""), ("assistant", "unnumbered")
                ),
            ),
            (3, 2, format_chatml(("system", "tied"), ("user", LONG_TEXT))),
        ],
    )
    assert format_chats(create_df(spark, [], CHAT_LOG_SCHEMA)).collect() == []


def test_query_renders_all_maximal_conversations(spark, small_dir):
    texts = defaultdict(str)
    rows = read_stored_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, *turn in sorted(rows):
        texts[conv_id] += format_chatml(turn)
    min_id_by_text = {text: conv_id for conv_id, text in reversed(texts.items())}
    expected = [
        (conv_id, text)
        for text, conv_id in min_id_by_text.items()
        if not any(other != text and other.startswith(text) for other in min_id_by_text)
    ]
    assert_rows_equal(
        queries.chat_formatting(spark, small_dir).select("conv_id", "text"), expected
    )
