"""Turning chat logs into training texts, with built-in functions only.

Many services log the whole conversation again after every exchange. Rendered as they are, such
snapshots would repeat a conversation's opening many times, so only the maximal ones are kept.

The input has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are
handled in parts of ``turns_per_part`` turn numbers, so an endless one is spread over many tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breedlens.llm.columns import fingerprint, null_to_empty
from breedlens.runtime import materialize

TURNS_PER_PART = 1024

_HASH_COLUMNS = ("hash_a", "hash_b")
_PART_KEYS = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``divider``, text, ``closing``, ``gap``; by default ChatML."""

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, content: Column) -> Column:
        """A marker inside a message could forge a turn; a space after its first character can't."""
        for marker in (self.opening, self.divider, self.closing):
            if len(marker := marker.strip()) > 1:
                inside = f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
                spaced = F.regexp_replace(content, inside, " ")
                content = F.when(content.contains(marker), spaced).otherwise(content)
        return content


def _normalize_turns(log: DataFrame, turns_per_part: int) -> DataFrame:
    number = F.greatest(F.col("turn"), F.lit(0))
    return log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.floor(number / turns_per_part).alias("part"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        null_to_empty("text").alias("text"),
        fingerprint(null_to_empty("text")).alias("content"),
    )


def _running_part_window():
    order = Window.partitionBy(*_PART_KEYS).orderBy(
        F.asc_nulls_last("turn"), "role", "content"
    )
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn, a 128-bit rolling hash and the length of its conversation ``before`` and ``after``.

    The hash is the XOR of one term per turn, made from its position, role and text. Counts and XORs
    run within a part; what the earlier parts add up to is carried in.
    """
    earlier_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def carried(total: Column) -> Column:
        return F.coalesce(total.over(earlier_parts), F.lit(0))

    distinct = turns.drop("text").repartition(*_PART_KEYS).distinct()
    ranked = materialize(
        distinct.withColumn("rank", F.row_number().over(_running_part_window()))
    )
    offsets = (
        ranked.groupBy(*_PART_KEYS)
        .count()
        .select(*_PART_KEYS, carried(F.sum("count")).alias("offset"))
    )
    terms = (
        ranked.join(offsets, list(_PART_KEYS))
        .withColumn("position", F.col("offset") + F.col("rank"))
        .withColumns(
            {
                n: F.xxhash64(F.lit(n), "position", "role", "content")
                for n in _HASH_COLUMNS
            }
        )
    )
    carries = (
        terms.groupBy(*_PART_KEYS)
        .agg(*(F.bit_xor(lane).alias(lane) for lane in _HASH_COLUMNS))
        .select(
            *_PART_KEYS,
            *(
                carried(F.bit_xor(lane)).alias(f"carried_{lane}")
                for lane in _HASH_COLUMNS
            ),
        )
    )
    after = {
        lane: F.bit_xor(lane)
        .over(_running_part_window())
        .bitwiseXOR(F.col(f"carried_{lane}"))
        for lane in _HASH_COLUMNS
    }
    before = {lane: rolled.bitwiseXOR(F.col(lane)) for lane, rolled in after.items()}

    def prefix(n_turns: Column, hashes: dict[str, Column]) -> Column:
        return F.struct(
            n_turns.alias("n_turns"),
            *(hashes[lane].alias(lane) for lane in _HASH_COLUMNS),
        )

    return terms.join(carries, list(_PART_KEYS)).select(
        *_PART_KEYS,
        prefix(F.col("position") - 1, before).alias("before"),
        prefix(F.col("position"), after).alias("after"),
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    wholes = (
        prefixes.groupBy("conv_id")
        .agg(F.max("after").alias("prefix"))
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    continued = prefixes.select(F.col("before").alias("prefix")).distinct()
    return wholes.join(continued, "prefix", "anti").drop("prefix")


def maximal_conversations(
    log: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The ``conv_id`` of each conversation that no other one continues, and its ``n_copies``.

    Conversations are compared by the roles and texts of their turns in order. Of equal ones the
    smallest id stays. Prefixes are made distinct before the anti-join, so an opening that most
    conversations share is no hot key. Odd rows are treated as in ``render_chats``.
    """
    return _filter_maximal(
        materialize(_prefix_hashes(_normalize_turns(log, turns_per_part)))
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = template.defused(F.col("role"))
    head = F.concat(F.lit(template.opening), role, F.lit(template.divider))
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    end = F.sum(F.length("rendered")).over(_running_part_window()) - len(template.gap)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    trained = F.when(F.col("role").isin(*template.trained_roles), span).alias("span")
    return (
        turns.repartition(*_PART_KEYS)
        .distinct()
        .withColumn("body", body)
        .withColumn("rendered", F.concat(head, "body", F.lit(template.gap)))
        .withColumns({"rank": F.row_number().over(_running_part_window()), "end": end})
        .groupBy(*_PART_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "rendered", trained))).alias(
                "turns"
            )
        )
        .select(
            *_PART_KEYS,
            F.size("turns").cast("bigint").alias("n_turns"),
            F.array_join("turns.rendered", "").alias("text"),
            F.array_compact("turns.span").alias("trained_spans"),
        )
    )


def render_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Per conversation and ``part``: ``n_turns``, the rendered ``text`` and its ``trained_spans``.

    The spans (code points from 0, end excluded) cover what the trained roles say and the marker
    that closes it, for the loss mask. Parts joined in order give the whole conversation.

    Rows without a ``conv_id`` belong to no conversation and are left out. A null role is
    ``unknown``, a null text is empty, and no text is shortened. A null ``turn`` comes last in part
    0; ties go by role and a hash of the text. A repeated row counts once. Other columns are
    ignored, and an empty table gives no rows.
    """
    return _render_turns(_normalize_turns(log, turns_per_part), template)


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``render_chats`` of the ``maximal_conversations``. The texts are shuffled once."""
    turns = _normalize_turns(log, turns_per_part)
    prefixes = materialize(_prefix_hashes(turns))
    parts = materialize(
        prefixes.select(*_PART_KEYS)
        .distinct()
        .join(_filter_maximal(prefixes), "conv_id")
    )
    return _render_turns(turns.join(parts, list(_PART_KEYS), "semi"), template)
