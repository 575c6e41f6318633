"""Removing runs of lines that the corpus repeats, with built-in functions only.

A document is cut into chunks where a rolling hash of its line hashes says so. Boundaries depend on
nearby lines alone, so a passage is cut alike wherever it stands. A passage of a few lines may hold
no whole chunk, so overlapping runs of lines are compared as well. Runs are only ever aggregated,
never joined on, so one that a third of the corpus shares leaves each task as a single row.

Lines are never divided: of a passage that starts or ends inside a line, that line stays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.llm.columns import (
    document_key,
    unique_column_name,
    let,
    with_struct_fields,
)


def _rotate_left(bits: Column, by: int) -> Column:
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))


def _array_indices(values: Column) -> Column:
    return F.transform(values, lambda _, number: number)


def _slice_lines(lines: Column, run: Column, field: str) -> Column:
    """Unlike ``slice``, this takes time in proportion to the run, not to the whole text."""
    return F.transform(
        F.sequence(run["first"], run["last"]), lambda number: lines[number][field]
    )


def _make_span(
    first: Column, last: Column, before: Column | int = 0, after: Column | int = 0
) -> Column:
    """Lines that are compared as one. So many ``before`` and ``after`` are only context."""
    fields = {"first": first, "last": last, "before": before, "after": after}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


@dataclass(frozen=True)
class ChunkingConfig:
    """Where chunks end, and which of them may be removed.

    A line is marked if the rolling hash of the last ``window`` lines is a multiple of ``spacing``,
    and a chunk ends with the first of consecutive marked lines. A chunk may be removed if it has
    ``min_lines`` lines that aren't blank.

    Whole lines with more than ``passage_words`` words between them are a passage, and a repeat of
    it goes whole wherever the chunks end. One such line is a chunk by itself. ``None`` turns both
    off. A repeat may overlap its original: of a line written over and over, the first stays.

    A short chunk, such as a heading, is a repeat only where the chunk before it (at the start of
    a text, the one after it) repeats with it. So copied text leaves no scraps, while a common line
    stays wherever its surroundings are new.
    """

    window: int = 2
    spacing: int = 3
    min_lines: int = 2
    passage_words: int | None = 50

    def _describe(self, line: Column) -> Column:
        """``n_words`` is counted only as far as it takes to tell a passage."""
        if self.passage_words is None:
            n_words = line.rlike(r"\S").cast("int")
        else:
            is_long = line.rlike(rf"^\s*+(?:\S++\s++){{{self.passage_words}}}\S")
            counted = F.regexp_count(line, F.lit(r"\S+"))
            n_words = F.when(is_long, self.passage_words + 1).otherwise(counted)
        return F.struct(
            line.alias("text"), F.xxhash64(line).alias("hash"), n_words.alias("n_words")
        )

    def _is_passage(self, n_words: Column) -> Column:
        return (
            F.lit(False) if self.passage_words is None else n_words > self.passage_words
        )

    def _is_marked(self, lines: Column, number: Column) -> Column:
        """The rolling hash is a cyclic polynomial: each line's hash, rotated by its age."""
        recent = (
            _rotate_left(F.coalesce(F.get(lines, number - age)["hash"], F.lit(0)), age)
            for age in range(self.window)
        )
        return (number >= 0) & (
            reduce(lambda a, b: a.bitwiseXOR(b), recent) % self.spacing == 0
        )

    def _starts_chunk(self, lines: Column, number: Column) -> Column:
        return F.when(number == 0, True).otherwise(
            self._is_passage(lines[number]["n_words"])
            | self._is_passage(lines[number - 1]["n_words"])
            | (self._is_marked(lines, number - 1) & ~self._is_marked(lines, number - 2))
        )

    def _chunk(self, first: Column, sizes: Column) -> Column:
        n_filled = F.size(F.array_remove(sizes, 0))
        return F.struct(
            first.alias("first"),
            (first + F.size(sizes) - 1).alias("last"),
            F.aggregate(sizes, F.lit(0), lambda sum_, size: sum_ + size).alias(
                "n_words"
            ),
            F.when(self._is_passage(sizes[0]), self.min_lines)
            .otherwise(n_filled)
            .alias("weight"),
        )

    def _cut(self, lines: Column) -> Column:
        def between(start: Column, following: Column) -> Column:
            numbers = F.sequence(start, F.coalesce(following, F.size(lines)) - 1)
            sizes = F.transform(numbers, lambda number: lines[number]["n_words"])
            return let(sizes, lambda own: self._chunk(start, own))

        return let(
            F.filter(
                _array_indices(lines), lambda number: self._starts_chunk(lines, number)
            ),
            lambda starts: F.zip_with(
                starts, F.slice(starts, 2, F.size(starts)), between
            ),
        )

    def _chunk_runs(self, lines: Column, chunks: Column) -> Column:
        """The removable chunks with their context, but for those that passage runs cover."""

        def with_context(own: Column, number: Column) -> Column:
            other = F.when(
                own["weight"] < self.min_lines, F.get(chunks, F.abs(number - 1))
            )
            first = F.least(own["first"], other["first"])
            last = F.greatest(own["last"], other["last"])
            weight, n_words = (
                own[field] + F.coalesce(other[field], F.lit(0))
                for field in ("weight", "n_words")
            )
            ends_are_filled = (lines[first]["n_words"] > 0) & (
                lines[last]["n_words"] > 0
            )
            return F.when(
                (weight >= self.min_lines)
                & ~(self._is_passage(n_words) & ends_are_filled),
                _make_span(first, last, own["first"] - first, last - own["last"]),
            )

        return F.array_compact(F.transform(chunks, with_context))

    def _reach(self, sizes: Column, start: Column, step: int) -> Column:
        """The nearest place from ``start`` at which ``sizes`` add up to a passage, if any."""

        def add(seen: Column, place: Column) -> Column:
            more = F.struct(
                (seen["sum"] + sizes[place]).alias("sum"), place.alias("place")
            )
            return F.when(self._is_passage(seen["sum"]), seen).otherwise(more)

        def within(n_steps: int) -> Column:
            end = F.greatest(
                F.lit(0), F.least(start + step * n_steps, F.size(sizes) - 1)
            )
            return F.aggregate(
                F.sequence(start, end),
                F.struct(F.lit(0).alias("sum"), start.alias("place")),
                add,
                lambda seen: F.when(self._is_passage(seen["sum"]), seen["place"]),
            )

        # ``aggregate`` can't stop early, and a few lines are mostly enough.
        return F.coalesce(within(3), within(self.passage_words))

    def _passage_runs(self, filled: Column, sizes: Column) -> Column:
        """The shortest passage that starts, and the shortest that ends, at each ``filled`` line.

        Those that lie within any longer passage cover all of its lines.
        """

        def end_for(first: Column, place: Column) -> Column:
            # Several blank lines between two long ones would otherwise be part of no run.
            past_gap = F.when(F.get(filled, place + 1) > first + 2, place + 1)
            is_long = self._is_passage(sizes[place])
            return F.when(is_long, past_gap).otherwise(self._reach(sizes, place, 1))

        def listed(starts: Column) -> Column:
            ending = F.zip_with(
                starts, filled, lambda start, last: _make_span(filled[start], last)
            )
            others = F.transform(
                F.transform(filled, end_for),
                lambda end, place: F.when(
                    starts[end] != place, _make_span(filled[place], filled[end])
                ),
            )
            return F.filter(
                F.concat(ending, others), lambda run: run["first"].isNotNull()
            )

        return let(
            F.transform(filled, lambda _, place: self._reach(sizes, place, -1)), listed
        )

    def lines(self, text: Column) -> Column:
        """The lines of a text, each with ``text``, ``hash`` and ``n_words``."""
        return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), self._describe)

    def chunks(self, text: Column) -> Column:
        """The chunks of a text in order, each with ``text`` and ``n_lines``."""

        def described(lines: Column, chunk: Column) -> Column:
            return F.struct(
                F.array_join(_slice_lines(lines, chunk, "text"), "\n").alias("text"),
                (chunk["last"] - chunk["first"] + 1).alias("n_lines"),
            )

        return let(
            self.lines(text),
            lambda lines: F.transform(
                self._cut(lines), lambda chunk: described(lines, chunk)
            ),
        )

    def runs(self, lines: Column) -> Column:
        """The runs of ``lines`` that go if they are repeats. They may overlap."""
        of_chunks = let(
            self._cut(lines), lambda chunks: self._chunk_runs(lines, chunks)
        )
        if self.passage_words is None:
            return of_chunks

        def of_passages(filled: Column) -> Column:
            sizes = F.transform(filled, lambda number: lines[number]["n_words"])
            return let(sizes, lambda own: self._passage_runs(filled, own))

        filled = F.filter(
            _array_indices(lines), lambda number: lines[number]["n_words"] > 0
        )
        return F.concat(of_chunks, let(filled, of_passages))


def _indices_except(runs: Column, spared: Column) -> Column:
    return F.array_except(_array_indices(runs), F.coalesce(spared, F.array()))


def _span_hash(lines: Column, run: Column) -> Column:
    return F.xxhash64(run["before"], run["after"], _slice_lines(lines, run, "hash"))


def _span_text(lines: Column, run: Column) -> Column:
    context = (run[side].cast("string") for side in ("before", "after"))
    return F.concat_ws("\n", *context, _slice_lines(lines, run, "text"))


def _removed_line_indices(runs: Column, spared: Column) -> Column:
    def own_lines(number: Column) -> Column:
        run = runs[number]
        return F.sequence(run["first"] + run["before"], run["last"] - run["after"])

    return F.array_distinct(
        F.flatten(F.transform(_indices_except(runs, spared), own_lines))
    )


def _remove_lines(lines: Column, chunks: Column, removed: Column, text: str) -> Column:
    kept = F.transform(
        F.array_except(_array_indices(lines), removed), lambda n: lines[n]["text"]
    )
    n_chunks = let(
        F.flatten(
            F.transform(chunks, lambda chunk, n: F.array_repeat(n, chunk["n_lines"]))
        ),
        lambda chunk_of: F.size(
            F.array_distinct(F.transform(removed, lambda n: chunk_of[n]))
        ),
    )
    return F.struct(
        F.when(F.isnotnull(text), F.array_join(kept, "\n")).alias(text),
        F.when(F.size(removed) > 0, n_chunks)
        .otherwise(0)
        .cast("bigint")
        .alias("n_removed_chunks"),
        F.size(removed).cast("bigint").alias("n_removed_lines"),
    )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the first occurrence of each chunk and passage, by ``key`` and place in the text.

    Hashes clear the runs of lines that occur once. The others are compared byte by byte, so a
    collision removes nothing. Every row comes back, with ``text`` rewritten, ``n_removed_lines``
    and, as ``n_removed_chunks``, how many chunks lost lines. These replace columns of their names.

    Null and empty texts stay as they are, long ones are covered whole, and a text that loses every
    line becomes empty. Null keys come last, and a hash of the text breaks ties. Rows that agree in
    key and text are one document and get the same result. An empty table stays empty.
    """
    document = unique_column_name(docs, "document")
    spared = unique_column_name(docs, "spared")
    keyed = docs.withColumn(document, document_key(F.col(key), F.xxhash64(text)))
    lines = chunking.lines(F.col(text))

    def occurrences(
        rows: DataFrame, but: Column, content: Callable[..., Column]
    ) -> DataFrame:
        def listed(own: Column, runs: Column) -> Column:
            return F.transform(
                _indices_except(runs, but),
                lambda n: F.struct(
                    n.alias("number"), content(own, runs[n]).alias("content")
                ),
            )

        each = let(
            lines, lambda own: let(chunking.runs(own), lambda runs: listed(own, runs))
        )
        found = rows.select(F.col(document).alias("document"), F.inline(each))
        return found.select(F.struct("document", "number").alias("place"), "content")

    def sparing(places: DataFrame) -> DataFrame:
        numbers = places.groupBy("place.document.id", "place.document.content").agg(
            F.collect_list("place.number").alias(spared)
        )
        owner = document_key(F.col("id"), F.col("content")).alias(document)
        return keyed.join(numbers.select(owner, spared), document, "left")

    sole = (
        occurrences(keyed, F.array().cast("array<int>"), _span_hash)
        .groupBy("content")
        .agg(F.min("place").alias("place"), F.max("place").alias("last"))
        .filter(F.col("place") == F.col("last"))
        .select("place")
    )
    firsts = (
        occurrences(sparing(sole), F.col(spared), _span_text)
        .groupBy("content")
        .agg(F.min("place").alias("place"))
        .select("place")
    )

    def rewritten(own: Column) -> Column:
        removed = let(
            chunking.runs(own), lambda runs: _removed_line_indices(runs, F.col(spared))
        )
        return let(
            removed,
            lambda gone: _remove_lines(own, chunking.chunks(F.col(text)), gone, text),
        )

    # With the key taken from ``document``, both joins can share one shuffle of keys and texts.
    judged = sparing(sole.union(firsts)).withColumn(key, F.col(document)["id"])
    return with_struct_fields(judged, let(lines, rewritten)).drop(document, spared)
