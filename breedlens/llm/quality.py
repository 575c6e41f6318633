"""Quality filtering by weak supervision, with built-in functions only.

Rules vote that a document is good or bad, or abstain. Nobody says how reliable each rule is:
expectation-maximisation works that out from how the rules agree over the whole corpus (the model of
Dawid and Skene, 1979). A document is then judged by its posterior, not by its worst vote.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.llm.columns import let, null_to_empty, with_struct_fields
from breedlens.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

_MAX_RULES = 12
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7
# What is assumed before any vote is seen, with the weight of this many documents. Junk comes in
# kinds, so a rule is expected to pass nearly all good documents but to catch only some bad ones.
_PRIOR_DOCUMENTS = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4


@dataclass(frozen=True)
class Rule:
    """Votes good if the SQL expression ``signal`` is within ``good``, bad if outside ``tolerable``.

    Between the two, and where the signal is null, it abstains.
    """

    name: str
    signal: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        signal = F.expr(self.signal)
        is_good = signal.between(*self.good)
        is_bad = ~signal.between(*self.tolerable)
        return F.when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


RULES = (
    Rule("word length", "try_divide(word_chars, n_words)", (4, 7), (3, 10)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("non-letters", "try_divide(n_non_letters, word_chars)", (0, 0.1), (0, 0.25)),
    Rule(
        "words without letters",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.1),
        (0, 0.2),
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.1), (0, 0.3)),
    Rule("doubled marks", "try_divide(n_doubled_marks, n_words)", (0, 0.02), (0, 0.1)),
    Rule("sentences", "try_divide(n_sentences, n_words)", (0.025, 0.25), (0.005, 0.5)),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.5)),
    Rule("repeated phrases", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.5)),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, 1),
        (0.65, 1),
    ),
)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorting brings equal windows together, so the cost is n log n in a text's length."""

    def window(start: Column) -> Column:
        spelt = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(spelt.alias("words"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before, after = (F.get(windows, place + step)["words"] for step in (-1, 1))
            return (own["words"] == before) | (own["words"] == after)

        return F.filter(windows, has_twin)["start"]

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    covered = F.transform(
        let(windows, repeated_starts), lambda n: F.array(n, n + 1, n + 2)
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _compute_text_stats(text: Column, words: Column, lines: Column) -> Column:
    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letterless_words": matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_non_letters": matches(r"[^\p{L}\s\p{M}]"),
        "n_capitals": matches(r"\p{Lu}"),
        "n_doubled_marks": matches(r"[!?#*$%&|<>=~]{2,}+"),
        "n_sentences": matches(r"[.!?。](?![\w.!?])"),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def measure_quality(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the counts that the rules read, in place of any columns of the same names.

    Words are split at ASCII white space. ``word_chars`` counts their code points, ``n_dup_lines``
    the lines with a word that equal an earlier line, and ``n_repeat_words`` the words inside a
    three-word window that the text has more than once. Null and empty texts count 0 throughout,
    and long ones are counted whole.
    """
    whole = null_to_empty(text)
    words = F.regexp_extract_all(whole, F.lit(r"\S+"), 0)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"\S"))
    return with_struct_fields(
        docs,
        let(words, lambda w: let(lines, lambda ls: _compute_text_stats(whole, w, ls))),
    )


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule is right on good and on bad ones."""

    good_share: float
    accuracies: tuple[tuple[float, float], ...]

    @classmethod
    def fit(cls, patterns: Mapping[tuple[int, ...], int], n_rules: int) -> LabelModel:
        """Estimate the model from the number of documents that have each pattern of votes."""
        patterns = dict(sorted(patterns.items()))
        model = cls(_PRIOR_GOOD_SHARE, ((_PRIOR_ON_GOOD, _PRIOR_ON_BAD),) * n_rules)
        beliefs = dict.fromkeys(patterns, math.inf)
        for _ in range(_MAX_ITERATIONS):
            earlier, beliefs = beliefs, {
                votes: model.probability(votes) for votes in patterns
            }
            if all(
                abs(beliefs[votes] - earlier[votes]) < _TOLERANCE for votes in patterns
            ):
                break
            model = cls._most_likely(patterns, beliefs, n_rules)
        return model

    @classmethod
    def _most_likely(
        cls, patterns: Mapping, beliefs: Mapping, n_rules: int
    ) -> LabelModel:
        def share(hits: float, misses: float, prior: float) -> float:
            return (hits + _PRIOR_DOCUMENTS * prior) / (
                hits + misses + _PRIOR_DOCUMENTS
            )

        tallies = [
            [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in "gb"]
            for _ in range(n_rules)
        ]
        for votes, n_docs in patterns.items():
            for vote, (on_good, on_bad) in zip(votes, tallies):
                on_good[vote] += n_docs * beliefs[votes]
                on_bad[vote] += n_docs * (1 - beliefs[votes])
        n_good, n_bad = (sum(tally.values()) for tally in tallies[0])
        on_good = (share(good[GOOD], good[BAD], _PRIOR_ON_GOOD) for good, _ in tallies)
        on_bad = (share(bad[BAD], bad[GOOD], _PRIOR_ON_BAD) for _, bad in tallies)
        return cls(share(n_good, n_bad, _PRIOR_GOOD_SHARE), tuple(zip(on_good, on_bad)))

    @property
    def _prior_odds(self) -> float:
        return self.good_share / (1 - self.good_share)

    def _evidence(self, rule: int, vote: int) -> float:
        """The factor by which a vote moves the odds. A rule worse than chance moves nothing."""
        on_good, on_bad = self.accuracies[rule]
        if vote == ABSTAIN or on_good + on_bad <= 1:
            return 1.0
        return on_good / (1 - on_bad) if vote == GOOD else (1 - on_good) / on_bad

    def probability(self, votes: Sequence[int]) -> float:
        odds = self._prior_odds * math.prod(
            self._evidence(*cast) for cast in enumerate(votes)
        )
        return odds / (1 + odds)

    def posterior(self, votes: Column) -> Column:
        """``probability`` as a column expression."""
        odds = F.lit(self._prior_odds)
        for rule in range(len(self.accuracies)):
            factors = F.lit(
                [self._evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            odds *= factors[votes[rule] - BAD]
        return odds / (1 + odds)


def fit_label_model(voted: DataFrame, n_rules: int) -> LabelModel:
    """Fit on the ``votes`` of all rows. At most ``3 ** n_rules`` counts leave the executors."""
    if not 0 < n_rules <= _MAX_RULES:
        raise ValueError(f"between 1 and {_MAX_RULES} rules can be combined")
    counts = voted.groupBy("votes").count().collect()
    return LabelModel.fit({tuple(votes): n_docs for votes, n_docs in counts}, n_rules)


def score_quality(
    measured: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``votes``, ``quality``, ``base_failed`` and ``kept`` to the rows of ``measure_quality``.

    ``quality`` is the posterior probability of being good. ``base_failed`` marks texts that are too
    short or too repetitive to be worth judging; the others are kept from ``min_probability`` on.
    The rows are written to the shared folder once, so drop the columns that you don't need first.

    Null and empty texts draw no votes and fail the base test. Repeated rows each count in the fit
    and get equal results. An empty table stays empty, and columns of these four names are replaced.
    """
    voted = materialize(measured).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(voted, len(rules))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        voted.withColumn("quality", model.posterior(F.col("votes")))
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        )
    )


def filter_by_quality(docs: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with the columns of ``docs`` whatever their names."""
    packed = docs.select(F.struct("*").alias("row"))
    judged = score_quality(measure_quality(packed, text=f"row.{text}"), **options)
    return judged.filter("kept").select("row.*")
