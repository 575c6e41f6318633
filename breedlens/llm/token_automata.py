"""Compile license templates into word-level finite automata."""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable

from breedlens.llm.words import ALPHANUMERIC_LOWER_TABLE

ANCHOR_WORDS = 3

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_WORD_LIMIT = re.compile(r";words=(\d+)")


class TokenAutomaton:
    """A bit-parallel NFA that matches word sequences against a license template.

    Templates use SPDX markup. Text between ``<<beginOptional>>`` and ``<<endOptional>>`` may be
    omitted as a whole, and optional regions can be nested. ``<<var;name=holder>>`` is a wildcard
    that matches any number of words, or at most N with ``;words=N``. All other text is mandatory.
    Case, punctuation and line breaks are ignored.

    An unbounded wildcard ends at the first ``ANCHOR_WORDS`` words of the mandatory text after it,
    and never extends past the template's own opening anchor. This stops a match from starting in
    a malformed license and ending in a later one. Shorter phrases are too common to end a wildcard.

    State ``n`` means that the first ``n`` template positions have matched. Active states are stored
    as an integer bitmask, so all paths through the template advance together without backtracking.
    """

    def __init__(self, template: str) -> None:
        self._expecting: dict[bytes, int] = defaultdict(int)
        self._expecting_any = self._looping = 0
        self._loop_ends: list[tuple[int, int]] = []
        self._skips: list[tuple[int, int]] = []
        self._start = self.n_mandatory = 0
        self.anchor: list[bytes] = []

        state, open_regions, open_loops = 1, [], 0
        parts = ["text", "", *_MARKUP.split(template)]
        for tag, attributes, text in zip(parts[::3], parts[1::3], parts[2::3]):
            if tag == "beginOptional":
                open_regions.append(state)
            elif tag == "endOptional":
                if not open_regions:
                    raise ValueError("an optional region ends that never began")
                self._skips.append((open_regions.pop(), state))
            elif tag == "var" and (limit := _WORD_LIMIT.search(attributes)):
                next_state = state << int(limit[1])
                self._expecting_any |= next_state - state
                self._skips.append((next_state - state, next_state))
                state = next_state
            elif tag == "var":
                # Give the loop its own state so that skipping an optional region can't enter it.
                loop, next_state = state << 1, state << 2
                self._skips += [(state, loop), (loop, next_state)]
                self._looping |= loop
                state, open_loops = next_state, open_loops | loop
            words = text.encode().translate(ALPHANUMERIC_LOWER_TABLE).split()
            if words and not open_regions:
                if not self.n_mandatory:
                    self._start = state
                    self.anchor = words[:ANCHOR_WORDS]
                self.n_mandatory += len(words)
                if open_loops and len(words) >= ANCHOR_WORDS:
                    self._loop_ends.append((state << ANCHOR_WORDS, open_loops))
                    open_loops = 0
            for word in words:
                self._expecting[word] |= state
                state <<= 1
        if open_regions or not self.n_mandatory:
            raise ValueError(
                "a template needs mandatory wording, and its regions must end"
            )
        self._accepting = state

    def match(self, words: Iterable[bytes]) -> int | None:
        """Return the shortest match length, or None. Input must start at the first mandatory word."""
        active = self._start
        recent = deque(maxlen=ANCHOR_WORDS)
        anchor = deque(self.anchor)
        for n_read, word in enumerate(words, 1):
            recent.append(word)
            looping = 0 if recent == anchor else active & self._looping
            active = (
                active & (self._expecting.get(word, 0) | self._expecting_any)
            ) << 1 | looping
            for exit_state, loops in self._loop_ends:
                if active & exit_state:
                    active &= ~loops
            if not active:
                break
            for sources, target in self._skips:
                if active & sources:
                    active |= target
            if active & self._accepting:
                return n_read
        return None
