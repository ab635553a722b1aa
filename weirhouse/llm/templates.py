"""Compile text templates in SPDX markup into word-level finite automata.

Plain text is mandatory and must match word for word, ignoring case and punctuation. ``<<beginOptional>>`` and
``<<endOptional>>`` delimit optional regions, which can be nested. ``<<var;name="holder">>`` matches up to ``max``
arbitrary words or, with ``match="a|b c"``, one of the listed alternatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

MAX_VARIABLE_WORDS = 20

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
# Lowercases A-Z, preserves digits and non-ASCII bytes, and maps other non-letters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def words_of(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words made of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class Span(NamedTuple):
    """A match over the word range ``[start, end)``. ``literal`` counts the words that matched template literals."""

    start: int
    end: int
    literal: int


class Automaton:
    """A template compiled into an NFA with literal-word, wildcard and epsilon transitions."""

    def __init__(self, template: str) -> None:
        self._moves: list[dict[bytes | None, int]] = [{}]
        self._jumps: list[list[int]] = [[]]
        self.mandatory: set[bytes] = set()
        optional_starts: list[int] = []
        for position, part in enumerate(_MARKUP.split(template)):
            if position % 2 == 0:
                self._add_words(words := words_of(part.encode()))
                self.mandatory.update(() if optional_starts else words)
            elif part == "beginOptional":
                optional_starts.append(self._last)
            elif part == "endOptional" and optional_starts:
                self._join([optional_starts.pop(), self._last])
            elif part.split(";")[0] == "var":
                self._add_variable(dict(_ATTRIBUTE.findall(part)))
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template")
        if optional_starts or not self.mandatory:
            raise ValueError(
                "A template needs mandatory words, and must close its optional regions"
            )

        self._reach = [{state} for state in range(len(self._moves))]
        for state in reversed(range(len(self._moves))):
            self._reach[state].update(
                *(self._reach[target] for target in self._jumps[state])
            )
        self._first_words = {
            word for state in self._reach[0] for word in self._moves[state]
        } - {None}

    def spans(self, words: Sequence[bytes]) -> Iterator[Span]:
        """Yield all template matches, keeping only the longest for each end position."""
        seen_ends = set()
        for start, word in enumerate(words):
            if (
                word in self._first_words
                and (span := self._match(words, start))
                and span.end not in seen_ends
            ):
                seen_ends.add(span.end)
                yield span

    def _match(self, words: Sequence[bytes], start: int) -> Span | None:
        """Simulate the NFA from ``start`` and return the match with the most literal words, if any."""
        active_states = dict.fromkeys(self._reach[0], 0)
        best_match = None
        for position in range(start, len(words)):
            next_states: dict[int, int] = {}
            for state, literal_count in active_states.items():
                for word, next_count in (
                    (words[position], literal_count + 1),
                    (None, literal_count),
                ):
                    if word in self._moves[state]:
                        for target in self._reach[self._moves[state][word]]:
                            next_states[target] = max(
                                next_count, next_states.get(target, 0)
                            )
            if next_states.get(self._last, 0) > (
                best_match.literal if best_match else 0
            ):
                best_match = Span(start, position + 1, next_states[self._last])
            if not (active_states := next_states):
                break
        return best_match

    @property
    def _last(self) -> int:
        return len(self._moves) - 1

    def _join(self, states: Sequence[int]) -> None:
        """Add a new state with an epsilon transition from each of ``states``."""
        self._moves.append({})
        self._jumps.append([])
        for state in states:
            self._jumps[state].append(self._last)

    def _add_words(self, words: Sequence[bytes | None]) -> None:
        for word in words:
            self._moves[-1][word] = self._last + 1
            self._join([])

    def _add_variable(self, attributes: dict[str, str]) -> None:
        entry_state, exit_states = self._last, []
        if "match" in attributes:
            for alternative in attributes["match"].split("|"):
                self._join([entry_state])
                self._add_words(words_of(alternative.encode()))
                exit_states.append(self._last)
        else:
            self._add_words([None] * int(attributes.get("max", MAX_VARIABLE_WORDS)))
            exit_states = list(range(entry_state, self._last + 1))
        self._join(exit_states)
