"""Compile SPDX license templates into a single word-level automaton.

``<<beginOptional>> ... <<endOptional>>`` encloses optional text and can be nested.
``<<var;name="...";match="...">>`` marks replaceable text. If its ``match`` is a list of literal
alternatives separated by ``|``, one of them must appear. Any other ``match`` is treated as a
wildcard for a bounded number of words, at least one unless it matches the empty string. All other
words are required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from wattledger.llm.words import split_words

_MARKUP = re.compile(r"(<<.*?>>)", re.DOTALL)
_VARIABLE = re.compile(r'<<var;.*match="(.*)">>', re.DOTALL)
_ALTERNATIVES_PATTERN = re.compile(r"[\w |-]+")
_ANY_WORD = None

States = frozenset[int]


class TokenAutomaton:
    """An NFA without epsilon transitions, in which each state consumes one word.

    State ``i`` is the accepting state of template ``i``. Every later state has an expected word
    and a set of successors.
    """

    def __init__(self, templates: Sequence[str], max_replaced_words: int = 20) -> None:
        self.template_count = len(templates)
        self.max_replaced_words = max_replaced_words
        self.expected: list[bytes | None] = [b""] * len(templates)
        self.successors: list[States] = [frozenset()] * len(templates)
        initial_states = defaultdict(list)
        for template_id, template in enumerate(templates):
            for state in self._first_fixed(
                self._compile(template, frozenset({template_id}))
            ):
                initial_states[self.expected[state]].append(state)
        self.openings = dict(initial_states)

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """Scan ``words`` once and return the matches as sorted (start, end, template index) tuples.

        When matches of the same template share a start or an end, only the longest is returned.
        """
        match_ends: dict[tuple[int, int], int] = {}
        start_by_state: dict[int, int] = {}
        initial_states = self.openings
        for position, word in enumerate(words):
            if not start_by_state and word not in initial_states:
                continue
            for state in initial_states.get(word, ()):
                start_by_state.setdefault(state, position)
            active, start_by_state = start_by_state, {}
            for state, start in active.items():
                if self.expected[state] in (word, _ANY_WORD):
                    for successor in self.successors[state]:
                        if (
                            successor < self.template_count
                            and successor not in start_by_state
                        ):
                            match_ends[start, successor] = position + 1
                        start_by_state.setdefault(successor, start)
        return sorted(
            (start, end, template_id)
            for (start, template_id), end in match_ends.items()
        )

    def _compile(self, template: str, next_states: States) -> States:
        """Add a template's states in reverse order and return its initial states."""
        optional_stack: list[States] = []
        for part in reversed(_MARKUP.split(template)):
            if part == "<<endOptional>>":
                optional_stack.append(next_states)
            elif part.startswith("<<beginOptional") and optional_stack:
                next_states |= optional_stack.pop()
            elif variable_match := _VARIABLE.fullmatch(part):
                next_states = self._replaceable(variable_match[1], next_states)
            elif part.startswith("<<"):
                raise ValueError(f"Unexpected markup in a template: {part}")
            else:
                next_states = self._wording(part, next_states)
        if optional_stack:
            raise ValueError("A template ends an optional region that it never began.")
        return next_states

    def _wording(self, text: str, next_states: States) -> States:
        for word in reversed(split_words(text.encode())):
            next_states = self._state(word, next_states)
        return next_states

    def _replaceable(self, pattern: str, next_states: States) -> States:
        if _ALTERNATIVES_PATTERN.fullmatch(pattern):
            alternatives = (
                self._wording(text, next_states) for text in pattern.split("|")
            )
            return frozenset().union(*alternatives)
        entry_states: States = frozenset()
        for _ in range(self.max_replaced_words):
            entry_states = self._state(_ANY_WORD, entry_states | next_states)
        return entry_states | next_states if re.fullmatch(pattern, "") else entry_states

    def _state(self, word: bytes | None, successors: States) -> States:
        self.expected.append(word)
        self.successors.append(successors)
        return frozenset({len(self.expected) - 1})

    def _first_fixed(self, states: States) -> States:
        """Skip leading wildcards, which carry no information, so matches start at a literal word."""
        while wildcards := {
            state for state in states if self.expected[state] is _ANY_WORD
        }:
            states = (states - wildcards).union(
                *(self.successors[state] for state in wildcards)
            )
        if min(states) < self.template_count:
            raise ValueError("A template needs some mandatory wording.")
        return states
