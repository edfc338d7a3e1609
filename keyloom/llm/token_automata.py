"""Compile templates with optional and replaceable regions into word-level finite automata.

Templates use the SPDX licence template markup:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region, which may be nested;
- ``<<var;name="...";original="...";match="...">>`` marks a replaceable region. ``match`` is ``.+``
  or ``.*`` for arbitrary words, ``.{m,n}`` for roughly as many words as fit in ``n`` characters, or
  literal alternatives separated by ``|``.

All other words are mandatory and must match exactly, ignoring case and punctuation.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from keyloom.llm.batches import TokenizedTexts

MAX_REPLACED_WORDS = 24

# Special transition labels: wildcard (consumes any one word) and epsilon (consumes no input).
_ANY, _NOTHING = "*", ""

_CHARACTERS_PER_WORD = 4
_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_REPLACEABLE = re.compile(r'var;(?:.*;)?match="([^"]*)"', re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.(?:[+*]|\{(\d+),(\d+)\})")


@dataclass(frozen=True)
class Automaton:
    """A nondeterministic finite automaton (NFA) that matches a template word by word.

    ``moves`` lists each state's transitions as ``(word, target_state)``. Transitions only go
    forward, and the last state is the accepting state. ``most_words`` is the maximum number of
    literal template words that a match can contain.
    """

    moves: list[list[tuple[str, int]]]
    most_words: int

    @classmethod
    def compile(cls, markup: str) -> Automaton:
        """Compile a template into an automaton, raising ``ValueError`` on invalid markup."""
        transitions: list[list[tuple[str, int]]] = [[]]
        optional_starts = []
        for index, segment in enumerate(_MARKUP.split(markup)):
            if index % 2 == 0:
                _add_alternatives(transitions, [segment])
            elif segment == "beginOptional":
                optional_starts.append(len(transitions) - 1)
            elif segment == "endOptional" and optional_starts:
                _add_exit(transitions, [optional_starts.pop(), len(transitions) - 1])
            elif replaceable := _REPLACEABLE.fullmatch(segment):
                _add_replaceable(transitions, replaceable[1])
            else:
                raise ValueError(f"<<{segment}>> is not valid here")
        if optional_starts:
            raise ValueError("an optional region is never ended")
        min_words, max_words = _literal_word_bounds(transitions)
        if not min_words:
            raise ValueError("a template needs mandatory wording")
        return cls(transitions, max_words)

    @property
    def vocabulary(self) -> set[str]:
        """The set of literal words in the template."""
        return {word for transitions in self.moves for word, _ in transitions} - {
            _ANY,
            _NOTHING,
        }

    def matches(
        self, words: TokenizedTexts, word_to_code: Mapping[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match start positions and the maximum literal word count for each.

        The NFA is simulated from all start positions at once. Each state stores its *threads*
        (partial matches) in an array with four rows: start position, current position, end of the
        text, and number of literal words matched.
        """
        if self._may_open_with_any_word():
            starts = np.arange(len(words.codes))
        else:
            start_codes = [
                word_to_code[word]
                for word in self._opening_words()
                if word in word_to_code
            ]
            starts = np.flatnonzero(np.isin(words.codes, start_codes, kind="sort"))
        ends = words.starts[np.searchsorted(words.starts, starts, side="right")]
        pending = defaultdict(
            list, {0: [np.stack([starts, starts, ends, np.zeros_like(ends)])]}
        )
        while pending:
            state = min(pending)
            threads = _merge_threads(pending.pop(state))
            if state == len(self.moves) - 1:
                threads[1] = 0
                return tuple(_deduplicate_threads(threads)[[0, 3]])
            for word, target in self.moves[state]:
                advanced = _advance_threads(threads, word, words.codes, word_to_code)
                if advanced.size:
                    pending[target].append(advanced)
        return starts[:0], starts[:0]

    def _opening_words(self, state: int = 0) -> set[str]:
        word_sets = (
            self._opening_words(target) if w == _NOTHING else {w}
            for w, target in self.moves[state]
        )
        return set().union(*word_sets)

    def _may_open_with_any_word(self) -> bool:
        return _ANY in self._opening_words()


def _add_state(transitions: list, source: int, word: str) -> int:
    transitions[source].append((word, len(transitions)))
    transitions.append([])
    return len(transitions) - 1


def _add_exit(transitions: list, sources: list[int]) -> None:
    for source in set(sources):
        transitions[source].append((_NOTHING, len(transitions)))
    transitions.append([])


def _add_alternatives(transitions: list, alternatives: list[str]) -> None:
    entry, exits = len(transitions) - 1, []
    for alternative in alternatives:
        exits.append(entry)
        for word in _WORD.findall(alternative.encode().lower().decode()):
            exits[-1] = _add_state(transitions, exits[-1], word)
    _add_exit(transitions, exits)


def _add_replaceable(transitions: list, pattern: str) -> None:
    wildcard = _WILDCARD_PATTERN.fullmatch(pattern)
    if not wildcard:
        if re.search(r"[\\\[(?*+{]", pattern):
            raise ValueError(f"the pattern {pattern!r} is not supported")
        _add_alternatives(transitions, pattern.split("|"))
        return
    min_chars, max_chars = wildcard.groups()
    exits = [len(transitions) - 1]
    for _ in range(
        math.ceil(int(max_chars) / _CHARACTERS_PER_WORD)
        if max_chars
        else MAX_REPLACED_WORDS
    ):
        exits.append(_add_state(transitions, exits[-1], _ANY))
    _add_exit(transitions, exits if pattern == ".*" or min_chars == "0" else exits[1:])


def _literal_word_bounds(transitions: list) -> tuple[int, int]:
    """Return the minimum and maximum literal word counts over all accepting paths."""
    min_words = [0] + [len(transitions)] * (len(transitions) - 1)
    max_words = [0] * len(transitions)
    for state, outgoing in enumerate(transitions):
        for word, target in outgoing:
            is_literal = word not in (_ANY, _NOTHING)
            min_words[target] = min(min_words[target], min_words[state] + is_literal)
            max_words[target] = max(max_words[target], max_words[state] + is_literal)
    return min_words[-1], max_words[-1]


def _advance_threads(
    threads: np.ndarray, word: str, codes: np.ndarray, word_to_code: Mapping[str, int]
) -> np.ndarray:
    if word == _NOTHING:
        return threads
    threads = threads[:, threads[1] < threads[2]]
    if word != _ANY:
        threads = threads[:, codes[threads[1]] == word_to_code.get(word, -1)]
    return threads + np.array([[0], [1], [0], [word != _ANY]])


def _merge_threads(incoming: list[np.ndarray]) -> np.ndarray:
    return (
        incoming[0] if len(incoming) == 1 else _deduplicate_threads(np.hstack(incoming))
    )


def _deduplicate_threads(threads: np.ndarray) -> np.ndarray:
    """Keep the thread with the most literal words for each pair of start and current positions."""
    threads = threads[:, np.lexsort(threads[[3, 1, 0]])]
    return threads[:, np.append(np.diff(threads[:2]).any(axis=0), True)]
