"""A Levenshtein automaton intersected with a lexicon trie, based on Schulz and Mihov (2002).

A state of the product automaton is the set of trie nodes whose prefix is within the allowed edit distance
of the input so far, each paired with its distance. States and transitions are built lazily and cached in a
transition table, so all words in a batch advance by one character in a single lookup.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

# Minimum term lengths that allow one and two edits. Shorter terms would match too many other words.
EDIT_LENGTH_THRESHOLDS = (5, 10)

# A term ending in this character matches any word with that exact prefix.
SUFFIX_WILDCARD = "*"

# The transition table is reset once it exceeds this many entries.
_MAX_TRANSITIONS = 1 << 23

_DEAD, _START, _UNKNOWN = 0, 1, -1

# Pairs of (trie node, edit distance).
_State = tuple[tuple[int, int], ...]


def allowed_edits(term: str) -> int:
    return (
        0
        if term.endswith(SUFFIX_WILDCARD)
        else sum(len(term) >= min_len for min_len in EDIT_LENGTH_THRESHOLDS)
    )


class FuzzyLexicon:
    """Matches words to lexicon terms, allowing insertions, deletions and substitutions."""

    def __init__(self, terms: Sequence[str]):
        # Characters that appear in no term are equivalent, so they all map to symbol 0.
        self._letters = np.array(
            [0, *sorted({ord(char) for term in terms for char in term})], np.uint32
        )
        self._longest = max(
            (len(term) + allowed_edits(term) for term in terms), default=0
        )
        self._children: dict[int, dict[int, int]] = defaultdict(dict)
        self._budgets: dict[int, int] = {0: 0}
        self._ends: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._insert(term, term_id)
        self._forget()

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none) and edit distance. Ties go to the earlier term."""
        if len(self._states) * len(self._letters) > _MAX_TRANSITIONS:
            self._forget()
        # Truncation is safe: a word this long has already reached the dead state or matched a wildcard prefix.
        width = self._longest + 1
        code_points = (
            np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
        )
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        for column in code_points.T:
            active = active[(column[active] != 0) & (states[active] != _DEAD)]
            symbols = np.searchsorted(self._letters, column[active], "right") - 1
            symbols[self._letters[symbols] != column[active]] = 0
            states[active] = self._advance(states[active], symbols)
        edits, term_ids = np.array(self._verdicts)[states].T
        return term_ids, edits

    def _insert(self, term: str, term_id: int) -> None:
        """Add a term to the trie. Wildcard terms end at ``~node``, which consumes any character at no cost."""
        node, edits = 0, allowed_edits(term)
        self._budgets[node] = max(self._budgets[node], edits)
        for symbol in np.searchsorted(
            self._letters, list(map(ord, term.removesuffix(SUFFIX_WILDCARD)))
        ).tolist():
            node = self._children[node].setdefault(symbol, len(self._budgets))
            self._budgets[node] = max(self._budgets.get(node, 0), edits)
        self._ends.setdefault(
            ~node if term.endswith(SUFFIX_WILDCARD) else node, (term_id, edits)
        )

    def _forget(self) -> None:
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._verdicts: list[tuple[int, int]] = []
        self._moves = np.full((2, len(self._letters)), _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        uncached = self._moves[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist())
        ):
            frontier = [
                (node, edits + (node >= 0)) for node, edits in self._states[state]
            ]
            for node, edits in self._states[state]:
                edges = self._children[node].items()
                frontier += [
                    (child, edits + (label != symbol)) for label, child in edges
                ]
            target = self._state_of(frontier)
            self._moves[state, symbol] = target
        return self._moves[states, symbols]

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Return the state id for the epsilon closure of ``frontier``, creating the state if needed."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            budget = self._budgets.get(node, 0)
            if edits < min_edits.get(node, budget + 1):
                min_edits[node] = edits
                if edits < budget:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
                if node >= 0 and ~node in self._ends:
                    frontier.append((~node, edits))
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = [
                (edits, *self._ends[node])
                for node, edits in state
                if node in self._ends
            ]
            accepted = [
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            ]
            self._verdicts.append(min(accepted, default=(0, -1)))
            if len(self._states) > len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
        return self._numbers[state]
