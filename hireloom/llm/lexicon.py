"""Fuzzy lexicon lookup using Levenshtein automata intersected with the lexicon's trie.

Each state of the intersection is a set of trie nodes, each with its minimum edit distance from the input consumed so
far. States and transitions are built lazily and cached in a transition table, which is used to advance all words in a
chunk in one vectorized step.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1
_UNKNOWN_SYMBOL = 1


class Term(NamedTuple):
    """A lowercase word, its weight as an abuse signal, and the maximum edit distance (``edits``) for a match.

    A ``stem`` matches all longer words that have it as a prefix.
    """

    word: str
    weight: float = 1.0
    edits: int = 1
    stem: bool = False


class LexiconAutomaton:
    """Finds each word's closest term. Characters map to symbols: 0 for separators, 1 for letters not in any term."""

    def __init__(self, terms: Sequence[Term], folding_table: np.ndarray):
        self._terms = terms
        alphabet = sorted(
            {int(folding_table[ord(letter)]) for term in terms for letter in term.word}
            - {0}
        )
        symbol_ids = np.full(
            len(folding_table), _UNKNOWN_SYMBOL, np.min_scalar_type(len(alphabet) + 1)
        )
        symbol_ids[[0, *alphabet]] = [0, *range(2, len(alphabet) + 2)]
        self.symbols = symbol_ids[folding_table]

        self._children = [{}]
        self._ends = [[]]
        self._budget = [max((term.edits for term in terms), default=0)]
        for term_id, term in enumerate(terms):
            self._insert(term_id, self.symbols[list(map(ord, term.word))].tolist())
        self._states, self._numbers = [], {}
        self._next = np.full((2, len(alphabet) + 2), _UNKNOWN, np.int32)
        self._accepted = np.zeros((2, 2), np.int32)
        self._state_number({})
        self._state_number({0: 0})

    def _insert(self, term_id: int, symbols: list[int]) -> None:
        term, node = self._terms[term_id], 0
        # A stem ends in a dedicated absorbing node, reached by a wildcard edge.
        for symbol in [*symbols, None] if term.stem else symbols:
            if symbol not in self._children[node]:
                self._children[node][symbol] = len(self._children)
                self._children.append({})
                self._ends.append([])
                self._budget.append(0)
            node = self._children[node][symbol]
            self._budget[node] = max(self._budget[node], term.edits)
        self._ends[node].append(term_id)

    def _is_stem_end(self, node: int) -> bool:
        return bool(self._ends[node]) and self._terms[self._ends[node][0]].stem

    def _state_number(self, edits_by_node: dict[int, int]) -> int:
        """Get or create the state id for the epsilon closure (skipped term letters) of these nodes and edit counts."""
        closure, stack = {}, list(edits_by_node.items())
        while stack:
            node, edits = stack.pop()
            if edits < closure.get(node, self._budget[node] + 1):
                closure[node] = edits
                stack += [(child, edits + 1) for child in self._children[node].values()]
        state = tuple(sorted(closure.items()))
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._next):
                self._next = np.vstack([self._next, np.full_like(self._next, _UNKNOWN)])
                self._accepted = np.vstack([self._accepted, self._accepted])
            candidates = (
                (edits, term_id)
                for node, edits in state
                for term_id in self._ends[node]
            )
            matches = (
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= self._terms[term_id].edits
            )
            self._accepted[state_id] = min(matches, default=(0, NO_TERM))
        return self._numbers[state]

    def _transition(self, state_id: int, input_symbol: int) -> int:
        edits_by_node = {}
        for node, edits in self._states[state_id]:
            successors = [
                (child, edits + (symbol not in (input_symbol, None)))
                for symbol, child in self._children[node].items()
            ]
            for target, cost in [
                (node, edits + (not self._is_stem_end(node))),
                *successors,
            ]:
                if cost < edits_by_node.get(target, self._budget[target] + 1):
                    edits_by_node[target] = cost
        return self._state_number(edits_by_node)

    def look_up(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edit distances and term ids (or ``NO_TERM``) for words at ``starts``. ``symbols`` must end in 0."""
        final_states = np.full(len(starts), _DEAD)
        word_indices = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        n_symbols = self._next.shape[1]
        while len(word_indices):
            transitions = states * n_symbols + symbols.take(positions)
            states = self._next.take(transitions)
            if (is_unknown := states == _UNKNOWN).any():
                for transition in np.unique(transitions[is_unknown]).tolist():
                    target = self._transition(*divmod(transition, n_symbols))
                    self._next.flat[transition] = target
                states = self._next.take(transitions)
            positions = positions + 1
            at_word_end = symbols.take(positions) == 0
            final_states[word_indices.compress(at_word_end)] = states.compress(
                at_word_end
            )
            active = np.flatnonzero(~at_word_end & (states != _DEAD))
            word_indices = word_indices.take(active)
            positions = positions.take(active)
            states = states.take(active)
        return self._accepted.take(final_states, axis=0).T
