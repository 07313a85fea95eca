"""Fuzzy matching of words against a lexicon."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# A term ending in this wildcard is a stem: it matches any longer word with that prefix.
STEM_WILDCARD = "*"

# Minimum lengths at which a non-stem term allows one and two edits, respectively.
EDIT_LENGTHS = (5, 9)

# Leetspeak digit-for-letter substitutions, which do not count as edits.
LEET_SUBSTITUTIONS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t"}

_DEAD, _START, _UNKNOWN = 0, 1, -1


@dataclass(eq=False)
class _Node:
    """A trie node. `max_edits` is the largest edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    max_edits: int = 0
    term: int | None = None


def allowed_edits(term: str) -> int:
    """Return the maximum Levenshtein distance allowed when matching the term."""
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else sum(len(term) >= size for size in EDIT_LENGTHS)
    )


class LexiconAutomaton:
    """The intersection of the Levenshtein automaton with the trie of all terms.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    count. States and transitions are built lazily and cached in a transition table, so matching
    costs one lookup per character regardless of the lexicon size.
    """

    def __init__(self, terms: Sequence[str]):
        self._terms = terms
        root = _Node(max_edits=len(EDIT_LENGTHS))
        for term_id, term in enumerate(terms):
            node = root
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.max_edits = max(node.max_edits, allowed_edits(term))
            node.term = term_id
            if term.endswith(STEM_WILDCARD):
                node.children[STEM_WILDCARD] = node
        # Character id 0 represents any character outside the lexicon's alphabet.
        self._letters = [
            "",
            *sorted(set().union(*terms, LEET_SUBSTITUTIONS) - {STEM_WILDCARD}),
        ]
        self._letter_numbers = np.zeros(ord(self._letters[-1]) + 2, np.int32)
        self._letter_numbers[list(map(ord, self._letters[1:]))] = range(
            1, len(self._letters)
        )
        self._decisive_letters = max(map(len, terms), default=0) + len(EDIT_LENGTHS) + 1
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._matches: list[tuple[int, int]] = []
        self._table = np.full((64, len(self._letters)), _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(root, 0)])

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (-1 if none) and its edit distance."""
        code_points = np.array(words, f"<U{self._decisive_letters}").view(np.int32)
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        for column in code_points.reshape(len(words), self._decisive_letters).T:
            active = active[(column[active] > 0) & (states[active] != _DEAD)]
            char_ids = self._letter_numbers.take(column[active], mode="clip")
            states[active] = self._advance(states[active], char_ids)
        edits, term_ids = np.array(self._matches)[states].T
        return term_ids, edits

    def _advance(self, states: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        is_uncached = self._table[states, char_ids] == _UNKNOWN
        for state, char_id in set(
            zip(states[is_uncached].tolist(), char_ids[is_uncached].tolist())
        ):
            next_state = self._state_of(
                self._moves(self._states[state], self._letters[char_id])
            )
            self._table[state, char_id] = next_state
        return self._table[states, char_ids]

    @staticmethod
    def _moves(state: frozenset, char: str) -> list[tuple[_Node, int]]:
        """Return the (node, edits) pairs reached by inserting, matching or substituting `char`."""
        matching_labels = {char, STEM_WILDCARD, *LEET_SUBSTITUTIONS.get(char, "")}
        return [(node, edits + 1) for node, edits in state] + [
            (child, edits + (label not in matching_labels))
            for node, edits in state
            for label, child in node.children.items()
        ]

    def _state_of(self, frontier: list[tuple[_Node, int]]) -> int:
        """Get or create the state id for these nodes and all nodes reachable by deletions."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.max_edits + 1):
                min_edits[node] = edits
                frontier.extend((child, edits + 1) for child in node.children.values())
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            candidates = [
                (edits, node.term) for node, edits in state if node.term is not None
            ]
            matches = [
                c for c in candidates if c[0] <= allowed_edits(self._terms[c[1]])
            ]
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._matches.append(min(matches, default=(0, -1)))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    (self._table, np.full_like(self._table, _UNKNOWN))
                )
        return self._numbers[state]
