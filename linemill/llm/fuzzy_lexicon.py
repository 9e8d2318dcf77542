"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

import struct
import sys
from collections.abc import Iterator, Mapping
from itertools import starmap

import numpy as np

# A term with this suffix is a stem and must be followed by one or more arbitrary letters.
STEM_WILDCARD = "+"

_DEAD, _START, _UNKNOWN = 0, 1, -1

# A state is serialized as a sequence of (trie node, edit count) entries.
_ENTRY_STRUCT = struct.Struct("<IB")

# Bookkeeping overhead per state, excluding its entries and its transition table row.
_STATE_BYTES = 150

_WORD_BATCH_SIZE = 20_000


class FuzzyLexicon:
    """The intersection of Levenshtein automata with a trie of terms (Schulz and Mihov, 2002).

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    count. States and transitions are built lazily and cached in a transition table, so a whole
    batch of words advances with one vectorized lookup per character position.
    """

    def __init__(self, max_edits: Mapping[str, int], max_bytes: int = 48 << 20):
        """Build the lexicon from a mapping of each term to its maximum Levenshtein distance.

        The state cache is reset when it exceeds ``max_bytes``, which does not affect the matches.
        """
        self._max_bytes = max_bytes
        alphabet = sorted(set("".join(max_edits)) - {STEM_WILDCARD})
        self._letters = ["", *alphabet]
        self._symbols = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbols[[*map(ord, alphabet)]] = range(1, len(self._letters))
        self._max_edits = dict(max_edits)
        self._children: list[dict[str, int]] = [{}]
        self._reach = [max(max_edits.values(), default=0)]
        self._term_at: dict[int, str] = {}
        for term, edits in max_edits.items():
            self._insert(term, edits)
        self._forget_states()

    @property
    def nbytes(self) -> int:
        """The approximate memory usage of the cached states and transitions, in bytes."""
        return self._state_bytes + self._table.nbytes

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, str, int]]:
        """Yield ``(word_index, term, edits)`` for the closest terms of each matching word.

        Word ``i`` is ``code_points[starts[i]:ends[i]]`` and must not be empty.
        """
        # Truncate long words: past this length only stems can match and the state is stable.
        max_length = max(map(len, self._max_edits), default=0) + self._reach[0] + 1
        ends = np.minimum(ends, starts + max_length)
        for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
            if self.nbytes > self._max_bytes:
                self._forget_states()
            batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
            final_states = self._final_states(code_points, starts[batch], ends[batch])
            for word_index in np.flatnonzero(
                np.isin(final_states, list(self._matches))
            ).tolist():
                for term, edits in self._matches[final_states[word_index]]:
                    yield batch_start + word_index, term, edits

    def _final_states(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        final_states = np.full(len(starts), _DEAD)
        word_indices = np.arange(len(starts))
        states = np.full(len(starts), _START)
        offsets = starts
        while len(word_indices):
            states = self._advance(states, self._symbols[code_points[offsets]])
            offsets = offsets + 1
            is_done = offsets == ends[word_indices]
            final_states[word_indices[is_done]] = states[is_done]
            is_active = ~is_done & (states != _DEAD)
            word_indices = word_indices[is_active]
            states = states[is_active]
            offsets = offsets[is_active]
        return final_states

    def _insert(self, term: str, edits: int) -> None:
        node = 0
        for letter in term:
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
                self._reach.append(edits)
            node = self._children[node][letter]
            self._reach[node] = max(self._reach[node], edits)
        self._term_at[node] = term

    def _forget_states(self) -> None:
        self._states: list[bytes] = []
        self._state_bytes = 0
        self._numbers: dict[bytes, int] = {}
        self._matches: dict[int, list[tuple[str, int]]] = {}
        self._table = np.full((2, len(self._letters)), _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._table[states, symbols]
        is_uncached = next_states == _UNKNOWN
        if not is_uncached.any():
            return next_states
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            next_state = self._state_of(self._moves(state, self._letters[symbol]))
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _moves(self, state: int, letter: str) -> list[tuple[int, int]]:
        """Return the ``(node, edits)`` pairs for a letter's insertion, match or substitution."""
        moves = []
        for node, edits in _ENTRY_STRUCT.iter_unpack(self._states[state]):
            is_wildcard = self._term_at.get(node, "").endswith(STEM_WILDCARD)
            moves.append((node, edits + (not is_wildcard)))
            children = self._children[node].items()
            moves += (
                (child, edits + (label not in (letter, STEM_WILDCARD)))
                for label, child in children
            )
        return moves

    def _state_of(self, moves: list[tuple[int, int]]) -> int:
        """Add nodes reachable by deletions, prune those over the edit limit, return the state ID."""
        min_edits: dict[int, int] = {}
        while moves:
            node, edits = moves.pop()
            if edits < min_edits.get(node, self._reach[node] + 1):
                min_edits[node] = edits
                moves += ((child, edits + 1) for child in self._children[node].values())
        state = b"".join(starmap(_ENTRY_STRUCT.pack, sorted(min_edits.items())))
        if state not in self._numbers:
            self._register(state)
        return self._numbers[state]

    def _register(self, state: bytes) -> None:
        state_id = self._numbers[state] = len(self._states)
        self._states.append(state)
        self._state_bytes += len(state) + _STATE_BYTES
        if state_id == len(self._table):
            self._table = np.concatenate(
                [self._table, np.full_like(self._table, _UNKNOWN)]
            )
        entries = _ENTRY_STRUCT.iter_unpack(state)
        candidates = [
            (self._term_at[node], edits)
            for node, edits in entries
            if node in self._term_at
        ]
        if matches := {
            term: edits for term, edits in candidates if edits <= self._max_edits[term]
        }:
            min_edits = min(matches.values())
            self._matches[state_id] = sorted(
                item for item in matches.items() if item[1] == min_edits
            )
