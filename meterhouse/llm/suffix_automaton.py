"""A generalised suffix automaton (Blumer et al., 1985) that indexes all substrings of multiple token sequences."""

from collections.abc import Iterable, Sequence

import numpy as np


class SuffixAutomaton:
    """Indexes sequences of non-negative token ids, concatenated with a unique negative terminator after each.

    A state represents the substrings that share the same end positions in the concatenation. Its suffix link points
    to the state of their longest suffix with more end positions. State 0 represents the empty substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        last_state, end_positions = 0, {}
        for sequence_index, sequence in enumerate(sequences):
            for end, token in enumerate([*sequence, -1 - sequence_index], 1):
                last_state = self._append(last_state, token)
                end_positions[last_state] = (sequence_index, end)
        self._index_places(end_positions)

    def matching_statistics(
        self, tokens: Iterable[int | None]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest indexed substring ending at each token. None resets the match."""
        transitions = self._moves
        links = self._links
        max_lengths = self._lengths
        states, lengths, state, length = [], [], 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            states.append(state)
            lengths.append(length)
        return np.array(states, np.int64), np.array(lengths, np.int64)

    def places(self, state: int) -> list[tuple[int, int]]:
        """Return the occurrences of a state's substrings as (sequence index, exclusive end position) pairs."""
        return self._places[
            self._firsts[state] : self._firsts[state] + self._counts[state]
        ]

    def endings(
        self, substring: Sequence[int], states: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the indices in the matching statistics at which an indexed `substring` ends.

        A match qualifies if it is at least as long as the substring and its end positions are a subset of the
        substring's.
        """
        state = self.matching_statistics(substring)[0][-1]
        candidates = np.flatnonzero(lengths >= len(substring))
        offsets = self._firsts[states[candidates]] - self._firsts[state]
        return candidates[
            (offsets >= 0)
            & (offsets + self._counts[states[candidates]] <= self._counts[state])
        ]

    def _append(self, last_state: int, token: int) -> int:
        new_state = self._add_state({}, 0, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token], state = new_state, self._links[state]
        if state < 0:
            return new_state
        target = self._links[new_state] = self._moves[state][token]
        if self._lengths[target] > self._lengths[state] + 1:
            clone = self._add_state(
                dict(self._moves[target]), self._links[target], self._lengths[state] + 1
            )
            self._links[target] = self._links[new_state] = clone
            while state >= 0 and self._moves[state].get(token) == target:
                self._moves[state][token], state = clone, self._links[state]
        return new_state

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _index_places(self, end_positions: dict[int, tuple[int, int]]) -> None:
        """Order the end positions so that each state's occurrences (its suffix-link subtree) are contiguous."""
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._lengths.__getitem__
        )
        counts = [int(state in end_positions) for state in range(len(self._moves))]
        for state in reversed(states_by_length):
            counts[self._links[state]] += counts[state]
        offsets = [0] * len(counts)
        next_free = [0] * len(counts)
        for state in states_by_length:
            offsets[state] = next_free[self._links[state]]
            next_free[self._links[state]] += counts[state]
            next_free[state] = offsets[state] + (state in end_positions)
        self._places = [
            end_positions[state]
            for state in sorted(end_positions, key=offsets.__getitem__)
        ]
        self._firsts, self._counts = np.array(offsets), np.array(counts)
