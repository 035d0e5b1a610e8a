"""Byte-level suffix automata with vectorized parsing of many texts per automaton (Blumer et al., TCS 1985)."""

from dataclasses import dataclass

import numpy as np

_LANES_PER_BATCH = 8192


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts the substrings of a text of ``length`` bytes.

    ``edges`` stores the transitions as three rows: source state, input byte and target state.
    """

    length: int
    edges: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        transitions: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0
        for symbol in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = next_state = transitions[state][symbol]
            if max_lengths[next_state] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[next_state]))
                suffix_links.append(suffix_links[next_state])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[next_state] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == next_state:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(text), np.array(edges, np.int32).reshape(-1, 3).T)

    def count_phrases(self, sequences: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each row of bytes. An unknown byte is its own phrase."""
        byte_to_column, table = self._greedy_parser()
        width = table.shape[1]
        phrase_counts = np.zeros(len(sequences), np.int32)
        for start in range(0, len(sequences), _LANES_PER_BATCH):
            batch_counts = phrase_counts[start : start + _LANES_PER_BATCH]
            row_offsets = np.zeros(len(batch_counts), np.int32)
            for symbols in np.ascontiguousarray(
                sequences[start : start + _LANES_PER_BATCH].T
            ):
                row_offsets = table.take(row_offsets + byte_to_column.take(symbols))
                batch_counts += row_offsets < width * width
        return phrase_counts

    def _greedy_parser(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a byte-to-column lookup and a transition table of row offsets in which a mismatch starts a new phrase.

        Column 0 is reserved for unknown bytes. The first rows, one per column, represent a phrase that has just
        started with that byte; the remaining rows are the automaton's states.
        """
        states, symbols, targets = self.edges
        alphabet = np.flatnonzero(np.bincount(symbols))
        width = len(alphabet) + 1
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width,
            (width + targets.max(initial=0) + 1, 1),
        )
        table[width + states, byte_to_column[symbols]] = (width + targets) * width
        table[1:width] = table[table[width, 1:] // width]
        return byte_to_column, table
