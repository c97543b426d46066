"""Suffix automaton for parsing texts into phrases that occur in a reference text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """The transitions of the minimal automaton whose paths from state 0 are a text's substrings.

    A text of ``n`` bytes produces at most ``2 n`` states and ``3 n`` transitions.
    """

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally, one byte at a time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        max_length, suffix_link, last = [0], [-1], 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            max_length.append(max_length[state] + 1)
            suffix_link.append(0)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                max_length.append(max_length[state] + 1)
                suffix_link.append(suffix_link[target])
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (source, *edge)
            for source, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(*np.array(edges, np.int32).reshape(-1, 3).T.copy())

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count each column's phrases using greedy longest matches against the reference text.

        A byte absent from the reference counts as one phrase. Parsing is vectorized across columns.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 1
        symbol_codes = np.zeros(256, np.int32)
        symbol_codes[alphabet] = np.arange(1, width)

        # The first ``width`` rows are fallbacks for missing transitions: row c represents a new
        # phrase starting with symbol c. States are stored as row offsets into the flattened table.
        table = np.empty((width + 1 + self.targets.max(initial=0), width), np.int32)
        table[:] = np.arange(width) * width
        table[self.sources + width, symbol_codes[self.symbols]] = (
            self.targets + width
        ) * width
        table[1:width] = table[table[width, 1:] // width]

        states = np.zeros(byte_matrix.shape[1], np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for current_bytes in byte_matrix:
            states = table.take(states + symbol_codes.take(current_bytes))
            phrase_counts += states < width * width
        return phrase_counts
