"""Greedily parses texts into the longest phrases that occur in a language sample.

The number of phrases estimates cross entropy: Ziv and Merhav, "A Measure of Relative Entropy between
Individual Sequences with Application to Universal Classification" (1993).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# With fewer texts left than this, a plain loop is faster than vectorized operations.
_MIN_LANES = 12


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton, whose paths from state 0 are the sample's substrings."""
    transitions = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for byte in sample:
        state, new_state = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = new_state
            state = suffix_link[state]
        if state >= 0:
            target = suffix_link[new_state] = transitions[state][byte]
            if depth[target] > depth[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                depth.append(depth[state] + 1)
                suffix_link[target] = suffix_link[new_state] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        last = new_state
    return transitions


def _build_transition_table(
    sample: bytes, byte_to_symbol: np.ndarray, width: int
) -> np.ndarray:
    """Build a dense transition table in which a symbol that cannot extend a phrase starts the next one.

    A state below ``width`` means that the symbol with that index has just started a phrase. Symbol 0
    represents all bytes missing from the sample.
    """
    transitions = build_suffix_automaton(sample)
    num_states = width + len(transitions)
    table = np.tile(
        np.arange(width, dtype=np.min_scalar_type(num_states)), (num_states, 1)
    )
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    sources, labels, targets = np.array(edges, np.intp).reshape(-1, 3).T
    table[width + sources, byte_to_symbol[labels]] = width + targets
    for byte, target in transitions[0].items():
        table[byte_to_symbol[byte]] = table[width + target]
    return table


def build_transition_tables(
    samples: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, int]:
    """Build the automata for all samples and return them as ``(transitions, columns, width)``.

    In automaton a, the next state for state s and byte b is ``transitions[s * width + columns[a, b]]``.
    """
    alphabets = [sorted(set(sample)) for sample in samples]
    width = 1 + max(map(len, alphabets))
    columns = np.zeros((len(samples), 256), np.intp)
    tables = []
    for sample, alphabet, byte_to_symbol in zip(samples, alphabets, columns):
        byte_to_symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        table = _build_transition_table(sample, byte_to_symbol, width).ravel()
        byte_to_symbol += sum(map(len, tables))
        tables.append(table)
    return np.concatenate(tables), columns, width


def count_phrases(
    texts: Sequence[bytes], transitions: np.ndarray, columns: np.ndarray, width: int
) -> np.ndarray:
    """Count the phrases in each text (rows) under each automaton (columns).

    Texts are processed in lockstep, one byte at a time. They are sorted by descending length so that the
    unfinished texts always form a prefix of the batch.
    """
    lengths = np.fromiter(map(len, texts), np.intp, len(texts))
    order = np.argsort(-lengths)
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = (np.cumsum(lengths) - lengths)[order]
    columns_by_byte = np.ascontiguousarray(columns.T)
    states = np.zeros((len(texts), len(columns)), np.intp)
    phrase_counts = np.zeros(states.shape, np.int32)

    bytes_processed = 0
    for num_active in range(len(texts), _MIN_LANES, -1):
        state = states[:num_active]
        count = phrase_counts[:num_active]
        start = starts[:num_active]
        min_length = int(lengths[order[num_active - 1]])
        for offset in range(bytes_processed, min_length):
            state *= width
            state += columns_by_byte.take(data[offset:].take(start), axis=0)
            state[:] = next_state = transitions.take(state)
            count += next_state < width
        bytes_processed = min_length

    table = memoryview(transitions)
    for automaton, column in enumerate(columns.tolist()):
        for lane, text_index in enumerate(order[:_MIN_LANES]):
            state, count = int(states[lane, automaton]), 0
            for byte in texts[text_index][bytes_processed:]:
                state = table[state * width + column[byte]]
                if state < width:
                    count += 1
            phrase_counts[lane, automaton] += count
    return phrase_counts[np.argsort(order)]
