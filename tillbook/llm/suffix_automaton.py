"""Suffix automaton over a sequence of word hashes, stored as flat arrays for cheap serialization."""

from typing import NamedTuple

import numpy as np

# The input is split into lanes of this many words, which advance through the automaton in lockstep.
_LANE_WORDS = 96


class SuffixAutomaton(NamedTuple):
    """Each state represents substrings with the same end positions; state 0 is the empty string."""

    alphabet: (
        np.ndarray
    )  # sorted distinct words; a word's symbol is its index in this array
    edges: np.ndarray  # sorted transition keys: state * len(alphabet) + symbol
    targets: np.ndarray  # target state of each transition
    links: (
        np.ndarray
    )  # per state, the suffix link (longest suffix with more end positions)
    lengths: np.ndarray  # per state, the length of its longest substring
    first_ends: np.ndarray  # per state, the end position of its first occurrence


def build_automaton(words: np.ndarray) -> SuffixAutomaton:
    """Build the automaton with the online algorithm of Blumer et al. (1985), in linear time and space."""
    alphabet, symbols = np.unique(words, return_inverse=True)
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [-1]
    last = 0
    for position, symbol in enumerate(symbols.tolist()):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(position + 1)
        first_ends.append(position)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[target])
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]

    states = np.repeat(
        np.arange(len(transitions)), [len(outgoing) for outgoing in transitions]
    )
    edges = states * len(alphabet) + np.array(
        [symbol for outgoing in transitions for symbol in outgoing]
    )
    targets = np.array(
        [target for outgoing in transitions for target in outgoing.values()], np.int32
    )
    order = np.argsort(edges)
    state_arrays = (
        np.array(values, np.int32) for values in (links, lengths, first_ends)
    )
    return SuffixAutomaton(alphabet, edges[order], targets[order], *state_arrays)


def matching_statistics(
    automaton: SuffixAutomaton, words: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the longest match of at most ``limit`` words that ends at each input word.

    Returns the match lengths and the end position of each match's first occurrence in the indexed
    sequence. Since matches are capped at ``limit``, each lane needs at most that many warm-up words.
    """
    symbols = _find_sorted_indices(automaton.alphabet, words)
    warmup_steps = limit - 1
    num_lanes = -(-len(words) // _LANE_WORDS)
    padded = np.full(warmup_steps + num_lanes * _LANE_WORDS, -1)
    padded[warmup_steps : warmup_steps + len(words)] = symbols
    states = np.zeros(num_lanes, np.int64)
    match_lengths = np.zeros(num_lanes, np.int64)
    results = np.zeros((2, num_lanes, _LANE_WORDS), np.int64)
    for step in range(warmup_steps + _LANE_WORDS):
        _advance_lanes(
            automaton,
            states,
            match_lengths,
            padded[step::_LANE_WORDS][:num_lanes],
            limit,
        )
        if step >= warmup_steps:
            results[:, :, step - warmup_steps] = match_lengths, states
    lengths, final_states = results.reshape(2, -1)[:, : len(words)]
    return lengths, automaton.first_ends[final_states]


def _advance_lanes(
    automaton: SuffixAutomaton,
    states: np.ndarray,
    match_lengths: np.ndarray,
    symbols: np.ndarray,
    limit: int,
) -> None:
    """Advance each lane by one symbol in place, following suffix links until a transition exists."""
    is_unknown = symbols < 0
    states[is_unknown] = match_lengths[is_unknown] = 0
    pending = np.flatnonzero(~is_unknown)
    while len(pending):
        edges = _find_sorted_indices(
            automaton.edges,
            states[pending] * len(automaton.alphabet) + symbols[pending],
        )
        has_edge = edges >= 0
        advancing = pending[has_edge]
        pending = pending[~has_edge]
        states[advancing] = automaton.targets[edges[has_edge]]
        match_lengths[advancing] += 1
        states[pending] = automaton.links[states[pending]]
        match_lengths[pending] = automaton.lengths[states[pending]]

    over_limit = np.flatnonzero(match_lengths > limit)
    match_lengths[over_limit] = limit
    suffix_states = automaton.links[states[over_limit]]
    states[over_limit] = np.where(
        automaton.lengths[suffix_states] >= limit, suffix_states, states[over_limit]
    )


def _find_sorted_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)
