"""Probabilistic automata for credential formats, inferred by state merging.

Based on ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging method",
1994). The examples are loaded into a prefix tree, and a state is merged into an earlier one if their suffix
distributions agree within the Hoeffding bound. Credentials are mostly random, so branching on every character would
leave one example per state. Instead, the tree branches only on separators and each state keeps character counts.
This learns fixed prefixes, alphabets and exact lengths, and produces loops where the length varies.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

# Characters allowed in credentials, grouped by character class.
_SEPARATORS = "_-.="
_LETTER_CLASSES = (
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CHAR_CLASSES = (string.digits, *_LETTER_CLASSES, "+/", *_SEPARATORS)
ALPHABET = "".join(_CHAR_CLASSES)

# End-of-token symbol. A token is read as the alphabet indices of its characters, followed by this symbol.
END = len(ALPHABET)

_BYTE_TO_SYMBOL = bytes(max(ALPHABET.find(chr(byte)), 0) for byte in range(256))
_SYMBOL_TO_CHAR_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(char_class) for char_class in _CHAR_CLASSES]
)
_SYMBOL_TO_BRANCH = [_SEPARATORS.find(char) + 1 for char in ALPHABET]
_SMOOTHING_WEIGHTS = 10.0 ** np.arange(-1, 5)
# Use weaker smoothing only if the log-likelihood gain is too large to be sampling noise.
_MIN_LOG_LIKELIHOOD_GAIN = 4.0


def encode_token(token: str) -> bytes:
    """Encode a token of `ALPHABET` characters as symbol indices, without the trailing `END`."""
    return token.encode().translate(_BYTE_TO_SYMBOL)


@dataclass(frozen=True)
class Automaton:
    """Log probability and next state (or None) for each state and symbol. The initial state is 0."""

    log_chances: list[list[float]]
    successors: list[list[int | None]]

    def log_likelihood(self, token: bytes) -> float:
        """Return the log probability of generating exactly this symbol sequence."""
        state, log_prob = 0, 0.0
        for symbol in token:
            log_prob += self.log_chances[state][symbol]
            state = self.successors[state][symbol]
            if state is None:
                return -math.inf
        return log_prob + self.log_chances[state][END]


@dataclass(eq=False)
class _State:
    counts: np.ndarray = field(default_factory=lambda: np.zeros(END + 1, np.int32))
    branches: dict[int, "_State"] = field(default_factory=dict)


def infer_format(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from one or more examples. A lower `significance` merges more states."""
    states = [_build_prefix_tree(examples)]
    state_ids = {states[0]: 0}
    while edge := _most_frequent_frontier_edge(states, state_ids):
        parent, branch = edge
        candidate = parent.branches[branch]
        frequencies = _relative_frequencies([candidate, *states])
        nearest_first = np.argsort(
            np.abs(frequencies[1:] - frequencies[0]).sum(axis=1), kind="stable"
        )
        target = next(
            (
                states[i]
                for i in nearest_first
                if _are_compatible(states[i], candidate, significance)
            ),
            None,
        )
        if target is None:
            state_ids[candidate] = len(states)
            states.append(candidate)
        else:
            parent.branches[branch] = target
            _merge_subtree(candidate, target)

    successors = [
        [state_ids.get(state.branches.get(branch)) for branch in _SYMBOL_TO_BRANCH]
        for state in states
    ]
    return Automaton(
        _estimate_log_probs(np.array([state.counts for state in states])), successors
    )


def build_markov_chain(bigram_counts: np.ndarray) -> Automaton:
    """Build a first-order Markov chain from symbol bigram counts. `END` also serves as the start symbol."""
    # Unlike an inferred format, the chain accepts every token: any state may end or continue.
    counts = np.roll(bigram_counts, 1, axis=0) + np.append(np.full(END, 1 / END), 0.1)
    return Automaton(_estimate_log_probs(counts), [list(range(1, END + 1))] * (END + 1))


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in encode_token(example):
            state.counts[symbol] += 1
            branch = _SYMBOL_TO_BRANCH[symbol]
            if branch not in state.branches:
                state.branches[branch] = _State()
            state = state.branches[branch]
        state.counts[END] += 1
    return root


def _most_frequent_frontier_edge(
    states: list[_State], state_ids: dict[_State, int]
) -> tuple[_State, int] | None:
    edges = [
        (state, branch)
        for state in states
        for branch, child in state.branches.items()
        if child not in state_ids
    ]
    return max(
        edges, key=lambda edge: edge[0].branches[edge[1]].counts.sum(), default=None
    )


def _relative_frequencies(states: Iterable[_State]) -> np.ndarray:
    counts = np.array([state.counts for state in states])
    return counts / counts.sum(axis=1, keepdims=True)


def _iter_state_pairs(
    state: _State, subtree: _State
) -> Iterator[tuple[_State, _State]]:
    """Yield the state pairs reached by following the same branches. Terminates because `subtree` is acyclic."""
    stack = [(state, subtree)]
    while stack:
        first, second = stack.pop()
        stack += [
            (first.branches[key], child)
            for key, child in second.branches.items()
            if key in first.branches
        ]
        yield first, second


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    counts = np.array(
        [
            (first.counts, second.counts)
            for first, second in _iter_state_pairs(state, subtree)
        ]
    )
    visits = counts.sum(axis=2, keepdims=True)
    hoeffding_bound = math.sqrt(math.log(2 / significance) / 2) * (visits**-0.5).sum(
        axis=1
    )
    return bool(
        (np.abs(np.diff(counts / visits, axis=1)[:, 0]) <= hoeffding_bound).all()
    )


def _merge_subtree(subtree: _State, state: _State) -> None:
    for target, source in _iter_state_pairs(state, subtree):
        target.counts += source.counts
        target.branches = source.branches | target.branches


def _estimate_log_probs(counts: np.ndarray) -> list[list[float]]:
    # Exclude states dominated by one character, such as a fixed prefix: they say nothing about the random segments.
    variable_counts = counts[2 * counts[:, :END].max(axis=1) <= counts.sum(axis=1)]
    class_counts = np.bincount(
        _SYMBOL_TO_CHAR_CLASS, variable_counts[:, :END].sum(axis=0) + 0.01
    )
    prior = (class_counts / class_counts.sum() / np.bincount(_SYMBOL_TO_CHAR_CLASS))[
        _SYMBOL_TO_CHAR_CLASS
    ]
    with np.errstate(divide="ignore"):
        return [np.log(_smooth_probabilities(row, prior)).tolist() for row in counts]


def _smooth_probabilities(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return a state's probabilities, smoothing characters toward `prior` by leave-one-out cross-validation."""
    char_counts = counts[:END]
    end_prob = counts[END] / max(counts.sum(), 1)

    def leave_one_out_log_likelihood(weight: float) -> float:
        return char_counts @ np.log(
            (np.maximum(char_counts - 1, 0) + weight * prior)
            / (max(char_counts.sum() - 1, 0) + weight)
        )

    log_likelihoods = np.array(
        [leave_one_out_log_likelihood(weight) for weight in _SMOOTHING_WEIGHTS]
    )
    weight = _SMOOTHING_WEIGHTS[
        log_likelihoods >= log_likelihoods.max() - _MIN_LOG_LIKELIHOOD_GAIN
    ].max()
    return np.append(
        (1 - end_prob) * (char_counts + weight * prior) / (char_counts.sum() + weight),
        end_prob,
    )
