"""Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).

Each round replaces every run of a repeated symbol with a new symbol, partitions the alphabet into left and right
symbols, and replaces every left-right pair with a new symbol. A new symbol is the hash of the symbols it replaces,
and its side is derived from that hash. All tasks therefore assign the same symbols to the same runs and pairs, as
a corpus-wide dictionary would, and no shuffle is needed between rounds.

Whether two adjacent symbols merge depends only on those two symbols. Every occurrence of a word sequence thus
compresses to the same symbols, except for the first and last of each round, which may merge with their context.
"""

from itertools import count

import numpy as np

from kerbline.llm.arrays import (
    hash_combine,
    group_indices_from_sizes,
    run_start_indices,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_INDEX_BITS = 32
_MAX_INDEX = (1 << _INDEX_BITS) - 1


def recompress(symbols: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Run one recompression round and return the new symbols and the input index at which each starts."""
    run_starts = run_start_indices(symbols)
    run_lengths = np.diff(run_starts, append=len(symbols)).view(np.uint64)
    new_symbols = symbols[run_starts]
    # A run inherits the side of its symbol, which is known even when the run's full length is not.
    is_left = (new_symbols >> level % 64) & 1 == 1
    run_indices = np.flatnonzero(run_lengths > 1)
    new_symbols[run_indices] = hash_combine(
        new_symbols[run_indices], run_lengths[run_indices]
    )
    pair_indices = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    new_symbols[pair_indices] = hash_combine(
        new_symbols[pair_indices], new_symbols[pair_indices + 1]
    )
    keep_mask = np.ones(len(new_symbols), bool)
    keep_mask[pair_indices + 1] = False
    return new_symbols[keep_mask], run_starts[keep_mask]


def find_anchors(
    symbols: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    width: int,
    enough: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor occurrence id for each window of `width` symbols.

    The anchor is the highest-weight interior symbol of the first round in which one has a weight of at least
    `enough`. It falls back to the highest-weight interior symbol of any round, then to the window's first symbol.
    Identical windows have the same anchor at the same offset. High-weight symbols are rare in a corpus, and those
    from early rounds are interior to many windows, which can then share an anchor.
    """
    symbols_by_level = [symbols]
    level_offset = len(symbols)
    best_ranks = _MAX_INDEX - starts
    active_windows = np.arange(len(starts))
    first = starts
    last = starts + width - 1
    for level in count():
        if not len(active_windows):
            break
        symbols, child_starts = recompress(symbols, level)
        parent_indices = group_indices_from_sizes(
            np.diff(child_starts, append=len(weights))
        )
        weights = np.add.reduceat(weights, child_starts)
        first = parent_indices[first] + 1
        last = parent_indices[last] - 1
        has_interior = first <= last
        active_windows = active_windows[has_interior]
        first = first[has_interior]
        last = last[has_interior]

        # Break weight ties by lowest index, so a symbol unchanged by a round keeps its occurrence id.
        ranks = weights << _INDEX_BITS | _MAX_INDEX - np.arange(
            level_offset, level_offset + len(symbols)
        )
        max_ranks = np.maximum.reduceat(
            ranks, np.column_stack([first, last + 1]).ravel()
        )[::2]
        best_ranks[active_windows] = np.maximum(best_ranks[active_windows], max_ranks)
        below_threshold = max_ranks >> _INDEX_BITS < enough
        active_windows = active_windows[below_threshold]
        first = first[below_threshold]
        last = last[below_threshold]
        symbols_by_level.append(symbols)
        level_offset += len(symbols)
    occurrence_ids = _MAX_INDEX - (best_ranks & _MAX_INDEX)
    return np.concatenate(symbols_by_level)[occurrence_ids], occurrence_ids


def hash_sequences(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of each short range of symbols using prefix sums."""
    offset = starts.min()
    covered_symbols = symbols[offset : ends.max()]
    powers, inverse_powers = (
        np.full(len(covered_symbols), factor, np.uint64).cumprod()
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(covered_symbols * powers)]
    )
    return (prefix_sums[ends - offset] - prefix_sums[starts - offset]) * inverse_powers[
        starts - offset
    ]
