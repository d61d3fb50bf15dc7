"""NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(run_start_mask(values))


def group_indices_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + size - 1` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values, using the SplitMix64 constants."""
    hashes = first * np.uint64(0x9E3779B97F4A7C15) + second
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def chunk_slices(count: int, chunk_size: int = 1 << 17) -> list[slice]:
    """Split `count` items, such as the words of a very long text, into slices of at most `chunk_size`."""
    return [slice(start, start + chunk_size) for start in range(0, count, chunk_size)]


def split_texts_by_size(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Group texts into slices of at most `slice_bytes` plus one text. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = run_start_indices((np.cumsum(sizes) - sizes) // slice_bytes)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in split_texts_by_size(batch["text"], slice_bytes)
    )


def label_components(num_nodes: int, edge_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Label each node in `0 .. num_nodes - 1` with the lowest node ID in its connected component.

    Edges arrive in arrays of shape (2, n) and are merged incrementally, so the full edge list need not fit in memory.
    """
    roots = np.arange(num_nodes)
    buffer = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for edges in edge_batches:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered > num_nodes:
            roots = _union_components(roots, np.hstack(buffer))
            buffer = buffer[:1]
            num_buffered = 0
    return _union_components(roots, np.hstack(buffer))


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
