"""A Bloom filter over 64-bit hashes, built with Spark and probed inside tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Cap the filter at 32 MB. A saturated filter gives more false positives, but never false negatives.
_MAX_CELLS = 1 << 22
_CELLS_PER_HASH = 4
_PROBE_SHIFTS = (0, 6, 12, 18)


class BlockedBloomFilter:
    """A Bloom filter in which a hash's upper 32 bits select a 64-bit cell and its lower bits set four bits in it."""

    def __init__(self, df: DataFrame, name: str) -> None:
        num_cells = min(1 << (df.count() * _CELLS_PER_HASH).bit_length(), _MAX_CELLS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({name}, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
        cell_index = expr(f"shiftrightunsigned({name}, 32) & {num_cells - 1}").alias(
            "cell"
        )
        populated_cells = (
            df.groupBy(cell_index).agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
        )
        self._cells = np.zeros(num_cells, np.uint64)
        self._cells[populated_cells["cell"].to_numpy()] = (
            populated_cells["bits"].to_numpy().view(np.uint64)
        )

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        cells = self._cells[((hashes >> 32) & (len(self._cells) - 1)).view(np.int64)]
        candidates = np.flatnonzero(cells)
        for shift in _PROBE_SHIFTS:
            candidates = candidates[
                (cells[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
            ]
        return candidates
