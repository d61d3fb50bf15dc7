"""Tokenize texts into words (runs of letters in one script) and hash the character n-grams around each letter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.arrays import run_start_indices

# The main Unicode ranges of each script (inclusive). Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Script id 0 is reserved for non-letters, and the last id for letters of unlisted scripts.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
NGRAMS_PER_LETTER = 3

_LETTER_CODE_POINT_LIMIT = 0x34000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, extending just past the last letter."""
    table = np.full(_LETTER_CODE_POINT_LIMIT + 1, NUM_SCRIPTS - 1, np.uint8)
    for script_id, code_point_ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in code_point_ranges:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))


class LetterBatch:
    """A batch of texts stored as one array of lowercased code points, with non-letters set to 0.

    Text `t` starts at offset `origins[t]` and has `counts[t]` words. Word `i` has script id `scripts[i]` and spans
    `starts[i]` to `ends[i]` (exclusive).
    """

    def __init__(self, texts: pa.Array, script_table: np.ndarray) -> None:
        # Arrow lowercases code points one-to-one, so offsets still match the original text.
        lowercased = pc.utf8_lower(texts).fill_null("").to_pylist()
        code_points = np.frombuffer(
            " ".join(["", "", *lowercased, "", ""]).encode("utf-32-le"), "<u4"
        )
        script_ids = script_table.take(code_points, mode="clip")
        self.codes = code_points * (script_ids > 0)
        self.origins = np.cumsum([2, *(len(text) + 1 for text in lowercased)])
        run_starts = run_start_indices(script_ids)
        word_runs = np.flatnonzero(script_ids[run_starts])
        self.starts = run_starts[word_runs]
        self.ends = run_starts[word_runs + 1]
        self.scripts = script_ids[self.starts]
        self.counts = np.diff(np.searchsorted(self.starts, self.origins))

    def grams(self, word_slice: slice, hash_bits: int) -> Iterator[np.ndarray]:
        """Yield `hash_bits`-bit hashes of the 1-, 3- and 5-grams centered on each letter of the selected words.

        N-grams never extend past the separator on either side of the word.
        """
        start = self.starts[word_slice][0]
        end = self.ends[word_slice][-1]
        window_starts = np.flatnonzero(self.codes[start:end]) + (start - 2)
        far_left, left, center, right, far_right = (
            self.codes[shift:][window_starts] for shift in range(5)
        )
        hashes = center * _HASH_MULTIPLIER
        yield (hashes >> 32 - hash_bits).astype(np.intp)
        for neighbours in (
            (left, right),
            (far_left * (left > 0), far_right * (right > 0)),
        ):
            for neighbour in neighbours:
                hashes = ((hashes ^ hashes >> 15) + neighbour) * _HASH_MULTIPLIER
            yield (hashes >> 32 - hash_bits).astype(np.intp)
