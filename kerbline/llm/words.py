"""Vectorized word tokenization and hashing for batches of texts."""

import re

import numpy as np
import pyarrow as pa
import xxhash

from kerbline.llm.arrays import hash_combine

# Word patterns. Both exclude only ASCII characters, so they match the same words in a string and in its UTF-8 bytes.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE_BYTE = 0x20
_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_word_table(pattern: str, lower: bool = False) -> bytes:
    """Build a translation table that maps non-word bytes to spaces, lowercasing A to Z first if `lower` is set."""
    all_bytes = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(
        byte if re.match(pattern.encode(), bytes([byte])) else _SPACE_BYTE
        for byte in all_bytes
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class WordBatch:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    `data` holds the concatenated translated texts, and `origins` holds the byte offset of each text. Word `i` is
    `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, from index `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        self.texts = to_utf8_bytes(texts)
        self.data = b" ".join([b"", *self.texts, b" " * _SHORT_WORD_BYTES]).translate(
            table
        )
        self.origins = np.cumsum([1, *(len(text) + 1 for text in self.texts)])
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE_BYTE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = word_boundaries[::2] + 1
        self.ends = word_boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is consistent across tasks."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = hash_combine(
            lengths.view(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        multi_block_indices = np.flatnonzero(lengths > 8)
        second_blocks = (
            uint64_view[self.starts[multi_block_indices] + 8]
            & _LOW_BYTE_MASKS[np.minimum(lengths[multi_block_indices] - 8, 8)]
        )
        hashes[multi_block_indices] = hash_combine(
            hashes[multi_block_indices], second_blocks
        )
        long_word_indices = multi_block_indices[
            lengths[multi_block_indices] > _SHORT_WORD_BYTES
        ]
        spans = zip(
            self.starts[long_word_indices].tolist(),
            self.ends[long_word_indices].tolist(),
        )
        hashes[long_word_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1
