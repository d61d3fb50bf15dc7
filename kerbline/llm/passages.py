"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import (
    run_start_mask,
    hash_combine,
    group_indices_from_sizes,
    ranges,
)
from kerbline.llm.words import WHITESPACE_WORD_PATTERN, WordBatch, build_word_table

_WORD_TABLE = build_word_table(WHITESPACE_WORD_PATTERN)

# Byte classes. Two implicit classes follow these: other ASCII symbols, and bytes of non-ASCII characters.
_BYTE_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?;:'\"()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES)
            if chr(byte) in members
        ),
        len(_BYTE_CLASSES) + byte // 128,
    )
    for byte in range(256)
)

# Word lengths, in bytes, at which a new histogram bin starts.
_LENGTH_BIN_EDGES = (3, 5, 8, 12, 20)
_LENGTH_TO_BIN = np.searchsorted(
    _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 1), side="right"
)
_VOCABULARY_BUCKETS = 32

NUM_FEATURES = (
    2 * _NUM_BYTE_CLASSES + len(_LENGTH_BIN_EDGES) + 1 + _VOCABULARY_BUCKETS + 4
)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix of all passages and the number of passages per text.

    Each text is split evenly into the fewest passages of at most `passage_words` words; a text without words has
    one empty passage. The features are the distributions of byte classes, word-final byte classes, word lengths and
    hashed words, three repetition ratios, and the passage length.
    """
    words = WordBatch(texts, _WORD_TABLE)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    text_indices = group_indices_from_sizes(passage_counts)
    passage_starts = (
        words.bounds[text_indices]
        + ranges(0, passage_counts)
        * words.counts[text_indices]
        // passage_counts[text_indices]
    )
    passage_lengths = np.diff(passage_starts, append=words.bounds[-1])
    passage_indices = group_indices_from_sizes(passage_lengths)

    def normalized_histogram(
        group_indices: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_indices * num_bins + values, minlength=len(passage_lengths) * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    word_lengths = words.ends - words.starts
    word_hashes = words.names()
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    text_word_hashes, passage_word_hashes = (
        hash_combine(group_indices.view(np.uint64), word_hashes)
        for group_indices in (text_indices[passage_indices], passage_indices)
    )
    word_positions = ranges(0, words.counts)
    trigram_hashes = hash_combine(
        hash_combine(text_word_hashes, np.roll(word_hashes, 1) * (word_positions >= 1)),
        np.roll(word_hashes, 2) * (word_positions >= 2),
    )
    repeat_masks = (
        ~run_start_mask(text_word_hashes),
        _duplicate_mask(passage_word_hashes),
        _duplicate_mask(trigram_hashes),
    )
    features = [
        np.sqrt(
            normalized_histogram(
                np.repeat(passage_indices, word_lengths),
                byte_classes[byte_classes > 0],
                _NUM_BYTE_CLASSES,
            )
        ),
        normalized_histogram(
            passage_indices, byte_classes[words.ends - 1], _NUM_BYTE_CLASSES
        ),
        normalized_histogram(
            passage_indices,
            _LENGTH_TO_BIN.take(word_lengths, mode="clip"),
            len(_LENGTH_BIN_EDGES) + 1,
        ),
        normalized_histogram(
            passage_indices,
            (word_hashes % _VOCABULARY_BUCKETS).view(np.int64),
            _VOCABULARY_BUCKETS,
        ),
        *(
            normalized_histogram(passage_indices, is_repeat, 2)[:, 1:]
            for is_repeat in repeat_masks
        ),
        np.log1p(passage_lengths)[:, None] / np.log1p(passage_words),
    ]
    return np.hstack(features).astype(np.float32), passage_counts


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that occurred earlier. Each hash's low bits are replaced by its index so one plain sort suffices."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[(sorted_keys & (1 << index_bits) - 1).view(np.int64)] = (
        ~run_start_mask(sorted_keys >> index_bits)
    )
    return is_duplicate
