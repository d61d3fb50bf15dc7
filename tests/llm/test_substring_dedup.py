import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.recompression import find_anchors, recompress
from kerbline.llm.substring_dedup import dedup_substrings
from kerbline.llm.words import WHITESPACE_WORD_PATTERN, WordBatch, build_word_table
from tests.llm.samples import (
    DOCS_SCHEMA,
    generate_overlapping_sequences,
    places,
    find_duplicate_positions,
    words,
)
from tests.support import assert_rows_equal


def compute_window_anchors(sequence: list[str]) -> tuple[np.ndarray, np.ndarray]:
    batch = WordBatch(
        pa.array([" ".join(sequence)]), build_word_table(WHITESPACE_WORD_PATTERN)
    )
    return find_anchors(
        batch.names(),
        batch.ends - batch.starts,
        np.arange(len(sequence) - 19),
        20,
        enough=16,
    )


@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
def test_window_anchor_is_independent_of_context(vocabulary):
    sequence = words(400, 1, vocabulary)
    isolated_anchors = [
        compute_window_anchors(sequence[start : start + 20])[0][0]
        for start in range(381)
    ]
    assert compute_window_anchors(sequence)[0].tolist() == isolated_anchors


def test_adjacent_windows_share_anchors():
    assert len(set(compute_window_anchors(words(20_000, 1))[1])) < 20_000 / 4


def test_recompress_hashes_runs_by_symbol_and_length():
    hashes, children = recompress(
        np.array([2, 2, 4, 2, 2, 2, 4, 2, 2], np.uint64), level=0
    )
    assert children.tolist() == [0, 2, 3, 6, 7]
    assert hashes[0] == hashes[4] != hashes[2]


def test_words_differing_by_one_byte_have_distinct_hashes():
    variants = [
        f"{'a' * prefix_len}{char}{'a' * suffix_len}"
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in "b\0"
    ]
    assert len(
        set(
            WordBatch(
                pa.array(variants), build_word_table(WHITESPACE_WORD_PATTERN)
            ).names()
        )
    ) == len(variants)


@pytest.mark.parametrize(("width", "vocabulary"), [(20, 300), (7, 3)])
def test_removes_duplicate_windows_and_keeps_first_occurrence(
    scattered, width, vocabulary
):
    docs = generate_overlapping_sequences(
        200, seed=width, vocabulary=vocabulary, longest=60
    )
    docs |= {
        doc_id: [f"own{doc_id}", *words(55, 1), f"own{doc_id}"]
        for doc_id in range(500, 600)
    }
    expected_removed = find_duplicate_positions(docs, width)
    result = dedup_substrings(
        scattered([(doc_id, " ".join(doc)) for doc_id, doc in docs.items()]),
        window_words=width,
    )
    rows = result.collect()
    assert {row.doc_id: places(row.removed_words) for row in rows} == expected_removed
    for row in rows:
        expected_words = [
            word
            for i, word in enumerate(docs[row.doc_id])
            if i not in expected_removed[row.doc_id]
        ]
        assert (row.text.split(), row.n_removed_words) == (
            expected_words,
            len(expected_removed[row.doc_id]),
        )


def test_edge_cases(table):
    passage = " ".join(words(20, 1))
    long_text = " ".join(words(200_000, 2))
    cases = [
        (1, passage, passage, 0),
        (2, " é x\n" + passage.replace(" ", "\t\r\n") + "\x0b z ", " é x\nz ", 20),
        (3, passage.upper(), passage.upper(), 0),
        (4, f"{long_text} {passage}", f"{long_text} ", 20),
        (8, f"x {long_text}", "x ", 200_000),
        (5, "ha " * 50, "ha ", 49),
        (6, "", "", 0),
        (7, None, None, 0),
        (None, passage, passage, None),
    ]
    docs_df = table([*cases, cases[0]], DOCS_SCHEMA).selectExpr(
        "*", "1 AS start", "2 AS removed_words", "3 AS id"
    )
    result = dedup_substrings(docs_df).select(
        "doc_id", "text", "n_removed_words", "start", "id"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, expected_text, num_removed, 1, 3)
            for doc_id, _, expected_text, num_removed in cases
        ],
    )


def test_empty_input(table):
    assert dedup_substrings(table([], DOCS_SCHEMA)).collect() == []
