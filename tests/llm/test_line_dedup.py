import pytest

from kerbline.llm.line_dedup import dedup_lines
from tests.llm.samples import (
    DOCS_SCHEMA,
    generate_overlapping_sequences,
    places,
    find_duplicate_line_positions,
    find_duplicate_positions,
    words,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(3, 2), (6, 1)])
def test_removes_duplicate_line_runs_and_keeps_first_occurrence(
    scattered, min_lines, gram_lines
):
    lines_by_doc = generate_overlapping_sequences(
        150, seed=min_lines, vocabulary=25, longest=12
    )
    lines_by_doc |= dict.fromkeys(range(500, 580), words(8, 1)) | {
        999: words(30_000, 2, vocabulary=40)
    }
    expected_removed = find_duplicate_positions(lines_by_doc, min_lines)
    docs_df = scattered(
        [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    result = dedup_lines(docs_df, min_lines=min_lines, gram_lines=gram_lines).collect()
    assert {row.doc_id: places(row.removed_lines) for row in result} == expected_removed
    for row in result:
        expected_lines = [
            line
            for i, line in enumerate(lines_by_doc[row.doc_id])
            if i not in expected_removed[row.doc_id]
        ]
        assert (row.text, row.n_removed_lines) == (
            "\n".join(expected_lines),
            len(expected_removed[row.doc_id]),
        )


def test_removes_one_or_two_line_duplicates_over_fifty_words(table):
    long_line, fifty_words, first_half, second_half, repeated_line = (
        " ".join(words(size, seed)) for seed, size in enumerate([51, 50, 25, 26, 60])
    )
    cases = [
        (1, long_line, long_line, 0),
        (2, long_line, "", 1),
        (3, f"a\n {long_line}\r\nb\nc", "a\nb\nc", 1),
        (4, f"{long_line}\nb", "", 2),
        (5, f"{first_half}\n{second_half}", f"{first_half}\n{second_half}", 0),
        (6, f"{first_half}\n{second_half}", "", 2),
        (7, f"d\n{first_half}\n\n{second_half}\ne", "d\ne", 3),
        (8, f"{second_half}\n{first_half}", f"{second_half}\n{first_half}", 0),
        (9, fifty_words, fifty_words, 0),
        (10, fifty_words, fifty_words, 0),
        (11, f"{repeated_line}\nf\n{repeated_line}", f"{repeated_line}\nf", 1),
    ]
    result = dedup_lines(table(cases, DOCS_SCHEMA)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, expected_text, num_removed)
            for doc_id, _, expected_text, num_removed in cases
        ],
    )


@pytest.mark.parametrize(
    ("min_lines", "gram_lines", "min_words"), [(3, 2, 20), (6, 3, 40), (1, 1, 5)]
)
def test_applies_word_and_line_count_thresholds(
    scattered, min_lines, gram_lines, min_words
):
    sequences = generate_overlapping_sequences(
        150, seed=min_words, vocabulary=25, longest=6
    )
    lines_by_doc = {
        doc_id: [" ".join([word] * (int(word[1:]) + 1)) for word in sequence]
        for doc_id, sequence in sequences.items()
    }
    docs_df = scattered(
        [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    expected_removed = find_duplicate_line_positions(lines_by_doc, min_lines, min_words)
    result = dedup_lines(
        docs_df, min_lines=min_lines, min_words=min_words, gram_lines=gram_lines
    ).collect()
    assert {row.doc_id: places(row.removed_lines) for row in result} == expected_removed


def test_edge_cases(table):
    cases = [
        (1, "a\nb\nc", "a\nb\nc", 0),
        (2, "top\n\n a\r\n\nb\t\nc\n\nend\n", "top\n\n\nend\n", 4),
        (3, "a\nb\nc", "", 3),
        (4, "a\nb", "a\nb", 0),
        (5, "\n" * 9, "\n" * 9, 0),
        (6, "", "", 0),
        (7, None, None, 0),
        (None, "a\nb\nc", "a\nb\nc", None),
    ]
    docs_df = table([*cases, cases[0], cases[2]], DOCS_SCHEMA).selectExpr(
        "*", "1 AS lines", "2 AS removed_lines", "3 AS gap"
    )
    result = dedup_lines(docs_df).select(
        "doc_id", "text", "n_removed_lines", "lines", "gap"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, expected_text, num_removed, 1, 3)
            for doc_id, _, expected_text, num_removed in cases
        ],
    )


def test_empty_input(table):
    assert dedup_lines(table([], DOCS_SCHEMA)).collect() == []
