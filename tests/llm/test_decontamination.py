import math

import pytest

from kerbline.llm import name_filter
from kerbline.llm.decontamination import find_contamination
from tests.llm.samples import DOCS_SCHEMA, generate_overlapping_sequences, places, words
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id bigint, text string"


def find_expected_hits(
    doc: list[str], items: dict[int, list[str]], shingle_words: int, containment: float
) -> tuple[set[int], list[str]]:
    hit_positions, item_ids = set(), set()
    for item_id, item in items.items():
        for window in {
            tuple(item[start : start + 10]) for start in range(max(len(item) - 9, 1))
        } - {()}:
            width = min(shingle_words, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(doc) - len(window) + 1):
                match_count = sum(
                    tuple(doc[start + i : start + i + width]) == window[i : i + width]
                    for i in offsets
                )
                if match_count >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(str(item_id))
    return hit_positions, sorted(item_ids)


@pytest.mark.parametrize(
    ("shingle", "share", "filter_cells"), [(5, 1.0, 1 << 22), (3, 0.6, 2)]
)
def test_hits_match_brute_force(scattered, monkeypatch, shingle, share, filter_cells):
    monkeypatch.setattr(name_filter, "_MAX_CELLS", filter_cells)
    docs = generate_overlapping_sequences(45, seed=shingle, vocabulary=12, longest=25)
    items = {i: doc[3 : 3 + i] for i, doc in enumerate(list(docs.values())[:22])}
    expected = {
        doc_id: find_expected_hits(doc, items, shingle, share)
        for doc_id, doc in docs.items()
    }
    result = find_contamination(
        scattered([(doc_id, ", ".join(doc).upper()) for doc_id, doc in docs.items()]),
        scattered(
            [(item_id, " ".join(item)) for item_id, item in items.items()], ITEMS_SCHEMA
        ),
        shingle_words=shingle,
        containment=share,
    ).collect()
    assert {row.doc_id: (places(row.hits), row.item_ids) for row in result} == expected
    assert all(
        (row.n_words, row.n_hit) == (len(docs[row.doc_id]), len(places(row.hits)))
        for row in result
    )


def test_edge_cases(table):
    passage = words(12, 1)
    items = [
        (10, " ".join(passage)),
        *[(9, "Étoile du-Nord")] * 2,
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    cases = [
        (
            1,
            " ".join([*words(300_000, 2), *passage[1:], "Étoile DU nord."]),
            300_014,
            14,
            ["10", "9"],
        ),
        (2, " ".join(passage[:9]), 9, 0, []),
        (3, "étoile du nord", 3, 0, []),
        (4, "No ID", 2, 2, []),
        (5, "", 0, 0, []),
        (6, None, 0, 0, []),
        (None, "no id", None, None, None),
    ]
    docs_df = table([*cases, cases[3]], DOCS_SCHEMA).selectExpr(
        "*", "'x' AS n_words", "'y' AS item_id", "'z' AS id"
    )
    result = find_contamination(
        docs_df, table(items, ITEMS_SCHEMA).selectExpr("*", "0 AS doc_id")
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_empty_input(table):
    docs_df = table([(1, "a b")], DOCS_SCHEMA)
    items_df = table([(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert_rows_equal(
        find_contamination(docs_df, items_df.limit(0)).select(
            "n_words", "contaminated"
        ),
        [(2, False)],
    )
