"""End-to-end tests of the LLM queries against generated tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import pytest

from kerbline.llm import queries
from tests.llm.samples import (
    find_connected_components,
    plain_simhash,
    find_duplicate_line_positions,
)
from tests.support import (
    DataFolder,
    assert_rows_equal,
    parametrize_jobs,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def small() -> DataFolder:
    return DataFolder.generated("sf0.001")


@pytest.fixture(scope="module")
def larger() -> DataFolder:
    return DataFolder.generated("sf0.01")


def read_column_by_doc_id(folder: DataFolder, table_name: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in folder.records(table_name)}


@parametrize_jobs(
    "embedding_near_duplicates", "benchmark_contamination", "repeated_substrings"
)
def test_matches_reference_sql(spark, small, job):
    assert_rows_equal(
        getattr(queries, job)(spark, small.path).toArrow(), small.stated(job)
    )


def test_repeated_lines(spark, small):
    texts = read_column_by_doc_id(small, "documents", "text")
    lines_by_doc = {
        doc_id: [line.strip() for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    result = queries.repeated_lines(spark, small.path)
    expected = [
        (doc_id, len(positions))
        for doc_id, positions in find_duplicate_line_positions(
            lines_by_doc, 3, 51
        ).items()
    ]
    assert_rows_equal(result.select("doc_id", "n_removed_lines"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_simhash_near_duplicates(spark, small):
    fingerprints = {
        doc_id: plain_simhash(text) % 2**64
        for doc_id, text in read_column_by_doc_id(small, "documents", "text").items()
    }
    component_ids = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_near_duplicates(spark, small.path), expected)


def test_predicts_held_out_quality_without_label_leakage(spark, larger, tmp_path):
    true_labels = read_column_by_doc_id(larger, "labels", "quality")
    scored_rows = queries.document_quality(spark, larger.path).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    }
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, predicted in held_out_predictions.items()
    )
    assert (
        confusion_matrix[1, 1] > 30 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 5 * confusion_matrix[0, 1]
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out_predictions)}
        for doc_id, label in true_labels.items()
    ]
    flipped_dataset = DataFolder.holding(
        tmp_path, documents=larger.records("documents"), labels=flipped_labels
    )
    assert_rows_equal(
        queries.document_quality(spark, flipped_dataset.path), scored_rows
    )


def test_source_mix(spark, small):
    texts = read_column_by_doc_id(small, "documents", "text")
    result = queries.source_mix(spark, small.path).collect()
    assert {row.doc_id: row.size for row in result} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in result))
    assert all(
        row.taken <= 3 * row.size and row.target <= 3 * row.source_size
        for row in result
    )
    for source, target in targets.items():
        assert sum(
            row.taken for row in result if row.source == source
        ) == pytest.approx(target, rel=0.005)


def test_language_accuracy_on_held_out_documents(spark, larger):
    true_labels = read_column_by_doc_id(larger, "documents", "lang")
    predictions = queries.document_languages(spark, larger.path).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_warc_round_trip(spark, small, tmp_path):
    pages = small.records("pages")
    pages += [
        {"page_id": 1000, "html": pages[7]["html"]},
        {"page_id": 1001},
        {"page_id": 1002, "html": ""},
    ]
    first_id_by_payload, expected = {}, []
    for page in sorted(pages, key=lambda page: page["page_id"]):
        payload = (page.get("html") or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.get(payload)
        expected.append(
            (
                page["page_id"],
                len(payload),
                digest,
                "response" if first_id is None else "revisit",
                first_id,
            )
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert_rows_equal(
        queries.warc_round_trip(spark, DataFolder.holding(tmp_path, pages=pages).path),
        expected,
    )
