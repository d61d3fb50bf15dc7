import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import words
from tests.support import DataFolder, assert_rows_equal

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "kept",
    "contaminated",
    "removed_lines",
    "rest",
    "id",
    "`a.b`",
]
LEAKED_TEXT = " ".join(words(12, 99))


def generate_text(seed: int, num_lines: int = 4) -> str:
    return "\n".join(
        " ".join(words(30, seed * 10_000 + line_index))
        for line_index in range(num_lines)
    )


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory) -> DataFolder:
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 120)}
        for doc_id in [3, 4, *range(100, 130)]
    ]
    return DataFolder.holding(
        tmp_path_factory.mktemp("side"),
        labels=labels,
        benchmark=[{"item_id": 1, "text": LEAKED_TEXT}],
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    dataset = DataFolder.generated("sf0.001")
    mixed_rows = corpus_pipeline.run(spark, dataset.path, str(tmp_path)).collect()
    tables = [pq.read_table(dataset.file("documents"))]
    tables += [
        pq.read_table(tmp_path / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.types == tables[0].schema.types for table in tables)

    raw, filtered, trimmed, deduplicated, decontaminated = (
        {row["doc_id"]: row["text"] for row in stage_table.to_pylist()}
        for stage_table in tables
    )
    assert (
        raw.items() > filtered.items()
        and filtered.keys() == trimmed.keys()
        and filtered != trimmed
    )
    assert trimmed.items() > deduplicated.items() and len(
        set(deduplicated.values())
    ) == len(deduplicated)
    contamination_rows = dataset.stated(
        "benchmark_contamination", documents=tables[3]
    ).to_pylist()
    assert decontaminated == {
        row["doc_id"]: deduplicated[row["doc_id"]]
        for row in contamination_rows
        if not row["contaminated"]
    }
    assert all(row.text in decontaminated[row.doc_id] for row in mixed_rows)
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        len(" ".join(decontaminated.values()).split()), rel=0.001
    )


def test_all_stages_handle_edge_case_rows(spark, table, side_tables):
    texts = {
        1: generate_text(1),
        2: f"{generate_text(1)}\n{generate_text(2)}",
        3: None,
        4: "",
        5: generate_text(5, 5000),
        6: f"{generate_text(6)} {LEAKED_TEXT}",
    }
    texts |= {7: generate_text(1).replace("\n", " "), None: generate_text(8)} | {
        doc_id: generate_text(doc_id) for doc_id in range(100, 120)
    }
    # Deliberately corrupted documents; the last one is unlabeled.
    texts |= {
        doc_id: generate_text(doc_id).replace(" ", "### ") for doc_id in range(120, 131)
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df = table([*rows, rows[0]], DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS)
    )

    schema, retained_ids_by_stage = docs_df.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, side_tables.path)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = table(result_df.collect(), schema)
        retained_ids_by_stage.append(
            sorted(
                row.doc_id or 0
                for row in docs_df.filter(
                    "(doc_id BETWEEN 100 AND 119) IS NOT TRUE"
                ).collect()
            )
        )
    assert retained_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 7],
        [0, 1, 2, 3, 4, 5, 6, 7],
        [0, 1, 2, 3, 5, 6],
        [1, 2, 3, 5],
    ]
    assert_rows_equal(
        docs_df.filter("doc_id = 2"),
        [
            (
                2,
                generate_text(2),
                None,
                None,
                len(generate_text(2)),
                *["x"] * len(CONFLICTING_COLUMNS),
            )
        ],
    )

    mixed_rows = corpus_pipeline.mix_to_weights(
        spark, docs_df, side_tables.path
    ).collect()
    all_words = sorted(
        word for row in docs_df.collect() for word in (row.text or "").split()
    )
    assert len(all_words) - sum(len(row.text.split()) for row in mixed_rows) in range(
        100
    )


def test_empty_corpus_returns_no_rows(spark, side_tables, tmp_path):
    dataset = DataFolder.holding(
        tmp_path, documents=[], labels=[], benchmark=side_tables.records("benchmark")
    )
    assert corpus_pipeline.run(spark, dataset.path).collect() == []
