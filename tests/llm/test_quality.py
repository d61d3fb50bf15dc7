import random

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.attention import forward, compute_gradients, init_weights
from kerbline.llm.passages import extract_passage_features
from kerbline.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.llm.samples import DOCS_SCHEMA, words
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id bigint, quality int"


def document(seed: int, num_passages: int, corrupt_index: int | None) -> str:
    """Generate synthetic text, optionally corrupting the passage at ``corrupt_index``."""
    tokens = words(64 * num_passages, seed)
    return " ".join(
        f"{word.upper()}###" if i // 64 == corrupt_index else word
        for i, word in enumerate(tokens)
    )


@pytest.fixture(scope="module")
def model(scattered) -> QualityModel:
    rng = random.Random(1)
    sizes = [rng.randrange(1, 12) for _ in range(240)]
    docs = [
        (doc_id, document(doc_id, size, None if doc_id % 3 else rng.randrange(size)))
        for doc_id, size in enumerate(sizes)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in docs]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 1), (999, 0), (500, 1)]
    edge_case_docs = [docs[0], (None, "x"), (500, None)]
    return fit_quality_model(
        scattered(docs + edge_case_docs),
        scattered(labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(5, rng).items()
    }
    instances = rng.normal(size=(8, 5))
    sizes = np.array([3, 1, 4])
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss(overrides: dict) -> float:
        return -np.log(
            np.abs(1 - labels - forward(weights | overrides, instances, sizes).score)
        ).mean()

    for name, gradient in compute_gradients(weights, instances, sizes, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b", "b", None, "a b a b", document(1, 3, 1), "b b"]
    unbatched_features = [
        extract_passage_features(pa.array([text], pa.string()), 64)[0] for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts), 64)[0], np.vstack(unbatched_features)
    )


def test_attention_locates_corrupt_passage_in_unseen_documents(model, scattered):
    cases = {
        1000 + size: (size, size - 1 if size % 2 else None)
        for size in [*range(1, 20), 60, 61]
    }
    for row in score_quality(
        scattered(
            [(doc_id, document(doc_id, *case)) for doc_id, case in cases.items()]
        ),
        model,
    ).collect():
        size, corrupt_index = cases[row.doc_id]
        assert (row.predicted, len(row.attention), sum(row.attention)) == (
            corrupt_index is None,
            size,
            pytest.approx(1),
        )
        assert corrupt_index in (None, np.argmax(row.attention))


def test_edge_cases(model, table):
    rows = [
        (1, None),
        (None, ""),
        (2, " \n"),
        (2, " \n"),
        (3, document(3, 3000, None)),
        (4, "x" * 700_000),
    ]
    docs_df = table(rows, DOCS_SCHEMA).selectExpr(
        "*", "'x' AS score", "'y' AS attention", "'z' AS label"
    )
    scored_rows = sorted(
        score_quality(docs_df, model).collect(), key=lambda row: row.doc_id or 0
    )
    assert [len(row.attention) for row in scored_rows] == [1, 1, 1, 1, 3000, 1]
    assert len({row.score for row in scored_rows[:4]}) == 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) and row.label == "z"
        for row in scored_rows
    )
    assert score_quality(table([], DOCS_SCHEMA), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_empty_or_single_class_labels_give_constant_score(table, labels, score):
    docs_df = table([(1, "a b"), (2, None)], DOCS_SCHEMA)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, table(labels, LABELS_SCHEMA))
    )
    assert_rows_equal(scored_df.select("score"), [(score,), (score,)])
