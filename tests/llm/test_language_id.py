import random
from itertools import product

import numpy as np
import pytest

from kerbline.llm.language_id import (
    LanguageModel,
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from tests.llm.samples import DOCS_SCHEMA
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "text string, lang string"

# Syllables for synthetic languages. The first two use the same letters.
SYLLABLES = {
    "ka": "ka lo mi ta ne",
    "ak": "ak ol im at en",
    "cy": "да не то жи ру",
    "ha": "山 水 火 木 金",
}


def generate_text(lang: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(scattered) -> LanguageModel:
    rows = [
        (generate_text(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return fit_language_model(
        scattered(
            [*rows, rows[0], ("abc", None), (None, "ka"), ("123", "digits")],
            LABELLED_SCHEMA,
        )
    )


def test_viterbi_path_score_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 7, 60)
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf
    split_indices = np.cumsum(lengths)[:-1]
    for rows, path in zip(
        np.split(scores, split_indices),
        np.split(viterbi_decode(scores, lengths, 1.5), split_indices),
    ):
        path_scores = {
            labels: sum(row[label] for row, label in zip(rows, labels))
            - 1.5 * np.count_nonzero(np.diff(labels))
            for labels in product(range(3), repeat=len(rows))
        }
        assert path_scores[tuple(path)] == pytest.approx(max(path_scores.values()))


def test_predicts_language_of_unseen_texts(model, scattered):
    rows = [
        (generate_text(lang, 3, seed).upper(), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = identify_languages(scattered(rows, LABELLED_SCHEMA), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_segments_mixed_text_by_language_ignoring_single_word_switch(model, table):
    segments = [
        f"İ {generate_text('ka', 20, 1)} akol {generate_text('ka', 20, 2)}",
        generate_text("ak", 12, 3),
        "да",
        generate_text("ka", 8, 4),
    ]
    text = "😀 " + ", ".join(segments) + "!"
    row = identify_languages(table([(1, text)], DOCS_SCHEMA), model).first()
    assert [(text[start:end], lang) for start, end, lang in row.spans] == list(
        zip(segments, ["ka", "ak", "cy", "ka"])
    )
    assert row.lang_pred == "ka" and 0.7 < row.score < 0.9


def test_edge_cases(model, table):
    long_text = f"{generate_text('ka', 60_000, 1)} {generate_text('cy', 80_000, 1)}"
    cases = [
        (1, None, "und", 0),
        (None, "", "und", 0),
        (2, "12 ½ -", "und", 0),
        (3, long_text, "cy", 2),
        (4, "ᚠᚢ", "ak", 1),
    ]
    docs_df = table([*cases, cases[0]], DOCS_SCHEMA).selectExpr(
        "*", "'x' AS score", "'y' AS spans"
    )
    result = identify_languages(docs_df, model).selectExpr(
        "doc_id", "lang_pred", "size(spans)", "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, lang, num_spans, True)
            for doc_id, _, lang, num_spans in [*cases, cases[0]]
        ],
    )
    assert_rows_equal(
        identify_languages(table(cases[:1], DOCS_SCHEMA), model).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )


def test_empty_input(model, table):
    assert identify_languages(table([], DOCS_SCHEMA), model).collect() == []
    untrained_result = identify_languages(
        table([(1, "abc")], DOCS_SCHEMA), fit_language_model(table([], LABELLED_SCHEMA))
    )
    assert_rows_equal(
        untrained_result.select("lang_pred", "score", "spans"), [("und", 0.0, [])]
    )
