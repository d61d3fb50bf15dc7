"""Language identification for monolingual and mixed-language texts.

A word's script determines its candidate languages, and its character n-grams score it against each candidate.
Viterbi decoding then labels all words of a text jointly, applying a penalty for each language switch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, make_valid_utf8, struct

from kerbline.llm.arrays import (
    SLICE_BYTES,
    run_start_mask,
    chunk_slices,
    group_indices_from_sizes,
    split_texts_by_size,
    split_text_batches,
)
from kerbline.llm.frames import column
from kerbline.llm.letters import (
    NGRAMS_PER_LETTER,
    NUM_SCRIPTS,
    LetterBatch,
    build_script_table,
)
from kerbline.operators.staging import repartition_if_small

UNDETERMINED_LANGUAGE = "und"

# Cap on the number of n-gram weights (32 MB). More languages means fewer hash buckets per language.
_MAX_WEIGHTS = 1 << 23
_MAX_GRAM_BITS = 17
# A language is a candidate for a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the pooled (all-language) distribution in each language's n-gram probabilities.
_SMOOTHING_WEIGHT = 0.02
# Overlapping n-grams count the same evidence roughly this many times.
_OVERCOUNT_FACTOR = 2 * NGRAMS_PER_LETTER
# Budget for one decoding batch, measured as text bytes times the number of languages.
_DECODE_BUDGET_BYTES = 1 << 25

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log scores per (language, hashed n-gram), and a mask per (script, language): 0 for candidates, else -inf."""

    languages: list[str]
    gram_scores: np.ndarray
    script_scores: np.ndarray
    script_of: np.ndarray

    def word_scores(self, letters: LetterBatch) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        scores = self.script_scores[letters.scripts]
        for word_slice in chunk_slices(len(scores)):
            word_lengths = letters.ends[word_slice] - letters.starts[word_slice]
            ngram_hashes = list(
                letters.grams(word_slice, self.gram_scores.shape[1].bit_length() - 1)
            )
            for lang_idx in np.flatnonzero(
                (self.script_scores[np.unique(letters.scripts[word_slice])] == 0).any(
                    axis=0
                )
            ):
                letter_scores = sum(
                    self.gram_scores[lang_idx].take(hashes) for hashes in ngram_hashes
                )
                scores[word_slice, lang_idx] += np.add.reduceat(
                    letter_scores, np.cumsum(word_lengths) - word_lengths
                )
        return scores


def fit_language_model(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model by counting the scripts and n-grams of labelled texts, in one pass that shuffles only counts.

    Languages whose texts contain no letters are dropped. Empty input produces a model with no languages.
    """
    labelled_df = docs.select(
        *(column(name).cast("string") for name in (lang_col, text_col))
    ).toDF("lang", "text")
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in labelled_df.select("lang").distinct().collect()
    )
    hash_bits = min(
        max(_MAX_WEIGHTS // max(len(languages), 1), 2).bit_length() - 1, _MAX_GRAM_BITS
    )
    num_features = NUM_SCRIPTS + (1 << hash_bits)
    script_table = build_script_table()

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * num_features, np.int64)
        for batch in split_text_batches(batches):
            letters = LetterBatch(batch["text"], script_table)
            word_lengths = letters.ends - letters.starts
            lang_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            row_offsets = np.repeat(lang_indices * num_features, letters.counts)
            np.add.at(counts, row_offsets + letters.scripts, word_lengths)
            for word_slice in chunk_slices(len(word_lengths)):
                ngram_offsets = np.repeat(
                    row_offsets[word_slice] + NUM_SCRIPTS, word_lengths[word_slice]
                )
                for hashes in letters.grams(word_slice, hash_bits):
                    np.add.at(counts, ngram_offsets + hashes, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts_df = (
        repartition_if_small(labelled_df)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(count_features, "cell long, times long")
    )
    flat_indices, totals = (
        partial_counts_df.groupBy("cell").sum("times").toArrow().columns
    )
    counts = np.zeros((len(languages), num_features), np.float32)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    has_letters = counts.any(axis=1)
    fitted_languages = [
        language for language, keep in zip(languages, has_letters) if keep
    ]
    script_probs, ngram_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[has_letters], [NUM_SCRIPTS])
    )

    pooled_probs = ngram_probs.sum(axis=0) / max(len(fitted_languages), 1) + 1e-9
    gram_scores = (
        np.log((1 - _SMOOTHING_WEIGHT) * ngram_probs / pooled_probs + _SMOOTHING_WEIGHT)
        / _OVERCOUNT_FACTOR
    )
    is_candidate = script_probs.T >= _MIN_SCRIPT_SHARE
    is_candidate[~is_candidate.any(axis=1)] = True
    return LanguageModel(
        fitted_languages,
        gram_scores,
        np.where(is_candidate, 0, -np.inf).astype(np.float32),
        script_table,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add `spans` (`start` and `end` in code points, and `lang`), `lang_pred` and `score`.

    `lang_pred` is the language covering the most letters, with ties broken by code point order. `score` is its
    fraction of the letters multiplied by the model's confidence, from 0 to 1. Null texts and texts without letters
    get `und`, 0 and no spans, as do all texts if the model has no languages. If no language in the model uses a
    script, every language is a candidate for it.

    Texts are never truncated. Rows are processed independently of each other and of their ids, and empty input
    produces empty output. Other columns pass through; existing columns with an output column's name are overwritten.
    """
    max_batch_bytes = max(
        _DECODE_BUDGET_BYTES // max(len(model.languages), 4), SLICE_BYTES // 8
    )

    @arrow_udf(_RESULT_SCHEMA)
    def identify_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(texts[chunk], model, switch_penalty)
                for chunk in split_texts_by_size(texts, max_batch_bytes)
            ]
        )

    text = make_valid_utf8(column(text_col).cast("string"))
    default_result = struct(lit(UNDETERMINED_LANGUAGE), lit(0.0), array()).cast(
        f"struct<{_RESULT_SCHEMA}>"
    )
    predictions_df = repartition_if_small(docs).withColumn(
        "spans", identify_udf(text) if model.languages else default_result
    )
    return predictions_df.withColumns(
        {name: col("spans")[name] for name in ("lang_pred", "score", "spans")}
    )


def viterbi_decode(
    scores: np.ndarray, seq_lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximize each sequence's total score, less `switch_penalty` per label change.

    `scores` holds the concatenated sequences, whose row counts are given by `seq_lengths`. They are decoded as one
    batch, sorted longest first, so the number of steps equals the length of the longest sequence.
    """
    order = np.argsort(-seq_lengths, kind="stable")
    active_counts = np.searchsorted(
        -seq_lengths[order], -np.arange(seq_lengths.max(initial=0))
    )
    step_starts = np.cumsum(active_counts) - active_counts
    step_indices = group_indices_from_sizes(active_counts)
    row_indices = (np.cumsum(seq_lengths) - seq_lengths)[order][
        np.arange(len(step_indices)) - step_starts[step_indices]
    ] + step_indices
    steps = list(zip(step_starts.tolist(), active_counts.tolist()))

    # For each label and row: the score of the best path ending in that label, relative to the best path overall.
    relative_scores = np.ascontiguousarray(scores[row_indices].T)
    prev_scores = np.zeros((scores.shape[1], len(seq_lengths)), scores.dtype)
    for start, size in steps:
        step_scores = relative_scores[:, start : start + size]
        step_scores += np.maximum(prev_scores[:, :size], -switch_penalty)
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores

    labels = relative_scores.argmax(axis=0)
    positions = np.arange(len(row_indices))
    next_labels = labels[:0]
    for start, size in reversed(steps):
        continuing = slice(start, start + len(next_labels))
        np.copyto(
            labels[continuing],
            next_labels,
            where=relative_scores[next_labels, positions[continuing]]
            >= -switch_penalty,
        )
        next_labels = labels[start : start + size]
    path = np.empty_like(labels)
    path[row_indices] = labels
    return path


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    parts = []
    for chunk in split_texts_by_size(texts):
        letters = LetterBatch(texts[chunk], model.script_of)
        text_offsets = letters.origins[group_indices_from_sizes(letters.counts)]
        parts.append(
            (
                model.word_scores(letters),
                letters.counts,
                letters.starts - text_offsets,
                letters.ends - text_offsets,
            )
        )
    scores, word_counts, starts, ends = map(np.concatenate, zip(*parts))
    path = viterbi_decode(scores, word_counts, switch_penalty)
    text_indices = group_indices_from_sizes(word_counts)
    num_languages = len(model.languages)

    letter_counts = np.bincount(
        text_indices * num_languages + path, ends - starts, len(texts) * num_languages
    ).reshape(-1, num_languages)
    top_lang = letter_counts.argmax(axis=1)
    is_top_lang = path == top_lang[text_indices]
    logits = np.array(
        [
            np.bincount(text_indices[is_top_lang], lang_scores, len(texts))
            for lang_scores in scores[is_top_lang].T
        ],
        float,
    )
    likelihoods = np.exp(logits - logits.max(axis=0))
    confidence = likelihoods[top_lang, np.arange(len(texts))] / likelihoods.sum(axis=0)
    score = (
        confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1)
    )

    lang_names = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    first_words = np.flatnonzero(run_start_mask(text_indices) | run_start_mask(path))
    last_words = first_words + np.diff(first_words, append=len(path)) - 1
    spans = pa.StructArray.from_arrays(
        [starts[first_words], ends[last_words], lang_names.take(path[first_words])],
        ["start", "end", "lang"],
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(text_indices[first_words], np.arange(len(texts) + 1)), spans
    )
    predictions = lang_names.take(np.where(word_counts > 0, top_lang, num_languages))
    return pa.StructArray.from_arrays(
        [predictions, score, spans], ["lang_pred", "score", "spans"]
    )
