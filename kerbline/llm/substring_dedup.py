"""Substring deduplication: remove repeated word sequences using recompression.

1. Recompress all texts to assign each window an anchor, a high-level symbol shared by all identical windows. The
   windows around one anchor occurrence form a segment, so a task emits only about one row per six words.
2. Sort the segments by anchor. A segment with a unique anchor contains no duplicates. A segment with the same
   anchor and content hash (the `name` column) as an earlier one is a duplicate in full.
3. The remaining segments share an anchor but differ in content, as happens at the boundaries of a duplicate. Only
   their windows are hashed individually and compared with their earliest occurrence.

The sort uses range partitioning on a key that includes the position, so frequent anchors do not cause skew.
Word sequences are considered equal if both their 64-bit anchors and their 64-bit content hashes match.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, struct

from kerbline.llm.arrays import (
    run_start_mask,
    chunk_slices,
    group_indices_from_sizes,
    ranges,
    run_start_indices,
    split_texts_by_size,
    split_text_batches,
)
from kerbline.llm.frames import (
    column,
    total_span_length,
    merge_spans,
    empty_spans,
    deduplicate_by_id,
    select_texts,
    join_results,
)
from kerbline.llm.recompression import find_anchors, hash_sequences
from kerbline.llm.words import WHITESPACE_WORD_PATTERN, WordBatch, build_word_table
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, stores_result
from kerbline.session import session_defaults

_WORD_TABLE = build_word_table(WHITESPACE_WORD_PATTERN)
_SEGMENT_SCHEMA = "anchor long, name long, id long, start int, end int"

# Each step shuffles roughly the size of the corpus, so delete its shuffle files once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def dedup_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 20,
    anchor_bytes: int = 16,
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs under a lower id or earlier in the same text.

    Rewrites the text and adds `removed_words` (zero-based word index spans, end exclusive) and `n_removed_words`.
    Words are split on ASCII whitespace and compared exactly; a word is removed with its trailing whitespace.
    Duplicates are detected in the original input, not in the rewritten text. `anchor_bytes` affects only
    performance: longer anchors produce more segments but fewer coincidental anchor matches.

    Null and empty texts and texts shorter than a window are unchanged. Texts are never truncated. Empty input
    returns no rows. See `kerbline.llm.frames` for the handling of null or duplicate ids and column name conflicts.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    docs = deduplicate_by_id(docs, id_col)
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicate_spans = _repeats(
            select_texts(docs, id_col, text_col), window_words, anchor_bytes
        )
    docs_with_spans = join_results(
        docs, id_col, duplicate_spans, removed_words=empty_spans()
    )
    deduplicated_text = arrow_udf(_remove_spans, "string")(
        column(text_col).cast("string"), "removed_words"
    )
    return docs_with_spans.withColumns(
        {
            text_col: deduplicated_text,
            "n_removed_words": total_span_length("removed_words"),
        }
    )


@stores_result
def _repeats(texts: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    candidates = _find_candidate_segments(texts, width, anchor_bytes)
    unresolved_segments = (
        candidates.filter("NOT is_repeat")
        .groupBy("id")
        .agg(collect_list(struct("anchor", "start", "end")))
    )
    texts_with_segments = texts.join(
        unresolved_segments.toDF("id", "stretches").hint("shuffle_hash"), "id"
    )
    windows = materialize(
        texts_with_segments.mapInArrow(
            partial(_hash_windows, width=width), _SEGMENT_SCHEMA
        )
    )

    join_keys = ["anchor", "name"]
    duplicate_keys = materialize(
        windows.groupBy(*join_keys).count().filter("count > 1").drop("count")
    )
    windows = materialize(
        skew_join(windows, duplicate_keys, join_keys, left_id=["id", "start"])
    )
    first_occurrences = materialize(
        windows.groupBy(*join_keys).agg(F.min(struct("id", "start")).alias("earliest"))
    )
    duplicate_windows = skew_join(
        windows, first_occurrences, join_keys, left_id=["id", "start"]
    ).filter("struct(id, start) != earliest")

    spans = (
        candidates.filter("is_repeat")
        .select("id", "start", "end")
        .union(duplicate_windows.select("id", "start", "end"))
    )
    return merge_spans(spans, "removed_words")


@stores_result
def _find_candidate_segments(
    texts: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments that may contain a duplicate window. `is_repeat` flags known full duplicates."""
    hash_segments = partial(_hash_segments, width=width, anchor_bytes=anchor_bytes)
    segments = materialize(texts.mapInArrow(hash_segments, _SEGMENT_SCHEMA))
    sort_keys = ["anchor", "name", "id", "start"]
    sorted_segments = segments.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_segments.mapInArrow(
        _compare_adjacent_segments, f"{_SEGMENT_SCHEMA}, is_repeat boolean"
    )


def _hash_segments(
    batches: Iterable[pa.RecordBatch], width: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = WordBatch(batch["text"], _WORD_TABLE)
        symbols = words.names()
        weights = words.ends - words.starts
        all_starts = ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0))
        for window_starts in (
            all_starts[chunk] for chunk in chunk_slices(len(all_starts))
        ):
            word_slice = slice(window_starts[0], window_starts[-1] + width)
            anchor_hashes, occurrence_ids = find_anchors(
                symbols[word_slice],
                weights[word_slice],
                window_starts - word_slice.start,
                width,
                anchor_bytes,
            )
            sort_order = np.argsort(occurrence_ids, kind="stable")
            group_starts = run_start_indices(occurrence_ids[sort_order])
            first = sort_order[group_starts]
            last = np.maximum.reduceat(sort_order, group_starts)
            anchors = anchor_hashes[first].view(np.int64)
            yield _build_segment_batch(
                batch["id"],
                words,
                symbols,
                anchors,
                window_starts[first],
                window_starts[last] + width,
            )


def _hash_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = WordBatch(batch["text"], _WORD_TABLE)
        anchors, starts, ends = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        text_offsets = words.bounds[
            group_indices_from_sizes(batch["stretches"].value_lengths().to_numpy())
        ]
        window_counts = ends - starts - width + 1
        window_starts = ranges(text_offsets + starts, window_counts)
        yield _build_segment_batch(
            batch["id"],
            words,
            words.names(),
            np.repeat(anchors, window_counts),
            window_starts,
            window_starts + width,
        )


def _build_segment_batch(
    ids: pa.Array,
    words: WordBatch,
    symbols: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    text_indices = words.text_of(starts)
    return pa.record_batch(
        {
            "anchor": anchors,
            "name": hash_sequences(symbols, starts, ends).view(np.int64),
            "id": ids.take(text_indices),
            "start": (starts - words.bounds[text_indices]).astype(np.int32),
            "end": (ends - words.bounds[text_indices]).astype(np.int32),
        }
    )


def _compare_adjacent_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates among sorted segments, keeping first occurrences only if their anchor has other variants.

    The first and last anchors of a batch may continue in another batch, so they are assumed to have variants.
    """
    for batch in filter(len, batches):
        is_new_anchor = run_start_mask(batch["anchor"].to_numpy())
        is_first = is_new_anchor | run_start_mask(batch["name"].to_numpy())
        anchor_indices = np.cumsum(is_new_anchor) - 1
        has_variants = np.bincount(anchor_indices[is_first]) > 1
        has_variants[[0, -1]] = True
        yield batch.append_column("is_repeat", pa.array(~is_first)).filter(
            ~is_first | has_variants[anchor_indices]
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = pc.greater(spans.value_lengths(), 0).fill_null(False)
    affected_texts = texts.filter(has_spans)
    affected_spans = spans.filter(has_spans)
    rewritten_texts = []
    for chunk in split_texts_by_size(affected_texts):
        words = WordBatch(affected_texts[chunk], _WORD_TABLE)
        for index, (text, text_spans) in enumerate(
            zip(words.texts, affected_spans[chunk].to_pylist())
        ):
            word_starts = (
                words.starts[words.bounds[index] : words.bounds[index + 1]]
                - words.origins[index]
            )
            byte_offsets = np.append(word_starts, len(text))[
                [word_index for span in text_spans for word_index in span.values()]
            ]
            boundaries = [0, *byte_offsets.tolist(), len(text)]
            rewritten_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
    return pc.replace_with_mask(
        texts,
        has_spans,
        pa.array(rewritten_texts, pa.binary()).view(pa.string()).cast(texts.type),
    )
