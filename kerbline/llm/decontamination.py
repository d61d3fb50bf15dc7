"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

Each window of a benchmark item is a set of positional shingles. A document span that contains `needed` of its `n`
shingles must contain at least one of any `n - needed + 1` of them, so only that many, the rarest in the corpus, are
joined. Candidates are dropped if the window would extend past the document, and the rest are verified word by word.

The corpus is scanned twice and full texts are never shuffled. Tasks prefilter shingles with a bounded-size Bloom
filter, and the subsequent joins are distributed, so the benchmark does not need to fit in memory.
"""

import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    translate,
)

from kerbline.functions import prevent_filter_pushdown
from kerbline.llm.arrays import hash_combine, ranges, split_text_batches
from kerbline.llm.frames import (
    column,
    total_span_length,
    merge_spans,
    empty_spans,
    deduplicate_by_id,
    select_texts,
    join_results,
)
from kerbline.llm.name_filter import BlockedBloomFilter
from kerbline.llm.words import ALPHANUMERIC_WORD_PATTERN, WordBatch, build_word_table
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, stores_result

_WORD_TABLE = build_word_table(ALPHANUMERIC_WORD_PATTERN, lower=True)
_SHINGLE_MATCH_SCHEMA = "struct<shingle: long, place: long, around: string>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Flag the word spans in each document that match a window of a benchmark item.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length that has at least the fraction `containment` of its shingles at the same offsets; 1 requires
    identical words. Words are runs of digits, letters and non-ASCII characters, with only A to Z lowercased.

    Adds `n_words`, `hits` (zero-based word spans, end exclusive), `n_hit`, `item_ids` (sorted strings) and
    `contaminated`. Null and empty texts have no words, and long texts are never truncated. Duplicate items count once;
    an item with a null id produces hits but is omitted from `item_ids`. Empty `items` yields no hits, and empty `docs`
    yields no rows. See `kerbline.llm.frames` for handling of null or duplicate document ids and column name conflicts.
    """
    if not 1 <= shingle_words <= window_words or not 0 < containment <= 1:
        raise ValueError(
            "shingle_words must lie between 1 and window_words, and containment above 0 and up to 1"
        )
    docs = deduplicate_by_id(docs, id_col)
    items = items.select(
        *(column(name).cast("string") for name in (item_id_col, item_text_col))
    ).toDF("item", "text")
    results = _find_contaminated_spans(
        select_texts(docs, id_col, text_col),
        items,
        window_words,
        shingle_words,
        containment,
    )
    return join_results(docs, id_col, results)


@stores_result
def _find_contaminated_spans(
    texts: DataFrame,
    items: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    item_windows = materialize(_build_item_windows(items, window_words))
    windows = item_windows.select("text", "length").distinct()
    widths = {
        row[0]
        for row in item_windows.selectExpr(f"least(length, {shingle_words})")
        .distinct()
        .collect()
    }
    prefixes = materialize(
        _select_prefix_shingles(windows, texts, widths, shingle_words, containment)
    )

    reach = window_words - shingle_words
    probe_fn = partial(
        _probe_documents,
        wanted=BlockedBloomFilter(prefixes, "shingle"),
        widths=widths,
        reach=reach,
    )
    probed_docs = materialize(
        texts.mapInArrow(
            probe_fn, f"id long, n_words long, found array<{_SHINGLE_MATCH_SCHEMA}>"
        )
    )
    shingle_matches = probed_docs.select("id", "n_words", inline("found"))
    candidates = (
        skew_join(
            shingle_matches,
            prefixes,
            ["shingle"],
            left_id=["id", "place"],
            right_id=["text"],
        )
        .selectExpr("*", "place - offset AS start", "place - offset + length AS end")
        .filter("length <= n_words AND start >= 0 AND end <= n_words")
    )
    hits = materialize(
        _verify_candidates(candidates, reach).select("id", "start", "end", "text")
    )

    hits_with_items = skew_join(
        hits, item_windows, ["text"], left_id=["id"], right_id=["item"]
    )
    item_ids = hits_with_items.groupBy("id").agg(
        sort_array(collect_set("item")).alias("item_ids")
    )
    return (
        probed_docs.select("id", "n_words")
        .join(merge_spans(hits, "hits").join(item_ids, "id"), "id", "left")
        .withColumns(
            {
                "hits": coalesce("hits", empty_spans()),
                "item_ids": coalesce("item_ids", array()),
            }
        )
        .withColumns(
            {"n_hit": total_span_length("hits"), "contaminated": size("hits") > 0}
        )
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each `item`, with their space-joined `text` and `length` in words."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercase_text, lit(ALPHANUMERIC_WORD_PATTERN), 0)
    starts_expr = f"sequence(1, greatest(size(words) - {window_words - 1}, 1))"
    return (
        items.select("item", prevent_filter_pushdown(words).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "item",
            f"explode(transform({starts_expr}, start -> slice(words, start, {window_words}))) AS words",
        )
        .selectExpr("item", "array_join(words, ' ') AS text", "size(words) AS length")
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame,
    texts: DataFrame,
    widths: set[int],
    shingle_words: int,
    containment: float,
) -> DataFrame:
    """Return each window's rarest shingles and their `offset`. Any match must contain at least one of them."""
    extract_fn = partial(
        _extract_window_shingles, widths=widths, shingle_words=shingle_words
    )
    shingles = materialize(
        windows.mapInArrow(
            extract_fn, "text string, length int, shingle long, offset long"
        )
    )
    count_fn = partial(
        _count_shingles, wanted=BlockedBloomFilter(shingles, "shingle"), widths=widths
    )
    corpus_counts = texts.select("text").mapInArrow(
        count_fn, "shingle long, times long"
    )
    # Count occurrences in the windows too, so that template phrases shared by many items are deprioritized.
    frequencies = (
        corpus_counts.union(shingles.selectExpr("shingle", "1L"))
        .groupBy("shingle")
        .agg(F.sum("times"))
    )
    rarity_rank = row_number().over(
        Window.partitionBy("text").orderBy("frequency", "shingle", "offset")
    )
    return (
        skew_join(
            shingles,
            materialize(frequencies.toDF("shingle", "frequency")),
            ["shingle"],
            left_id=["text"],
        )
        .withColumn("width", least("length", lit(shingle_words)))
        .withColumn("size", expr("length - width + 1"))
        .withColumns(
            {
                "needed": ceil(F.round(col("size") * containment, 9)),
                "rarity": rarity_rank,
            }
        )
        .filter("rarity <= size - needed + 1")
        .select("shingle", "offset", "text", "length", "width", "needed")
    )


def _verify_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Keep candidates that match at least `needed` shingles of their window, comparing text rather than hashes."""
    span_expr = f"slice(split(around, ' '), least(place, {reach}) - offset + 1, length)"
    matches_expr = "filter(sequence(1, length - width + 1), i -> slice(stretch, i, width) = slice(window, i, width))"
    aligned = candidates.withColumns(
        {"stretch": expr(span_expr), "window": split("text", " ")}
    )
    return aligned.filter(f"IF(start < 0, false, size({matches_expr}) >= needed)")


def _hash_shingles(
    words: WordBatch, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of the shingles starting at each word. Shingles may cross text boundaries."""
    hashes = word_hashes = words.names()
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            hashes = hash_combine(hashes[:-1], word_hashes[width - 1 :])
        if width in widths:
            yield width, hashes


def _extract_window_shingles(
    batches: Iterable[pa.RecordBatch], widths: set[int], shingle_words: int
) -> Iterator:
    for batch in split_text_batches(batches):
        words = WordBatch(batch["text"], _WORD_TABLE)
        for width, hashes in _hash_shingles(words, widths):
            shingle_counts = np.where(
                np.minimum(words.counts, shingle_words) == width,
                words.counts - width + 1,
                0,
            )
            starts = ranges(words.bounds[:-1], shingle_counts)
            rows = batch.take(words.text_of(starts)).append_column(
                "shingle", pa.array(hashes[starts].view(np.int64))
            )
            yield rows.append_column("offset", pa.array(ranges(0, shingle_counts)))


def _find_shingle_matches(
    words: WordBatch, wanted: BlockedBloomFilter, widths: set[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of the shingles that pass the Bloom filter, sorted by position."""
    matches = [np.empty((2, 0), np.int64)]
    for width, hashes in _hash_shingles(words, widths):
        starts = wanted.matches(hashes)
        starts = starts[starts + width <= words.bounds[words.text_of(starts) + 1]]
        matches.append(np.stack([starts, hashes[starts].view(np.int64)]))
    starts, hashes = np.hstack(matches)
    order = np.argsort(starts, kind="stable")
    return starts[order], hashes[order]


def _count_shingles(
    batches: Iterable[pa.RecordBatch], wanted: BlockedBloomFilter, widths: set[int]
) -> Iterator:
    for batch in split_text_batches(batches):
        hashes, counts = np.unique(
            _find_shingle_matches(
                WordBatch(batch["text"], _WORD_TABLE), wanted, widths
            )[1],
            return_counts=True,
        )
        yield pa.record_batch({"shingle": hashes, "times": counts})


def _probe_documents(
    batches: Iterable[pa.RecordBatch],
    wanted: BlockedBloomFilter,
    widths: set[int],
    reach: int,
) -> Iterator:
    """Yield each document's shingles that pass the Bloom filter, with enough context for any enclosing window."""
    for batch in split_text_batches(batches):
        words = WordBatch(batch["text"], _WORD_TABLE)
        starts, hashes = _find_shingle_matches(words, wanted, widths)
        doc_idx = words.text_of(starts)
        first_word = np.maximum(starts - reach, words.bounds[doc_idx])
        last_word = (
            np.minimum(
                starts + max(widths, default=0) + reach, words.bounds[doc_idx + 1]
            )
            - 1
        )
        contexts = [
            b" ".join(words.data[a:b].split())
            for a, b in zip(words.starts[first_word], words.ends[last_word])
        ]
        matches = pa.StructArray.from_arrays(
            [
                hashes,
                starts - words.bounds[doc_idx],
                pa.array(contexts, pa.binary()).view(pa.string()),
            ],
            ["shingle", "place", "around"],
        )
        matches_per_doc = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), matches
        )
        yield pa.record_batch(
            {"id": batch["id"], "n_words": words.counts, "found": matches_per_doc}
        )
