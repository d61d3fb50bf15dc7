"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from kerbline.functions import ColumnOrName
from kerbline.llm.arrays import group_indices_from_sizes, split_texts_by_size
from kerbline.llm.frames import deduplicate_by_id, select_texts, join_results
from kerbline.llm.gray_index import find_spanning_edges
from kerbline.llm.words import to_utf8_bytes
from kerbline.operators.graph import connected_components
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, stores_result

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def dedup_simhash(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int | None = None,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Adds `fingerprint` (see `simhash`), `component_id` (the lowest id in the component) and `kept` (whether the
    document has that id). The search is exact, so no link is missed. Each distinct fingerprint is indexed once,
    regardless of how many documents share it.

    Null, empty and blank texts have a fingerprint of zero and are linked like any other text. Texts are never
    truncated. Empty input returns no rows. See `kerbline.llm.frames` for the handling of null or duplicate ids
    and column name conflicts.
    """
    docs = deduplicate_by_id(docs, id_col)
    prints = select_texts(docs, id_col, text_col).select(
        "id", simhash("text", shingle_words).alias("fingerprint")
    )
    return join_results(
        docs, id_col, group_fingerprints(prints, max_distance, block_size)
    )


@stores_result
def group_fingerprints(
    prints: DataFrame, max_distance: int, block_size: int | None = None
) -> DataFrame:
    """Add `component_id` and `kept` to a DataFrame with a unique `id` and a `fingerprint` column."""
    prints = materialize(prints)
    components = connected_components(
        find_spanning_edges(prints, max_distance, block_size)
    )
    components = materialize(components.selectExpr("node AS fingerprint", "component"))
    joined = skew_join(prints, components, ["fingerprint"], "left", left_id=["id"])
    with_component = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = materialize(
        with_component.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    labelled = skew_join(with_component, component_ids, ["component"], left_id=["id"])
    return labelled.selectExpr(
        "id", "fingerprint", "component_id", "id = component_id AS kept"
    )


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes (seed 42).

    Text is split on ASCII whitespace, and A to Z are lowercased. A shingle is `shingle_words` consecutive words
    joined by spaces, or all the words of a shorter text. Repeated shingles count once per occurrence.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        result = np.zeros(len(texts), np.int64)
        for chunk in split_texts_by_size(texts):
            result[chunk] = _majority_bits(
                [
                    _hash_shingles(text, shingle_words)
                    for text in to_utf8_bytes(texts[chunk])
                ]
            )
        return pa.array(result)

    return fingerprints(text)


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, counting bits from a histogram of each of the eight bytes."""
    hash_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = group_indices_from_sizes(hash_counts) * 256
    bit_counts = [
        np.bincount(
            bin_offsets + byte_values, minlength=256 * len(hash_counts)
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > hash_counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
