"""Queries that run each corpus operator on a full table in a data directory and summarize it as counts and digests.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    size,
    when,
)

from kerbline.llm.decontamination import find_contamination
from kerbline.llm.embedding_dedup import dedup_embeddings
from kerbline.llm.language_id import fit_language_model, identify_languages
from kerbline.llm.line_dedup import dedup_lines
from kerbline.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from kerbline.llm.public_formats import generate_public_examples
from kerbline.llm.quality import QualityModel, fit_quality_model, score_quality
from kerbline.llm.simhash_dedup import dedup_simhash
from kerbline.llm.substring_dedup import dedup_substrings
from kerbline.llm.warc import read_warc, write_warc
from kerbline.llm.words import WHITESPACE_WORD_PATTERN
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, repartition_if_small
from kerbline.sources.files import resolve_output_folder
from kerbline.sources.tables import read_table, read_tables

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

# Holdout splits excluded from training, as (number of folds, held-out fold).
QUALITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (5, 0)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at cosine similarity >= 0.93."""
    components_df = dedup_embeddings(
        read_table(spark, data_dir, "embeddings"), group_col="label", threshold=0.93
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of over two lines or over 50 words, and return each document's text and removed spans."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"), min_lines=3)
    return deduped_df.select("doc_id", "n_removed_lines", "removed_lines", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word windows shared with benchmark items, with a digest of the item ids."""
    contamination_df = find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark"), window_words=10
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(array_size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate 20-word windows, with a digest of the remaining words."""
    deduped_df = dedup_substrings(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    remaining_words = regexp_extract_all(
        coalesce("text", lit("")), lit(WHITESPACE_WORD_PATTERN), 0
    )
    return deduped_df.withColumn("kept", remaining_words).selectExpr(
        "doc_id",
        "size(kept) + zeroifnull(n_removed_words) AS n_words",
        "zeroifnull(n_removed_words) AS n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    components_df = dedup_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is at least 0.7. A quarter of the labels are held out."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    scored_df = score_quality(docs, train_quality_model(docs, labels), threshold=0.7)
    return scored_df.select(
        "doc_id", _is_holdout(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, upsampling each source at most 3x."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        repartition_if_small(docs, "doc_id").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mixed_df = mix_sources(
        sizes_df,
        assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        share=1.0,
        max_repeats=3,
    )
    return mixed_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language and number of language spans. A fifth of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_holdout(*LANGUAGE_HOLDOUT)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to `output` as WARC, read them back, and return their payload size, digest and revisit target."""
    output_dir = resolve_output_folder(spark, output)
    write_warc(read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    records_df = materialize(
        read_warc(spark, output_dir).selectExpr(
            "page_id",
            "record_type",
            "coalesce(refers_to_record, record_id) AS stored_in",
            "bigint(length(payload)) AS payload_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
        )
    )
    responses_df = (
        records_df.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "holder")
    )
    pages_df = records_df.select("page_id", "record_type", "stored_in")
    resolved_df = skew_join(pages_df, responses_df, ["stored_in"], left_id=["page_id"])
    refers_to = when(col("record_type") == "revisit", col("holder")).alias("refers_to")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the labelled documents outside the holdout fold."""
    return fit_quality_model(docs, labels.filter(~_is_holdout(*QUALITY_HOLDOUT)))


def _is_holdout(num_folds: int, holdout_fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == holdout_fold
