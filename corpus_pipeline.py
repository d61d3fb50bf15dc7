"""From raw documents to a training mix: quality filter, line and near-duplicate removal, decontamination, mixing.

Each stage takes a session, the previous stage's output, and the data directory, from which it reads `labels` or
`benchmark`. All but the last stage preserve the input columns. Extra columns pass through unchanged regardless of
their names, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from kerbline.llm.decontamination import find_contamination
from kerbline.llm.line_dedup import dedup_lines
from kerbline.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_pieces,
    word_count,
)
from kerbline.llm.quality import score_quality
from kerbline.llm.queries import SOURCE_WEIGHTS, train_quality_model
from kerbline.llm.simhash_dedup import dedup_simhash
from kerbline.session import get_session
from kerbline.sources import files
from kerbline.sources.tables import read_table, table_path, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7. Null and empty texts are scored like any other."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_columns(
        score_quality(_pack_columns(docs), model, threshold=0.7).filter(
            "predicted = 1"
        ),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of over two lines or over 50 words, and recompute `n_chars` for modified texts.

    A document that loses all its lines is kept with empty text. Rows with the same ID are collapsed into one.
    """
    deduped_df = dedup_lines(_pack_columns(docs), min_lines=3)
    if "n_chars" in docs.columns:
        new_length = when(
            col("n_removed_lines") > 0,
            length("text").cast(docs.schema["n_chars"].dataType),
        )
        updated_struct = col("rest").withField(
            "n_chars", coalesce(new_length, "rest.n_chars")
        )
        deduped_df = deduped_df.withColumn("rest", updated_struct)
    return _unpack_columns(deduped_df, docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. Texts with no words form one cluster; rows with null IDs are kept."""
    clustered_df = dedup_simhash(_pack_columns(docs), shingle_words=3, max_distance=3)
    return _unpack_columns(clustered_df.filter("kept IS NOT FALSE"), docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or that cannot be checked due to a null ID."""
    flagged_df = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark"), window_words=10
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per full or partial copy of a sampled document.

    Adds or replaces `size`, `source_size`, `target`, `taken` and `piece`. Documents with no words are never sampled.
    """
    sized_df = docs.withColumn("size", word_count("text"))
    return explode_pieces(
        mix_sources(
            sized_df,
            assign_cyclic_weights(docs, SOURCE_WEIGHTS),
            share=1.0,
            max_repeats=3,
        )
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to `output` for the next stage, and return the final one."""
    output_dir = files.resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with files.scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), table_path(output_dir, name))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `rest` struct of all non-text columns, so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            col(name) if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder for each stage's table")
    parser.add_argument("--cores", type=int, help="run on this many local threads")
    options = parser.parse_args()
    run(get_session(options.cores), options.data, options.output).groupBy(
        "source", "target"
    ).sum("taken").show()
