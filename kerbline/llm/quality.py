"""Document quality scoring with attention pooling over passages, trained on document-level labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from kerbline.functions import ColumnOrName, as_column
from kerbline.llm.arrays import split_texts_by_size
from kerbline.llm.attention import Weights, constant_weights, fit, forward
from kerbline.llm.frames import column
from kerbline.llm.passages import NUM_FEATURES, extract_passage_features
from kerbline.operators.staging import materialize, repartition_if_small
from kerbline.sources.files import scratch_scope


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with a few thousand weights, which are serialized into the task closure."""

    weights: Weights
    passage_words: int

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct column with the text's `score` (0 to 1) and the `attention` weight of each passage."""
        weights = self.weights
        passage_words = self.passage_words

        @arrow_udf("score double, attention array<float>")
        def score_udf(texts: pa.Array) -> pa.Array:
            parts = []
            for chunk in split_texts_by_size(texts):
                features, passage_counts = extract_passage_features(
                    texts[chunk], passage_words
                )
                result = forward(weights, features, passage_counts)
                attention = _to_list_array(
                    result.attention.astype(np.float32), passage_counts
                )
                parts.append(
                    pa.StructArray.from_arrays(
                        [result.score.round(9), attention], ["score", "attention"]
                    )
                )
            return pa.concat_arrays(parts)

        return score_udf(as_column(text).cast("string"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    passage_words: int = 64,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on the documents that `labels` marks as good (1) or bad (0), using only their text as input.

    Training uses a deterministic sample of whole documents, limited to `max_documents` documents and `max_passages`
    passages in total. Other label values and labels without a matching document are ignored. If an id has several
    labels, the lowest is used. If all labels are 0, every text scores 0; if none is 0 (including empty input),
    every text scores 1.
    """
    texts_df = docs.select(
        column(id_col).alias("id"), column(text_col).cast("string").alias("text")
    )
    labels_df = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("double").alias("label")
    )
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts_df, "id", "semi")
    )
    sampled_labels_df = (
        labels_df.withColumn("draw", xxhash64(lit(seed), "id"))
        .orderBy("draw")
        .limit(max_documents)
    )

    @arrow_udf("array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        parts = (
            extract_passage_features(texts[chunk], passage_words)
            for chunk in split_texts_by_size(texts)
        )
        return pa.concat_arrays(
            [
                _to_list_array(features.ravel(), passage_counts * NUM_FEATURES)
                for features, passage_counts in parts
            ]
        )

    with scratch_scope(docs.sparkSession):
        sample_df = repartition_if_small(texts_df, "id").join(
            broadcast(sampled_labels_df), "id"
        )
        training_data = materialize(
            sample_df.select(
                "draw", "label", extract_features_udf("text").alias("features")
            )
        )
        training_data = (
            _limit_to_budget(training_data, max_passages * NUM_FEATURES)
            .withColumn("tie", xxhash64("features"))
            .toArrow()
        )
    training_data = training_data.sort_by([("draw", "ascending"), ("tie", "ascending")])
    targets = training_data["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return QualityModel(
            constant_weights(NUM_FEATURES, targets.all()), passage_words
        )
    features = training_data["features"].combine_chunks()
    passage_counts = features.value_lengths().to_numpy() // NUM_FEATURES
    return QualityModel(
        fit(
            features.flatten().to_numpy().reshape(-1, NUM_FEATURES),
            passage_counts,
            targets,
            seed,
        ),
        passage_words,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add `score`, per-passage `attention`, and `predicted` (1 if the score is at least `threshold`, else 0).

    Texts are never truncated. A null or empty text is scored as one empty passage. Rows are scored independently
    of each other and of their ids, so duplicate rows get the same score and empty input produces empty output.
    Other columns pass through; existing columns with an output column's name are overwritten.
    """
    scored_df = repartition_if_small(docs).withColumn(
        "score", model.assess(column(text_col))
    )
    score = col("score")["score"]
    output_columns = {
        "score": score,
        "attention": col("score")["attention"],
        "predicted": (score >= threshold).cast("int"),
    }
    return scored_df.withColumns(output_columns)


def _limit_to_budget(features_df: DataFrame, budget: int) -> DataFrame:
    """Greedily keep documents, in `draw` order, that fit in `budget` feature values. Collects one size per document."""
    selected_keys = []
    for sample_key, size in sorted(
        features_df.groupBy("draw").agg(F.sum(F.size("features"))).collect()
    ):
        if size <= budget:
            selected_keys.append(sample_key)
            budget -= size
    selected_keys_df = features_df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    return features_df.join(broadcast(selected_keys_df), "draw", "semi")


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), values)
