"""Predict the probability that an accident is serious or fatal from its circumstances alone.

The model is a scorecard. Each feature value is encoded as its weight of evidence (WoE), the shift in the log odds
of a severe outcome given that value alone. A logistic regression is then fitted on the encoded features. Each
distinct feature combination is scored once, and values not seen in training get a WoE of 0.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, lit, log, when

from kerbline.fields import CIRCUMSTANCE_COLUMNS, LIGHT_INJURIES, SEVERE_INJURIES
from kerbline.functions.text import MISSING_LABEL, clean_label, clean_labels
from kerbline.functions.times import time_band
from kerbline.operators.columns import existing_columns, unpivot_columns
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, repartition_if_small
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.models.holdout import is_held_out

# Pseudocount that shrinks each value's severity rate toward the base rate, which stabilizes rare values.
_PRIOR_ACCIDENTS = 50

_L2_REG_PARAM = 0.001


def score_severity(accidents: DataFrame) -> DataFrame:
    """Fit the scorecard and return `seq`, `held_out`, the true label `severe` and the predicted `probability`."""
    features = clean_labels(existing_columns(accidents, CIRCUMSTANCE_COLUMNS)) | {
        "time_band": time_band("crash_hour"),
        "weekend": expr("STRING(crash_day_of_week IN (1, 7))"),
        "units": col("num_units").cast("string"),
    }
    injury = col("injury")
    is_severe = when(injury.isin(*SEVERE_INJURIES), True).when(
        injury.isin(*LIGHT_INJURIES), False
    )
    samples = materialize(
        accidents.withColumns({**features, "injury": clean_label("most_severe_injury")})
        .select(
            "seq",
            is_held_out("seq").alias("held_out"),
            is_severe.alias("severe"),
            *features,
        )
        .fillna(MISSING_LABEL)
    )
    training_label = when(~col("held_out"), col("severe").cast("double"))
    feature_groups = materialize(
        samples.groupBy(*features).agg(
            count(training_label).alias("n"), avg(training_label).alias("label")
        )
    )
    scored = materialize(
        _score_cases(feature_groups, list(features)).select(*features, "probability")
    )
    return skew_join(samples, scored, list(features), left_id=["seq"]).drop(*features)


def severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of serious or fatal outcomes on the accidents' circumstances and score every accident.

    Outcome columns are not used as features, to avoid target leakage. Returns `seq`, the true label `severe` where
    known, the `probability`, and `held_out`, which marks the rows excluded from training for use in evaluation.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    return score_severity(repartition_if_small(accidents, "seq"))


def _score_cases(
    feature_groups: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Add a `probability` to each feature combination, given its training count `n` and severe fraction `label`."""
    base_rate = feature_groups.selectExpr("try_divide(sum(label * n), sum(n))").first()[
        0
    ]
    if base_rate in (None, 0, 1):
        return feature_groups.withColumn("probability", lit(float(base_rate or 0)))
    smoothed_rate = (expr("sum(label * n)") + _PRIOR_ACCIDENTS * base_rate) / (
        F.sum("n") + _PRIOR_ACCIDENTS
    )
    woe_table = materialize(
        unpivot_columns(
            feature_groups.filter("n > 0"),
            feature_columns,
            "string",
            keep=["n", "label"],
        )
        .groupBy("column_name", "value")
        .agg((_log_odds(smoothed_rate) - _log_odds(lit(base_rate))).alias("weight"))
    )
    encoded = feature_groups
    woe_columns = [f"{name}_evidence" for name in feature_columns]
    for name, woe_column in zip(feature_columns, woe_columns):
        woe_lookup = (
            woe_table.filter(col("column_name") == name)
            .drop("column_name")
            .toDF(name, woe_column)
        )
        encoded = skew_join(
            encoded,
            woe_lookup,
            [name],
            "left",
            left_id=feature_columns,
            keys_like=feature_groups,
        )
    encoded = materialize(encoded.fillna(0.0, woe_columns))

    training = VectorAssembler(inputCols=woe_columns, outputCol="features").transform(
        encoded.filter("n > 0")
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="n", regParam=_L2_REG_PARAM, tol=0.01
    ).fit(training)
    terms = [
        float(coefficient) * col(column)
        for coefficient, column in zip(model.coefficients, woe_columns)
    ]
    return encoded.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
