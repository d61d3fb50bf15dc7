"""Expected accident counts by road type and length, used to identify roads with far more accidents than expected."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    zip_with,
)

from kerbline.functions.tags import (
    extract_tags,
    speed_band,
    speed_kmh,
    tag,
    yes_no_flag,
)
from kerbline.operators.staging import materialize
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.models.holdout import is_held_out
from kerbline.plans.roads.map import filter_roads
from kerbline.plans.roads.matching import count_accidents_by_road

_NUM_HASH_FEATURES = 256
_L2_REG_PARAM = 0.001
_MIN_EXPECTED = 0.001
_MAX_ODDS = 0.01


def expect_accidents(counted: DataFrame) -> DataFrame:
    """Fit a Poisson regression and return `way_id`, `held_out`, and the `observed` and `expected` accident counts.

    `counted` must contain each road's `tags`, `length_m` and `accident_count`. Spark's Poisson solver takes full
    Newton steps and diverges if one road has an extreme count. The same model is therefore fitted as a logistic
    regression of accidents against heavily weighted roads (Fithian and Hastie, 2013), whose solver does not diverge.
    """
    road_features = counted.select(
        "way_id",
        is_held_out("way_id").alias("held_out"),
        col("accident_count").alias("observed"),
        *extract_tags(["highway", "lanes"]),
        *(
            yes_no_flag(tag(key)).cast("boolean").alias(key)
            for key in ("lit", "oneway")
        ),
        speed_band(speed_kmh(tag("maxspeed"))).alias("speed_band"),
        # Bucket lengths in steps of about 10% so that similar roads can be aggregated for training.
        F.round(log1p("length_m"), 1).alias("log_length"),
    )
    output_columns = road_features.columns[:3]
    feature_columns = road_features.columns[3:]
    road_features = materialize(road_features)
    training = road_features.filter("NOT held_out")
    feature_groups = materialize(
        training.groupBy(*feature_columns).agg(
            avg("observed").alias("label"), count("*").alias("n")
        )
    )
    min_label, max_label = feature_groups.agg(F.min("label"), F.max("label")).first()
    if min_label != max_label:
        negative_weight = max_label / _MAX_ODDS
        weighted_samples = feature_groups.selectExpr(
            *feature_columns,
            f"stack(2, 1D, label * n, 0D, {negative_weight}D * n) AS (label, weight)",
        )
        hasher = FeatureHasher(
            inputCols=feature_columns,
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=_L2_REG_PARAM / negative_weight,
            tol=1e-4,
            maxIter=50,
        )
        model = regression.fit(hasher.transform(weighted_samples))
        # Score manually: `model.transform` would serialize the SparkSession to the tasks via the training summary.
        terms = zip_with(
            vector_to_array(col("features")),
            lit(model.coefficients.toArray()),
            lambda x, w: x * w,
        )
        log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
        scored = hasher.transform(road_features).withColumn(
            "prediction", negative_weight * exp(log_odds)
        )
    else:
        scored = road_features.withColumn("prediction", lit(float(max_label or 0)))
    return scored.select(
        *output_columns, greatest("prediction", lit(_MIN_EXPECTED)).alias("expected")
    )


def road_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each road's observed accident count with the count expected for its type and length.

    Returns `way_id`, `observed`, `expected`, and `held_out`, which marks the roads excluded from
    training.
    """
    accidents, ways = read_inputs(spark, data_dir, "accidents", "ways")
    return expect_accidents(count_accidents_by_road(accidents, filter_roads(ways)))
