"""Impute speed limits for the many roads that have none in the map data.

The prediction is the median limit of the road's most specific peer group. The median minimizes absolute error,
is robust to mistyped limits, and is always a limit that actually occurs in the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from kerbline.functions.tags import extract_tags, speed_kmh, tag
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, materialize_if_large
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.models.holdout import is_held_out
from kerbline.plans.roads.map import filter_roads

# Grouping tags, most specific first, mapped to the minimum number of roads with a known limit that a group needs.
PEER_GROUPS = {
    ("highway", "name"): 1,
    ("highway", "lanes", "surface", "lit"): 20,
    ("highway", "lanes"): 10,
    ("highway",): 1,
}

# Fallback prediction when no training road has a speed limit.
DEFAULT_KMH = 50.0


def predict_speeds(roads: DataFrame) -> DataFrame:
    """Return `way_id`, `held_out`, the mapped `maxspeed_kmh` and the `predicted_kmh` for each road."""
    tag_keys = sorted({key for group_keys in PEER_GROUPS for key in group_keys})
    speed = speed_kmh(tag("maxspeed")).alias("maxspeed_kmh")
    road_features = materialize(
        roads.select(
            "way_id",
            is_held_out("way_id").alias("held_out"),
            speed,
            *extract_tags(tag_keys),
        )
    )
    training = road_features.filter("NOT held_out AND maxspeed_kmh < double('inf')")
    median = percentile_approx("maxspeed_kmh", 0.5)

    predicted, median_columns = road_features, []
    for group_keys, min_peers in PEER_GROUPS.items():
        median_columns.append(f"by_{'_'.join(group_keys)}")
        group_stats = training.groupBy(*group_keys).agg(
            median.alias(median_columns[-1]), count("*").alias("peers")
        )
        group_medians = materialize_if_large(
            group_stats.filter(col("peers") >= min_peers).drop("peers")
        )
        predicted = skew_join(
            predicted,
            group_medians,
            group_keys,
            "left",
            left_id=["way_id"],
            keys_like=road_features,
        )
    global_median = training.agg(coalesce(median, lit(DEFAULT_KMH))).scalar()
    return predicted.select(
        "way_id",
        "held_out",
        "maxspeed_kmh",
        coalesce(*median_columns, global_median).alias("predicted_kmh"),
    )


def speed_limit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every road's speed limit from its other tags.

    Returns `way_id`, the mapped `maxspeed_kmh` if there is one, the `predicted_kmh`, and `held_out`, which
    marks the roads excluded from training.
    """
    (ways,) = read_inputs(spark, data_dir, "ways")
    return predict_speeds(filter_roads(ways))
