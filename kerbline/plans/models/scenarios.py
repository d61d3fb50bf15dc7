"""K-modes clustering of accidents into typical scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from kerbline.functions.text import MISSING_LABEL, clean_labels
from kerbline.operators.clustering import assign_clusters, fit_kmodes
from kerbline.operators.staging import repartition_if_small
from kerbline.plans.etl.inputs import read_inputs

# Maps each clustering feature to the output column that holds the cluster's mode.
SCENARIO_COLUMNS = {
    "weather_condition": "typical_weather",
    "traffic_control_device": "typical_control",
    "first_crash_type": "typical_crash_type",
    "prim_contributory_cause": "typical_cause",
    "lighting_condition": "typical_lighting",
}


def accident_scenarios(
    spark: SparkSession, data_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Cluster all accidents into typical scenarios by weather, traffic control, crash type, cause and lighting.

    Returns every `seq` with its nearest `scenario`, that scenario's five `typical_` values, and `mismatches`,
    the Hamming distance between those values and the accident's own.
    """
    (accidents,) = read_inputs(spark, data_dir, "accidents")
    feature_columns = list(SCENARIO_COLUMNS)
    features = (
        repartition_if_small(accidents, "seq")
        .select("seq", *feature_columns)
        .withColumns(clean_labels(feature_columns))
        .fillna(MISSING_LABEL, feature_columns)
    )
    mode_columns = [
        get("profile", index).alias(name)
        for index, name in enumerate(SCENARIO_COLUMNS.values())
    ]
    return assign_clusters(
        features, feature_columns, fit_kmodes(features, feature_columns, num_clusters)
    ).select("seq", (col("cluster") + 1).alias("scenario"), *mode_columns, "mismatches")
