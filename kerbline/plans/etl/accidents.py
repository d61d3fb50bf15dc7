"""The transform stage for accidents.

Source files may not include an accident's location, so the batch job assigns each accident a randomly
sampled placeholder road. Per-road metrics therefore reflect the sampling, not the road itself;
`plans.roads.matching` finds the actual road for accidents that have coordinates.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.fields import (
    CALENDAR_COLUMNS,
    LABEL_COLUMNS,
    OPTIONAL_CATEGORICAL_COLUMNS,
)
from kerbline.functions.text import clean_labels
from kerbline.functions.times import extract_date_parts, parse_timestamp
from kerbline.operators.columns import existing_columns
from kerbline.operators.dimensions import SeededSampler
from kerbline.operators.staging import repartition_if_small
from kerbline.plans.etl.inputs import read_inputs
from kerbline.sources import files
from kerbline.sources.tables import write_table

DEFAULT_SEED = 42


def clean_accidents(accidents_df: DataFrame) -> DataFrame:
    """Normalize the five label columns and split `crash_date` into year, month and day. Other columns pass through."""
    return (
        repartition_if_small(accidents_df, "seq")
        .withColumns(
            {"crash_date": parse_timestamp("crash_date"), **clean_labels(LABEL_COLUMNS)}
        )
        .withColumns(extract_date_parts("crash_date"))
        .drop("crash_date")
    )


def build_road_name_sampler(
    points_df: DataFrame, seed: int = DEFAULT_SEED
) -> SeededSampler:
    """Build a seeded sampler of `road_name` values from the road list. Fails if the list has no names."""
    return SeededSampler(points_df, "road_name", "point_id", seed)


@files.writes_output
def transform_accidents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean the accidents and assign each a reproducible placeholder road.

    The five label columns are trimmed and upper-cased, `crash_date` is split into year, month and day (null if it
    is not a valid timestamp), and `road_name` is sampled uniformly from the road list. Hour and weekday are kept as
    reported.

    Writes `cleaned_accidents` with all pass-through columns and returns the standard columns, one row per
    `seq`.
    """
    accidents_df, points_df = read_inputs(spark, data_dir, "accidents", "road_points")
    cleaned_df = build_road_name_sampler(points_df, seed).assign(
        clean_accidents(accidents_df), "seq"
    )
    written_df = write_table(cleaned_df, files.join(output, "cleaned_accidents"))
    standard_columns = [
        "seq",
        *CALENDAR_COLUMNS,
        *LABEL_COLUMNS,
        "num_units",
        *OPTIONAL_CATEGORICAL_COLUMNS,
        "road_name",
    ]
    return written_df.select(*existing_columns(written_df, standard_columns))
