"""Jobs that look up surrogate keys for new rows in the stored dimensions. Duplicate members resolve to the lowest id."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.fields import DATE_PART_COLUMNS, LABEL_COLUMNS
from kerbline.functions.text import clean_labels
from kerbline.functions.times import try_make_hour_timestamp
from kerbline.operators.columns import replace_nan_with_null
from kerbline.operators.dimensions import build_key_lookup
from kerbline.operators.staging import (
    is_safely_broadcastable,
    materialize,
    repartition_if_small,
)
from kerbline.plans.warehouse.dimensions import extract_time_attributes
from kerbline.plans.warehouse.load import road_attribute_columns, with_dimension_keys
from kerbline.plans.warehouse.model import (
    ROAD_DIMENSION,
    TIME_DIMENSION,
    read_stored_table,
    split_label_dimensions,
)
from kerbline.sources.messages import decode_messages, open_message_archive
from kerbline.sources.tables import read_table


def lookup_label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each accident's five labels with their keys from the stored dimensions.

    Returns `seq`, the five keys and `num_units`. Accidents with a blank or unknown label are dropped;
    use `insert_absent_labels` to insert the unknown labels.
    """
    labels_df = read_stored_table(spark, data_dir, "stored_labels").filter(
        "label_text IS NOT NULL"
    )
    key_lookups = split_label_dimensions(
        build_key_lookup(labels_df, ["dim_name", "label_text"], "label_id")
    )
    accidents_df = repartition_if_small(read_table(spark, data_dir, "accidents"), "seq")
    keyed_df = with_dimension_keys(
        accidents_df.withColumns(clean_labels(LABEL_COLUMNS)), key_lookups, ["seq"]
    )
    return keyed_df.select(
        "seq", *(dimension.key for dimension in key_lookups), "num_units"
    )


def lookup_road_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each message's road key with a null-safe join on all six road attributes.

    Returns each matched `message_id` with its `road_id` and the number of `matches`. More than one match
    means the dimension contains duplicates of that road.
    """
    lookup_df = build_key_lookup(
        replace_nan_with_null(read_stored_table(spark, data_dir, "stored_roads")),
        ROAD_DIMENSION.names,
        ROAD_DIMENSION.key,
    )
    fields = (
        "road_name",
        "highway",
        "surface",
        "maxspeed_kmh",
        "lit_bin",
        "oneway_bin",
    )
    messages_df = decode_messages(
        open_message_archive(spark, data_dir).read(), fields
    ).withColumns(road_attribute_columns())
    roads_df = messages_df.select("message_id", *ROAD_DIMENSION.names)
    if not is_safely_broadcastable(roads_df):
        # Spark underestimates the size of decoded rows, and the join would decode them again to detect hot keys.
        roads_df = materialize(roads_df)
    return with_dimension_keys(
        roads_df, {ROAD_DIMENSION: lookup_df}, ["message_id"]
    ).select("message_id", ROAD_DIMENSION.key, "matches")


def lookup_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accident's key in the stored time dimension and rebuild its timestamp at hour precision.

    The date comes from `crash_date`; the hour and weekday are used as reported. Returns `seq`, `time_id` and
    `hour_time` for the matched accidents.
    """
    lookup_df = build_key_lookup(
        read_stored_table(spark, data_dir, "stored_times"),
        TIME_DIMENSION.names,
        TIME_DIMENSION.key,
    )
    keyed_df = with_dimension_keys(
        extract_time_attributes(read_table(spark, data_dir, "accidents")),
        {TIME_DIMENSION: lookup_df},
        ["seq"],
    )
    return keyed_df.select(
        "seq",
        TIME_DIMENSION.key,
        try_make_hour_timestamp(*DATE_PART_COLUMNS, "crash_hour").alias("hour_time"),
    )
