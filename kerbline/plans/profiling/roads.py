"""Road list profiling: sample the points, enrich them with way tags, and select the most complete records."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, desc, lit

from kerbline.functions import geo
from kerbline.functions.numbers import seeded_digest
from kerbline.functions.tags import speed_token, tag
from kerbline.functions.text import fold_name
from kerbline.operators import frequencies, statistics
from kerbline.operators.columns import (
    fill_missing_summaries,
    union_all,
    replace_nan_with_null,
)
from kerbline.operators.numbering import add_group_row_numbers, top_n
from kerbline.operators.spatial import (
    CELL_COLUMNS,
    LOCATION_COLUMNS,
    WayIndex,
    join_way_matches,
)
from kerbline.operators.staging import run_concurrently, materialize
from kerbline.plans.etl.accidents import DEFAULT_SEED
from kerbline.plans.etl.inputs import read_inputs
from kerbline.sources import files
from kerbline.sources.csv_files import read_csv, with_row_number, write_csv
from kerbline.sources.tables import literal_table, write_table

PROFILE_RADIUS_M = 50.0
ROAD_LIST_LENGTH = 50

_ROAD_LIST_COLUMNS = ("road_name", *LOCATION_COLUMNS)
_ROAD_LIST_SCHEMA = "road_name string, latitude double, longitude double"
_SAMPLE_CELLS_PER_DEGREE = 10


def enrich_points_with_tags(
    points: DataFrame, ways: DataFrame, radius_m: float = PROFILE_RADIUS_M
) -> DataFrame:
    """Enrich each point with the `tags` and parsed `maxspeed_numeric` of the first way within the radius."""
    cleaned_points = replace_nan_with_null(
        points.select("point_id", *_ROAD_LIST_COLUMNS)
    )
    tagged = join_way_matches(
        cleaned_points,
        ["point_id"],
        WayIndex(ways, radius_m).first(points),
        ways.select("way_id", "tags"),
    )
    return tagged.select(
        "point_id",
        *_ROAD_LIST_COLUMNS,
        coalesce("tags", create_map()).alias("tags"),
        speed_token(tag("maxspeed")).alias("maxspeed_numeric"),
    )


def export_most_complete(
    enriched_points: DataFrame, folder: str, count: int = ROAD_LIST_LENGTH
) -> DataFrame:
    """Write the points with the most non-null values to `road_list` as CSV, in rank order with normalized names."""
    non_null_flags = [
        f"CAST({name} IS NOT NULL AS INT)"
        for name in (*_ROAD_LIST_COLUMNS, "maxspeed_numeric")
    ]
    score = " + ".join([*non_null_flags, "size(array_compact(map_values(tags)))"])
    scored = enriched_points.selectExpr(
        "point_id", *_ROAD_LIST_COLUMNS, f"{score} AS non_null_count"
    )
    ranked = top_n(scored, [desc("non_null_count"), "point_id"], count)
    top_points = materialize(ranked.withColumn("road_name", fold_name("road_name")))
    write_csv(
        top_points.orderBy("rank").limit(count).select(*_ROAD_LIST_COLUMNS),
        files.join(folder, "road_list"),
    )
    return top_points.select("point_id", "rank", *_ROAD_LIST_COLUMNS, "non_null_count")


def read_road_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported `road_list` as road points, assigning `point_id` in file order."""
    return with_row_number(
        read_csv(spark, files.join(folder, "road_list"), _ROAD_LIST_SCHEMA), "point_id"
    )


def most_complete_roads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = PROFILE_RADIUS_M,
    count: int = ROAD_LIST_LENGTH,
) -> DataFrame:
    """Select the most complete road points and export them as the road list for the batch job.

    Completeness is the number of non-null values among the name, coordinates, way tags and parsed speed.
    Writes `road_list` as CSV and returns the points with their `rank` and `non_null_count`. Ties are broken
    by lowest `point_id`.
    """
    points, ways = read_inputs(spark, data_dir, "road_points", "ways")
    return export_most_complete(
        enrich_points_with_tags(points, ways, radius_m),
        files.resolve_output_folder(spark, output),
        count,
    )


@files.writes_output
def profile_roads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = PROFILE_RADIUS_M,
) -> DataFrame:
    """Profile the road points and their way tags, treating each tag key as a column.

    Writes `columns`, `text_summary`, `numeric_summary`, `top_values`, `speed_histogram`,
    `correlations` and `road_list`, and returns one row per column. Tags stay in a map column
    throughout, so the cost scales with the number of tags rather than with rows times keys.
    """
    points, ways = read_inputs(spark, data_dir, "road_points", "ways")
    observation = Observation()
    speed_column = "maxspeed_numeric"
    metrics = (
        F.count("*").alias("rows"),
        statistics.finite_range(speed_column).alias("speeds"),
        statistics.correlations_agg([*LOCATION_COLUMNS, speed_column]).alias(
            "correlations"
        ),
    )
    enriched = enrich_points_with_tags(points, ways, radius_m).withColumn(
        "folded", fold_name("road_name")
    )
    observed = materialize(enriched.observe(observation, *metrics))
    row_count, speed_range, correlations = (
        observation.get[name] for name in ("rows", "speeds", "correlations")
    )
    normalized = observed.withColumn("road_name", col("folded"))

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, files.join(output, name))

    def summarize_text_columns() -> DataFrame:
        values_expr = "map_concat(map('road_name', road_name), transform_keys(tags, (key, value) -> 'tags.' || key))"
        counts = frequencies.count_map_values(
            normalized.selectExpr(f"{values_expr} AS cells"), "cells", row_count
        )
        write_output("top_values", frequencies.top_values(counts))
        summary = frequencies.summarize_counts(counts)
        name_summary = fill_missing_summaries(
            summary, ["road_name"], ["n", "distinct_values", "top_count"]
        )
        return write_output(
            "text_summary",
            name_summary.unionByName(summary.filter("column_name != 'road_name'")),
        )

    non_null_tags = "sort_array(filter(map_entries(tags), entry -> entry.value IS NOT NULL)) AS tags"
    text_summary, numeric_summary, duplicate_count, *_ = run_concurrently(
        spark,
        summarize_text_columns,
        lambda: write_output(
            "numeric_summary",
            statistics.describe_numeric_columns(normalized, LOCATION_COLUMNS),
        ),
        lambda: frequencies.count_duplicates(
            normalized.selectExpr(*_ROAD_LIST_COLUMNS, non_null_tags)
        ),
        lambda: write_output(
            "speed_histogram",
            statistics.histogram(normalized, speed_column, bounds=speed_range),
        ),
        lambda: write_output(
            "correlations",
            literal_table(spark, correlations, statistics.CORRELATION_SCHEMA),
        ),
        lambda: export_most_complete(observed, output),
    )
    summaries = [
        text_summary.withColumn("data_type", lit("string")),
        numeric_summary.withColumn("data_type", lit("double")),
    ]
    profile = union_all(summaries).selectExpr(
        "column_name",
        "data_type",
        f"{row_count}L AS row_count",
        f"{duplicate_count}L AS duplicate_rows",
        f"{row_count}L - n AS nulls",
        "distinct_values",
        "top_value",
        "top_count",
        "mean",
    )
    return write_output("columns", profile).drop("data_type")


def sample_road_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a deterministic stratified sample of the road points (10% by default) and write it to `sample` as CSV.

    The strata are 0.1-degree grid cells. Each contributes at least one point, so a profile of the sample
    covers every region. Returns the sampled points with their `cell_lat`, `cell_lon` and the cell's total
    point count as `cell_points`.
    """
    (points,) = read_inputs(spark, data_dir, "road_points")
    hashed_points = (
        points.select("point_id", *_ROAD_LIST_COLUMNS)
        .filter(geo.is_valid_coordinate())
        .withColumns(
            {
                **geo.grid_cell_columns(_SAMPLE_CELLS_PER_DEGREE),
                "lot": seeded_digest("point_id", seed),
            }
        )
    )
    selected = add_group_row_numbers(
        hashed_points, CELL_COLUMNS, ["lot", "point_id"], "place"
    ).filter(f"(place - 1) * {one_in} < group_size")
    sample = selected.selectExpr(
        "point_id", *_ROAD_LIST_COLUMNS, *CELL_COLUMNS, "group_size AS cell_points"
    )
    write_csv(
        sample.select(*_ROAD_LIST_COLUMNS),
        files.join(files.resolve_output_folder(spark, output), "sample"),
    )
    return sample
