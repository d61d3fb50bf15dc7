"""Jobs that identify the junctions, roads and sections where safety work would prevent the most accidents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    date_diff,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from kerbline.functions import geo
from kerbline.functions.numbers import total
from kerbline.functions.times import parse_timestamp
from kerbline.operators.joins import skew_join
from kerbline.operators.numbering import add_row_numbers
from kerbline.operators.spatial import LOCATION_COLUMNS, WayIndex, explode_way_segments
from kerbline.operators.staging import (
    materialize,
    materialize_if_large,
    repartition_if_small,
)
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M
from kerbline.plans.roads.map import filter_roads
from kerbline.plans.roads.matching import accidents_per_road_km, count_accidents_by_road

_DATE_CUTOFF_PERCENTILE = 99
_MAX_GAP_DAYS = 7


def junction_accidents(
    spark: SparkSession, data_dir: str, radius_m: float = 30.0
) -> DataFrame:
    """Count the accidents at every junction, defined as a road vertex of degree three or more.

    Each accident is matched to the nearest junction within the radius. Returns a `junction_id` numbered from
    south to north, with `latitude`, `longitude`, the number of `arms`, `accident_count` and `severe_count`.
    """
    accidents, ways = read_inputs(spark, data_dir, "accidents", "ways")
    junctions = (
        explode_way_segments(filter_roads(ways))
        .filter("lat1 != lat2 OR lon1 != lon2")
        .selectExpr(
            "stack(2, lat1, lon1, lat2, lon2, lat2, lon2, lat1, lon1) AS (lat, lon, to_lat, to_lon)"
        )
        .distinct()
        .groupBy("lat", "lon")
        .agg(F.count("*").alias("arms"))
        .filter("arms >= 3")
    )
    junction_ways = add_row_numbers(junctions, ["lat", "lon"], "way_id").withColumn(
        "geometry", array(struct("lat", "lon"))
    )
    return count_accidents_by_road(accidents, junction_ways, radius_m).selectExpr(
        "way_id AS junction_id",
        "lat AS latitude",
        "lon AS longitude",
        "arms",
        "accident_count",
        "severe_count",
    )


def accident_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the excess accidents, relative to its highway class, of every road with a positive length.

    Ranking by accidents per kilometre favours short roads with high counts due to chance. The empirical Bayes
    estimate (Hauer, 1997) instead shrinks each count towards the `expected` count: the class rate times the
    road's length. The lower the overdispersion of the class, the stronger the shrinkage.

    Returns `way_id`, `highway`, `length_m`, `accident_count`, `expected`, `estimate` and `excess`.
    """
    roads = materialize(
        accidents_per_road_km(spark, data_dir)
        .filter("length_m > 0")
        .drop("severe_count", "per_km")
    )
    rate_sql = "sum(accident_count) / sum(length_m)"
    # Method-of-moments estimate of overdispersion: (sum (observed - expected)^2 - sum expected) / sum expected^2.
    dispersion_sql = f"""
        greatest(0D, 1 + try_divide(
            sum(accident_count * (accident_count - 1D)) - 2 * {rate_sql} * sum(accident_count * length_m),
            pow({rate_sql}, 2) * sum(length_m * length_m)))
    """
    class_stats = roads.groupBy("highway").agg(
        F.expr(rate_sql).alias("rate"), F.expr(dispersion_sql).alias("dispersion")
    )
    return (
        skew_join(
            roads, materialize_if_large(class_stats), ["highway"], left_id=["way_id"]
        )
        .withColumn("expected", F.expr("rate * length_m"))
        .withColumn(
            "excess",
            F.expr(
                "(accident_count - expected) * (1 - 1 / (1 + dispersion * expected))"
            ),
        )
        .selectExpr(
            *roads.columns, "expected", "expected + excess AS estimate", "excess"
        )
    )


def split_into_sections(roads: DataFrame, section_m: float) -> DataFrame:
    """Split road segments at section boundaries, returning each part's `section` and `geometry`.

    Sections are numbered from 0 at the road's first vertex, and all but the last are `section_m` long.
    `place` is the index of the original segment within the road.
    """
    # Each window partition holds only the segments of a single way.
    preceding_window = (
        Window.partitionBy("way_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start, length, section = map(col, ("start_m", "length_m", "section"))
    last_section = greatest(ceil((start + length) / section_m) - 1, lit(0))
    endpoint_fractions = [
        geo.clamped_fraction((section + offset) * section_m - start, length, 0.0)
        for offset in (0, 1)
    ]
    return (
        repartition_if_small(roads, "way_id")
        .withColumn("geometry", geo.filter_valid_vertices())
        .select(
            "way_id",
            posexplode(geo.vertices_to_segments("geometry")).alias("place", "segment"),
        )
        .withColumn("length_m", geo.segment_length_m("segment"))
        .withColumn("start_m", zeroifnull(F.sum(length).over(preceding_window)))
        .withColumn(
            "section",
            explode(
                sequence(least(floor(start / section_m), last_section), last_section)
            ),
        )
        .withColumn(
            "geometry",
            array(
                *(
                    geo.interpolate_vertex("segment", fraction)
                    for fraction in endpoint_fractions
                )
            ),
        )
        .select("way_id", "section", "place", "geometry")
    )


def road_section_accidents(
    spark: SparkSession,
    data_dir: str,
    section_m: float = 200.0,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Split every road into fixed-length sections and count the accidents nearest to each.

    A rate for a whole road hides local hotspots, and mapped ways vary widely in length.
    Returns `way_id`, the section's start offset `from_m`, its `length_m`, `accident_count` and `severe_count`.
    """
    accidents, ways = read_inputs(spark, data_dir, "accidents", "ways")
    segments = split_into_sections(filter_roads(ways), section_m).withColumnRenamed(
        "way_id", "road"
    )
    segment_ways = add_row_numbers(segments, ["road", "section", "place"], "way_id")
    return (
        count_accidents_by_road(accidents, segment_ways, radius_m)
        .groupBy(
            col("road").alias("way_id"),
            (col("section") * float(section_m)).alias("from_m"),
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("length_m", "accident_count", "severe_count")
            )
        )
    )


def road_accident_trends(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = 365,
    radius_m: float = DEFAULT_RADIUS_M,
    as_of: str | None = None,
) -> DataFrame:
    """Compare each road's accident count in the last `recent_days` with the count expected from its history.

    Each road's dated accidents are split into `earlier` and `recent`. `expected` is its recent count if it had
    followed the overall trend of all roads, and `z_score` is the deviation from that in standard deviations;
    a magnitude above about 3 is unlikely to be chance. Roads without accidents are excluded.

    The recent period ends on `as_of`, which defaults to the last day before the first gap of over a week once 99%
    of the reports are covered. Accidents dated after it, such as those with a mistyped year, only count as `later`.
    """
    accidents, ways = read_inputs(spark, data_dir, "accidents", "ways")
    day = parse_timestamp("crash_date").cast("date").alias("day")
    dated_accidents = materialize(
        repartition_if_small(accidents, "seq").select(*LOCATION_COLUMNS, day)
    ).dropna(subset="day")
    age_days = date_diff(
        lit(date.fromisoformat(as_of) if as_of else _find_cutoff_date(dated_accidents)),
        "day",
    )
    period_exprs = {
        "earlier": count_if(age_days >= recent_days),
        "recent": count_if(age_days.between(0, recent_days - 1)),
        "later": count_if(age_days < 0),
    }
    location_counts = WayIndex(filter_roads(ways), radius_m).nearest(
        dated_accidents, [expr.alias(name) for name, expr in period_exprs.items()]
    )

    accident_count = col("earlier") + col("recent")
    recent_share = (
        location_counts.agg(try_divide(total("recent"), total(accident_count))).first()[
            0
        ]
        or 0.0
    )
    expected = accident_count * recent_share
    z_score = try_divide(col("recent") - expected, sqrt(expected * (1 - recent_share)))
    road_counts = location_counts.groupBy("way_id").agg(
        *(F.sum(name).alias(name) for name in period_exprs)
    )
    return road_counts.withColumns({"expected": expected, "z_score": z_score})


def _find_cutoff_date(dated_accidents: DataFrame) -> date | None:
    """Return the default `as_of` date. Collects one row per distinct accident date to the driver."""
    daily_counts = sorted(dated_accidents.groupBy("day").count().collect())
    remaining = sum(count for _, count in daily_counts) * _DATE_CUTOFF_PERCENTILE // 100
    last_day = None
    for day, count in daily_counts:
        if last_day and remaining <= 0 and (day - last_day).days > _MAX_GAP_DAYS:
            break
        remaining, last_day = remaining - count, day
    return last_day
