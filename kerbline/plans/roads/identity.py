"""Entity resolution: link the ways, road points, accidents and stored roads that refer to the same real road.

Names alone are not enough: one road has many spellings, and many towns have a road of the same
name. A *mapped road* is therefore a cluster of ways with the same normalized name that lie within
about a kilometre of one another, even across gaps in the mapping. An unnamed way's name is inferred
by majority vote of the records located on it.

Every other record is a *mention*, matched by the first rule that applies. A mention with valid coordinates is
never matched to a road located elsewhere:

    name_and_place  its name matches a mapped road near its coordinates
    similar_name    its name is an abbreviation or misspelling of the nearest way's, within the lookup radius
    place           it has no name, and a mapped road is within the lookup radius
    unmapped_place  it has a name; nearby mentions with that name are clustered into one road

A mention without coordinates is matched on its name:

    unique_name     its name matches exactly one mapped road, or none and exactly one unmapped place
    name_and_class  its name and highway class match exactly one mapped road
    unmapped_name   its name matches no road or place; all such mentions with that name form one road
    ambiguous       its name matches several; it is left unmatched rather than guessed

A mention with neither a name nor a nearby road is `unnamed`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from kerbline.functions import geo
from kerbline.functions.tags import extract_tags, tag
from kerbline.functions.text import are_similar_names
from kerbline.operators.columns import union_all
from kerbline.operators.dimensions import next_id
from kerbline.operators.graph import connected_components
from kerbline.operators.joins import skew_join
from kerbline.operators.numbering import add_row_numbers
from kerbline.operators.spatial import (
    LOCATION_COLUMNS,
    WayIndex,
    explode_to_cells,
    search_cell_id,
    forward_neighbour_cells,
    explode_way_segments,
)
from kerbline.operators.staging import materialize
from kerbline.plans.etl.inputs import read_inputs
from kerbline.plans.etl.roads import DEFAULT_RADIUS_M
from kerbline.plans.roads.map import get_majority_names, filter_roads, with_name_key
from kerbline.plans.warehouse.model import read_stored_table
from kerbline.sources import files
from kerbline.sources.tables import write_table
from kerbline.sources.versions import SnapshotTable

# Search radius around a road's geometry for matching by name.
_NAME_MATCH_RADIUS_M = 200.0

# Minimum number of agreeing mentions needed to infer a way's name. Fewer may just be located near a junction.
_MIN_AGREEING_REPORTS = 3

_REGISTRY_SCHEMA = "anchor string, road_uid bigint"
_SOURCES = ("ways", "road_points", "accidents", "stored_roads")
_MATCH_COLUMNS = (
    "source",
    "record_id",
    "road_name",
    "name_key",
    "matched_by",
    "road",
    "anchor",
)
_SITE_KEY = ("name_key", "cell")


@files.writes_output
def resolve_road_identity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign every way, road point, accident and stored road the stable id of the real road it refers to.

    Unlike names, this join key handles spelling variants and separates same-named roads in different towns. Ids
    are persisted in `road_registry`, so a road keeps its id across runs on the same output even if the map changes.

    Writes and returns `road_links`, which has `source`, `record_id`, `road_name`, `name_key`, `matched_by` and
    `road_uid` for each record. Also writes `roads`, with each road's most frequent name and record count per source.
    """
    accidents, points, ways = read_inputs(
        spark, data_dir, "accidents", "road_points", "ways"
    )
    roads = filter_roads(ways).select(
        "way_id", "geometry", tag("name").alias("road_name"), *extract_tags(["highway"])
    )
    stored_roads = read_stored_table(spark, data_dir, "stored_roads").withColumnRenamed(
        "highway_type", "highway"
    )
    mentions = [
        points.selectExpr(
            "'road_points' AS source",
            "point_id AS record_id",
            "road_name",
            *LOCATION_COLUMNS,
        ),
        accidents.selectExpr(
            "'accidents' AS source", "seq AS record_id", "road_name", *LOCATION_COLUMNS
        ),
        stored_roads.selectExpr(
            "'stored_roads' AS source", "road_id AS record_id", "road_name", "highway"
        ),
    ]
    matched = materialize(match_records(union_all(mentions), roads))
    anchors = matched.filter("anchor IS NOT NULL").select("anchor", "road")
    road_ids = assign_stable_ids(
        anchors.distinct(),
        SnapshotTable(spark, files.join(output, "road_registry"), _REGISTRY_SCHEMA),
    )
    resolved = skew_join(
        matched, road_ids, ["road"], "left", left_id=["record_id"]
    ).drop("road", "anchor")
    links = write_table(resolved, files.join(output, "road_links"))
    write_table(build_road_directory(links), files.join(output, "roads"))
    return links


def match_records(mentions: DataFrame, roads: DataFrame) -> DataFrame:
    """Return the ways and mentions, each with its `matched_by` rule and a `road` label valid for this run only.

    Records that define a road, rather than refer to one, also get an `anchor`: a key that identifies it across runs.
    """
    nearest_ways = (
        WayIndex(roads, DEFAULT_RADIUS_M)
        .nearest(mentions)
        .select(*LOCATION_COLUMNS, "way_id")
    )
    located = skew_join(
        mentions, nearest_ways, LOCATION_COLUMNS, "left", left_id=["record_id"]
    )
    # Devices without a GPS fix report (0, 0).
    cell = when(
        geo.is_valid_coordinate() & expr("latitude != 0 OR longitude != 0"),
        search_cell_id(_NAME_MATCH_RADIUS_M),
    )
    mentions = materialize(
        with_name_key(located.withColumn("cell", cell).drop(*LOCATION_COLUMNS))
    )

    inferred_names = get_majority_names(
        mentions.groupBy("way_id", "name_key").count(), _MIN_AGREEING_REPORTS
    )
    name_columns = {
        "own_key": col("name_key"),
        "name_key": coalesce("name_key", "suggested_name"),
    }
    ways, sites = _cluster_mapped_roads(
        materialize(
            with_name_key(roads)
            .join(inferred_names, "way_id", "left")
            .withColumns(name_columns)
        )
    )

    way_lookup = ways.selectExpr("way_id", "road AS near_road", "name_key AS near_key")
    mentions = skew_join(
        mentions, way_lookup, ["way_id"], "left", left_id=["record_id"]
    )
    similar_road = when(are_similar_names("name_key", "near_key"), col("near_road"))
    mentions = materialize(mentions.withColumn("similar_road", similar_road))
    unnamed_mentions = mentions.filter("name_key IS NULL").withColumns(
        {"road": col("near_road"), "anchor": lit(None)}
    )
    way_records = ways.selectExpr(
        "'ways' AS source",
        "way_id AS record_id",
        "road_name",
        "own_key AS name_key",
        "road",
    )
    matched_dfs = [
        way_records.withColumns(
            {"matched_by": lit("mapped"), "anchor": expr("'way:' || record_id")}
        ),
        unnamed_mentions.withColumn(
            "matched_by", expr("IF(road IS NULL, 'unnamed', 'place')")
        ),
        _match_by_name(mentions.filter("name_key IS NOT NULL"), ways, sites),
    ]
    return union_all(df.select(*_MATCH_COLUMNS) for df in matched_dfs)


def build_road_directory(links: DataFrame) -> DataFrame:
    """Return one row per `road_uid` with its most frequent spelling as `road_name` and its record count per source."""
    mode_expr = "min_by(road_name, struct(-records, road_name)) FILTER (WHERE name_key IS NOT NULL) AS road_name"
    return (
        links.filter("road_uid IS NOT NULL")
        .groupBy("road_uid", "road_name", "name_key")
        .agg(
            count("*").alias("records"),
            *(count_if(col("source") == name).alias(name) for name in _SOURCES),
        )
        .groupBy("road_uid")
        .agg(expr(mode_expr), *(F.sum(name).alias(name) for name in _SOURCES))
    )


def assign_stable_ids(anchors: DataFrame, registry: SnapshotTable) -> DataFrame:
    """Assign a `road_uid` to each `road` based on its `anchor` keys (ways or names), and update the registry.

    A road inherits the lowest id of its anchors, so merged roads keep the older id. If a road is
    split, the part with the most anchors inherits the id. Ids of deleted roads are never reused.
    """
    registered = registry.read()
    joined = materialize(anchors.join(registered, "anchor", "left"))
    inherited_ids = (
        joined.filter("road_uid IS NOT NULL")
        .groupBy("road_uid", "road")
        .count()
        .groupBy("road_uid")
        .agg(expr("min_by(road, struct(-count, road)) AS road"))
        .groupBy("road")
        .agg(F.min("road_uid").alias("road_uid"))
    )
    next_uid = next_id(registered, "road_uid")
    new_roads = (
        joined.select("road").distinct().join(inherited_ids, "road", "left_anti")
    )
    road_ids = materialize(
        inherited_ids.unionByName(
            add_row_numbers(new_roads, ["road"], "road_uid", next_uid)
        )
    )
    current_anchors = skew_join(
        joined.drop("road_uid"), road_ids, ["road"], left_id=["anchor"]
    ).drop("road")
    high_water_mark = (
        registered.filter(col("road_uid") == next_uid - 1).select("road_uid").distinct()
    )
    registry.write(
        current_anchors.unionByName(high_water_mark, allowMissingColumns=True)
    )
    return road_ids


def _cluster_mapped_roads(keyed_ways: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster ways into mapped roads, returning the ways and the sites, each labelled with its `road`.

    A site is a name and a grid cell within the match radius of a way with that name. Ways that share a site
    belong to the same road. A way with no name or no line geometry forms its own road.
    """
    cells = explode_to_cells(
        explode_way_segments(keyed_ways.filter("name_key IS NOT NULL"), ["name_key"]),
        _NAME_MATCH_RADIUS_M,
    )
    way_sites = materialize(cells.select("way_id", *_SITE_KEY).distinct())
    sites = way_sites.groupBy(*_SITE_KEY).agg(F.min("way_id").alias("b"))
    edges = skew_join(way_sites, sites, _SITE_KEY, left_id=["way_id"]).selectExpr(
        "way_id AS a", "b", "name_key"
    )
    components = connected_components(edges.filter("a != b").distinct(), ["name_key"])
    labelled = keyed_ways.drop("geometry").join(
        components.selectExpr("node AS way_id", "component"), "way_id", "left"
    )
    ways = materialize(
        labelled.withColumn("road", expr("'way:' || coalesce(component, way_id)"))
    )
    return ways, sites.join(ways.selectExpr("way_id AS b", "road"), "b").drop("b")


def _match_by_name(
    named_mentions: DataFrame, ways: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add `matched_by`, `road` and `anchor`. Each distinct match key is resolved once and then joined back."""
    match_columns = [*_SITE_KEY, "highway", "similar_road"]
    distinct_keys = named_mentions.select(*match_columns).distinct()
    site_lookup = _get_unique_road_per_key(sites, _SITE_KEY, "site")
    distinct_keys = materialize(
        skew_join(
            distinct_keys,
            site_lookup,
            _SITE_KEY,
            "left",
            left_id=match_columns,
            keys_like=named_mentions,
        )
    )
    is_matched = expr("coalesce(site.road, similar_road) IS NOT NULL")
    unmatched = distinct_keys.filter(~is_matched)

    def join_candidates(
        df: DataFrame, alias: str, keys: Sequence[str], candidates: DataFrame
    ) -> DataFrame:
        return skew_join(
            df,
            _get_unique_road_per_key(candidates, keys, alias),
            keys,
            "left",
            left_id=match_columns,
            keys_like=unmatched,
        )

    unmapped_sites = _cluster_unmapped_sites(
        unmatched.filter("cell IS NOT NULL AND site IS NULL")
    )
    enriched = join_candidates(unmatched, "place", _SITE_KEY, unmapped_sites)
    enriched = join_candidates(enriched, "any_place", ["name_key"], unmapped_sites)
    enriched = join_candidates(enriched, "any_way", ["name_key"], ways)
    enriched = join_candidates(enriched, "of_class", ["name_key", "highway"], ways)
    distinct_keys = enriched.unionByName(
        distinct_keys.filter(is_matched), allowMissingColumns=True
    )
    rules = {
        "name_and_place": "site.road",
        "similar_name": "similar_road",
        "unmapped_place": "place.road",
        "unique_name": "coalesce(any_way, any_place).road",
        "name_and_class": "of_class.road",
        "unmapped_name": "IF(coalesce(any_way, any_place) IS NULL, 'name:' || name_key, NULL)",
    }
    when_clauses = " ".join(
        f"WHEN {road_expr} IS NOT NULL THEN '{rule}'"
        for rule, road_expr in rules.items()
    )
    resolved = distinct_keys.selectExpr(
        *match_columns,
        f"CASE {when_clauses} ELSE 'ambiguous' END AS matched_by",
        f"coalesce({', '.join(rules.values())}) AS road",
    )
    anchor = when(
        col("matched_by").startswith("unmapped"),
        concat_ws(":", lit("name"), *_SITE_KEY),
    )
    resolved = resolved.withColumn("anchor", anchor)
    return skew_join(
        named_mentions,
        resolved,
        match_columns,
        "left",
        left_id=["record_id"],
        nulls_match=True,
    )


def _cluster_unmapped_sites(unmatched: DataFrame) -> DataFrame:
    """Assign a `road` to each distinct site. Sites with the same name in adjacent cells form one road."""
    sites = materialize(
        unmatched.select(*_SITE_KEY).distinct().withColumn("node", xxhash64(*_SITE_KEY))
    )
    neighbours = sites.select(
        "name_key",
        explode(forward_neighbour_cells("cell")).alias("cell"),
        col("node").alias("a"),
    )
    components = connected_components(
        neighbours.join(sites.withColumnRenamed("node", "b"), list(_SITE_KEY)),
        ["name_key"],
    )
    labelled = sites.join(components, "node", "left")
    return materialize(
        labelled.selectExpr(*_SITE_KEY, "'place:' || coalesce(component, node) AS road")
    )


def _get_unique_road_per_key(
    candidates: DataFrame, keys: Sequence[str], alias: str
) -> DataFrame:
    """Return one row per key with a struct column `alias` whose `road` field is null if several roads match."""
    return candidates.groupBy(*keys).agg(
        expr(f"struct(IF(min(road) = max(road), min(road), NULL) AS road) AS {alias}")
    )
