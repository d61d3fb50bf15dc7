"""Parse stored responses from the map's tag lookup service: `{"elements": [{"tags": {...}}, ...]}`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from kerbline.fields import ROAD_TAGS
from kerbline.operators.documents import parse_json_document, extract_json_fields

_OUTCOME_SQL = """
    CASE WHEN NOT status <=> 200 THEN 'http_error'
         WHEN NOT is_object THEN 'bad_json'
         WHEN coalesce(elements, 0) = 0 THEN 'no_elements'
         WHEN tag_count = 0 THEN 'no_tags'
         ELSE 'ok'
    END
"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each `body` into an `outcome` plus the `tag_count` and road tags of its first element.

    `is_good` flags a valid response: status 200 with an `elements` array, even an empty one.
    """
    masked_df = responses.withColumn("body", expr("IF(status = 200, body, NULL)"))
    # Only the element count is needed, so cast the elements to the type that uses the least memory.
    parsed_df = parse_json_document(masked_df, "body").selectExpr(
        "*",
        "array_size(try_variant_get(document, '$.elements', 'array<boolean>')) AS elements",
        "greatest(size(try_variant_get(document, '$.elements[0].tags', 'map<string, string>')), 0) AS tag_count",
    )
    return extract_json_fields(
        parsed_df, dict.fromkeys(ROAD_TAGS, "string"), "$.elements[0].tags"
    ).selectExpr(
        "response_id",
        "point_id",
        "fetched_at",
        "status",
        "elements IS NOT NULL AS is_good",
        f"{_OUTCOME_SQL} AS outcome",
        "tag_count",
        *ROAD_TAGS,
    )


def get_latest_tags(responses: DataFrame) -> DataFrame:
    """Return the id, fetch time and road tags of the latest valid response per `point_id`, in batch or streaming."""
    latest_response = F.max(struct("fetched_at", "response_id", *ROAD_TAGS)).alias(
        "newest"
    )
    return (
        parse_responses(responses)
        .filter("is_good")
        .groupBy("point_id")
        .agg(latest_response)
        .select(
            "point_id",
            *(f"newest.{name}" for name in ("response_id", "fetched_at", *ROAD_TAGS)),
        )
    )
