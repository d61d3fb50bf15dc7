"""Star schema with seven dimensions and one fact table. The grain is one fact per merged row."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbline.fields import LABEL_COLUMNS, MERGED_SORT_COLUMNS
from kerbline.functions import quoted
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import is_broadcastable
from kerbline.sources import files
from kerbline.sources.tables import literal_table, to_schema_ddl, table_path


@dataclass(frozen=True)
class Attribute:
    """A dimension column, with an optional maximum string length and an optional name in the stored table."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    stored_as: str | None = None


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its foreign key column in the fact table, and the attributes that form its natural key."""

    table: str
    key: str
    attributes: tuple[Attribute, ...]

    @property
    def names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def stored_columns(self) -> dict[str, str]:
        """Column names and types of the stored table, ordered as `key` followed by `names`."""
        return {"id": "bigint"} | {
            attr.stored_as or attr.name: attr.data_type for attr in self.attributes
        }


def _make_label_dimension(
    table: str, key: str, name: str, max_length: int = 100, stored_as: str | None = None
) -> Dimension:
    return Dimension(table, key, (Attribute(name, "string", max_length, stored_as),))


LABEL_DIMENSIONS = (
    _make_label_dimension(
        "dim_injury_severity",
        "injury_severity_id",
        "most_severe_injury",
        stored_as="severity_label",
    ),
    _make_label_dimension("dim_weather_condition", "weather_id", "weather_condition"),
    _make_label_dimension(
        "dim_traffic_control_device", "traffic_control_id", "traffic_control_device"
    ),
    _make_label_dimension("dim_first_crash_type", "crash_type_id", "first_crash_type"),
    _make_label_dimension(
        "dim_prim_contributory_cause",
        "cause_id",
        "prim_contributory_cause",
        max_length=255,
    ),
)

ROAD_DIMENSION = Dimension(
    "dim_road",
    "road_id",
    (
        Attribute("road_name", max_length=255),
        Attribute("highway_type", max_length=50),
        Attribute("surface", max_length=50),
        Attribute("maxspeed_kmh", "double"),
        Attribute("lit", "boolean"),
        Attribute("oneway", "boolean"),
    ),
)

TIME_DIMENSION = Dimension(
    "dim_time",
    "time_id",
    (
        Attribute("crash_year", "int", stored_as="year"),
        Attribute("crash_month_num", "int", stored_as="month"),
        Attribute("crash_day", "int", stored_as="day"),
        Attribute("crash_hour", "int", stored_as="hour"),
        Attribute("crash_day_of_week", "int", stored_as="day_of_week"),
    ),
)

DIMENSIONS = (*LABEL_DIMENSIONS, ROAD_DIMENSION, TIME_DIMENSION)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
ATTRIBUTES = tuple(name for dimension in DIMENSIONS for name in dimension.names)

# Attributes used to denormalize a fact. The other time attributes can be derived from its `crash_date`.
OUTPUT_ATTRIBUTES = (*LABEL_COLUMNS, *ROAD_DIMENSION.names, "crash_day_of_week")

FACT_TABLE = "fact_accidents"
FACT_COLUMNS = {
    "id_fact": "bigint",
    "crash_date": "timestamp_ntz",
    "num_units": "int",
} | dict.fromkeys(DIMENSION_KEYS, "bigint")

# Link a stored fact to its merged row so it can be traced and corrected. Null for facts from other sources.
LINEAGE_COLUMNS = dict.fromkeys(MERGED_SORT_COLUMNS, "bigint")

# Schemas of the warehouse snapshot in a data directory. All five label dimensions share one table.
STORED_TABLES = {
    "stored_labels": {
        "label_id": "bigint",
        "dim_name": "string",
        "label_text": "string",
    },
    "stored_roads": dict(
        zip(
            [ROAD_DIMENSION.key, *ROAD_DIMENSION.names],
            ROAD_DIMENSION.stored_columns.values(),
        )
    ),
    "stored_times": dict(
        zip(
            [TIME_DIMENSION.key, *TIME_DIMENSION.names],
            TIME_DIMENSION.stored_columns.values(),
        )
    ),
    "stored_facts": FACT_COLUMNS,
}


@dataclass(frozen=True)
class StarSchema:
    """The dimension and fact tables of a warehouse. Each dimension has its key column followed by its attributes."""

    dimensions: Mapping[Dimension, DataFrame]
    facts: DataFrame

    def describe(
        self, df: DataFrame, names: Iterable[str], row_id: Sequence[str] = ("id_fact",)
    ) -> DataFrame:
        """Left join the named attributes onto rows with dimension keys. Null or unmatched keys yield nulls."""
        attrs_by_dim = group_attributes_by_dimension(names)
        dimension_dfs = {
            dim: self.dimensions[dim].select(dim.key, *attrs_by_dim[dim])
            for dim in attrs_by_dim
        }
        columns = [
            *df.columns,
            *(name for dim in attrs_by_dim for name in attrs_by_dim[dim]),
        ]
        # Run shuffle joins first, starting with those that add no string columns, to keep the shuffled rows narrow.
        for dim in sorted(
            attrs_by_dim,
            key=lambda dim: (
                is_broadcastable(dimension_dfs[dim]),
                dim != TIME_DIMENSION,
            ),
        ):
            df = skew_join(
                df,
                dimension_dfs[dim],
                [dim.key],
                "left",
                left_id=row_id,
                keys_like=self.facts,
            )
        return df.select(*map(quoted, columns))


def group_attributes_by_dimension(names: Iterable[str]) -> dict[Dimension, list[str]]:
    """Group the given attribute names by dimension, omitting dimensions that have none of them."""
    names = set(names)
    attrs_by_dim = {
        dimension: [name for name in dimension.names if name in names]
        for dimension in DIMENSIONS
    }
    return {dimension: attrs for dimension, attrs in attrs_by_dim.items() if attrs}


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the warehouse snapshot in `data_dir`."""
    path = table_path(data_dir, name)
    files.require_paths(spark, path)
    return spark.read.schema(to_schema_ddl(STORED_TABLES[name])).parquet(path)


def split_label_dimensions(
    labels_df: DataFrame, by_id_alone: bool = False
) -> dict[Dimension, DataFrame]:
    """Split the combined label table into the five label dimensions.

    With `by_id_alone`, every dimension contains every label, so a fact that references a label from
    another dimension still resolves to its text.
    """
    return {
        dimension: labels_df.filter(
            lit(by_id_alone) | (col("dim_name") == dimension.names[0])
        )
        .select("label_id", "label_text")
        .toDF(dimension.key, *dimension.names)
        for dimension in LABEL_DIMENSIONS
    }


def read_stored_star(
    spark: SparkSession, data_dir: str, by_id_alone: bool = False
) -> StarSchema:
    """Read the warehouse snapshot in `data_dir`. Only the dimension ids are guaranteed to be unique."""
    labels_df, roads_df, times_df, facts_df = (
        read_stored_table(spark, data_dir, name) for name in STORED_TABLES
    )
    return StarSchema(
        {
            **split_label_dimensions(labels_df, by_id_alone),
            ROAD_DIMENSION: roads_df,
            TIME_DIMENSION: times_df,
        },
        facts_df,
    )


def create_empty_star(spark: SparkSession) -> StarSchema:
    """Create a star schema with empty tables."""
    dimensions = {
        dim: literal_table(spark, [], to_schema_ddl(dim.stored_columns)).toDF(
            dim.key, *dim.names
        )
        for dim in DIMENSIONS
    }
    return StarSchema(dimensions, literal_table(spark, [], to_schema_ddl(FACT_COLUMNS)))
