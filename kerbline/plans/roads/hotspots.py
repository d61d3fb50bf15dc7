"""Grid-based accident hotspot detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from kerbline.functions import geo
from kerbline.operators.graph import connected_components
from kerbline.operators.spatial import CELL_COLUMNS, LOCATION_COLUMNS
from kerbline.operators.staging import materialize
from kerbline.sources.tables import read_table


def find_hotspots(
    accidents: DataFrame, cells_per_degree: int, min_accidents: int
) -> DataFrame:
    """Return one row per cluster of dense grid cells sharing an edge or corner, keyed by its south-western cell.

    The position (0, 0) is excluded because devices report it when they have no GPS fix.
    """
    # Cell ids are row-major, with padding so that adjacency never wraps from one row to the next.
    row_stride = 360 * cells_per_degree + 3
    dense_cells = materialize(
        accidents.filter(geo.is_valid_coordinate())
        .filter("latitude != 0 OR longitude != 0")
        .withColumns(geo.grid_cell_columns(cells_per_degree))
        .groupBy(*CELL_COLUMNS)
        .agg(
            count("*").alias("n"),
            *(F.sum(name).alias(name) for name in LOCATION_COLUMNS),
        )
        .filter(col("n") >= min_accidents)
        .withColumn("node", col("cell_lat") * row_stride + col("cell_lon"))
    )
    forward_neighbours = ", ".join(
        f"node + {offset}" for offset in (1, row_stride - 1, row_stride, row_stride + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({forward_neighbours})) AS b"
    ).join(dense_cells.selectExpr("node AS b"), "b")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("hotspot"))
        .agg(
            *(min_by(name, "node").alias(name) for name in CELL_COLUMNS),
            count("*").alias("cells"),
            F.sum("n").alias("accident_count"),
            *(
                (F.sum(name) / F.sum("n")).alias(f"mean_{name}")
                for name in LOCATION_COLUMNS
            ),
        )
        .drop("hotspot")
    )


def accident_hotspots(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: int = 500,
    min_accidents: int = 25,
) -> DataFrame:
    """Find contiguous areas where every grid cell (about 200 metres by default) has at least `min_accidents`.

    Requires no map data. Returns each area's first cell as `cell_lat` and `cell_lon`, its `cells` and
    `accident_count`, and the accidents' centroid as `mean_latitude` and `mean_longitude`.
    """
    return find_hotspots(
        read_table(spark, data_dir, "accidents"), cells_per_degree, min_accidents
    )
