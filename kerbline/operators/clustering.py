"""k-modes clustering for categorical data (Huang, 1998). A profile is a cluster's centroid of per-column modes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    element_at,
    expr,
    lit,
)

from kerbline.functions import quoted
from kerbline.operators.columns import unpivot_columns
from kerbline.operators.staging import materialize

Profile = tuple[str, ...]


def fit_kmodes(
    df: DataFrame, columns: Sequence[str], num_clusters: int
) -> list[Profile]:
    """Fit k-modes on the given non-null string columns and return a distinct profile for each cluster.

    Returns `num_clusters` profiles with non-empty clusters, or one per distinct value combination if there are fewer.
    A profile is updated only if that reduces the total mismatch count, which guarantees convergence.
    """
    combination_counts = materialize(
        df.groupBy(*map(quoted, columns)).agg(count("*").alias("rows"))
    )
    profiles = _init_profiles(combination_counts, columns, num_clusters)
    while profiles:
        assignments = assign_clusters(combination_counts, columns, profiles)
        modes = _compute_cluster_modes(assignments, columns)
        if empty_clusters := [
            cluster for cluster in range(len(profiles)) if cluster not in modes
        ]:
            highest_cost_row = assignments.orderBy(
                desc(col("rows") * col("mismatches")), *map(quoted, columns)
            ).first()
            profiles[empty_clusters[0]] = tuple(
                highest_cost_row[name] for name in columns
            )
        elif modes == dict(enumerate(profiles)):
            break
        else:
            profiles = [modes[cluster] for cluster in range(len(profiles))]
    return profiles


def assign_clusters(
    df: DataFrame, columns: Sequence[str], profiles: Sequence[Profile]
) -> DataFrame:
    """Add each row's nearest `profile`, its index as `cluster`, and the Hamming distance to it as `mismatches`."""
    profile_literals = [
        [f"CAST(X'{value.encode().hex()}' AS STRING)" for value in profile]
        for profile in profiles
    ]
    distance_exprs = [
        " + ".join(
            f"INT({quoted(name)} != {value})" for name, value in zip(columns, literals)
        )
        for literals in profile_literals
    ]
    profiles_sql = ", ".join(
        f"array({', '.join(literals)})" for literals in profile_literals
    )
    return (
        df.selectExpr(
            "*", f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<INT>) AS _distances"
        )
        .selectExpr("*", "array_min(_distances) AS mismatches")
        .selectExpr("*", "INT(array_position(_distances, mismatches)) - 1 AS cluster")
        .selectExpr(
            "*",
            f"get(CAST(array({profiles_sql}) AS ARRAY<ARRAY<STRING>>), cluster) AS profile",
        )
        .drop("_distances")
    )


def _init_profiles(
    combination_counts: DataFrame, columns: Sequence[str], num_clusters: int
) -> list[Profile]:
    """Greedily pick initial profiles, maximizing row count times squared distance to the nearest one already picked."""
    profiles: list[Profile] = []
    while len(profiles) < num_clusters:
        candidates = (
            assign_clusters(combination_counts, columns, profiles)
            .fillna(1, "mismatches")
            .filter("mismatches > 0")
        )
        highest_cost_row = candidates.orderBy(
            expr("-`rows` * mismatches * mismatches"), *map(quoted, columns)
        ).first()
        if highest_cost_row is None:
            break
        profiles.append(tuple(highest_cost_row[name] for name in columns))
    return profiles


def _compute_cluster_modes(
    assignments: DataFrame, columns: Sequence[str]
) -> dict[int, Profile]:
    """Compute the mode of each column for each non-empty cluster. Ties favour the current profile's value."""
    column_position = array_position(lit(list(columns)), col("column_name")).cast("int")
    mode_rows = (
        unpivot_columns(
            assignments, columns, "string", keep=["cluster", "profile", "rows"]
        )
        .withColumn("is_change", col("value") != element_at("profile", column_position))
        .groupBy("cluster", "column_name", "value", "is_change")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("cluster", "column_name")
        .agg(expr("min_by(value, struct(-`rows`, is_change, value))"))
        .collect()
    )
    modes = {(cluster, name): value for cluster, name, value in mode_rows}
    return {
        cluster: tuple(modes[cluster, name] for name in columns) for cluster, _ in modes
    }
