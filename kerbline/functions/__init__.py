"""Column expressions. Each takes columns or column names and returns a column."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expression for `withColumn` so that Spark does not inline it into downstream filters.

    The optimizer pushes a filter below the projection it depends on by duplicating the expression,
    which doubles the cost of parsing. Exploding a single-element array acts as an optimization barrier.
    """
    return explode(array(value))
