"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, md5


def is_held_out(id_column: str) -> Column:
    """Return true for about 3/16 of all IDs. The split is hash-based, so it stays stable as the table grows."""
    return md5(col(id_column).cast("string")) < "3"
