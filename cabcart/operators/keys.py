"""Validation of primary keys, which Parquet tables do not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcart.errors import KeyViolation

_MAX_ERROR_EXAMPLES = 5


def find_invalid_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the null or duplicate key values, with their ``count``."""
    return df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))


def require_primary_key(df: DataFrame, table_name: str, key: str = "id") -> None:
    """Raise ``KeyViolation`` with example values unless ``key`` is non-null and unique."""
    if examples := find_invalid_keys(df, key).take(_MAX_ERROR_EXAMPLES):
        values = [row[key] for row in examples]
        raise KeyViolation(
            f"{table_name}.{key} is null or repeated, for example {values}"
        )
