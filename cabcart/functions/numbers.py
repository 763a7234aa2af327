"""NaN-safe numeric expressions. Spark sorts NaN above all numbers and propagates it in sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_non_negative(col_name: str) -> Column:
    """Check for ``>= 0`` and not NaN. The comparison is separate to allow predicate pushdown."""
    return (F.col(col_name) >= 0) & ~F.isnan(col_name)


def non_negative_or_null(col_name: str) -> Column:
    """Replace negative values and NaN with null."""
    return F.when(is_non_negative(col_name), F.col(col_name))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, ignoring null and NaN. Return 0 if no values remain."""
    return F.coalesce(F.sum(nan_to_null(value)), F.lit(0.0))


def hash_bucket(num_buckets: int | Column, *cols: Column | str) -> Column:
    """Hash into ``[0, num_buckets)``. Unlike ``rand``, this is deterministic on task retries."""
    return F.pmod(F.xxhash64(*cols), num_buckets)
