"""Exact quantiles without holding a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcart.operators.running import running_totals

_BLOCKS_PER_LOG_UNIT = 256


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Compute the value count and linearly interpolated quantiles of each group.

    Equal values are counted before the shuffle. The distinct values are then sorted in blocks,
    each spanning less than 0.5% in magnitude. Values must not be null or NaN.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    cumulative = running_totals(
        histogram,
        keys,
        block=F.floor(
            F.signum(value_col) * F.log1p(F.abs(value_col)) * _BLOCKS_PER_LOG_UNIT
        ),
        order=[value_col],
        sums={"_through": F.col("_copies")},
        group_sums={count: F.col("_copies")},
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col(count) - 1) * probability
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return F.when(low == high, low).otherwise(low + (high - low) * (position % 1))

    return cumulative.groupBy(*keys, count).agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ]
    )
