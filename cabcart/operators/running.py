"""Running totals over groups too large for one task.

A plain window sends a whole group to one task. Here each group is split into ordered blocks that
are scanned independently, and a window over one summary row per block supplies each block's offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcart.functions.numbers import hash_bucket

_NUMBERING_BLOCKS = 4096


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    *,
    block: Column,
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    group_sums: Mapping[str, Column] | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Add cumulative aggregates for each group, ordered by ``block`` and then by ``order``.

    ``sums`` and ``maxima`` include the current row; ``group_sums`` cover the whole group.
    Summed values must not be null. Null keys form groups. ``block`` should have bounded
    cardinality, such as the hour of the timestamp in ``order``. ``having``, a predicate on the
    ``group_sums``, filters out whole groups before their rows are scanned.
    """
    maxima, group_sums = maxima or {}, group_sums or {}
    # Use one struct as both the join key and the window partition key, so they share a shuffle.
    keyed = df.withColumn("_block", F.struct(*keys, block.alias("_position")))

    block_summaries = keyed.groupBy("_block").agg(
        *[F.sum(expr).alias(name) for name, expr in {**sums, **group_sums}.items()],
        *[F.max(expr).alias(name) for name, expr in maxima.items()],
    )
    group_window = Window.partitionBy(*[F.col("_block")[key] for key in keys])
    preceding_window = group_window.orderBy("_block._position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = block_summaries.select(
        "_block",
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in sums
        ],
        *[F.max(name).over(preceding_window).alias(name) for name in maxima],
        *[F.sum(name).over(group_window).alias(name) for name in group_sums],
    )
    if having is not None:
        offsets = offsets.filter(having)

    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return keyed.join(offsets, "_block").select(
        *df.columns,
        *[
            (F.col(name) + F.sum(expr).over(running_window)).alias(name)
            for name, expr in sums.items()
        ],
        *[
            F.greatest(name, F.max(expr).over(running_window)).alias(name)
            for name, expr in maxima.items()
        ],
        *group_sums,
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], unique: str, min_size: int = 1
) -> DataFrame:
    """Keep groups of at least ``min_size`` rows, adding ``group_size`` and a 1-based ``row_num``.

    The numbering is arbitrary but deterministic, given the values of the ``unique`` column.
    """
    return running_totals(
        df,
        keys,
        block=hash_bucket(_NUMBERING_BLOCKS, unique),
        order=[unique],
        sums={"row_num": F.lit(1)},
        group_sums={"group_size": F.lit(1)},
        having=F.col("group_size") >= min_size,
    )
