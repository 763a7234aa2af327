"""Helpers for expensive per-row expressions, such as text parsing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are used downstream.

    After ``withColumns``, Catalyst inlines an expression into every filter on its column. It does
    not inline generator output, so the columns are produced by a single-row generator.
    """
    values = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(values)))
