"""Null-safe and skew-aware joins."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcart.functions.numbers import hash_bucket
from cabcart.functions.text import quote_name
from cabcart.operators.sizing import fits_broadcast
from cabcart.session import shuffle_partitions

_MAX_HOT_KEYS = 500
_TRACKED_KEYS = 3000
_MAX_KEYS_IN_FILTER = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    join_key = F.struct(*keys)
    keyed_right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(keyed_right, "_key", how).drop("_key")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup is broadcast if it is known to fit. Otherwise one bounded-memory scan of the key
    column finds the hot keys. Their fact rows are salted across all partitions, and only their
    lookup rows are replicated. If ``facts`` is expensive to compute, pass a cheaper DataFrame with
    the same ``key`` distribution as ``skewed_like`` for that scan. ``how`` is inner, left, semi or
    anti. The fact columns come first, in their original order.
    """
    if fits_broadcast(lookup):
        joined = facts.join(F.broadcast(lookup), key, how)
    elif hot_hashes := find_hot_keys(
        facts if skewed_like is None else skewed_like, F.xxhash64(key)
    ):
        joined = _salted_join(facts, lookup, key, how, F.xxhash64(key).isin(hot_hashes))
    else:
        joined = facts.join(lookup, key, how)
    lookup_columns = [name for name in joined.columns if name not in facts.columns]
    return joined.select(*map(quote_name, [*facts.columns, *lookup_columns]))


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return up to 500 hot values of ``key``.

    A value is hot if its row count reaches both half an average partition and the partition count.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sketch = F.call_function(
        "approx_top_k", key, F.lit(_MAX_HOT_KEYS), F.lit(_TRACKED_KEYS)
    )
    top_keys, row_count = df.agg(sketch, F.count("*")).first()
    return [
        value
        for value, count in top_keys
        if count >= max(row_count / num_partitions / 2, num_partitions)
    ]


def _salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, is_hot: Column
) -> DataFrame:
    num_salts = shuffle_partitions(facts.sparkSession)
    # One non-key column usually varies; the input partition ID splits even identical rows.
    salt_columns = [quote_name(name) for name in facts.columns if name != key][:1]
    salt = hash_bucket(num_salts, *salt_columns, F.spark_partition_id()).cast("int")
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
        .join(lookup.withColumn("_salt", all_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is among the distinct keys in ``keys_df``.

    A short key list becomes a filter, which enables data skipping; a long one uses a semi join.
    """
    predicate = build_key_filter(keys_df, key)
    if predicate is None:
        return lookup_join(df, keys_df.select(key), key, "semi")
    return df.filter(predicate)


def build_key_filter(keys_df: DataFrame, key: str) -> Column | None:
    """Return an IN filter for the distinct keys in ``keys_df``, or ``None`` if it has too many."""
    keys = [value for (value,) in keys_df.select(key).take(_MAX_KEYS_IN_FILTER + 1)]
    if len(keys) > _MAX_KEYS_IN_FILTER:
        return None
    return F.col(key).isin([_safe_literal(value) for value in keys])


def _safe_literal(value) -> Column:
    """Build a literal, bypassing Java's legacy calendar, which corrupts or rejects early dates."""
    return (
        F.lit(value.isoformat()).cast("date") if type(value) is date else F.lit(value)
    )
