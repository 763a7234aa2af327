"""Prepare raw trips for storage: normalize names and types, assign weekday runs, add lineage."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cabcart.errors import BatchRejected, reject_batch
from cabcart.families import Family, detect_family
from cabcart.functions import wallclock
from cabcart.functions.numbers import nan_to_null
from cabcart.functions.text import quote_name

Clock = Callable[[], datetime]

_NUMBER_TYPES = {"bigint", "double"}


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names, raising ``BatchRejected`` if any would collide."""
    names = [name.lower() for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise BatchRejected(f"column names differ only in case: {duplicates}")
    return df.toDF(*names)


def storage_type(data_type: DataType) -> DataType:
    """Map ``data_type`` to one of the four storage types."""
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, FloatType | DoubleType):
        return DoubleType()
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return TimestampNTZType()
    return StringType()


def to_storage_types(df: DataFrame) -> DataFrame:
    """Cast every column to bigint, double, timestamp_ntz or string, replacing NaN with null.

    Numeric widths often differ between monthly files, but map to the same storage types.
    """
    return df.select(
        *[_cast_to_storage_type(field).alias(field.name) for field in df.schema]
    )


def _cast_to_storage_type(field: StructField) -> Column:
    value = F.col(quote_name(field.name))
    target_type = storage_type(field.dataType)
    if target_type != field.dataType:
        value = value.cast(target_type)
    return nan_to_null(value) if isinstance(target_type, DoubleType) else value


def align_numeric_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast columns between bigint and double to match ``target_schema``.

    Publishers write counts as doubles in some files and as integers in others. A lossy cast
    rejects the batch with an error that names the column.
    """
    target_types = {
        field.name: field.dataType.simpleString() for field in target_schema
    }
    mismatched = [
        name
        for name, dtype in df.dtypes
        if {dtype, target_types.get(name)} == _NUMBER_TYPES
    ]
    return df.withColumns(
        {name: _cast_lossless(name, target_types[name]) for name in mismatched}
    )


def _cast_lossless(name: str, target_type: str) -> Column:
    value = F.col(quote_name(name))
    as_bigint = value.try_cast("bigint")
    as_double = value.cast("double")
    # Spark casts 2^63 to the largest bigint, which as a double is 2^63 again.
    is_exact = (
        (as_bigint == as_double)
        & (as_double.try_cast("bigint") == as_bigint)
        & (as_double < 2.0**63)
    )
    reason = F.concat(
        F.lit(f"{name} is stored as {target_type}, which cannot hold "), value
    )
    return F.when(value.isNull() | is_exact, value.try_cast(target_type)).otherwise(
        reject_batch(reason)
    )


def coerce_pickup(raw: DataFrame, family: Family) -> DataFrame:
    """Lowercase the column names and convert the pickup to a timestamp, or null if invalid."""
    trips = lowercase_columns(raw)
    if family.pickup not in trips.columns:
        raise BatchRejected(
            f"{family.name} trips lack the pickup column {family.pickup}"
        )
    pickup = wallclock.coerce_timestamp(trips, family.pickup, family.time_formats)
    return trips.withColumn(family.pickup, pickup)


def assign_runs(raw: DataFrame, family: Family) -> DataFrame:
    """Apply ``coerce_pickup`` and add the pickup weekday's ``run_id``, or null without a pickup."""
    return coerce_pickup(raw, family).withColumn(
        "run_id", wallclock.weekday_run_id(family.pickup)
    )


def add_lineage_columns(
    df: DataFrame, extraction_time: datetime, load_time: datetime
) -> DataFrame:
    """Add both lineage timestamps as literals, so that a retried task writes the same rows."""
    return df.withColumns(
        {
            "extraction_time": wallclock.timestamp_literal(extraction_time),
            "load_time": wallclock.timestamp_literal(max(extraction_time, load_time)),
        }
    )


def clean_trips(
    raw: DataFrame,
    family: Family,
    clock: Clock = datetime.now,
    extraction_time: datetime | None = None,
) -> DataFrame:
    """Keep rows with a valid pickup and add ``run_id`` and lineage, for all runs in one pass.

    ``extraction_time`` is when the caller started fetching ``raw``. It defaults to now.
    """
    valid = assign_runs(raw, family).filter(F.col(family.pickup).isNotNull())
    return add_lineage_columns(valid, extraction_time or clock(), clock())


def with_times(trips: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Add ``pickup`` and ``dropoff`` timestamps, so that reports work with either family."""
    family = detect_family(trips)
    time_columns = {
        "pickup": wallclock.coerce_timestamp(trips, family.pickup, time_formats)
    }
    if family.dropoff in map(str.lower, trips.columns):
        time_columns["dropoff"] = wallclock.coerce_timestamp(
            trips, family.dropoff, time_formats
        )
    return trips.withColumns(time_columns)


def filter_dated_trips(trips: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Apply ``with_times`` and drop rows without a pickup time, as ingestion does."""
    return with_times(trips, time_formats).filter(F.col("pickup").isNotNull())


def has_plausible_duration() -> Column:
    """Check that ``dropoff`` follows ``pickup`` within 24 hours; null if either is missing."""
    pickup = F.col("pickup")
    dropoff = F.col("dropoff")
    return (dropoff > pickup) & (dropoff <= pickup + wallclock.hours(F.lit(24)))


def trip_key_columns(raw: DataFrame) -> list[str]:
    """Return the deduplication key: every column except ``source_url``, as trips have no ID."""
    return [quote_name(name) for name in raw.columns if name != "source_url"]


def run_id_for_weekday(weekday_index: int) -> int:
    """Return the run ID for a weekday index, from Monday (0) to Sunday (6)."""
    if weekday_index not in range(7):
        raise ValueError(f"a weekday index runs from 0 to 6, not {weekday_index!r}")
    return weekday_index + 1
