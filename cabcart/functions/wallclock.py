"""Time-zone-independent expressions for wall-clock (``timestamp_ntz``) values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving time gap. This module avoids those functions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Validate the format first: Spark's casts also accept bare years, one-digit fields and offsets.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z?"

# Session config key for additional Spark datetime patterns, separated by "|".
TIME_FORMATS_CONF = "spark.cabcart.timeFormats"

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for ``dt``, dropping its time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, falling back to ``formats``. Return null if none match.

    Allows surrounding spaces, a ``T`` separator, fractional seconds and a trailing ``Z`` (ignored).
    """
    text = F.trim(text)
    iso = F.when(
        text.rlike(rf"\A{DATE_PATTERN}[ T]{TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
    # Only the JSON reader parses patterns without a time zone and stays lenient in ANSI mode.
    json_text = F.to_json(F.struct(text.alias("at")))
    fallbacks = [
        F.from_json(json_text, "at timestamp_ntz", {"timestampNTZFormat": pattern})[
            "at"
        ]
        for pattern in formats
    ]
    # Check the year range because yyyy also accepts 0000 and signed years.
    return F.coalesce(
        iso, *(F.when(F.year(time).between(1, 9999), time) for time in fallbacks)
    )


def coerce_timestamp(
    df: DataFrame, col_name: str, formats: Sequence[str] = ()
) -> Column:
    """Convert a string or timestamp column to ``timestamp_ntz``.

    Non-ISO strings are tried against ``formats``, then the session's ``TIME_FORMATS_CONF`` patterns.
    """
    if isinstance(df.select(col_name).schema[0].dataType, StringType):
        session_formats = df.sparkSession.conf.get(TIME_FORMATS_CONF, "").split("|")
        return parse_timestamp(
            F.col(col_name), [*formats, *filter(None, session_formats)]
        )
    return F.col(col_name).cast("timestamp_ntz")


def weekday_run_id(time: Column | str) -> Column:
    """Return the ``run_id`` for a pickup time (Monday=1 to Sunday=7)."""
    return F.weekday(time) + 1


def day_of_week(time: Column | str) -> Column:
    """Return the weekday number used by the marts (Sunday=0 to Saturday=6)."""
    return F.dayofweek(time) - 1


def day_name(time: Column | str) -> Column:
    """Return the English weekday name."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(time))


def date_of(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time).cast("date")


def month_start(time: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_of(time), "month")


def month_label(time: str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring_index(date_of(time).cast("string"), "-", 2)


def month_number(time: str) -> Column:
    """Return a month index in which consecutive months differ by one."""
    return F.year(time) * 12 + F.month(time)


def hours(count: Column) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def hour_start(time: str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(time).cast("timestamp_ntz") + hours(F.hour(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds, truncated towards zero."""
    return (end - start).cast("bigint")


def epoch_minute(time: Column) -> Column:
    """Return wall-clock minutes since 1970-01-01, monotonically non-decreasing in ``time``."""
    return F.floor(seconds_between(timestamp_literal(_EPOCH), time) / 60)
