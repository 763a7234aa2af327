"""Text normalization and metadata extraction from trip file names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcart.families import GREEN, YELLOW

UNDATED = "undated"


def quote_name(name: str) -> str:
    """Quote an identifier so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def dedup_key(text: Column | str) -> Column:
    """Build a deduplication key by trimming and lowercasing ASCII letters; null if empty."""
    normalized = F.translate(
        F.trim(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit(""))


def file_month(url: Column | str) -> Column:
    """Extract the first ``yyyy-MM`` from a file URL, defaulting to ``undated``."""
    return F.coalesce(F.regexp_substr(url, F.lit("[0-9]{4}-[0-9]{2}")), F.lit(UNDATED))


def path_month(path: Column | str) -> Column:
    """Extract the month from the file name, or else the nearest parent directory that has one."""
    return file_month(F.array_join(F.reverse(F.split(path, "/")), "/"))


def taxi_type(url: str) -> Column:
    """Return ``yellow`` if the file URL contains that string, otherwise ``green``."""
    return F.when(F.col(url).contains(YELLOW.name), YELLOW.name).otherwise(GREEN.name)


def words(col_name: str) -> Column:
    """Tokenize text in any script into lowercase words and pictographs; empty array for null."""
    lowercased = F.lower(F.coalesce(col_name, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]++|\p{So}"), 0)
