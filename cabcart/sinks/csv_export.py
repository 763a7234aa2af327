"""CSV exports for spreadsheets and other tools outside Spark."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcart import filesystem
from cabcart.functions.text import quote_name

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back.

    Adaptive query execution coalesces a small aggregate into one file. Larger results span several
    files, whose names preserve the row order.

    ``path`` must not exist unless ``replace`` is set. A previous export stays in place until the
    new one is complete, and is then moved to the sibling ``_replaced`` directory.
    """
    columns = [
        (
            _format_plain_decimal(name)
            if dtype == "double"
            else F.col(quote_name(name))
        ).alias(name)
        for name, dtype in df.dtypes
    ]
    writer = df.select(*columns).write.options(**_CSV_OPTIONS)
    spark = df.sparkSession
    if replace and filesystem.exists(spark, path):
        parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
        backup_path = f"{parent}/_replaced/{name}-{uuid.uuid4().hex}"
        writer.csv(f"{backup_path}.draft")
        filesystem.move(spark, path, backup_path)
        filesystem.move(spark, f"{backup_path}.draft", path)
    else:
        writer.csv(path)
    reader = spark.read.schema(df.schema).options(**_CSV_OPTIONS)
    # Use a null sentinel that never occurs so that quoted empty strings are not read as null.
    return reader.csv(
        path, mode="FAILFAST", enforceSchema=False, multiLine=True, nullValue="\0"
    )


def _format_plain_decimal(col_name: str) -> Column:
    """Format large doubles without scientific notation.

    Spark would write ten million as ``1.0E7``. From that magnitude up, a scale of 10 is lossless.
    """
    value = F.col(quote_name(col_name))
    digits = F.regexp_replace(
        value.try_cast("decimal(38,10)").cast("string"), r"(?<!\.)0+$", ""
    )
    return F.coalesce(F.when(F.abs(value) >= 1e7, digits), value.cast("string"))
