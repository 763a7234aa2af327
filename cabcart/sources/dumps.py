"""Parse SQL dumps with one ``INSERT`` per line into typed rows, using column expressions.

A statement is a line that starts with ``INSERT INTO`` and a table name. It is well-formed if it
continues with ``(columns) VALUES (values);``, lists distinct columns of that table, and gives each
a value of its type or ``NULL``. Strings are single-quoted, with quotes escaped as ``''``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcart.functions.wallclock import DATE_PATTERN, TIME_PATTERN
from cabcart.operators.costly import evaluate_once
from cabcart.operators.joins import lookup_join
from cabcart.operators.running import running_totals
from cabcart.schemas import TableSchema
from cabcart.workspace import ScratchDir, materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_VALUE_PATTERN = r"'(?:[^']++|'')*+'|[^ ,'()]++"
_INSERT_PREFIX_PATTERN = (
    r"\AINSERT INTO {table} *+\( *+(\w++(?: *+, *+\w++)*+) *+\) *+VALUES *+\("
)
_INSERT_VALUES_PATTERN = (
    rf" *+((?:{_VALUE_PATTERN})(?: *+, *+(?:{_VALUE_PATTERN}))*+) *+\) *+; *+\z"
)

_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "int": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z",
}
_TIMESTAMP_PATTERN = rf"\A'{DATE_PATTERN}T{TIME_PATTERN}'\z"

# Barcodes are dumped as unquoted digits, but are parsed as strings to preserve leading zeros.
_NUMERIC_STRING_COLUMNS = {"ean"}


def read_dump_files(
    spark: SparkSession, *paths: str, scratch: ScratchDir | None = None
) -> DataFrame:
    """Read dumps as ``line_id``, ``dump_file`` and ``line_text``, numbered in file name order.

    Lines are numbered within each input split, then offset by the line count of earlier splits.
    This requires materializing the lines once, in ``scratch`` if provided.
    """
    save = scratch.save if scratch else partial(materialize, purpose="dump-lines")
    # By default a lone carriage return would end a line too, even inside a quoted string.
    lines = spark.read.text(list(paths), lineSep="\n").select(
        F.rtrim("value", F.lit("\r")).alias("line_text"),
        F.col("_metadata.file_name").alias("dump_file"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
    )
    lines = save(lines)
    splits = running_totals(
        lines.groupBy("split").agg(
            F.count("*").alias("lines"), F.max("position").alias("last")
        ),
        [],
        block=F.col("split.file_path"),
        order=["split.file_block_start"],
        sums={"through": F.col("lines")},
    )
    offsets = splits.select("split", (F.col("through") - F.col("last")).alias("shift"))
    with_offsets = lookup_join(lines, save(offsets), "split")
    line_id = (F.col("position") + F.col("shift")).alias("line_id")
    return with_offsets.select(line_id, "dump_file", "line_text")


def parse_statements(lines: DataFrame, table: TableSchema) -> DataFrame:
    """Parse each statement for ``table`` into a row, ignoring other lines.

    The result has ``line_id``, ``dump_file`` and ``line_text``; the table's typed columns, with
    defaults for omitted ones; ``listed``, the statement's column list; and ``problem``, the
    validation error, which is null for well-formed statements.
    """
    table_pattern = f"(?:{table.prefix})?{table.name}"
    prefix = _INSERT_PREFIX_PATTERN.format(table=table_pattern)
    lines = lines.to(
        StructType.fromDDL("line_id bigint, dump_file string, line_text string")
    )
    values = F.regexp_extract("line_text", prefix + _INSERT_VALUES_PATTERN, 2)
    tokenized = evaluate_once(
        lines.filter(F.col("line_text").rlike(rf"\AINSERT INTO {table_pattern}")),
        {
            "listed": F.split(
                F.replace(F.regexp_extract("line_text", prefix, 1), F.lit(" ")), ","
            ),
            "tokens": F.regexp_extract_all(values, F.lit(_VALUE_PATTERN), 0),
        },
    )
    tokens = {f"{name}_token": _column_token(name) for name in table.columns}
    typed = evaluate_once(
        evaluate_once(tokenized, tokens),
        {name: _typed_value(name, dtype) for name, dtype in table.columns.items()},
    )

    num_matched = sum(F.isnotnull(token).cast("int") for token in tokens)
    error = (
        F.when(F.size("tokens") == 0, "malformed statement")
        .when(F.size("listed") != F.size("tokens"), "column and value counts differ")
        .when(F.size("listed") != num_matched, "unknown or repeated column")
    )
    for name in table.columns:
        is_invalid = (F.col(f"{name}_token") != "NULL") & F.isnull(name)
        error = error.when(is_invalid, f"unfit value for {name}")
    defaults = {
        name: F.when(F.isnull(f"{name}_token"), default).otherwise(F.col(name))
        for name, default in table.defaults.items()
    }
    validated = typed.withColumn("problem", error).withColumns(defaults)
    return validated.select(*lines.columns, "listed", *table.columns, "problem")


def parse_keyed_statements(lines: DataFrame, table: TableSchema) -> DataFrame:
    """Run ``parse_statements`` and also flag rows with a null or missing ``id``."""
    error = F.coalesce("problem", F.when(F.col("id").isNull(), "null id"))
    return parse_statements(lines, table).withColumn("problem", error)


def get_rejected_statements(statements: DataFrame, table: TableSchema) -> DataFrame:
    """Return statements with a non-null ``problem``, in the schema used to store rejects."""
    return statements.filter(F.col("problem").isNotNull()).select(
        F.lit(table.name).alias("table_name"),
        "line_id",
        F.col("problem").alias("reason"),
        "line_text",
        "dump_file",
    )


def _column_token(name: str) -> Column:
    """Return a column's raw token, or null if the statement does not list the column."""
    return F.get("tokens", F.array_position("listed", name).cast("int") - 1)


def _typed_value(name: str, dtype: str) -> Column:
    """Parse a column's token as ``dtype``, returning null if it is ``NULL`` or invalid."""
    token = F.col(f"{name}_token")
    if dtype in _NUMBER_PATTERNS:
        return F.when(token.rlike(_NUMBER_PATTERNS[dtype]), token.try_cast(dtype))
    unquoted = token.substr(F.lit(2), F.length(token) - 2)
    if dtype == "timestamp_ntz":
        return F.when(token.rlike(_TIMESTAMP_PATTERN), unquoted.try_cast(dtype))
    text = F.when(token.startswith("'"), F.replace(unquoted, F.lit("''"), F.lit("'")))
    return (
        text.when(token.rlike(r"\A[0-9]+\z"), token)
        if name in _NUMERIC_STRING_COLUMNS
        else text
    )
