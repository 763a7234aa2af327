"""Commands for exploring data by running a named entry point or an ad hoc SQL query."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cabcart.cli.declare import Commands, option
from cabcart.entry_points import entry_points
from cabcart.sinks.csv_export import export_csv
from cabcart.sinks.keyed import KeyedTable
from cabcart.sinks.trip_table import PICKUP_MINUTE
from cabcart.sinks.versioned import VersionedTable
from cabcart.sources.tables import register_views

commands = Commands()

CSV = option(
    "--csv", "new folder for the whole result; else a few rows are shown", default=None
)


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a path as a keyed or versioned table, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    if "key" in table.marks:
        return KeyedTable(spark, path).current()
    return (
        table.read().drop(PICKUP_MINUTE) if table.exists else spark.read.parquet(path)
    )


def list_entry_points() -> None:
    """List and describe the entry points available to the run command."""
    for name, function in sorted(entry_points().items()):
        print(f"{name:28}{function.__doc__.splitlines()[0]}")


@commands.add(
    option(
        "name", "as shown by the list command", choices=entry_points(), metavar="NAME"
    ),
    option("--data", "folder of tables named NAME.parquet"),
    CSV,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a report, job or model on a data directory."""
    _show_or_export(entry_points()[args.name](spark, args.data), args)


@commands.add(
    option("query", "a Spark SQL query, which may also name the metastore's tables"),
    option(
        "--view", "a stored table", action="append", default=[], metavar="NAME=PATH"
    ),
    option(
        "--views-from", "a data folder whose tables the query may name", default=None
    ),
    CSV,
    uses_metastore=True,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against stored tables."""
    if args.views_from:
        register_views(spark, args.views_from)
    for view in args.view:
        name, _, path = view.partition("=")
        read_path(spark, path).createOrReplaceTempView(name)
    _show_or_export(spark.sql(args.query), args)


def _show_or_export(df: DataFrame, args: Namespace) -> None:
    if args.csv:
        export_csv(df, args.csv)
    else:
        df.show(truncate=60)
