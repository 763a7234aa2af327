"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabcart.cli import explore, shop, streams, trips
from cabcart.functions.wallclock import TIME_FORMATS_CONF
from cabcart.session import overridden

COMMANDS = (*trips.commands, *shop.commands, *streams.commands, *explore.commands)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one subcommand. Failures exit with a non-zero status."""
    parser = argparse.ArgumentParser(prog="cabcart", description=__doc__)
    parser.add_argument(
        "--time-format",
        help="a Spark datetime pattern for trip times that are not in ISO form; may be repeated",
        action="append",
        default=[],
    )
    parser.add_argument(
        "--metastore",
        help="keep registered trip tables current in it",
        action="store_true",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.add_to(subparsers)
    list_parser = subparsers.add_parser("list", help=explore.list_entry_points.__doc__)
    list_parser.set_defaults(command=None)

    args = parser.parse_args(argv)
    if args.command is None:
        explore.list_entry_points()
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabcart").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"cabcart {args.command.name}")
    if args.metastore or args.command.uses_metastore:
        builder = builder.enableHiveSupport()
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    formats = "|".join([*args.time_format, spark.conf.get(TIME_FORMATS_CONF, "")])
    with overridden(spark, TIME_FORMATS_CONF, formats):
        args.command.action(spark, args)
