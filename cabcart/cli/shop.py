"""Commands for the shop tables. They use a metastore so tables persist across invocations."""

from argparse import Namespace
from dataclasses import fields

from pyspark.sql import SparkSession

from cabcart.cli.declare import OUTPUT, Commands, option
from cabcart.jobs import dump_load
from cabcart.jobs.retail import (
    ReportSettings,
    overwrite_shop_tables,
    read_shop_sources,
    store_reports,
)
from cabcart.schemas import SHOP_TABLES
from cabcart.sinks.shop import ShopDatabase
from cabcart.sources.dumps import read_dump_files

commands = Commands()

DUMP_FILES = option("files", "paths of dump files", nargs="+")
SHOP_OPTIONS = (
    option("--shop", "name of the shop's database", default="shop"),
    option("--shop-folder", "folder of the shop's tables"),
)
SETTINGS = [
    option(
        f"--{field.name.replace('_', '-')}",
        f"by default {field.default}",
        type=field.type,
        default=field.default,
    )
    for field in fields(ReportSettings)
]


@commands.add(
    DUMP_FILES,
    *SHOP_OPTIONS,
    option("--into", "the table whose statements are applied", choices=SHOP_TABLES),
    option(
        "--merge",
        "update known ids instead of refusing",
        action="store_true",
        default=False,
    ),
    uses_metastore=True,
)
def load_dump(spark: SparkSession, args: Namespace) -> None:
    """Apply the INSERT statements from dump files to a shop table."""
    apply_dump = dump_load.merge_dump if args.merge else dump_load.load_dump
    shop = ShopDatabase(spark, args.shop, args.shop_folder)
    apply_dump(read_dump_files(spark, *args.files), shop, SHOP_TABLES[args.into])


@commands.add(DUMP_FILES, *SHOP_OPTIONS, uses_metastore=True)
def restore_shop(spark: SparkSession, args: Namespace) -> None:
    """Restore products, users, orders and reviews from the files of one dump."""
    reports = dump_load.restore_shop(
        args.files, ShopDatabase(spark, args.shop, args.shop_folder)
    )
    for name, report in reports.items():
        print(
            f"{name}: {report.accepted} statements loaded, {report.rejected} rejected"
        )


@commands.add(
    *SHOP_OPTIONS,
    option(
        "--fill-from",
        "first replace the tables by those in this data folder",
        default=None,
    ),
    OUTPUT,
    *SETTINGS,
    uses_metastore=True,
)
def retail_reports(spark: SparkSession, args: Namespace) -> None:
    """Run and store the shop's eleven standard reports."""
    shop = ShopDatabase(spark, args.shop, args.shop_folder)
    if args.fill_from:
        overwrite_shop_tables(shop, read_shop_sources(spark, args.fill_from))
    settings = {
        field.name: getattr(args, field.name) for field in fields(ReportSettings)
    }
    store_reports(shop, args.output, ReportSettings(**settings))
