"""Jobs that load SQL dumps into the shop tables by insert, upsert or full restore."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabcart.errors import NoInputFound
from cabcart.schemas import (
    PRODUCTS,
    REJECTED_STATEMENTS,
    REVIEWS,
    SHOP_TABLES,
    TableSchema,
)
from cabcart.session import run_concurrently
from cabcart.sinks.shop import ShopDatabase
from cabcart.sources.dumps import (
    parse_keyed_statements,
    read_dump_files,
    get_rejected_statements,
)
from cabcart.sources.tables import read_table
from cabcart.workspace import ScratchDir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DumpReport:
    """Accepted and rejected statement counts. Rejected statements are stored under ``load_id``."""

    load_id: str
    accepted: int
    rejected: int


def load_dump(lines: DataFrame, shop: ShopDatabase, table: TableSchema) -> DumpReport:
    """Insert a dump's rows with primary key semantics, keeping the first valid row per new id.

    All other statements are written to ``rejected_statements`` with a reason, so a rerun inserts
    no rows. ``lines`` is a table of dump lines or the output of ``read_dump_files``.
    """
    with ScratchDir(shop.spark, "dump") as scratch:
        return _validate_and_insert(lines, shop, [table], scratch)[table.name]


def restore_shop(paths: Sequence[str], shop: ShopDatabase) -> dict[str, DumpReport]:
    """Load dump files into all four tables as in ``load_dump``, and return reports by table name.

    Statements may appear in any order and in any file. Missing tables are created. Rerun an
    interrupted restore to complete it. Logs a warning for each table with no statements, and
    raises ``NoInputFound`` if none of the four has any.
    """
    with ScratchDir(shop.spark, "restore") as scratch:
        lines = read_dump_files(shop.spark, *paths, scratch=scratch)
        reports = _validate_and_insert(lines, shop, [*SHOP_TABLES.values()], scratch)
    if not any(report.accepted or report.rejected for report in reports.values()):
        raise NoInputFound(
            f"the dump holds no INSERT statement for any of {', '.join(reports)}"
        )
    return reports


def merge_dump(lines: DataFrame, shop: ShopDatabase, table: TableSchema) -> DataFrame:
    """Upsert a dump's rows by id, taking each column from the last statement that sets it.

    The merge is atomic for readers. Returns the merged rows, each with an ``outcome`` of
    inserted, updated or unchanged.
    """
    with ScratchDir(shop.spark, "dump") as scratch:
        result = _split_valid_and_rejected(
            parse_keyed_statements(lines, table), table, uuid.uuid4().hex, scratch
        )
        shop.insert(REJECTED_STATEMENTS, result.rejected)
        return shop.swap(
            table, _apply_upserts(shop.read(table), result.accepted, table)
        )


class _ValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame
    report: DumpReport


def _validate_and_insert(
    lines: DataFrame,
    shop: ShopDatabase,
    tables: Sequence[TableSchema],
    scratch: ScratchDir,
) -> dict[str, DumpReport]:
    """Validate the statements for all tables concurrently before inserting any rows."""
    load_id = uuid.uuid4().hex

    def validate(table: TableSchema) -> _ValidationResult:
        statements_df = scratch.save(
            parse_keyed_statements(lines, table).drop("listed")
        )
        return _split_valid_and_rejected(
            _flag_duplicate_ids(statements_df, shop.read(table)),
            table,
            load_id,
            scratch,
        )

    def insert_accepted(table: TableSchema) -> None:
        shop.insert(table, results[table.name].accepted.select(*table.columns))

    table_names = [table.name for table in tables]
    results = dict(
        zip(table_names, run_concurrently(shop.spark, validate, tables), strict=True)
    )
    rejected_df = reduce(
        DataFrame.union, (result.rejected for result in results.values())
    )
    shop.insert(REJECTED_STATEMENTS, rejected_df)
    run_concurrently(shop.spark, insert_accepted, tables)
    return {name: result.report for name, result in results.items()}


def _flag_duplicate_ids(statements_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Set ``problem`` where the id duplicates an earlier valid statement or an existing row."""
    # Join back on the unique line_id rather than on id, which may be skewed.
    first_per_id_df = (
        statements_df.filter(F.col("problem").isNull())
        .groupBy("id")
        .agg(F.min("line_id").alias("line_id"))
        .join(existing_df.select("id", F.lit(True).alias("is_stored")), "id", "left")
        .select("line_id", "is_stored", F.lit(True).alias("is_first"))
    )
    reason = F.when(F.isnull("is_first"), "repeated id").when(
        F.col("is_stored"), "stored id"
    )
    joined_df = statements_df.join(first_per_id_df, "line_id", "left")
    return joined_df.withColumn("problem", F.coalesce("problem", reason))


def _split_valid_and_rejected(
    statements_df: DataFrame, table: TableSchema, load_id: str, scratch: ScratchDir
) -> _ValidationResult:
    """Materialize the statements once, then split them into accepted and rejected rows."""
    is_valid = F.col("problem").isNull()
    observation = Observation()
    counts = F.count_if(is_valid).alias("accepted"), F.count("problem").alias(
        "rejected"
    )
    statements_df = scratch.save(statements_df.observe(observation, *counts))
    report = DumpReport(load_id, **observation.get)
    if not (report.accepted or report.rejected):
        log.warning("the dump holds no INSERT statement for %s", table.name)
    log.info("applying a dump to %s: %s", table.name, report)
    rejected_df = get_rejected_statements(statements_df, table).withColumn(
        "load_id", F.lit(load_id)
    )
    return _ValidationResult(statements_df.filter(is_valid), rejected_df, report)


def _apply_upserts(
    existing_df: DataFrame, statements_df: DataFrame, table: TableSchema
) -> DataFrame:
    value_cols = [name for name in table.columns if name != "id"]
    is_new = F.col("old").isNull()

    def get_latest_value(name: str) -> Column:
        """Return the last value set, in a struct to distinguish NULL from an omitted column."""
        ordering = F.when(F.array_contains("listed", name), F.col("line_id"))
        return F.max_by(F.struct(F.col(name).alias("value")), ordering).alias(name)

    def resolve_value(name: str) -> Column:
        explicit_value = F.when(F.col(name).isNotNull(), F.col(name)["value"])
        return explicit_value.when(is_new, table.defaults.get(name)).otherwise(
            F.col("old")[name]
        )

    is_unchanged = reduce(
        and_, (F.col(name).eqNullSafe(F.col("old")[name]) for name in value_cols)
    )
    outcome = (
        F.when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    return (
        existing_df.select("id", F.struct(*value_cols).alias("old"))
        .join(
            statements_df.groupBy("id").agg(*map(get_latest_value, value_cols)),
            "id",
            "full",
        )
        .withColumns({name: resolve_value(name) for name in value_cols})
        .select(*table.columns, outcome.alias("outcome"))
    )


def _load_into_new_shop(
    spark: SparkSession, data_dir: str, table: TableSchema
) -> DataFrame:
    shop = ShopDatabase.in_workspace(spark)
    load_dump(read_table(spark, data_dir, "dump_lines"), shop, table)
    return shop.read(table)


def product_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a products table from the dump."""
    return _load_into_new_shop(spark, data_dir, PRODUCTS)


def review_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reviews table from the dump."""
    return _load_into_new_shop(spark, data_dir, REVIEWS)


def product_dump_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump into a copy of the products table."""
    shop = ShopDatabase.in_workspace(spark)
    shop.insert(PRODUCTS, read_table(spark, data_dir, "products"))
    return merge_dump(read_table(spark, data_dir, "dump_lines"), shop, PRODUCTS)
