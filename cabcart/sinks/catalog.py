"""Register versioned tables in the Spark catalog so that any SQL tool can read them."""

from urllib.parse import unquote

from pyspark.sql.types import StructType

from cabcart import filesystem
from cabcart.errors import CatalogNameConflict
from cabcart.functions.text import quote_name
from cabcart.sinks.versioned import VersionedTable


def require_name_available(table: VersionedTable, name: str) -> None:
    """Raise ``CatalogNameConflict`` unless ``name`` is unused or already refers to this table."""
    spark, files_table = table.spark, f"{name}_files"
    if spark.catalog.tableExists(files_table):
        details = spark.sql(
            f"DESCRIBE EXTENDED {_quote_qualified_name(files_table)}"
        ).collect()
        location = {row.col_name: row.data_type for row in details}.get("Location")
        if not location or _data_folder(table) not in (location, unquote(location)):
            raise CatalogNameConflict(
                f"{files_table} in the catalog does not belong to {table.path}"
            )
    elif spark.catalog.tableExists(name):
        raise CatalogNameConflict(
            f"{name} in the catalog does not belong to {table.path}"
        )


def register_table_view(table: VersionedTable, name: str, hidden: list[str]) -> None:
    """Create or replace the view ``name`` over the current snapshot of a partitioned table.

    Each folder is registered as a partition of the external table ``NAME_files``. The view selects
    the committed partitions and is replaced atomically, so readers never see a partial update.
    """
    if not table.exists:
        raise FileNotFoundError(f"no table at {table.path}")
    spark = table.spark
    key = table.partition_by
    schema = table.content.schema
    require_name_available(table, name)
    view = _quote_qualified_name(name)
    files_table = _quote_qualified_name(f"{name}_files")
    columns_ddl = StructType([*schema]).add("_batch", "string").toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {files_table} ({columns_ddl}) USING parquet"
        f" PARTITIONED BY (_batch, {key}) LOCATION ?",
        [_data_folder(table)],
    )
    partitions = [
        [segment.partition("=")[2] for segment in path.split("/")]
        for path in table.content.folders
    ]
    if partitions:
        specs = (
            f"PARTITION (_batch = '{batch}', {key} = '{value}')"
            for batch, value in partitions
        )
        spark.sql(f"ALTER TABLE {files_table} ADD IF NOT EXISTS {' '.join(specs)}")
    select_list = ", ".join(
        quote_name(column) for column in schema.names if column not in hidden
    )
    committed = ", ".join(
        ["''", *(f"'{batch}/{value}'" for batch, value in partitions)]
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {files_table}"
        f" WHERE concat(_batch, '/', {key}) IN ({committed})"
    )


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(quote_name, name.split(".")))


def _data_folder(table: VersionedTable) -> str:
    return filesystem.qualify_path(table.spark, f"{table.path}/_data")
