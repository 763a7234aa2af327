"""Read tables from a data directory, where each is a file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcart import filesystem
from cabcart.functions.text import quote_name

_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}{_SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in ``data_dir`` as a temporary view and return the view names."""
    entries = filesystem.list_names(spark, data_dir)
    names = [
        entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
    ]
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(quote_name(name))
    return names


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, unlike ``createDataFrame([])``."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
