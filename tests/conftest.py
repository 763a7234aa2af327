"""Fixtures for a shared SparkSession, the sample tables, and their dirty and empty variants."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabcart.session import local_session, overridden
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST transitions, which must not affect any result."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a DDL schema and tuples."""

    def build(ddl: str, rows) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
        return spark.createDataFrame(table, schema)

    return build


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(overridden(spark, name, value))


@pytest.fixture
def no_broadcast(setting) -> None:
    """Disable automatic broadcasting so that joins are planned as if both sides were large."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    return samples.write_dirty_copy(tiny_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return samples.write_empty_copy(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def trips(frame) -> Callable[..., DataFrame]:
    """Build yellow trips from pickup times or from dicts that override the default values."""

    def build(*rows) -> DataFrame:
        overrides = [row if isinstance(row, dict) else {"pickup": row} for row in rows]
        return frame(
            samples.TRIP_SCHEMA,
            [(samples.DEFAULT_TRIP | row).values() for row in overrides],
        )

    return build
