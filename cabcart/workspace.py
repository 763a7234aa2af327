"""Working files, kept in the shared folder that ``spark.checkpoint.dir`` names.

Lineage is cut by writing Parquet there. Unlike cached blocks, the files outlive a lost executor,
and they give the optimizer true sizes and column pruning for the steps that follow.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cabcart import filesystem
from cabcart.errors import CabcartError
from cabcart.session import is_local


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise CabcartError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabcart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new directory and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame. Its files are kept, as a lazy result may read them at any time."""
    return write_and_read(frame, new_scratch_path(frame.sparkSession, purpose))


class ScratchDir:
    """A temporary directory for intermediate results, deleted when the ``with`` block exits.

    Defaults to the shared directory. Pass ``parent`` if the contents will be renamed into it.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self._spark = spark
        self.folder = f"{parent or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, path = filesystem.resolve(self._spark, self.folder)
        fs.delete(path, True)

    def save(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame. The result is readable until the ``with`` block exits."""
        return write_and_read(frame, f"{self.folder}/{uuid.uuid4().hex}")
