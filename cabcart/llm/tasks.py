"""Helpers for running this package's NumPy code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabcart import filesystem
from cabcart.llm.arrays import lengths_to_offsets, run_offsets
from cabcart.operators.sizing import estimate_size_bytes
from cabcart.session import overridden, shuffle_partitions
from cabcart.workspace import ScratchDir, new_scratch_path

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Small enough that the working set for one slice of text fits in the CPU cache.
SLICE_BYTES = 1 << 18

_PACKAGE = Path(__file__).parents[1]
_BYTES_PER_ROW = 16
_SMALL_INPUT_BYTES = range(1 << 20, 1 << 25)


class RowType:
    """A task's output schema, in both Spark and Arrow form.

    Creating an instance also ships this library to the executors, so they don't need it installed.
    """

    def __init__(self, spark: SparkSession, ddl: str):
        ship_library(spark)
        self.struct = StructType.fromDDL(ddl)
        self._arrow = to_arrow_schema(self.struct)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        """Build a record batch from ``columns``, cast to the schema's types."""
        return pa.RecordBatch.from_pydict(dict(columns), self._arrow)

    def table(self, columns: Columns) -> pa.Table:
        """Build an Arrow table from ``columns``, as returned by grouped map functions."""
        return pa.Table.from_batches([self.batch(columns)])


def map_texts(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to all rows, in slices of about ``slice_bytes`` of the ``text`` column."""
    schema = RowType(frame.sparkSession, ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, slice_bytes):
            yield schema.batch(work(batch))

    return frame.mapInArrow(process_partition, schema.struct)


def map_rows(
    frame: DataFrame, work: Callable[[pa.StructScalar], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``work`` to one row at a time. Intended for rows with large payloads."""
    schema = RowType(frame.sparkSession, ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from map(schema.batch, work(row))

    return frame.mapInArrow(process_partition, schema.struct)


def map_groups(
    frame: DataFrame,
    key: str,
    work: Callable[[int, Iterable[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Group by an integer key and call ``work`` with each key value and a stream of its batches.

    The partition count is set explicitly because the work is CPU-heavy for its input size, which
    adaptive query execution does not account for.
    """
    schema = RowType(frame.sparkSession, ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            batch.slice(start, end - start)
            for batch in batches
            for start, end in pairwise(run_offsets(batch[key].to_numpy()))
        )
        for key_value, group in groupby(runs, lambda run: run[key][0].as_py()):
            yield from map(schema.batch, work(key_value, group))

    partitioned_df = frame.repartition(shuffle_partitions(frame.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema.struct
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. A slice exceeds ``slice_bytes`` by at most one text."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        offsets = lengths_to_offsets(row_sizes)
        num_slices = -(-offsets[-1] // slice_bytes)
        for start, end in pairwise(
            run_offsets(offsets[:-1] * num_slices // offsets[-1])
        ):
            yield batch.slice(start, end - start)


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition a single-file input of a few megabytes, which Spark would read in one task."""
    if (
        estimate_size_bytes(frame) in _SMALL_INPUT_BYTES
        and len(frame.inputFiles()) == 1
    ):
        return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism)
    return frame


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[ScratchDir]:
    """Yield a scratch directory for a multi-step job, cleaning up shuffle files after each step."""
    with (
        overridden(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        ScratchDir(spark, purpose) as scratch,
    ):
        yield scratch


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors via shared storage, once per session."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = filesystem.qualify_path(spark, f"{new_scratch_path(spark, 'library')}.zip")
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
