"""Versioned Parquet tables with atomic commits.

Spark's built-in append and overwrite can fail partway through. Instead, each write is staged in a
new folder and committed by renaming a small manifest that lists the active folders. Readers see the
table either before or after a commit, and failed writes are never visible::

    table/_data/_batch=ID/[column=value/]part-*.parquet
    table/_versions/0000000007.json

Each version also stores markers (``marks``): metadata such as "this delivery is merged". They are
committed with the data, so jobs can check them for exactly-once processing. This module never
deletes data.

Each manifest stores only the delta from a base version: its own version number with the lowest set
bit cleared. After ``n`` commits, opening a table therefore reads ``log n`` files, and each folder
name has been written at most ``log n`` times.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabcart import filesystem
from cabcart.errors import BatchRejected, ConcurrentWrite, refusals
from cabcart.functions.text import quote_name
from cabcart.sources.tables import empty_frame

Markers = Mapping[str, Any]


@dataclass(frozen=True)
class Batch:
    """A set of a table's data folders, either staged or committed."""

    schema: StructType
    folders: tuple[str, ...] = ()

    def only(self, partitions: Iterable | None) -> "Batch":
        """Filter the batch to the given partition values. ``None`` selects all partitions."""
        if partitions is None:
            return self
        values = {str(value) for value in partitions}
        selected = (
            folder for folder in self.folders if folder.rpartition("=")[2] in values
        )
        return Batch(self.schema, tuple(selected))


class _Snapshot(NamedTuple):
    version: int
    folders: tuple[str, ...]
    marks: Markers

    def after(self, manifest: dict) -> "_Snapshot":
        removed = set(manifest.get("retired", ()))
        retained = (folder for folder in self.folders if folder not in removed)
        marks = {**self.marks, **manifest["marks"]}
        return _Snapshot(manifest["version"], (*retained, *manifest["folders"]), marks)


class VersionedTable:
    """A snapshot of a table taken when it is opened, plus commits made through this instance.

    Partition values must be non-null and usable as folder names without escaping. Use one writer at
    a time: on filesystems with atomic renames, a second writer gets ``ConcurrentWrite``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.version = 0
        self.marks = {}
        self.content = Batch(StructType())
        self._data = f"{path}/_data"
        self._ancestry = [_Snapshot(0, (), {})]
        self._load(self._newest_version())

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the committed rows, pruning unrequested partitions before files are listed."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.read_batch(self.content.only(partitions))

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read a batch, for example to validate it before committing."""
        if not batch.folders:
            return empty_frame(self.spark, batch.schema)
        reader = self.spark.read.schema(batch.schema).option("basePath", self._data)
        return reader.parquet(*self._paths(batch)).select(
            *map(quote_name, batch.schema.names)
        )

    def stage(self, df: DataFrame) -> Batch:
        """Write rows to evenly sized files sorted by ``sort_by``, without committing them."""
        partition_cols = [self.partition_by] if self.partition_by else []
        df = df.hint("rebalance", *partition_cols)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        return self.stage_with(df.schema, df.write.partitionBy(partition_cols).parquet)

    def stage_with(
        self, schema: StructType, write_fn: Callable[[str], None], must_fit: bool = True
    ) -> Batch:
        """Stage a batch by calling ``write_fn`` with the path of a new folder.

        Only skip schema validation (``must_fit=False``) if the batch will replace the whole table.
        """
        if must_fit and self.exists:
            self._require_fit(schema)
        folder = f"_batch=b{uuid.uuid4().hex}"
        with refusals():
            write_fn(f"{self._data}/{folder}")
        return Batch(schema, tuple(self._leaves(folder)))

    def commit(
        self,
        batch: Batch,
        replacing: Batch | Iterable | None = (),
        marks: Markers | None = None,
    ) -> None:
        """Commit a batch and markers, ``replacing`` given folders or partitions (``None``: all)."""
        replaced = (
            replacing if isinstance(replacing, Batch) else self.content.only(replacing)
        )
        removed = set(replaced.folders)
        retained = [folder for folder in self.content.folders if folder not in removed]
        reset_schema = replacing is None or not self.exists
        schema = batch.schema.toNullable() if reset_schema else self.content.schema
        folders = [*retained, *batch.folders]
        version = self.version + 1
        base = max(
            snap for snap in self._ancestry if snap.version <= version & (version - 1)
        )
        base_folders = set(base.folders)
        manifest = {
            "version": version,
            "base": base.version,
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": [folder for folder in folders if folder not in base_folders],
            "retired": sorted(base_folders.difference(folders)),
            "marks": {
                name: value
                for name, value in {**self.marks, **(marks or {})}.items()
                if (name, value) not in base.marks.items()
            },
        }
        temp_path = f"{self.path}/_versions/{uuid.uuid4().hex}.draft"
        filesystem.write_text(self.spark, temp_path, json.dumps(manifest))
        try:
            filesystem.move(self.spark, temp_path, self._version_file(version))
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"{self.path} has changed since it was opened"
            ) from error
        self._apply(manifest)

    def append(self, df: DataFrame, marks: Markers | None = None) -> None:
        """Append by column name, creating the table if needed. Missing columns read as null."""
        self.commit(self.stage(df), marks=marks)

    def overwrite(self, df: DataFrame, marks: Markers | None = None) -> None:
        """Replace all rows."""
        self.commit(self.stage(df), replacing=None, marks=marks)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        marks: Markers | None = None,
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to their existing and new rows."""
        partitions = self.partitions_of(df) if self.exists else ()
        combined = self.read(partitions).unionByName(df) if self.exists else df
        self.commit(self.stage(merge_fn(combined)), replacing=partitions, marks=marks)

    def partitions_of(self, df: DataFrame) -> list | None:
        """Return the distinct partition values in ``df``, or ``None`` for unpartitioned tables."""
        if self.partition_by is None:
            return None
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted folders. Clean them up only while no job is running."""
        batches = filesystem.list_names(self.spark, self._data)
        all_leaves = {leaf for batch in batches for leaf in self._leaves(batch)}
        return sorted(
            f"{self._data}/{leaf}" for leaf in all_leaves - set(self.content.folders)
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so no directory listing is needed.
        """
        latest, step = 0, 1
        while filesystem.exists(self.spark, self._version_file(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * filesystem.exists(
                self.spark, self._version_file(latest + step)
            )
        return latest

    def _load(self, version: int) -> None:
        if version:
            manifest = json.loads(
                filesystem.read_text(self.spark, self._version_file(version))
            )
            self._load(manifest.get("base", 0))
            self._apply(manifest)

    def _apply(self, manifest: dict) -> None:
        while self._ancestry[-1].version > manifest.get("base", 0):
            self._ancestry.pop()
        self._ancestry.append(self._ancestry[-1].after(manifest))
        self.version, folders, self.marks = self._ancestry[-1]
        self.partition_by = manifest["partition_by"]
        self.content = Batch(StructType.fromJson(manifest["schema"]), folders)

    def _paths(self, batch: Batch) -> list[str]:
        return [f"{self._data}/{folder}" for folder in batch.folders]

    def _leaves(self, folder: str) -> list[str]:
        if self.partition_by is None:
            return [folder]
        names = filesystem.list_names(self.spark, f"{self._data}/{folder}")
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _require_fit(self, schema: StructType) -> None:
        expected = {
            field.name: field.dataType.simpleString() for field in self.content.schema
        }
        for field in schema:
            if field.name not in expected:
                raise BatchRejected(f"the table has no column {field.name}")
            if (dtype := field.dataType.simpleString()) != expected[field.name]:
                raise BatchRejected(
                    f"{field.name} is stored as {expected[field.name]}, not {dtype}"
                )


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, without a shuffle, and read it back.

    The previous version stays visible until the new one is committed.
    """
    table = VersionedTable(df.sparkSession, path, partition_by)
    writer = df.write.partitionBy([table.partition_by] if table.partition_by else [])
    table.commit(
        table.stage_with(df.schema, writer.parquet, must_fit=False), replacing=None
    )
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return VersionedTable(spark, path).read()
