"""Readers for downloaded trip files.

A delivery is either a landing folder, with each download stored intact under ``landing_path``, or a
single Parquet table that records each row's file in ``source_url``. Both share one interface.
"""

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import Protocol

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cabcart import filesystem
from cabcart.errors import NoInputFound, UnreadableFile, reject_batch
from cabcart.families import GREEN, YELLOW, Family
from cabcart.operators.cleaning import (
    coerce_pickup,
    align_numeric_types,
    to_storage_types,
)
from cabcart.operators.joins import filter_by_keys, lookup_join

_ADDRESSES, _FILES = "addresses", "files"
_EMPTY_SCHEMA = StructType()

# Never skip corrupt or missing files, regardless of the session config.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Default value for files with no pickup column. This timestamp never occurs in real meter data.
_MISSING_PICKUP_SENTINEL = "1901-02-03 04:05:06.789"


class Delivery(Protocol):
    """Trip files that can be listed and read by source URL."""

    def files(self) -> DataFrame:
        """Return the distinct ``source_url`` values of the available files."""

    def read(
        self,
        files: DataFrame,
        family: Family,
        target_schema: StructType = _EMPTY_SCHEMA,
    ) -> DataFrame:
        """Read whichever of the distinct ``files`` are available, with their ``source_url``.

        ``target_schema`` resolves numeric type conflicts between files.
        """


def landing_path(folder: str, url: str) -> str:
    """Return the download folder for ``url``. Its name is a hash, so any URL is path-safe."""
    return f"{folder}/{_FILES}/download=h{hashlib.sha256(url.encode()).hexdigest()}"


def open_delivery(spark: SparkSession, path: str) -> Delivery:
    """Open the delivery at ``path``, detecting whether it is a landing folder or a table."""
    if filesystem.exists(spark, f"{path}/{_ADDRESSES}"):
        return LandingFolder(spark, path)
    return DeliveredTable(spark.read.parquet(path))


class LandingFolder:
    """A delivery of separate files, each read with its own schema and opened only if requested.

    Source URLs are stored alongside the files, as JSON Lines in the ``addresses`` folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def expect(self, url: str) -> str:
        """Register a download's URL and return the ``landing_path`` to write it to."""
        metadata_path = f"{self._folder}/{_ADDRESSES}/{uuid.uuid4().hex}.json"
        filesystem.write_text(
            self._spark, metadata_path, json.dumps({"source_url": url})
        )
        return landing_path(self._folder, url)

    def unpack(self, rows: DataFrame) -> None:
        """Split ``rows`` by ``source_url`` and write each group as a separate download."""
        urls = rows.select("source_url").distinct()
        urls.write.json(f"{self._folder}/{_ADDRESSES}", mode="append")
        keyed = rows.withColumn("download", _download_id()).drop("source_url")
        writer = keyed.hint("rebalance", "download").write.partitionBy("download")
        writer.parquet(f"{self._folder}/{_FILES}", mode="append")

    def files(self) -> DataFrame:
        expected = self._spark.read.schema("source_url string").json(
            f"{self._folder}/{_ADDRESSES}"
        )
        if not filesystem.exists(self._spark, f"{self._folder}/{_FILES}"):
            return expected.limit(0)
        listing = self._spark.read.format("binaryFile").load(f"{self._folder}/{_FILES}")
        # A scan would skip zero-byte files, which are corrupt downloads and must be detected.
        paths = pa.table({"path": pa.array(listing.inputFiles(), pa.string())})
        download_id = F.regexp_extract("path", ".*/download=([^/]+)/", 1)
        landed = self._spark.createDataFrame(paths)
        return expected.distinct().join(landed, _download_id() == download_id, "semi")

    def read(
        self,
        files: DataFrame,
        family: Family,
        target_schema: StructType = _EMPTY_SCHEMA,
    ) -> DataFrame:
        # Collecting one URL per download is fine: Spark's reader needs that many paths anyway.
        urls = self.files().join(files, "source_url", "semi").toArrow()
        if not urls:
            raise NoInputFound(f"none of the wanted files has landed in {self._folder}")
        sorted_urls = sorted(urls["source_url"].to_pylist())
        url_by_path = {landing_path(self._folder, url): url for url in sorted_urls}
        base_path = f"{self._folder}/{_FILES}"
        try:
            scans = list(
                _scan_per_schema(
                    self._spark, [*url_by_path], family, basePath=base_path
                )
            )
        except UnreadableFile as error:
            raise UnreadableFile(url_by_path[error.file], error.reason) from error
        url_lookup = self._spark.createDataFrame(urls).withColumn(
            "download", _download_id()
        )
        df = _union_by_name(scans, family, target_schema).drop("source_url")
        return lookup_join(df, url_lookup, "download").drop("download")


def _download_id() -> Column:
    return F.concat(F.lit("h"), F.sha2("source_url", 256))


class DeliveredTable:
    """A delivery stored as a single table. Scans skip the row groups of unrequested files."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def files(self) -> DataFrame:
        return self._rows.select("source_url").distinct()

    def read(
        self,
        files: DataFrame,
        family: Family,
        target_schema: StructType = _EMPTY_SCHEMA,
    ) -> DataFrame:
        return coerce_pickup(filter_by_keys(self._rows, files, "source_url"), family)


def read_trip_files(
    spark: SparkSession, paths: Sequence[str]
) -> dict[Family, DataFrame]:
    """Read trip files grouped by family: yellow if the path contains that name, otherwise green.

    A path may also be a folder of ``part-`` files. The full URI is used as the ``source_url``, so
    files with the same name stay distinct and never overwrite each other.
    """
    paths_by_family = defaultdict(list)
    for path in dict.fromkeys(paths):
        paths_by_family[YELLOW if YELLOW.name in path else GREEN].append(path)
    url = F.regexp_replace("_metadata.file_path", "/part-[^/]*$", "")

    trips = {}
    for family, family_paths in paths_by_family.items():
        scans = _scan_per_schema(spark, sorted(family_paths), family)
        trips[family] = _union_by_name(
            (df.withColumn("source_url", url) for df in scans), family
        )
    return trips


def _scan_per_schema(
    spark: SparkSession, paths: Sequence[str], family: Family, **options: str
) -> Iterator[DataFrame]:
    """Yield one scan per merged schema, so the query plan does not grow with the file count.

    Missing columns read as null. A missing pickup column would then silently drop all of a file's
    rows, so it reads as a sentinel value instead, which fails the load.
    """
    paths_by_schema = defaultdict(list)
    for schema, group_paths in _merged_schemas(spark, paths):
        paths_by_schema[schema] += group_paths
    for schema, group_paths in paths_by_schema.items():
        fields, checks = [], {}
        for field in schema:
            if field.name.lower() == family.pickup:
                sentinel = f"CAST('{_MISSING_PICKUP_SENTINEL}' AS {field.dataType.simpleString()})"
                field = StructField(
                    field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
                )
                error = reject_batch(
                    F.concat("_metadata.file_path", F.lit(" lacks the pickup column"))
                )
                pickup = F.col(field.name)
                checks[field.name] = F.when(
                    pickup == F.expr(sentinel), error
                ).otherwise(pickup)
            fields.append(field)
        reader = spark.read.schema(StructType(fields)).options(
            **_STRICT_READ_OPTIONS, **options
        )
        yield reader.parquet(*group_paths).withColumns(checks)


def _merged_schemas(
    spark: SparkSession, paths: Sequence[str]
) -> Iterator[tuple[StructType, Sequence[str]]]:
    """Yield the merged schema and paths of each group of compatible files.

    A single job reads all footers. The paths are bisected only on a conflict or a corrupt file.
    """
    try:
        yield spark.read.options(**_STRICT_READ_OPTIONS).parquet(
            *paths, mergeSchema=True
        ).schema, paths
    except Py4JJavaError as error:
        read_failure = re.search(r"\[FAILED_READ_FILE.*", str(error))
        if read_failure and len(paths) == 1:
            raise UnreadableFile(paths[0], read_failure[0]) from error
        if len(paths) == 1 or not (read_failure or "CANNOT_MERGE" in str(error)):
            raise
        yield from _merged_schemas(spark, paths[: len(paths) // 2])
        yield from _merged_schemas(spark, paths[len(paths) // 2 :])


def _union_by_name(
    scans: Iterable[DataFrame],
    family: Family,
    target_schema: StructType = _EMPTY_SCHEMA,
) -> DataFrame:
    """Union scans with different schemas by column name, filling missing columns with null."""
    typed_dfs = [to_storage_types(coerce_pickup(df, family)) for df in scans]
    doubles = [
        field
        for df in typed_dfs
        for field in df.schema
        if field.dataType == DoubleType()
    ]
    aligned = (
        align_numeric_types(df, StructType([*doubles, *target_schema]))
        for df in typed_dfs
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned
    )
