"""Read file streams and apply each micro-batch to its target tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabcart.session import fork_session
from cabcart.sinks.versioned import Markers, VersionedTable
from cabcart.workspace import ScratchDir

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location (on shared storage) and trigger.

    ``every`` sets a processing-time trigger, such as ``"1 minute"``. Without it, the stream handles
    all available data and stops. Restarting with the same ``checkpoint`` resumes from there.
    """

    checkpoint: str
    every: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch of a stream. After a failure, Spark replays the same batch."""

    stream_id: str
    batch_id: int

    @property
    def marks(self) -> Markers:
        """The progress markers to commit with this batch's rows."""
        return {f"stream {self.stream_id}": self.batch_id}

    def is_due(self, table: VersionedTable) -> bool:
        """Return whether this batch has yet to be committed to ``table``."""
        return table.marks.get(f"stream {self.stream_id}", -1) < self.batch_id


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` with an explicit schema.

    If ``partitions`` is set, the stream gets its own session with that many shuffle partitions.
    Each partition writes state files in every batch, so a cluster default in the thousands would
    dominate the cost of a small aggregate.
    """
    if partitions:
        spark = fork_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(folder)


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, MicroBatch], None],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_fn`` on each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new stream's batch 0 isn't seen as a replay.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, MicroBatch(stream_id or config.checkpoint, batch_id))

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=config.checkpoint)
    )


def publish_aggregate(
    aggregate: DataFrame, finalize_fn: Transform, target_path: str, config: StreamConfig
) -> StreamingQuery:
    """Apply ``finalize_fn`` to a small streaming aggregate and overwrite the table each batch."""

    def write_batch(df: DataFrame, micro_batch: MicroBatch) -> None:
        # Replayed batches are rewritten: the write is idempotent and is needed to commit the state.
        VersionedTable(df.sparkSession, target_path).overwrite(
            finalize_fn(df), micro_batch.marks
        )

    return for_each_batch(aggregate, write_batch, config, output_mode="complete")


def merge_batches(
    stream: DataFrame,
    aggregate_fn: Transform,
    merge_fn: Transform,
    target_path: str,
    config: StreamConfig,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Apply ``aggregate_fn`` to each batch and merge into affected partitions with ``merge_fn``."""

    def merge_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        table = VersionedTable(batch_df.sparkSession, target_path, partition_by)
        if micro_batch.is_due(table):
            with ScratchDir(batch_df.sparkSession, "batch") as scratch:
                table.merge(
                    scratch.save(aggregate_fn(batch_df)), merge_fn, micro_batch.marks
                )

    return for_each_batch(stream, merge_batch, config)
