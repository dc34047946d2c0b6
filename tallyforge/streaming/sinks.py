"""Streaming sinks with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyforge.sources.filesystem import Folder
from tallyforge.sources.stored_table import BatchId, StoredTable

CHECKPOINT_FOLDER = "progress"


def append_stream(
    df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides uncommitted files."""
    writer = df.writeStream.format("parquet").option("path", f"{folder}/rows")
    return _start_query(writer, folder, every)


def read_appended(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the rows written by :func:`append_stream`. Requires ``schema`` if there are none yet."""
    return spark.read.load(f"{folder}/rows", "parquet", schema)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its batch ID.

    A batch replayed after a restart has the same rows and ID, so a stored table that has already
    committed it skips it. Batch IDs are only valid for the checkpoint that issued them, so an
    existing table without a checkpoint raises ``ValueError``.
    """
    spark = df.sparkSession
    if StoredTable(spark, folder).exists() and not Folder(spark, folder).holds(
        CHECKPOINT_FOLDER
    ):
        raise ValueError(
            f"{folder} holds a table but no stream's progress; use a new folder"
        )
    writer = df.writeStream.foreachBatch(
        lambda batch, n: process_batch(batch, BatchId("stream", n))
    )
    return _start_query(writer, folder, every)


def publish_aggregate(
    agg_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Overwrite the stored table with a small streaming aggregate after every micro-batch."""

    def overwrite_table(batch: DataFrame, _: int) -> None:
        StoredTable(batch.sparkSession, folder).replace(batch)

    return _start_query(
        agg_df.writeStream.outputMode("complete").foreachBatch(overwrite_table),
        folder,
        every,
    )


def _start_query(
    writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/{CHECKPOINT_FOLDER}")
        .trigger(**trigger)
        .start()
    )
