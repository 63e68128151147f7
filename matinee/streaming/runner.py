"""Helpers shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matinee.sources import files
from matinee.sources.outputs import write_table


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Run a handler on each micro-batch, keeping the checkpoint in the job's output folder.

    If ``every`` is a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. A batch may be replayed with the same id after a failure.
    The output tables depend on batch ids, so they and the checkpoint must be kept or dropped together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", files.join(output, "checkpoint")).start()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, however late a duplicate arrives. Keys must be non-null and stay in state indefinitely.

    Streaming deduplication shuffles every row, so a burst of duplicates of one event would all reach
    one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


@contextmanager
def cached_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch that is read more than once, so its stateful operators run only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def append_batch(df: DataFrame, output: str, name: str, batch_id: int) -> DataFrame:
    """Write a batch to an append-only table and read it back. A replayed batch overwrites its own partition."""
    return write_table(df, files.join(output, name), f"batch_id={batch_id}")


def read_appended(
    spark: SparkSession, output: str, name: str, schema: str
) -> DataFrame:
    """Read all batches of an append-only table, returning an empty DataFrame if there are none."""
    path = files.join(output, name)
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).drop("batch_id")
