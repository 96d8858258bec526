"""Sinks and triggers for the streaming jobs.

Every query has its own checkpoint folder; restarting with the same folder resumes where
the last run stopped, without reprocessing committed input. Sinks are exactly-once:

- append: Spark's file sink, whose metadata log commits each batch once;
- complete: each batch's full result is committed as a new version of a versioned table;
- merge: foreachBatch with an idempotent merge, so a batch replayed after a failure
  changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinecat.sources import versioned


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start queries with the RocksDB state store, whatever the session uses otherwise."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _start(writer, checkpoint: str, available_now: bool, interval: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def append_to(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
              interval: str | None = None, wait: bool = True):
    """Append the stream's rows to a Parquet table at path."""
    q = _start(stream.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint,
               available_now, interval)
    if wait:
        q.awaitTermination()
    return q


def complete_to(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                interval: str | None = None, wait: bool = True, report: Callable[[DataFrame, int], None] | None = None):
    """Commit the stream's complete result as a new table version after every micro-batch."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        path = versioned.commit(batch, root)
        if report is not None:
            report(batch.sparkSession.read.parquet(path), batch_id)

    q = _start(stream.writeStream.outputMode("complete").foreachBatch(commit), checkpoint, available_now, interval)
    if wait:
        q.awaitTermination()
    return q


def each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, interval: str | None = None, wait: bool = True):
    """Run an idempotent handler on every micro-batch of appended rows."""
    q = _start(stream.writeStream.outputMode("append").foreachBatch(handler), checkpoint, available_now, interval)
    if wait:
        q.awaitTermination()
    return q
