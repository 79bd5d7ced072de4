"""Streaming sinks and how to read their final content.

* ``run_append`` writes an append-mode stream to Parquet files.
* ``ChangelogSink`` stores each micro-batch's updated rows under its batch id,
  overwriting that batch's folder, so a replayed batch never duplicates rows;
  ``latest`` reads the newest row per key back.
* ``final_windows`` adds the windows an append-mode aggregation still holds in
  state when a bounded input ends, so every window appears exactly once.

Every query runs with a checkpoint folder, so a restart resumes from the
committed offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def run_append(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
               fmt: str = "parquet", available_now: bool = True,
               processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to files; waits for the end of input with ``available_now``."""
    writer = stream.writeStream.outputMode("append").format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    query = _start(writer, checkpoint, available_now, processing_time).start()
    if available_now:
        query.awaitTermination()
    return query


class ChangelogSink:
    """``foreachBatch`` writer: each batch's rows stored under ``batch_id=<id>``.

    Writing a batch replaces that batch's folder, so a batch delivered again
    after a failure leaves the same content (idempotent on the batch id).
    """

    def __init__(self, path: str, fmt: str = "parquet"):
        self.path = path
        self.fmt = fmt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(self.fmt).save(f"{self.path}/batch_id={batch_id}")


def run_changelog(stream: DataFrame, path: str, checkpoint: str, mode: str = "update",
                  available_now: bool = True, processing_time: str | None = None,
                  name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Run a stream in ``update`` (or ``append``) mode into a ``ChangelogSink``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(ChangelogSink(path))
    if name:
        writer = writer.queryName(name)
    query = _start(writer, checkpoint, available_now, processing_time).start()
    if available_now and wait:
        query.awaitTermination()
    return query


def await_all(queries: list[StreamingQuery]) -> list[dict | None]:
    """Wait for queries started together; returns each one's last progress report."""
    for q in queries:
        q.awaitTermination()
    return [q.lastProgress for q in queries]


def latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Newest stored row per key of a changelog (a partial aggregation, no sort)."""
    log = spark.read.parquet(path)
    others = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


def all_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a changelog, with its ``batch_id``."""
    return spark.read.parquet(path)


def final_windows(spark: SparkSession, emitted_path: str, checkpoint: str,
                  keys: list[str], value: str | list[str],
                  state_fields: dict[str, str] | None = None) -> DataFrame:
    """Windows an append-mode aggregation emitted, plus those still open in state.

    When a bounded input ends, windows whose end lies beyond the watermark
    stay in the state store; reading them from the checkpoint completes the
    result without emitting any window twice.  ``keys`` are the grouping
    columns after the window; ``value`` names the aggregate column(s).  The
    state keeps each aggregate's running buffer (``count`` for a count,
    ``sum`` for a sum); ``state_fields`` maps output names to those fields
    when they differ, and the caller applies any finishing step (such as
    turning a null sum into 0) to the combined rows.
    """
    values = [value] if isinstance(value, str) else list(value)
    fields = state_fields or {}
    emitted = spark.read.parquet(emitted_path)
    state = spark.read.format("statestore").load(checkpoint)
    pending = state.select(F.col("key.window.start").alias("window_start"),
                           F.col("key.window.end").alias("window_end"),
                           *[F.col(f"key.{k}").alias(k) for k in keys],
                           *[F.col(f"value.{fields.get(v, v)}").alias(v) for v in values])
    return emitted.unionByName(pending)
