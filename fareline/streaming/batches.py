"""Per-micro-batch processing with ``foreachBatch``.

Each handler writes its batch's result under ``batch_id=<id>`` with
overwrite, so a batch replayed after a failure replaces its own output
instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.logs import parse_access_logs
from fareline.operators.joins import maybe_broadcast
from fareline.operators.ranking import top_k_per_group
from fareline.plans.logs import traffic_by_ip
from fareline.streaming.rides import location_flows
from fareline.streaming.windows import flatten_window


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


class RefreshedLookupJoin:
    """Join each batch of orders to the flag file as it is when the batch runs.

    The lookup is re-read for every batch, so changes to the file between
    batches are picked up without restarting the stream.
    """

    def __init__(self, lookup_path: str, lookup_schema: T.StructType, out: str):
        self.lookup_path = lookup_path
        self.lookup_schema = lookup_schema
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flags = batch.sparkSession.read.schema(self.lookup_schema).parquet(self.lookup_path)
        flags = maybe_broadcast(flags.select(F.col("cId").alias("_cid"), "good"))
        joined = batch.join(flags, F.col("cId") == F.col("_cid"), "left").drop("_cid")
        _write(joined, self.out, batch_id)


class UnionStatic:
    """Add the same static rows to every batch."""

    def __init__(self, static: DataFrame, out: str):
        self.static = static
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write(batch.unionByName(self.static), self.out, batch_id)


class MessageSummaries:
    """Per batch and topic: message count, newest message time, most frequent keys."""

    def __init__(self, out: str, top_keys: int = 5):
        self.out = out
        self.top_keys = top_keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        per_key = batch.groupBy("topic", F.col("key").cast("string").alias("key")).agg(
            F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("newest"))
        totals = per_key.groupBy("topic").agg(F.sum("n").alias("messages"),
                                              F.max("newest").alias("max_timestamp"))
        # row_number() <= k keeps at most k keys per topic in each task
        # before the shuffle, so no task gathers all keys of a busy topic.
        top = top_k_per_group(per_key, ["topic"], [F.desc("n"), F.asc_nulls_last("key")],
                              self.top_keys)
        top_lists = top.groupBy("topic").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "key"))), lambda s: s["key"])
             .alias("top_keys"))
        summary = totals.join(top_lists, "topic", "left")
        _write(summary.select("topic", "messages", "max_timestamp", "top_keys"), self.out, batch_id)


class LogSummaries:
    """Per batch and client address: requests, bytes and the largest response size."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_logs(batch, keep=("line_id",))
        summary = parsed.groupBy("ip").agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("content_size"), F.lit(0)).alias("bytes"),
            F.max("content_size").alias("largest_response"))
        _write(summary, self.out, batch_id)


class AddressTraffic:
    """Per batch of parsed log lines: traffic per address, and requests per address and window.

    The batches' rows add up to the totals, so no state is kept.  The windows,
    by the time written in the line, are stored as text files.
    """

    def __init__(self, out: str, size: str = "6 seconds", slide: str = "4 seconds"):
        self.out = out
        self.size = size
        self.slide = slide

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write(traffic_by_ip(batch), f"{self.out}/addresses", batch_id)
        timed = batch.where(F.col("date_time").isNotNull())
        counts = timed.groupBy(F.window("date_time", self.size, self.slide).alias("window"), "ip").agg(
            F.count(F.lit(1)).alias("requests"))
        flatten_window(counts).write.mode("overwrite").json(f"{self.out}/windows/batch_id={batch_id}")


class LocationFlows:
    """Per batch of rides: departures and arrivals per location and window, which add up over batches."""

    def __init__(self, out: str, size: str):
        self.out = out
        self.size = size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write(location_flows(batch, self.size), self.out, batch_id)
