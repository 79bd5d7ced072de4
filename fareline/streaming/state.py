"""Custom per-key state: running counts per record and net positions.

Both use ``applyInPandasWithState``: each key's new rows arrive as a
stream of Arrow batches, so a heavy key is folded chunk by chunk instead of
being held whole, and the state per key is a single number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# --- net positions -------------------------------------------------------------

NET_OUTPUT = "cId long, net long"
NET_STATE = "net long"


def _net_positions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    net = state.get[0] if state.exists else 0
    for pdf in batches:
        net += int(pdf["signed_qty"].sum())
    if net == 0:
        if state.exists:
            state.remove()
    else:
        state.update((net,))
    yield pd.DataFrame({"cId": [key[0]], "net": [net]})


def _sums_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by("cId").aggregate([("signed_qty", "sum")])
        yield from sums.select(["cId", "signed_qty_sum"]).rename_columns(
            ["cId", "signed_qty"]).to_batches()


def net_positions(signed: DataFrame) -> DataFrame:
    """Running net quantity per customer; a customer's state is dropped at zero.

    Emits the customer's net after every micro-batch that touches it (zero
    when the position closed), for an ``update``-mode changelog.  Orders are
    summed per customer before the shuffle, so a customer with most of the
    orders sends one row per Arrow batch to the task that holds the state.
    """
    orders = signed.select(F.col("cId").cast("long"), F.col("signed_qty").cast("long"))
    return orders.mapInArrow(_sums_per_batch, "cId long, signed_qty long").groupBy("cId").applyInPandasWithState(
        _net_positions, NET_OUTPUT, NET_STATE, "update", GroupStateTimeout.NoTimeout)


def live_positions(changelog_latest: DataFrame) -> DataFrame:
    """Customers whose newest net is not zero (the live keys)."""
    return changelog_latest.where(F.col("net") != 0)


def net_positions_batch(signed: DataFrame) -> DataFrame:
    """Batch twin: final non-zero net per customer, as one partial aggregation."""
    return (signed.groupBy("cId").agg(F.sum("signed_qty").alias("net"))
                  .where(F.col("net") != 0))


# --- count changelog ------------------------------------------------------------

CHANGELOG_OUTPUT = "topic string, partition int, offset long, key string, count long"
CHANGELOG_STATE = "seen long"


def _count_changelog(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else 0
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["partition", "offset"], kind="mergesort")
    rows["count"] = seen + pd.RangeIndex(1, len(rows) + 1)
    state.update((seen + len(rows),))
    yield rows[["topic", "partition", "offset", "key", "count"]]


def count_changelog_stream(keyed: DataFrame) -> DataFrame:
    """Per message, how many messages of its key were seen up to and including it.

    Within a micro-batch a key's messages are numbered in (partition,
    offset) order, continuing from the count kept in state.  Bound the
    micro-batch size (``maxFilesPerTrigger``) so one key's rows per batch stay
    small.
    """
    return keyed.select("topic", "partition", "offset", "key").groupBy("key").applyInPandasWithState(
        _count_changelog, CHANGELOG_OUTPUT, CHANGELOG_STATE, "append", GroupStateTimeout.NoTimeout)


def count_changelog_batch(keyed: DataFrame, bucket_size: int = 100_000) -> DataFrame:
    """Batch twin of the count changelog, safe for a key holding most rows.

    Each key's messages are cut into buckets of offsets; bucket sizes are
    counted (a partial aggregation), a running total over the small bucket
    table gives each bucket's starting count, and rows are numbered only
    within their bucket.  No task ever sorts more than one bucket of a key.
    """
    rows = keyed.select("topic", "partition", "offset", "key").withColumn(
        "_bucket", F.floor(F.col("offset") / F.lit(bucket_size)))
    sizes = rows.groupBy("key", "partition", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("key").orderBy("partition", "_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("key", "partition", "_bucket",
                          F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_before"))
    within = Window.partitionBy("key", "partition", "_bucket").orderBy("offset")
    numbered = rows.withColumn("_i", F.row_number().over(within))
    return (numbered.join(starts, ["key", "partition", "_bucket"])
                    .select("topic", "partition", "offset", "key",
                            (F.col("_before") + F.col("_i")).cast("bigint").alias("count")))
