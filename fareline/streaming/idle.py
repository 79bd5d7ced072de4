"""Traders who leave a position open and then stop trading, reported by event-time timers."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SPELLS = "cId bigint, idle_since timestamp, net bigint"
# The position after the last settled order and whether its idle spell is reported,
# then the moments after it whose late orders may still come, with their quantities.
STATE = "net bigint, since bigint, reported boolean, times array<bigint>, quantities array<bigint>"


def orders(rows: DataFrame) -> DataFrame:
    """Signed quantities of buy and sell orders with a valid time; the rest isn't an order."""
    at = F.try_to_timestamp("time", F.lit("M/d/yyyy H:mm:ss"))
    return rows.where("buy in ('buy', 'sell') and cId is not null").select(
        "cId", at.alias("at"),
        F.coalesce(F.when(F.col("buy") == "buy", F.col("qty")).otherwise(-F.col("qty")), F.lit(0)).cast(
            "bigint").alias("quantity")
    ).where("at is not null")


def settle(kept: tuple, now: int, idle: int) -> tuple[tuple, list[tuple[int, int]]]:
    """Take in all orders up to ``now`` (milliseconds); also gives the spells found idle by then."""
    net, since, reported, times, quantities = kept
    times, quantities, spells = list(times), list(quantities), []
    due = bisect_right(times, now)
    for at, quantity in [*zip(times[:due], quantities[:due]), (now, None)]:
        if net and not reported and at - since > idle:
            spells.append((since, net))
            reported = True
        if quantity is not None:
            net, since, reported = net + quantity, at, False
    return (net, since, reported, times[due:], quantities[due:]), spells


def _frame(key, spells: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame({"cId": pd.Series([key] * len(spells), dtype="int64"),
                         "idle_since": pd.to_datetime([since for since, _ in spells], unit="ms"),
                         "net": pd.Series([net for _, net in spells], dtype="int64")})


def _watch(idle: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        net, since, reported, times, quantities = state.get if state.exists else (0, 0, False, [], [])
        waiting = dict(zip(times, quantities))
        for rows in batches:
            for at, quantity in zip(rows["at"].astype("datetime64[ms]").astype("int64"), rows["quantity"]):
                waiting[int(at)] = waiting.get(int(at), 0) + int(quantity)
        moments = sorted(waiting)
        now = state.getCurrentWatermarkMs()
        kept, spells = settle((net, since, reported, moments, [waiting[at] for at in moments]), now, idle)
        net, since, reported, times, _ = kept
        wake = times[:1] + ([since + idle] if net and not reported else [])
        if wake:
            state.update(kept)
            state.setTimeoutTimestamp(max(min(wake), now) + 1)
        elif net:
            state.update(kept)
        elif state.exists:
            state.remove()
        if spells:
            yield _frame(key[0], spells)
    return run


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(["cId", "at"]).aggregate([("quantity", "sum")])
        yield from sums.select(["cId", "at", "quantity_sum"]).rename_columns(
            ["cId", "at", "quantity"]).to_batches()


def idle_positions(signed: DataFrame, idle_hours: int, late: str = "1 hour") -> DataFrame:
    """Stream of idle spells: who holds an open position and hasn't traded for longer than the idle time.

    A spell is reported once the watermark is past its end, whether or not the trader
    comes back.  Orders are summed per trader and moment before the shuffle, and the
    state keeps one entry per moment of the last ``late`` interval, so a trader with most
    of the orders needs no more memory than one order a second would.
    """
    moments = signed.mapInArrow(_sum_moments, "cId bigint, at timestamp, quantity bigint")
    return moments.withWatermark("at", late).groupBy("cId").applyInPandasWithState(
        _watch(idle_hours * 3_600_000), SPELLS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def with_latest_spells(spark: SparkSession, reported: str, checkpoint: str, latest: int,
                       idle_hours: int) -> DataFrame:
    """Reported spells, and those that the state already shows at ``latest`` (milliseconds).

    The watermark trails the newest order, so the last spells of an input that has ended
    are still in the state.  Nothing is written: the stream can go on.
    """
    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, *kept in frame.itertuples(index=False):
                yield _frame(key, settle(tuple(kept), latest, idle_hours * 3_600_000)[1])

    held = spark.read.format("statestore").load(checkpoint).select("key.cId", "value.groupState.*")
    return spark.read.schema(SPELLS).parquet(reported).unionByName(held.mapInPandas(finish, SPELLS))
