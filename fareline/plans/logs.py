"""Access-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def traffic_by_ip(parsed: DataFrame) -> DataFrame:
    """Requests and bytes served per client address (one aggregation)."""
    return parsed.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("content_size"), F.lit(0)).cast("bigint").alias("bytes"))


def visitor_sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client address: they end after ``gap_minutes`` without a request.

    Time is cut into slots as long as the gap.  Requests in one slot always
    belong to one visit, so only one row per address and slot is put in order,
    however many requests a busy address sends.
    """
    gap = gap_minutes * 60
    pages = parsed.where(F.col("date_time").isNotNull()).groupBy(
        "ip", F.floor(F.unix_seconds("date_time") / gap).alias("slot"), "endpoint").agg(
        F.min("date_time").alias("first"), F.max("date_time").alias("last"),
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
    slots = pages.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    in_order = Window.partitionBy("ip").orderBy("slot")
    waited = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    starts = slots.select("ip", "slot", F.when(F.coalesce(waited >= gap, F.lit(True)), F.col("first")).alias("start"))
    visits = starts.select("ip", "slot", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))

    per_page = pages.join(visits, ["ip", "slot"]).groupBy("ip", "session_start", "endpoint").agg(
        F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    return per_page.groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
