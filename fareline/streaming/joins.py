"""Pair rides with pickups at their drop-off place, close in time.

A ride (keyed by drop-off location) and a pickup match when the ride key is
the pickup location as text, their message times are at most 20 minutes
apart, and pickup time and ride drop-off time differ by less than 11
minutes either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_GAP = "20 minutes"
PAYLOAD_GAP_SECONDS = 11 * 60
LATENESS = "5 minutes"

MATCH_COLUMNS = ["ride_partition", "ride_offset", "pickup_partition", "pickup_offset",
                 "VendorID", "PULocationID", "pickupTime", "lastDropoffTime"]


def _ride_side(rides: DataFrame) -> DataFrame:
    return rides.select(F.col("partition").alias("ride_partition"),
                        F.col("offset").alias("ride_offset"),
                        F.col("timestamp").alias("ride_ts"), F.col("key").alias("ride_key"),
                        "VendorID", F.col("tpep_dropoff_datetime").alias("lastDropoffTime"))


def _payload_close():
    gap = F.abs(F.unix_micros(F.col("pickupTime")) - F.unix_micros(F.col("lastDropoffTime")))
    return gap < F.lit(PAYLOAD_GAP_SECONDS * 1_000_000)


def _message_close():
    return ((F.col("pickup_ts") >= F.col("ride_ts") - F.expr(f"INTERVAL {MESSAGE_GAP}"))
            & (F.col("pickup_ts") <= F.col("ride_ts") + F.expr(f"INTERVAL {MESSAGE_GAP}")))


def match_stream(rides: DataFrame, pickups: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Stream-stream interval join; watermarks on both message times bound the state."""
    r = _ride_side(rides).withWatermark("ride_ts", lateness)
    p = pickups.withWatermark("pickup_ts", lateness)
    cond = ((F.col("ride_key") == F.col("PULocationID").cast("string"))
            & _message_close() & _payload_close())
    return r.join(p, cond, "inner").select(*MATCH_COLUMNS)


def match_batch(rides: DataFrame, pickups: DataFrame) -> DataFrame:
    """Batch twin: an equi-join on location and an 11-minute step of the ride's own times.

    Each pickup is matched against the steps of drop-off time that it can
    reach (its own and the two neighbours), so a busy location is split by
    time and few pairs are formed that fail the conditions.
    """
    def step(moment: str):
        return F.floor(F.unix_micros(moment) / F.lit(PAYLOAD_GAP_SECONDS * 1_000_000))

    r = _ride_side(rides).withColumn("_step", step("lastDropoffTime"))
    p = pickups.withColumns({
        "ride_key": F.col("PULocationID").cast("string"),
        "_step": F.explode(F.sequence(step("pickupTime") - 1, step("pickupTime") + 1))})
    return r.join(p, ["ride_key", "_step"]).where(_message_close() & _payload_close()).select(*MATCH_COLUMNS)
