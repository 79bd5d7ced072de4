"""When vehicles are free or under way, from the two ends of every trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.joins import maybe_broadcast

BEFORE = Window.unboundedPreceding


def last_dropoff_before_pickup(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """For every trip, the latest drop-off at its pickup location strictly before its pickup.

    Pickups and drop-offs of one location are put in time order hour by hour, so a
    busy location is never sorted whole.  What an hour can't answer comes from the
    latest drop-off of the hours before it, carried on over one row per hour.
    """
    used = trips.where(F.col(dropoff) >= F.col(pickup))
    pickups = used.select(F.col("PULocationID").alias("locationid"), F.col(pickup).alias("at"),
                          F.lit(None).cast("timestamp").alias("freed"), F.lit(0).alias("kind"))
    dropoffs = used.where("DOLocationID is not null").select(
        F.col("DOLocationID").alias("locationid"), F.col(dropoff).alias("at")).distinct()
    events = pickups.unionAll(dropoffs.select("*", F.col("at").alias("freed"), F.lit(1).alias("kind")))
    events = events.withColumn("hour", F.date_trunc("hour", "at"))
    # A drop-off at the moment of a pickup comes after it.
    earlier = Window.partitionBy("locationid", "hour").orderBy("at", "kind").rowsBetween(BEFORE, 0)
    found = events.withColumn("freed", F.last("freed", ignorenulls=True).over(earlier)).where("kind = 0")
    hours = events.groupBy("locationid", "hour").agg(F.max("freed").alias("latest"))
    carried = F.max("latest").over(Window.partitionBy("locationid").orderBy("hour").rowsBetween(BEFORE, -1))
    last = F.coalesce("freed", "carried")
    idle = F.floor((F.unix_micros("at") - F.unix_micros(last)) / 1_000_000)
    return found.join(hours.select("locationid", "hour", carried.alias("carried")),
                      ["locationid", "hour"], "left").select(
        "locationid", F.col("at").alias("pickup"), last.alias("last_dropoff"), idle.alias("idle_seconds"))


def peak_trips_under_way(trips: DataFrame, zones: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Most trips under way at once, and when first, per pickup borough and day.

    A trip is cut at midnight, so every day stands for itself.  Starts and ends are
    summed per moment before they are put in order, so a day has at most one row
    per moment, however many trips it has.
    """
    begun, ended = F.col(pickup), F.col(dropoff)
    used = trips.where((ended > begun) & (ended <= begun + F.expr("interval 24 hours")))
    places = maybe_broadcast(zones.select(F.col("locationid").alias("PULocationID"), "borough"))
    last_moment = ended - F.expr("interval 1 microsecond")
    days = used.join(places, "PULocationID", "left").select(
        F.coalesce("borough", F.lit("Unknown")).alias("borough"), begun.alias("begun"), ended.alias("ended"),
        F.explode(F.sequence(F.to_date(begun), F.to_date(last_moment))).alias("day"))
    midnight = F.col("day").cast("timestamp")
    ends = F.array(F.struct(F.greatest("begun", midnight).alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("ended").alias("at"), F.lit(-1).alias("change")))
    moments = days.select("borough", "day", F.inline(ends)).where(
        F.to_date("at") == F.col("day")).groupBy("borough", "day", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("borough", "day").orderBy("at").rowsBetween(BEFORE, 0))
    highest = F.max(F.struct("under_way", (-F.unix_micros("at")).alias("sooner")))
    return moments.withColumn("under_way", running).groupBy("borough", "day").agg(
        highest.alias("top")).select("borough", "day", F.col("top.under_way").alias("peak"),
                                     F.timestamp_micros(-F.col("top.sooner")).alias("peak_start"))
