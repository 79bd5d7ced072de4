"""Ride-message transforms, usable on batch and streaming frames alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import codecs
from fareline.streaming.windows import flatten_window

RIDES_JSON = "rides_json"
RIDES_CSV = "rides_csv"
PICKUP_LOCATIONS = "pickup_locations"


def topic(msgs: DataFrame, name: str) -> DataFrame:
    return msgs.where(F.col("topic") == name)


def keyed_json_messages(msgs: DataFrame) -> DataFrame:
    """Ride JSON messages with a key whose value is one JSON object; key as text."""
    rides = codecs.with_json_object(topic(msgs, RIDES_JSON).where(F.col("key").isNotNull()))
    return rides.where(F.col("json").isNotNull()).drop("json").withColumn("key", F.col("key").cast("string"))


def valid_json_rides(msgs: DataFrame) -> DataFrame:
    """Decoded JSON rides that pass validation (see ``codecs.decode_ride_json``)."""
    valid, _ = codecs.split_valid_rides(topic(msgs, RIDES_JSON))
    return valid


def csv_rides(msgs: DataFrame) -> DataFrame:
    """Decoded comma-space rides, one per message."""
    return codecs.decode_ride_csv(topic(msgs, RIDES_CSV))


def pickups(msgs: DataFrame) -> DataFrame:
    """Pickup events whose location and time both parse."""
    rows = codecs.with_json_object(topic(msgs, PICKUP_LOCATIONS)).select(
        F.col("partition").alias("pickup_partition"), F.col("offset").alias("pickup_offset"),
        F.col("timestamp").alias("pickup_ts"), *codecs.json_fields(codecs.PICKUP_JSON_SCHEMA))
    return (rows.where(F.col("PULocationID").isNotNull() & F.col("tpep_pickup_datetime").isNotNull())
                .withColumnRenamed("tpep_pickup_datetime", "pickupTime"))


def count_by_key(msgs: DataFrame) -> DataFrame:
    """All-time message count per key."""
    return keyed_json_messages(msgs).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def trips_by_vendor(rides: DataFrame) -> DataFrame:
    """All-time ride count per vendor (null is its own group)."""
    return rides.groupBy("VendorID").agg(F.count(F.lit(1)).alias("trips"))


def tumbling_vendor_counts(rides: DataFrame, size: str = "1 minute",
                           state_ttl: str = "1 hour") -> DataFrame:
    """Rides per vendor per tumbling window of message time.

    The watermark lets window state expire ``state_ttl`` behind the newest
    message time, so state stays bounded on an endless stream.
    """
    counts = (rides.withWatermark("timestamp", state_ttl)
                   .groupBy(F.window("timestamp", size).alias("window"), "VendorID")
                   .agg(F.count(F.lit(1)).alias("count")))
    return flatten_window(counts)


def sliding_vendor_counts(rides: DataFrame, size: str = "10 minutes", slide: str = "5 minutes",
                          watermark: str | None = None) -> DataFrame:
    """Decoded comma-space rides per vendor per sliding window of pickup time."""
    rows = rides.where(F.col("tpep_pickup_datetime").isNotNull())
    if watermark:
        rows = rows.withWatermark("tpep_pickup_datetime", watermark)
    counts = rows.groupBy(F.window("tpep_pickup_datetime", size, slide).alias("window"),
                          "vendor_id").agg(F.count(F.lit(1)).alias("count"))
    return flatten_window(counts)


def vendor_totals(rides: DataFrame) -> DataFrame:
    """All-time count of decoded comma-space rides per vendor."""
    return rides.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("count"))


def with_count_message(counts: DataFrame, key: str) -> DataFrame:
    """Windowed counts plus a keyed message (``key``, JSON ``value``) carrying the bounds."""
    return counts.withColumns({
        "key": F.col(key).cast("string"),
        "value": F.to_json(F.struct("window_start", "window_end", key, "count"),
                           {"timestampFormat": codecs.JSON_TIMESTAMP_FORMAT}),
    })


HIGH_AMOUNT = 40


def route_by_amount(rides: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """``high`` when the total is at least ``threshold``, else ``low``; null totals skipped."""
    rows = rides.where(F.col("total_amount").isNotNull())
    route = F.when(F.col("total_amount") >= F.lit(threshold).cast("decimal(18,2)"), F.lit("high")) \
             .otherwise(F.lit("low"))
    return rows.select(*codecs.MESSAGE_ID, "total_amount", route.alias("route"))


def delivery_rows(rides: DataFrame) -> DataFrame:
    """The columns handed to external sinks for each accepted ride."""
    return rides.select(*codecs.MESSAGE_ID, "VendorID", "tpep_pickup_datetime",
                        "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount")


def unique_rides(msgs: DataFrame, redelivery: str = "1 day") -> DataFrame:
    """Valid JSON rides, of which copies with equal key and value count once.

    A ride is remembered, by a digest of its value, for ``redelivery`` of
    message time; then its state expires.
    """
    decoded = codecs.decode_ride_json(topic(msgs, RIDES_JSON), keep_raw=True).where("is_valid")
    marked = decoded.select("key", F.sha2("raw_value", 256).alias("digest"), "timestamp", "PULocationID",
                            "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    return marked.withWatermark("timestamp", redelivery).dropDuplicatesWithinWatermark(["key", "digest"])


def location_flows(rides: DataFrame, size: str) -> DataFrame:
    """Departures and arrivals per location and window of the time they happened."""
    ends = rides.select(F.inline(F.array(
        F.struct(F.col("PULocationID").alias("locationid"), F.col("tpep_pickup_datetime").alias("at"),
                 F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("DOLocationID").alias("locationid"), F.col("tpep_dropoff_datetime").alias("at"),
                 F.lit(0).alias("out"), F.lit(1).alias("in")))))
    return flatten_window(ends.groupBy(F.window("at", size).alias("window"), "locationid").agg(
        F.sum("out").alias("departures"), F.sum("in").alias("arrivals")))
