"""Avro key and value messages with declared schemas.

Needs the ``spark-avro`` connector on the classpath (for example
``--packages org.apache.spark:spark-avro_2.13:<spark version>``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key and value schemas of a ride message.
RIDE_KEY_SCHEMA = """{"type": "record", "name": "RideKey", "namespace": "rides",
  "fields": [{"name": "vendor_id", "type": "int"}]}"""
RIDE_VALUE_SCHEMA = """{"type": "record", "name": "RideValue", "namespace": "rides",
  "fields": [{"name": "vendor_id", "type": "int"}, {"name": "passenger_count", "type": "int"},
             {"name": "trip_distance", "type": "float"}, {"name": "payment_type", "type": "int"},
             {"name": "total_amount", "type": "float"}]}"""


def _functions():
    try:
        from pyspark.sql.avro.functions import from_avro, to_avro
    except ImportError as err:
        raise RuntimeError("Avro support needs the spark-avro connector") from err
    return from_avro, to_avro


def encode_rides(trips: DataFrame) -> DataFrame:
    """Yellow trips as Avro ``key`` and ``value`` bytes."""
    _, to_avro = _functions()
    key = F.struct(F.col("VendorID").cast("int").alias("vendor_id"))
    value = F.struct(F.col("VendorID").cast("int").alias("vendor_id"),
                     F.col("passenger_count").try_cast("int").alias("passenger_count"),
                     F.col("trip_distance").cast("float").alias("trip_distance"),
                     F.col("payment_type").try_cast("int").alias("payment_type"),
                     F.col("total_amount").cast("float").alias("total_amount"))
    return trips.select(to_avro(key, RIDE_KEY_SCHEMA).alias("key"),
                        to_avro(value, RIDE_VALUE_SCHEMA).alias("value"))


def decode_rides(messages: DataFrame) -> DataFrame:
    """Avro ride messages back to typed rows; undecodable messages give null rows."""
    from_avro, _ = _functions()
    opts = {"mode": "PERMISSIVE"}
    value: Column = from_avro(F.col("value"), RIDE_VALUE_SCHEMA, opts)
    return messages.select(value.alias("ride")).select("ride.*")
