"""Declared schemas of the raw inputs and of the staged trip shape.

Raw trip files are read with these schemas rather than inferred ones, so a
file whose columns drift fails loudly instead of loading shifted values.
Trip times are declared ``timestamp``; see :mod:`fareline.session`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


YELLOW = _struct([
    ("VendorID", _L), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _D), ("trip_distance", _D), ("RatecodeID", _D),
    ("store_and_fwd_flag", _S), ("PULocationID", _L), ("DOLocationID", _L),
    ("payment_type", _L), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("congestion_surcharge", _D),
])

GREEN = _struct([
    ("VendorID", _L), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S), ("RatecodeID", _D), ("PULocationID", _L),
    ("DOLocationID", _L), ("passenger_count", _D), ("trip_distance", _D),
    ("fare_amount", _D), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D),
    ("tolls_amount", _D), ("ehail_fee", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("payment_type", _D), ("trip_type", _D),
    ("congestion_surcharge", _D),
])

FHV = _struct([
    ("dispatching_base_num", _S), ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
    ("PULocationID", _L), ("DOLocationID", _L), ("SR_Flag", _S),
    ("Affiliated_base_number", _S),
])

ZONES = _struct([
    ("locationid", _L), ("borough", _S), ("zone", _S), ("service_zone", _S),
])

RIDE_MESSAGES = _struct([
    ("topic", _S), ("partition", T.IntegerType()), ("offset", _L), ("timestamp", _TS),
    ("key", T.BinaryType()), ("value", T.BinaryType()),
])

LOG_LINES = _struct([("line_id", _L), ("received_at", _TS), ("value", _S)])

POSTS = _struct([("post_id", _L), ("posted_at", _TS), ("user_id", _L), ("text", _S)])

INTERACTIONS = _struct([
    ("userA", _L), ("userB", _L), ("timestamp", _TS), ("interaction", _S),
])

WATCH_LIST = _struct([("userA", _S)])

TRADE_ORDERS = _struct([
    ("time", _S), ("oId", _L), ("cId", _L), ("qty", T.IntegerType()), ("price", _D),
    ("buy", _S),
])

TRADER_FLAGS = _struct([("cId", _L), ("good", T.BooleanType())])

TABLES = {
    "yellow_trips": YELLOW,
    "green_trips": GREEN,
    "fhv_trips": FHV,
    "zones": ZONES,
    "ride_messages": RIDE_MESSAGES,
    "log_lines": LOG_LINES,
    "posts": POSTS,
    "interactions": INTERACTIONS,
    "watch_list": WATCH_LIST,
    "trade_orders": TRADE_ORDERS,
    "trader_flags": TRADER_FLAGS,
}

# Pickup and drop-off column names of each trip service.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
                 "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime",
                  "fhv": "dropoff_datetime"}
SERVICE_SCHEMA = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}

_DEC = T.DecimalType(18, 2)
_I = T.IntegerType()

# The staged trip shape shared by both street-hail services.
STAGED = _struct([
    ("tripid", _S), ("vendorid", _I), ("ratecodeid", _I), ("pickup_locationid", _I),
    ("dropoff_locationid", _I), ("pickup_datetime", _TS), ("dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S), ("passenger_count", _I), ("trip_distance", _DEC),
    ("trip_type", _I), ("fare_amount", _DEC), ("extra", _DEC), ("mta_tax", _DEC),
    ("tip_amount", _DEC), ("tolls_amount", _DEC), ("ehail_fee", _DEC),
    ("improvement_surcharge", _DEC), ("total_amount", _DEC), ("payment_type", _I),
    ("payment_type_description", _S), ("congestion_surcharge", _DEC),
])

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount",
                 "congestion_surcharge"]
