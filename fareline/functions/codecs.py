"""Message codecs for ride records: comma-space text and JSON.

Messages carry ``key`` and ``value`` as bytes.  Decoders never fail on bad
input: a field that is missing or does not parse becomes null, and callers
can separate invalid messages from valid ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_SEPARATOR = ", "
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Positional fields of a comma-space ride message and their types.
RIDE_CSV_FIELDS = [
    ("vendor_id", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("payment_type", "int"),
    ("total_amount", "double"),
]

_DEC = T.DecimalType(18, 2)

# The JSON ride record: the 18 yellow trip fields, vendor and payment type as text.
RIDE_JSON_SCHEMA = T.StructType([
    T.StructField("VendorID", T.StringType()),
    T.StructField("tpep_pickup_datetime", T.TimestampType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", _DEC),
    T.StructField("RatecodeID", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("fare_amount", _DEC),
    T.StructField("extra", _DEC),
    T.StructField("mta_tax", _DEC),
    T.StructField("tip_amount", _DEC),
    T.StructField("tolls_amount", _DEC),
    T.StructField("improvement_surcharge", _DEC),
    T.StructField("total_amount", _DEC),
    T.StructField("congestion_surcharge", _DEC),
])

# A pickup event: where and when a ride started.
PICKUP_JSON_SCHEMA = T.StructType([
    T.StructField("PULocationID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampType()),
])

# Kinds of JSON value that a field of each type accepts.
JSON_KINDS = {"string": "STRING", "timestamp": "STRING", "int": "BIGINT", "bigint": "BIGINT",
              "decimal(18,2)": "BIGINT|DECIMAL.*|DOUBLE"}
END_OF_MESSAGE = "end of message"

MESSAGE_ID = ["topic", "partition", "offset"]


def value_text(value: Column | None = None) -> Column:
    """Message bytes (the ``value`` column by default) as UTF-8 text."""
    return (F.col("value") if value is None else value).cast("string")


def _typed(field: Column, dtype: str, timestamp_format: str) -> Column:
    if dtype == "timestamp":
        return F.try_to_timestamp(field, F.lit(timestamp_format))
    return field.try_cast(dtype)


def decode_delimited(text: Column, fields=RIDE_CSV_FIELDS, sep: str = CSV_SEPARATOR,
                     timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> list[Column]:
    """Split ``text`` on ``sep`` and type each field by position.

    Missing fields and fields that do not parse are null; extra fields are
    ignored.  Returns one aliased column per field.
    """
    parts = F.split(text, r"\Q" + sep + r"\E")
    return [_typed(F.get(parts, i), dtype, timestamp_format).alias(name)
            for i, (name, dtype) in enumerate(fields)]


def decode_ride_csv(messages: DataFrame) -> DataFrame:
    """Typed ride rows of comma-space messages, one per message."""
    return messages.select(*MESSAGE_ID, *decode_delimited(value_text()))


def encode_delimited(cols: list[Column], sep: str = CSV_SEPARATOR) -> Column:
    """Join values by ``sep``, a null as an empty field so positions never shift."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def ride_csv_value(vendor: Column, pickup: Column, dropoff: Column, passengers: Column,
                   distance: Column, payment_type: Column, total: Column) -> Column:
    """The comma-space text of one ride; integral fields without decimals."""
    return encode_delimited([
        vendor.cast("bigint"),
        F.date_format(pickup, CSV_TIMESTAMP_FORMAT),
        F.date_format(dropoff, CSV_TIMESTAMP_FORMAT),
        passengers.try_cast("bigint"),
        distance.cast("double"),
        payment_type.try_cast("bigint"),
        total.cast("double"),
    ])


def with_json_object(messages: DataFrame) -> DataFrame:
    """Add ``json``: the message's value as one JSON object, else null.

    Each value is parsed once, as the first item of an array that a marker
    closes: if anything but one object stands before the marker, the marker is
    not the second item.  ``explode`` of a single item keeps the parse from
    being repeated for every field that is read from it.
    """
    wrapped = F.concat(F.lit("["), value_text(), F.lit(f', "{END_OF_MESSAGE}"]'))
    parsed = messages.select("*", F.explode(F.array(F.try_parse_json(wrapped))).alias("_parsed"))
    first = F.try_variant_get("_parsed", "$[0]", "variant")
    whole = ((F.try_variant_get("_parsed", "$[1]", "string") == END_OF_MESSAGE)
             & F.schema_of_variant(first).startswith("OBJECT"))
    return parsed.select(*messages.columns, F.explode(F.array(F.when(whole, first))).alias("json"))


def json_field(name: str, dtype: str) -> Column:
    """A field of the ``json`` object; null if it is absent or of another type."""
    path = f"$.{name}"
    kind = F.schema_of_variant(F.try_variant_get("json", path, "variant"))
    fits = kind.rlike(f"^({JSON_KINDS[dtype]})$")
    if dtype == "timestamp":
        text = F.when(fits, F.try_variant_get("json", path, "string"))
        return F.try_to_timestamp(text, F.lit(JSON_TIMESTAMP_FORMAT))
    return F.when(fits, F.try_variant_get("json", path, dtype))


def json_fields(schema: T.StructType) -> list[Column]:
    return [json_field(f.name, f.dataType.simpleString()).alias(f.name) for f in schema]


def decode_ride_json(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parse JSON ride messages and flag the valid ones.

    A message is valid when its value is a JSON object whose two times and
    two location ids are present and well typed.  Returns the message id,
    ``key`` as text, message ``timestamp``, every ride field, ``is_valid``
    and, with ``keep_raw``, the raw value text.
    """
    extra = [value_text().alias("raw_value")] if keep_raw else []
    fields = with_json_object(messages).select(
        *MESSAGE_ID, value_text(F.col("key")).alias("key"), "timestamp",
        *json_fields(RIDE_JSON_SCHEMA), *extra)
    valid = (F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
             & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return fields.select(*MESSAGE_ID, "key", "timestamp", *RIDE_JSON_COLUMNS, valid.alias("is_valid"),
                         *(["raw_value"] if keep_raw else []))


def split_valid_rides(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rides, quarantine of invalid messages with their raw value)."""
    decoded = decode_ride_json(messages, keep_raw=True)
    valid = decoded.where("is_valid").drop("is_valid", "raw_value")
    quarantine = decoded.where(~F.col("is_valid")).select(*MESSAGE_ID, "raw_value")
    return valid, quarantine


RIDE_JSON_COLUMNS = [f.name for f in RIDE_JSON_SCHEMA]


def ride_json_value(trips: DataFrame) -> Column:
    """JSON object text of a yellow trip row, nulls written as JSON null.

    Counts and codes held as doubles are written as integers, so they decode
    back into the integer fields of the ride record.
    """
    fields = []
    for name in RIDE_JSON_COLUMNS:
        c = F.col(name)
        if name in ("VendorID", "payment_type"):
            c = c.cast("string")
        elif name in ("passenger_count", "RatecodeID"):
            c = c.try_cast("bigint")
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"timestampFormat": JSON_TIMESTAMP_FORMAT,
                                         "ignoreNullFields": "false", "timeZone": "UTC"})
