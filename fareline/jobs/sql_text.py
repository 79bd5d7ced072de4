"""Building blocks for the SQL that states, independently of Spark, what jobs return.

The SQL is plain ANSI-style text over the input tables, runnable by an
independent engine (DuckDB) so each job can be checked against it.
"""

from __future__ import annotations

from fareline.schemas import GREEN, YELLOW

MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
         "improvement_surcharge", "total_amount", "congestion_surcharge"]


def order_all_but(schema, keys):
    return ", ".join(f'"{f.name}" ASC NULLS FIRST' for f in schema if f.name not in keys)


def _staged_select(pickup, dropoff, trip_type, ehail):
    money = ",\n  ".join(f"TRY_CAST({m} AS DECIMAL(18,2)) AS {m}" for m in
                         ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"])
    return f"""SELECT
  md5(concat_ws('-', coalesce(CAST(TRY_CAST(VendorID AS INTEGER) AS VARCHAR), ''),
                     coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S.%f'), ''))) AS tripid,
  TRY_CAST(VendorID AS INTEGER) AS vendorid,
  TRY_CAST(RatecodeID AS INTEGER) AS ratecodeid,
  TRY_CAST(PULocationID AS INTEGER) AS pickup_locationid,
  TRY_CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
  {pickup} AS pickup_datetime,
  {dropoff} AS dropoff_datetime,
  store_and_fwd_flag,
  TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
  TRY_CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
  {trip_type} AS trip_type,
  {money},
  {ehail} AS ehail_fee,
  TRY_CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
  TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
  TRY_CAST(payment_type AS INTEGER) AS payment_type,
  CASE TRY_CAST(payment_type AS INTEGER) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
       WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
       WHEN 6 THEN 'Voided trip' END AS payment_type_description,
  TRY_CAST(congestion_surcharge AS DECIMAL(18,2)) AS congestion_surcharge"""


def staged_green_sql():
    keys = ["VendorID", "lpep_pickup_datetime"]
    return f"""{_staged_select('lpep_pickup_datetime', 'lpep_dropoff_datetime',
                               'TRY_CAST(trip_type AS INTEGER)',
                               'TRY_CAST(ehail_fee AS DECIMAL(18,2))')}
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime
                                   ORDER BY {order_all_but(GREEN, keys)}) AS rn
      FROM green_trips WHERE VendorID IS NOT NULL) g
WHERE rn = 1"""


def staged_yellow_sql():
    keys = ["VendorID", "tpep_pickup_datetime"]
    return f"""{_staged_select('tpep_pickup_datetime', 'tpep_dropoff_datetime', '1',
                               'CAST(0 AS DECIMAL(18,2))')}
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime
                                   ORDER BY {order_all_but(YELLOW, keys)}) AS rn
      FROM yellow_trips WHERE VendorID IS NOT NULL) y
WHERE rn = 1"""


DIM_ZONES = """SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zones"""

FACT_COLUMNS_SQL = """t.tripid, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
  t.payment_type, t.payment_type_description, t.congestion_surcharge"""


def fact_trips_sql():
    return f"""WITH dz_all AS ({DIM_ZONES}),
known AS (SELECT * FROM dz_all WHERE borough <> 'Unknown'),
trips AS (SELECT *, 'Green' AS service_type FROM ({staged_green_sql()}) g
          UNION ALL BY NAME
          SELECT *, 'Yellow' AS service_type FROM ({staged_yellow_sql()}) y)
SELECT {FACT_COLUMNS_SQL}
FROM trips t
JOIN known pz ON t.pickup_locationid = pz.locationid
JOIN known dz ON t.dropoff_locationid = dz.locationid"""


def monthly_zone_revenue_sql():
    sums = ",\n  ".join(f"sum({src}) AS {name}" for name, src in [
        ("revenue_monthly_fare", "fare_amount"), ("revenue_monthly_extra", "extra"),
        ("revenue_monthly_mta_tax", "mta_tax"), ("revenue_monthly_tip_amount", "tip_amount"),
        ("revenue_monthly_tolls_amount", "tolls_amount"),
        ("revenue_monthly_ehail_fee", "ehail_fee"),
        ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
        ("revenue_monthly_total_amount", "total_amount"),
        ("revenue_monthly_congestion_surcharge", "congestion_surcharge")])
    return f"""SELECT pickup_zone AS revenue_zone,
  date_trunc('month', pickup_datetime) AS revenue_month,
  service_type,
  {sums},
  count(*) AS total_monthly_trips,
  CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
  CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM ({fact_trips_sql()}) f
GROUP BY 1, 2, 3"""


# Unicode white space (Java's \s under the Unicode flag) in RE2 syntax.
WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]+"


def normalized_words_sql(text):
    return (f"list_filter(regexp_split_to_array(lower(translate({text}, ',.-', '   ')), '{WS}'), "
            f"lambda t: t <> '')")


def split_words_sql(text):
    return f"list_filter(regexp_split_to_array({text}, '{WS}'), lambda t: t <> '')"


def window_sql(source, ts, size_s, slide_s, cols="*"):
    """Rows of ``source`` once per sliding window containing ``ts``."""
    size_us, slide_us = int(size_s * 1e6), int(slide_s * 1e6)
    n = -(-size_s // slide_s)
    return f"""(SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end, {cols}
  FROM (SELECT *, CAST(floor(epoch_us({ts}) / {slide_us}) AS BIGINT) * {slide_us} - k * {slide_us} AS ws
        FROM {source}, range({int(n)}) r(k))
  WHERE epoch_us({ts}) < ws + {size_us})"""


ACCESS_LOG_SQL = r"""(SELECT line_id,
    regexp_extract(l, P, 1) AS ip, regexp_extract(l, P, 2) AS client_identd,
    regexp_extract(l, P, 3) AS user_id,
    CAST(try_strptime(regexp_extract(l, P, 4), '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMPTZ) AS date_time,
    regexp_extract(l, P, 5) AS method, regexp_extract(l, P, 6) AS endpoint,
    regexp_extract(l, P, 7) AS protocol, CAST(regexp_extract(l, P, 8) AS INTEGER) AS response_code,
    TRY_CAST(regexp_extract(l, P, 9) AS BIGINT) AS content_size, received_at
  FROM (SELECT line_id, received_at, regexp_replace(value, '\s+$', '') AS l,
          '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)$' AS P
        FROM log_lines)
  WHERE regexp_full_match(l, P))"""


def _json_int(path, sql_type):
    return (f"CASE WHEN json_type(v, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(v, '{path}') AS {sql_type}) END")


def _json_dec(path):
    return (f"CASE WHEN json_type(v, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN TRY_CAST(json_extract_string(v, '{path}') AS DECIMAL(18,2)) END")


def _json_str(path):
    return f"json_extract_string(v, '{path}')"


def _json_time(path):
    return (f"CASE WHEN json_type(v, '{path}') = 'VARCHAR' THEN "
            f"CAST(try_strptime(json_extract_string(v, '{path}'), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMPTZ) END")


RIDE_JSON_FIELDS_SQL = ",\n  ".join([
    f"{_json_str('$.VendorID')} AS VendorID",
    f"{_json_time('$.tpep_pickup_datetime')} AS tpep_pickup_datetime",
    f"{_json_time('$.tpep_dropoff_datetime')} AS tpep_dropoff_datetime",
    f"{_json_int('$.passenger_count', 'INTEGER')} AS passenger_count",
    f"{_json_dec('$.trip_distance')} AS trip_distance",
    f"{_json_int('$.RatecodeID', 'INTEGER')} AS RatecodeID",
    f"{_json_str('$.store_and_fwd_flag')} AS store_and_fwd_flag",
    f"{_json_int('$.PULocationID', 'BIGINT')} AS PULocationID",
    f"{_json_int('$.DOLocationID', 'BIGINT')} AS DOLocationID",
    f"{_json_str('$.payment_type')} AS payment_type",
] + [f"{_json_dec('$.' + m)} AS {m}" for m in
     ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
      "improvement_surcharge", "total_amount", "congestion_surcharge"]])

# Ride JSON messages as typed rows with an is_obj flag, keyed by text key.
RIDE_JSON_PARSED_SQL = f"""(SELECT topic, "partition", "offset", "timestamp", k AS key, v, v IS NOT NULL AS is_obj,
  {RIDE_JSON_FIELDS_SQL}
  FROM (SELECT topic, "partition", "offset", "timestamp", try(decode(key)) AS k,
               CASE WHEN json_valid(try(decode(value)))
                    THEN CASE WHEN json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END
               END AS v
        FROM ride_messages WHERE topic = 'rides_json'))"""

VALID_RIDES_SQL = f"""(SELECT * FROM {RIDE_JSON_PARSED_SQL}
  WHERE is_obj AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)"""

RIDE_CSV_SQL = """(SELECT topic, "partition", "offset",
  TRY_CAST(p[1] AS INTEGER) AS vendor_id,
  CAST(try_strptime(p[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS tpep_pickup_datetime,
  CAST(try_strptime(p[3], '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS tpep_dropoff_datetime,
  TRY_CAST(p[4] AS INTEGER) AS passenger_count,
  TRY_CAST(p[5] AS DOUBLE) AS trip_distance,
  TRY_CAST(p[6] AS INTEGER) AS payment_type,
  TRY_CAST(p[7] AS DOUBLE) AS total_amount
  FROM (SELECT *, string_split(try(decode(value)), ', ') AS p FROM ride_messages
        WHERE topic = 'rides_csv'))"""
