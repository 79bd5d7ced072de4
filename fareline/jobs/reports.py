"""Trip reports over the raw trip tables and the trip fact table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schemas
from fareline.functions.trips import day_range
from fareline.jobs import sql_text
from fareline.jobs.warehouse import fact_trips_from
from fareline.operators.ranking import rows_at_max
from fareline.plans import reports
from fareline.session import run_dir
from fareline.sources.tables import read_table, table_path


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def write_monthly_location_revenue(spark: SparkSession, green_path: str, yellow_path: str,
                                   output_path: str) -> None:
    """Batch entry point: read both services' files, write the report as Parquet."""
    green = spark.read.schema(schemas.GREEN).parquet(green_path)
    yellow = spark.read.schema(schemas.YELLOW).parquet(yellow_path)
    reports.monthly_location_revenue(green, yellow).write.mode("overwrite").parquet(output_path)


def monthly_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup location id and service, written as Parquet."""
    out = run_dir(spark, "monthly_location_revenue")
    write_monthly_location_revenue(spark, table_path(data_dir, "green_trips"),
                                   table_path(data_dir, "yellow_trips"), out)
    return spark.read.parquet(out)


MONTHLY_LOCATION_REVENUE_SQL = """WITH trips AS (
  SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, 'Green' AS service_type FROM green_trips
  UNION ALL
  SELECT PULocationID, tpep_pickup_datetime, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, 'Yellow' FROM yellow_trips)
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
  service_type,
  CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue_monthly_fare,
  CAST(sum(CAST(extra AS DECIMAL(18,2))) AS DOUBLE) AS revenue_monthly_extra,
  CAST(sum(CAST(mta_tax AS DECIMAL(18,2))) AS DOUBLE) AS revenue_monthly_mta_tax,
  CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue_monthly_tip_amount,
  CAST(sum(CAST(tolls_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue_monthly_tolls_amount,
  CAST(sum(CAST(improvement_surcharge AS DECIMAL(18,2))) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
  CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue_monthly_total_amount,
  CAST(sum(CAST(congestion_surcharge AS DECIMAL(18,2))) AS DOUBLE) AS revenue_monthly_congestion_surcharge,
  avg(passenger_count) AS avg_monthly_passenger_count,
  sum(CAST(round(trip_distance * 100) AS BIGINT)) / (count(trip_distance) * 100.0) AS avg_monthly_trip_distance
FROM trips GROUP BY 1, 2, 3"""


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue and trip count per pickup location, per service, from 2020.

    Each service's report is written as its own Parquet data set; the two
    independent jobs run side by side.
    """
    services = [("Green", "green_trips", "lpep_pickup_datetime"),
                ("Yellow", "yellow_trips", "tpep_pickup_datetime")]
    outs = {service: run_dir(spark, f"hourly_revenue_{service.lower()}") for service, _, _ in services}

    def write(item):
        service, table, pickup = item
        reports.hourly_revenue(_t(spark, data_dir, table), pickup).write.parquet(outs[service])

    with ThreadPoolExecutor(max_workers=len(services)) as pool:
        list(pool.map(write, services))
    frames = [spark.read.parquet(outs[s]).select(F.lit(s).alias("service_type"), "*") for s, _, _ in services]
    return frames[0].unionByName(frames[1])


HOURLY_REVENUE_SQL = """SELECT 'Green' AS service_type, date_trunc('hour', lpep_pickup_datetime) AS hour,
  PULocationID AS zone, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount,
  count(*) AS number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
UNION ALL
SELECT 'Yellow', date_trunc('hour', tpep_pickup_datetime), PULocationID,
  CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE), count(*)
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3"""


def revenue_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow hourly revenue side by side with zone details, as Parquet."""
    out = run_dir(spark, "revenue_side_by_side")
    reports.revenue_side_by_side(_t(spark, data_dir, "green_trips"),
                                 _t(spark, data_dir, "yellow_trips"),
                                 _t(spark, data_dir, "zones")).write.parquet(out)
    return spark.read.parquet(out)


REVENUE_SIDE_BY_SIDE_SQL = f"""WITH h AS ({HOURLY_REVENUE_SQL}),
g AS (SELECT * FROM h WHERE service_type = 'Green'),
y AS (SELECT * FROM h WHERE service_type = 'Yellow'),
j AS (SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
             g.amount AS green_amount, g.number_records AS green_number_records,
             y.amount AS yellow_amount, y.number_records AS yellow_number_records
      FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.*, z.borough, z.zone AS zone_name, z.service_zone
FROM j JOIN zones z ON j.zone = z.locationid"""


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and share per service in the fact table, pickups in 2019-2020."""
    return reports.service_share(fact_trips_from(spark, data_dir))


SERVICE_SHARE_SQL = f"""WITH f AS ({sql_text.fact_trips_sql()}),
c AS (SELECT service_type, count(*) AS trips FROM f
      WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
      GROUP BY 1)
SELECT service_type, trips, trips / sum(trips) OVER () AS share FROM c"""


def trips_on_day(spark: SparkSession, data_dir: str, day: str = "2019-01-15") -> DataFrame:
    """Green trips starting on a day, and those also ending on it."""
    return reports.trips_on_day(_t(spark, data_dir, "green_trips"), "lpep_pickup_datetime",
                                "lpep_dropoff_datetime", day)


TRIPS_ON_DAY_SQL = """SELECT DATE '2019-01-15' AS day, count(*) AS started,
  count(*) FILTER (WHERE lpep_dropoff_datetime >= TIMESTAMP '2019-01-15'
                   AND lpep_dropoff_datetime < TIMESTAMP '2019-01-16') AS started_and_ended
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-01-15' AND lpep_pickup_datetime < TIMESTAMP '2019-01-16'"""


def trips_by_passengers(spark: SparkSession, data_dir: str, day: str = "2019-01-01") -> DataFrame:
    """A day's green trips counted per passenger count."""
    return reports.trips_by_passengers(_t(spark, data_dir, "green_trips"),
                                       "lpep_pickup_datetime", day)


TRIPS_BY_PASSENGERS_SQL = """SELECT CAST(passenger_count AS INTEGER) AS passenger_count, count(*) AS trips
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND lpep_pickup_datetime < TIMESTAMP '2019-01-02'
GROUP BY 1"""


def top_routes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Zone-name routes ranked by trip count and by average total amount."""
    return reports.top_routes(_t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "zones"), k)


TOP_ROUTES_SQL = """WITH r AS (
  SELECT coalesce(pz.zone, 'Unknown') || ' / ' || coalesce(dz.zone, 'Unknown') AS route,
         count(*) AS trips,
         sum(CAST(round(total_amount * 100) AS BIGINT)) / (count(total_amount) * 100.0) AS avg_total
  FROM yellow_trips t
  LEFT JOIN zones pz ON t.PULocationID = pz.locationid
  LEFT JOIN zones dz ON t.DOLocationID = dz.locationid
  GROUP BY 1)
SELECT * FROM (
  SELECT 'count' AS by, CAST(row_number() OVER (ORDER BY trips DESC, route) AS INTEGER) AS rank,
         route, trips, avg_total FROM r) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'avg_total' AS by,
         CAST(row_number() OVER (ORDER BY avg_total DESC NULLS LAST, route) AS INTEGER) AS rank,
         route, trips, avg_total FROM r) WHERE rank <= 5"""


def top_destinations(spark: SparkSession, data_dir: str, origin: int = 132,
                     day: str = "2021-01-14") -> DataFrame:
    """Most common drop-off zone names for trips from one zone on one day."""
    return reports.top_destinations(_t(spark, data_dir, "yellow_trips"),
                                    _t(spark, data_dir, "zones"), origin, day)


TOP_DESTINATIONS_SQL = """WITH c AS (
  SELECT coalesce(z.zone, 'Unknown') AS dropoff_zone, count(*) AS trips
  FROM yellow_trips t LEFT JOIN zones z ON t.DOLocationID = z.locationid
  WHERE t.PULocationID = 132 AND tpep_pickup_datetime >= TIMESTAMP '2021-01-14'
    AND tpep_pickup_datetime < TIMESTAMP '2021-01-15'
  GROUP BY 1)
SELECT * FROM c WHERE trips = (SELECT max(trips) FROM c)"""


def default_origin_zone(spark: SparkSession, data_dir: str, locationid: int = 74) -> str:
    """The zone name of a location id (a single-row lookup)."""
    row = (_t(spark, data_dir, "zones").where(F.col("locationid") == locationid)
           .select("zone").head(1))
    if not row:
        raise ValueError(f"location {locationid} has no zone row")
    return row[0][0]


def best_dropoff(spark: SparkSession, data_dir: str, origin_zone: str | None = None,
                 month: str = "2019-09", measure: str = "tip_amount") -> DataFrame:
    """Drop-off zone of the largest tip (or distance) among trips from one zone."""
    origin = origin_zone or default_origin_zone(spark, data_dir)
    return reports.best_dropoff(_t(spark, data_dir, "green_trips"), _t(spark, data_dir, "zones"),
                                origin, month, measure)


BEST_DROPOFF_SQL = """WITH r AS (
  SELECT dz.zone AS dropoff_zone, CAST(t.tip_amount AS DOUBLE) AS value
  FROM green_trips t JOIN zones dz ON t.DOLocationID = dz.locationid
  WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-09-01' AND t.lpep_pickup_datetime < TIMESTAMP '2019-10-01'
    AND t.PULocationID IN (SELECT locationid FROM zones
                           WHERE zone = (SELECT zone FROM zones WHERE locationid = 74)))
SELECT * FROM r WHERE value = (SELECT max(value) FROM r)"""


def trips_at_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yellow trip at the largest distance, ties included."""
    return rows_at_max(_t(spark, data_dir, "yellow_trips"), "trip_distance")


TRIPS_AT_MAX_DISTANCE_SQL = """SELECT * FROM yellow_trips
WHERE trip_distance = (SELECT max(trip_distance) FROM yellow_trips)"""


def vendors_in_date_range(spark: SparkSession, data_dir: str, first: str = "2019-06-01",
                          last: str = "2019-06-30") -> DataFrame:
    """Distinct vendors of yellow trips picked up on the given days."""
    y = _t(spark, data_dir, "yellow_trips")
    return y.where(day_range(F.col("tpep_pickup_datetime"), first, last)).select("VendorID").distinct()


VENDORS_IN_DATE_RANGE_SQL = """SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-06-01' AND tpep_pickup_datetime < TIMESTAMP '2019-07-01'"""


def vendor_trip_count(spark: SparkSession, data_dir: str, vendor: int = 1,
                      first: str = "2019-06-01", last: str = "2020-12-31") -> DataFrame:
    """Yellow trips of one vendor picked up on the given days."""
    y = _t(spark, data_dir, "yellow_trips")
    return (y.where((F.col("VendorID") == vendor)
                    & day_range(F.col("tpep_pickup_datetime"), first, last))
             .agg(F.count(F.lit(1)).alias("trips")))


VENDOR_TRIP_COUNT_SQL = """SELECT count(*) AS trips FROM yellow_trips
WHERE VendorID = 1 AND tpep_pickup_datetime >= TIMESTAMP '2019-06-01'
  AND tpep_pickup_datetime < TIMESTAMP '2021-01-01'"""


def zone_pickups_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup count for every zone, zero where none."""
    return reports.zone_pickups(_t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "zones"))


ZONE_PICKUPS_ALL_ZONES_SQL = """SELECT z.locationid, z.borough, z.zone, count(t.PULocationID) AS pickups
FROM yellow_trips t RIGHT JOIN zones z ON t.PULocationID = z.locationid
GROUP BY 1, 2, 3"""


def trip_money_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of each yellow trip's money-component vector."""
    return reports.trip_money_vector(_t(spark, data_dir, "yellow_trips"))


TRIP_MONEY_VECTOR_SQL = """SELECT [CAST(round(sum(CAST(coalesce(fare_amount, 0) AS DECIMAL(28,2))), 2) AS DOUBLE),
  CAST(round(sum(CAST(coalesce(extra, 0) AS DECIMAL(28,2))), 2) AS DOUBLE),
  CAST(round(sum(CAST(coalesce(mta_tax, 0) AS DECIMAL(28,2))), 2) AS DOUBLE),
  CAST(round(sum(CAST(coalesce(tip_amount, 0) AS DECIMAL(28,2))), 2) AS DOUBLE),
  CAST(round(sum(CAST(coalesce(tolls_amount, 0) AS DECIMAL(28,2))), 2) AS DOUBLE),
  CAST(round(sum(CAST(coalesce(improvement_surcharge, 0) AS DECIMAL(28,2))), 2) AS DOUBLE),
  CAST(round(sum(CAST(coalesce(total_amount, 0) AS DECIMAL(28,2))), 2) AS DOUBLE)] AS sum
FROM yellow_trips"""


def trip_expand_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per yellow trip and clock hour it touches."""
    return reports.expand_hours(_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime",
                                "tpep_dropoff_datetime")


def score_distance_stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score green trips in Arrow batches with the distance-times-five stand-in."""
    return reports.score_distance_stand_in(_t(spark, data_dir, "green_trips"))


SCORE_DISTANCE_STAND_IN_SQL = """SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID,
  trip_distance * 5 AS predicted_duration FROM green_trips"""


def fact_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of the green and yellow fact table, busiest month flagged."""
    return reports.trips_per_month(fact_trips_from(spark, data_dir))


FACT_TRIPS_PER_MONTH_SQL = f"""WITH m AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips
  FROM ({sql_text.fact_trips_sql()}) f GROUP BY 1)
SELECT month, trips, trips = max(trips) OVER () AS busiest FROM m"""


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips in progress per clock hour."""
    return reports.hourly_occupancy(_t(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime",
                                    "tpep_dropoff_datetime")


HOURLY_OCCUPANCY_SQL = """SELECT hour, count(*) AS trips_in_progress FROM (
  SELECT unnest(generate_series(date_trunc('hour', tpep_pickup_datetime),
                                date_trunc('hour', tpep_dropoff_datetime), INTERVAL 1 HOUR)) AS hour
  FROM yellow_trips
  WHERE tpep_dropoff_datetime >= tpep_pickup_datetime
    AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR)
GROUP BY 1"""
