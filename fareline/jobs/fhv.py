"""For-hire trip jobs: staging, facts, monthly counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.plans import fhv, reports, staging
from fareline.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def stage_fhv_trips(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One pickup year of for-hire trips, typed and renamed, no dedupe."""
    return staging.stage_fhv(_t(spark, data_dir, "fhv_trips"), year)


STAGE_FHV_TRIPS_SQL = """SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
  CAST(PULocationID AS INTEGER) AS pickup_locationid, CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
  SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2020-01-01'"""


def fact_fhv_trips(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Staged for-hire trips between known zones, with zone names."""
    return fhv.fact_fhv_trips(stage_fhv_trips(spark, data_dir, year), _t(spark, data_dir, "zones"))


FACT_FHV_TRIPS_SQL = f"""WITH s AS ({STAGE_FHV_TRIPS_SQL}),
k AS (SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone FROM zones WHERE borough <> 'Unknown')
SELECT s.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM s JOIN k pz ON s.pickup_locationid = pz.locationid
       JOIN k dz ON s.dropoff_locationid = dz.locationid"""


def fhv_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of the for-hire fact table, busiest month flagged."""
    return reports.trips_per_month(fact_fhv_trips(spark, data_dir))


FHV_TRIPS_PER_MONTH_SQL = f"""WITH m AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips
  FROM ({FACT_FHV_TRIPS_SQL}) f GROUP BY 1)
SELECT month, trips, trips = max(trips) OVER () AS busiest FROM m"""


def top_bases(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The busiest dispatching bases."""
    return fhv.top_bases(_t(spark, data_dir, "fhv_trips"), k)


TOP_BASES_SQL = """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dispatching_base_num) AS INTEGER) AS rank,
         dispatching_base_num, count(*) AS trips
  FROM fhv_trips GROUP BY dispatching_base_num) WHERE rank <= 5"""


def top_pickup_zones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The busiest for-hire pickup zones, by name."""
    return fhv.top_pickup_zones(_t(spark, data_dir, "fhv_trips"), _t(spark, data_dir, "zones"), k)


TOP_PICKUP_ZONES_SQL = """WITH c AS (
  SELECT PULocationID, count(*) AS trips FROM fhv_trips WHERE PULocationID IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, z.locationid) AS INTEGER) AS rank,
         z.locationid, z.zone, z.borough, c.trips
  FROM c JOIN zones z ON c.PULocationID = z.locationid) WHERE rank <= 5"""


def daily_max_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Days ranked by longest FHV duration, longest green distance, largest yellow tip."""
    return fhv.daily_max_trips(_t(spark, data_dir, "fhv_trips"), _t(spark, data_dir, "green_trips"),
                               _t(spark, data_dir, "yellow_trips"), k)


DAILY_MAX_TRIPS_SQL = """WITH d AS (
  SELECT 'duration' AS measure, CAST(pickup_datetime AS DATE) AS day,
         max((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 3600000000.0) AS max_value
  FROM fhv_trips WHERE dropoff_datetime IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'distance', CAST(lpep_pickup_datetime AS DATE), max(trip_distance)
  FROM green_trips WHERE trip_distance IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'tip', CAST(tpep_pickup_datetime AS DATE), max(tip_amount)
  FROM yellow_trips WHERE tip_amount IS NOT NULL GROUP BY 2)
SELECT measure, rank, day, max_value FROM (
  SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY max_value DESC, day) AS INTEGER) AS rank,
         day, CAST(max_value AS DOUBLE) AS max_value FROM d) WHERE rank <= 5"""


def base_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short code of each distinct dispatching base number."""
    return fhv.base_id_codes(_t(spark, data_dir, "fhv_trips"))


BASE_ID_CODES_SQL = """SELECT dispatching_base_num,
  CASE WHEN n IS NOT NULL THEN
    (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END) || printf('%03x', n)
  END AS code
FROM (SELECT DISTINCT dispatching_base_num,
             TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) AS n FROM fhv_trips)"""
