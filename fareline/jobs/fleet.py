"""Jobs over the movements of vehicles and the tables kept about them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.trips import month_start
from fareline.plans import occupancy, percentiles, versions
from fareline.session import run_dir
from fareline.sources import cells
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

YELLOW_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
LAYOUT_KEYS = ["PULocationID", "tpep_pickup_datetime", "total_amount"]
LAYOUT_FILTERS = [
    cells.RangeFilter("location", "PULocationID", 74, 74),
    cells.RangeFilter("day", "tpep_pickup_datetime", "2019-06-15 00:00:00", "2019-06-15 23:59:59.999999"),
    cells.RangeFilter("amount", "total_amount", 39.99, 40.0),
]


def last_dropoff_before_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every yellow pickup, when a cab last became free at the same location."""
    return occupancy.last_dropoff_before_pickup(read_table(spark, data_dir, "yellow_trips"), *YELLOW_TIMES)


LAST_DROPOFF_BEFORE_PICKUP_SQL = """WITH t AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
  FROM yellow_trips WHERE tpep_dropoff_datetime >= tpep_pickup_datetime)
SELECT PULocationID AS locationid, t.pickup, d.dropoff AS last_dropoff,
       (epoch_us(t.pickup) - epoch_us(d.dropoff)) // 1000000 AS idle_seconds
FROM t ASOF LEFT JOIN (SELECT DISTINCT DOLocationID AS place, dropoff FROM t) d
  ON t.PULocationID = d.place AND t.pickup > d.dropoff"""


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most yellow trips under way at once per pickup borough and day."""
    return occupancy.peak_trips_under_way(read_table(spark, data_dir, "yellow_trips"),
                                          read_table(spark, data_dir, "zones"), *YELLOW_TIMES)


PEAK_TRIPS_UNDER_WAY_SQL = """WITH t AS (
  SELECT coalesce(borough, 'Unknown') AS borough, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
  FROM yellow_trips LEFT JOIN zones ON PULocationID = locationid
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR),
parts AS (
  SELECT borough, date_trunc('day', pickup) AS day, pickup AS begun, dropoff AS ended FROM t
  UNION ALL
  SELECT borough, date_trunc('day', dropoff), date_trunc('day', dropoff), dropoff FROM t
  WHERE date_trunc('day', dropoff) > pickup AND dropoff > date_trunc('day', dropoff)),
changes AS (SELECT borough, day, begun AS moment, 1 AS change FROM parts
            UNION ALL SELECT borough, day, ended, -1 FROM parts),
running AS (SELECT borough, day, moment, sum(change) OVER (PARTITION BY borough, day ORDER BY moment) AS under_way
            FROM changes)
SELECT borough, CAST(day AS DATE) AS day, CAST(under_way AS BIGINT) AS peak, min(moment) AS peak_start
FROM running GROUP BY borough, day, under_way
QUALIFY row_number() OVER (PARTITION BY borough, day ORDER BY under_way DESC) = 1"""


def fare_percentiles_by_range(spark: SparkSession, data_dir: str,
                              ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Fare percentiles of ranges of days, from one stored summary per day.

    Without ``ranges``: every month and year from 2019 to 2021, and all three years.
    """
    daily = percentiles.daily_fares([(read_table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime"),
                                     (read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime")])
    return percentiles.fare_percentiles(spark, materialize(spark, daily, "daily_fares"),
                                        ranges or percentiles.calendar_ranges(2019, 2021))


def trip_layout_by_several_keys(spark: SparkSession, data_dir: str,
                                filters: list[cells.RangeFilter] | None = None) -> DataFrame:
    """Store yellow trips by location, pickup time and amount; report what each filter has to read."""
    path = run_dir(spark, "trips_in_cells")
    cells.write_in_cells(spark, read_table(spark, data_dir, "yellow_trips"), path, LAYOUT_KEYS)
    return cells.files_needed(spark, path, filters or LAYOUT_FILTERS)


def compare_trip_versions(spark: SparkSession, old: DataFrame, new: DataFrame,
                          pickup: str = "tpep_pickup_datetime") -> tuple[DataFrame, DataFrame]:
    """Pickup months that differ between two deliveries, stored, and the rows that differ in them."""
    month = F.to_date(month_start(F.col(pickup)))
    months = materialize(spark, versions.differing_parts(old, new, month), "differing_months")
    return months, versions.changed_rows(old, new, month, months)
