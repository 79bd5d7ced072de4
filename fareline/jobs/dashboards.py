"""Jobs that build dashboard tables, the demand forecast among them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from fareline.ml import demand
from fareline.plans import dashboards
from fareline.session import run_dir
from fareline.sources.store import materialize
from fareline.sources.tables import read_table


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored table of revenue by service, borough, payment type and month, with all subtotals."""
    cube = dashboards.revenue_cube(*[read_table(spark, data_dir, t)
                                     for t in ("green_trips", "yellow_trips", "zones")])
    return materialize(spark, cube, "revenue_cube")


BOTH_SERVICES_SQL = """(SELECT 'Yellow' AS service_type, PULocationID, DOLocationID, payment_type, total_amount,
         tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
  UNION ALL
  SELECT 'Green', PULocationID, DOLocationID, payment_type, total_amount,
         lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips)"""

REVENUE_CUBE_SQL = f"""WITH t AS (
  SELECT service_type, coalesce(borough, 'Unknown') AS borough, CAST(payment_type AS INTEGER) AS payment_type,
         CAST(date_trunc('month', pickup) AS DATE) AS month, CAST(total_amount AS DECIMAL(18,2)) AS amount
  FROM {BOTH_SERVICES_SQL} LEFT JOIN zones ON PULocationID = locationid)
SELECT CAST(grouping(service_type, borough, payment_type, month) AS INTEGER) AS level,
       service_type, borough, payment_type, month, count(*) AS trips, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM t GROUP BY CUBE (service_type, borough, payment_type, month)"""


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow travel times between every two locations by hour of pickup."""
    return dashboards.route_travel_times(read_table(spark, data_dir, "green_trips"),
                                         read_table(spark, data_dir, "yellow_trips"))


ROUTE_TRAVEL_TIMES_SQL = f"""SELECT PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
  CAST(hour(pickup) AS INTEGER) AS pickup_hour, count(*) AS trips,
  quantile_cont((epoch_us(dropoff) - epoch_us(pickup)) / 6e7, 0.5) AS median_minutes,
  quantile_cont((epoch_us(dropoff) - epoch_us(pickup)) / 6e7, 0.9) AS p90_minutes
FROM {BOTH_SERVICES_SQL} WHERE dropoff >= pickup AND dropoff <= pickup + INTERVAL 24 HOUR GROUP BY 1, 2, 3"""


def forecast_zone_demand(spark: SparkSession, data_dir: str, month: str = "2021-12") -> DataFrame:
    """Trips per zone and day of ``month``, the count a week earlier and the forecast.

    The model sees only days before the month; it is saved, and the forecast
    comes from the saved model.
    """
    first = dt.date.fromisoformat(f"{month}-01")
    rows = demand.demand_features(*[read_table(spark, data_dir, t)
                                    for t in ("yellow_trips", "green_trips", "zones")], first)
    rows = materialize(spark, rows, "zone_demand_features")
    path = run_dir(spark, "zone_demand_model")
    demand.fit(rows, first).save(path)
    return demand.forecast(LinearRegressionModel.load(path), rows, first)
