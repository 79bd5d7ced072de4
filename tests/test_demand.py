"""The day-ahead demand forecast keeps to the past and beats last week's count."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareline.jobs.dashboards import forecast_zone_demand
from fareline.ml import demand
from fareline.sources.tables import read_table
from tests.conftest import duck_over

MONTH = dt.date(2021, 12, 1)

DAILY_DEMAND_SQL = """WITH d AS (
  SELECT PULocationID AS loc, CAST(tpep_pickup_datetime AS DATE) AS day FROM yellow_trips
  UNION ALL SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) FROM green_trips),
n AS (SELECT loc, day, count(*) AS trips FROM d GROUP BY 1, 2),
g AS (SELECT locationid, CAST(unnest(generate_series(DATE '2021-12-01', DATE '2021-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM zones)
SELECT locationid, g.day, coalesce(a.trips, 0), coalesce(b.trips, 0)
FROM g LEFT JOIN n a ON a.loc = locationid AND a.day = g.day
LEFT JOIN n b ON b.loc = locationid AND b.day = g.day - INTERVAL 7 DAY"""


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir", "odd_dir"])
def test_forecast_covers_every_zone_and_day_and_beats_last_week(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = forecast_zone_demand(spark, data_dir).collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(duck_over(data_dir).sql(DAILY_DEMAND_SQL).fetchall())
    assert all(r.predicted >= 0 for r in rows)
    last_week = sum((r.trips - r.last_week) ** 2 for r in rows)
    assert sum((r.trips - r.predicted) ** 2 for r in rows) < last_week


def test_features_of_a_day_ignore_that_day_and_later_ones(spark, small_dir):
    yellow, green, zones = [read_table(spark, small_dir, t) for t in ("yellow_trips", "green_trips", "zones")]
    cut = dt.date(2021, 12, 10)
    before = yellow.where(F.col("tpep_pickup_datetime") < F.lit(cut))
    known = green.where(F.col("lpep_pickup_datetime") < F.lit(cut))
    columns = ["locationid", "day", *demand.FEATURES]
    full, part = [demand.demand_features(y, g, zones, MONTH).where(F.col("day") <= F.lit(cut)).select(columns)
                  for y, g in ((yellow, green), (before, known))]
    assert full.exceptAll(part).isEmpty() and part.exceptAll(full).isEmpty()
