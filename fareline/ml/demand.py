"""Day-ahead forecast of trips per pickup zone from the zone's own past days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareline.functions.trips import day_range

FEATURES = ["yesterday", "last_week", "same_weekday", "past_week", "past_month"]
LONGEST_LAG = 28


def demand_features(yellow: DataFrame, green: DataFrame, zones: DataFrame, month: dt.date,
                    history_days: int = 364) -> DataFrame:
    """One row per zone and day, from ``history_days`` before ``month`` to its end.

    ``trips`` is the day's count, 0 on a day without any.  Every feature comes
    from earlier days of the zone: the day before, the same weekday one week
    ago and on average over four weeks, and the means of 7 and 28 days.
    """
    begin = month - dt.timedelta(days=history_days)
    lead_in = begin - dt.timedelta(days=LONGEST_LAG)
    last = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)

    def daily(trips, pickup):
        kept = trips.where(day_range(F.col(pickup), lead_in.isoformat(), last.isoformat()))
        return kept.select(F.col("PULocationID").alias("locationid"), F.to_date(pickup).alias("day"))

    counts = (daily(yellow, "tpep_pickup_datetime").unionByName(daily(green, "lpep_pickup_datetime"))
              .groupBy("locationid", "day").agg(F.count(F.lit(1)).alias("trips")))
    days = zones.select("locationid", F.explode(F.sequence(F.lit(lead_in), F.lit(last))).alias("day"))
    filled = days.join(counts, ["locationid", "day"], "left").fillna(0, ["trips"])

    past = Window.partitionBy("locationid").orderBy("day")
    weeks = [F.lag("trips", 7 * k).over(past) for k in (1, 2, 3, 4)]
    return filled.withColumns({
        "yesterday": F.lag("trips", 1).over(past),
        "last_week": weeks[0],
        "same_weekday": sum(weeks[1:], weeks[0]) / 4,
        "past_week": F.avg("trips").over(past.rowsBetween(-7, -1)),
        "past_month": F.avg("trips").over(past.rowsBetween(-LONGEST_LAG, -1)),
    }).where(F.col("day") >= F.lit(begin))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def fit(rows: DataFrame, month: dt.date) -> LinearRegressionModel:
    """Least squares over the days before ``month``; the small ridge keeps it solvable."""
    model = LinearRegression(labelCol="trips", regParam=1e-3, solver="normal")
    return model.fit(_assembled(rows.where(F.col("day") < F.lit(month))))


def forecast(model: LinearRegressionModel, rows: DataFrame, month: dt.date) -> DataFrame:
    """Forecasts, never below zero, for the days from ``month`` on."""
    scored = model.transform(_assembled(rows.where(F.col("day") >= F.lit(month))))
    return scored.select("locationid", "day", "trips", "last_week",
                         F.greatest("prediction", F.lit(0.0)).alias("predicted"))
