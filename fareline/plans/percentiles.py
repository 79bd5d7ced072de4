"""Daily summaries of fares from which percentiles of any range of days follow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size of a summary: ranks are off by about 0.3 percentage points, merged or not.
SKETCH_K = 1000
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_fares(trips: list[tuple[DataFrame, str]]) -> DataFrame:
    """One row per pickup day: the number of trips and a quantile sketch of their fares.

    ``trips`` pairs each table with its pickup column.  Sketches are built before the
    shuffle, so a busy day costs one small row per task.
    """
    fares = None
    for table, pickup in trips:
        rows = table.select(F.to_date(pickup).alias("day"), F.col("fare_amount").cast("double").alias("fare"))
        fares = rows if fares is None else fares.unionAll(rows)
    return fares.groupBy("day").agg(F.count("*").alias("trips"),
                                    F.kll_sketch_agg_double("fare", F.lit(SKETCH_K)).alias("fares"))


def fare_percentiles(spark: SparkSession, daily: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Percentiles of each range of days, both ends included, from the stored summaries alone."""
    wanted = spark.createDataFrame(ranges, "first_day date, last_day date")
    merged = wanted.join(daily, F.col("day").between(F.col("first_day"), F.col("last_day")), "left").groupBy(
        "first_day", "last_day").agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
                                     F.kll_merge_agg_double("fares").alias("fares"))
    filled = F.kll_sketch_get_n_double("fares") > 0
    return merged.select("first_day", "last_day", "trips", *[
        F.when(filled, F.kll_sketch_get_quantile_double("fares", F.lit(rank))).alias(name)
        for name, rank in PERCENTILES.items()])


def calendar_ranges(first_year: int, last_year: int) -> list[tuple[dt.date, dt.date]]:
    """Every month, every year, and all years together."""
    month_start = lambda months: dt.date(months // 12, months % 12 + 1, 1)
    day, starts = dt.timedelta(days=1), range(12 * first_year, 12 * (last_year + 1))
    months = [(month_start(m), month_start(m + 1) - day) for m in starts]
    years = [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in range(first_year, last_year + 1)]
    return months + years + [(dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))]
