"""Summary tables for dashboards over all street-hail trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.trips import duration, month_start
from fareline.operators.joins import maybe_broadcast
from fareline.plans.reports import cents, raw_trips_both

CUBE_DIMENSIONS = ["service_type", "borough", "payment_type", "month"]


def money(total_cents: Column) -> Column:
    """Whole cents as an exact two-decimal amount."""
    return (total_cents.cast("decimal(28,0)") / 100).cast("decimal(28,2)")


def revenue_cube(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue for every subset of service, pickup borough, payment type and month.

    ``level`` adds 8, 4, 2 and 1 for each of these dimensions that is totalled,
    which tells a subtotal from a payment type that is really null.  Trips are
    summed per location first, so only those sums meet the zones and are
    repeated for the 16 levels.
    """
    # The two services hold payment types under different numeric types.
    trips = raw_trips_both(green, yellow)
    sums = trips.groupBy(
        "service_type", "PULocationID", F.col("payment_type").try_cast("int").alias("payment_type"),
        F.to_date(month_start(F.col("pickup_datetime"))).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("cents"))
    places = maybe_broadcast(zones.select(F.col("locationid").alias("PULocationID"), "borough"))
    placed = sums.join(places, "PULocationID", "left").withColumn(
        "borough", F.coalesce("borough", F.lit("Unknown")))
    cube = placed.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("trips").alias("trips"),
        money(F.sum("cents")).alias("revenue"))
    return cube.select("level", *CUBE_DIMENSIONS, "trips", "revenue")


def route_travel_times(green: DataFrame, yellow: DataFrame, max_hours: int = 24) -> DataFrame:
    """Exact median and 90th percentile of minutes per route and hour of pickup.

    Trips are first counted per route, hour and duration.  The percentiles
    then weigh distinct durations, of which a busy route has no more than
    there are seconds in ``max_hours``.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    timed = raw_trips_both(green, yellow).select(
        F.col("PULocationID").alias("pickup_locationid"), F.col("DOLocationID").alias("dropoff_locationid"),
        F.hour(pickup).alias("pickup_hour"), duration(pickup, dropoff, "minutes").alias("minutes"))
    route = ["pickup_locationid", "dropoff_locationid", "pickup_hour"]
    counted = (timed.where(F.col("minutes").between(0, max_hours * 60))
                    .groupBy(*route, "minutes").agg(F.count(F.lit(1)).alias("n")))
    times = counted.groupBy(*route).agg(
        F.sum("n").alias("trips"),
        F.percentile("minutes", F.array(F.lit(0.5), F.lit(0.9)), F.col("n")).alias("p"))
    return times.select(*route, "trips", F.col("p")[0].alias("median_minutes"),
                        F.col("p")[1].alias("p90_minutes"))
