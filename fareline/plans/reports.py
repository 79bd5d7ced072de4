"""Trip reports over raw or modelled trips.

Every report aggregates before it joins to zone names, so joins see at
most one row per location (or location pair) instead of one per trip, and
every aggregate is computed partially in each task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.trips import (day_range, hour_start, in_month,
                                      month_start, route_label)
from fareline.operators.joins import has_at_most, maybe_broadcast, MAX_BROADCAST_ROWS
from fareline.operators.ranking import rows_at_max, top_k, top_k_per_group
from fareline.operators.sets import union_common, union_tagged

def cents(col: str | Column) -> Column:
    """A two-decimal amount as a whole number of cents (64-bit)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * 100).cast("long")


def exact_sum(col: str | Column) -> Column:
    """Sum of a two-decimal amount, exact in cents, returned as double.

    Summing 64-bit cents is exact and independent of row order, and as
    cheap as summing doubles (no per-row decimal conversion).
    """
    return F.sum(cents(col)) / F.lit(100.0)


def exact_avg(col: str | Column) -> Column:
    """Mean of a two-decimal amount from its exact cent total (nulls ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(cents(c)), F.count(c) * F.lit(100.0))


# --- monthly revenue per location -------------------------------------------

LOCATION_REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}


def raw_trips_both(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw green and yellow rows on their common columns, tagged by service."""
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime",
                                  "lpep_dropoff_datetime": "dropoff_datetime"})
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime",
                                   "tpep_dropoff_datetime": "dropoff_datetime"})
    cols = [c for c in union_common([g, y]).columns]
    return union_tagged({"Green": g.select(*cols), "Yellow": y.select(*cols)}, "service_type")


def monthly_location_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Per pickup location id, pickup month and service: money sums and averages.

    No dedupe and no zone filter: every raw row counts.
    """
    trips = raw_trips_both(green, yellow)
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          month_start(F.col("pickup_datetime")).alias("revenue_month"),
                          "service_type")
                 .agg(*[exact_sum(src).alias(name) for name, src in LOCATION_REVENUE_SUMS.items()],
                      F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                      exact_avg("trip_distance").alias("avg_monthly_trip_distance")))


# --- hourly revenue ----------------------------------------------------------

def hourly_revenue(trips: DataFrame, pickup: str, since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Per pickup hour and pickup location: total amount and row count."""
    rows = trips.where(F.col(pickup) >= F.lit(since).cast("timestamp"))
    return (rows.groupBy(hour_start(F.col(pickup)).alias("hour"),
                         F.col("PULocationID").alias("zone"))
                .agg(exact_sum("total_amount").alias("amount"),
                     F.count(F.lit(1)).alias("number_records")))


def revenue_side_by_side(green: DataFrame, yellow: DataFrame, zones: DataFrame,
                         since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Green and yellow hourly revenue in one row per hour and location.

    Equivalent to a full outer join of the two hourly reports, computed as a
    single aggregation over the union of both services: one shuffle instead
    of two aggregates plus a join.  A service with no rows for a pair keeps
    null amount and count.
    """
    cols = ["pickup_datetime", "PULocationID", "total_amount"]
    g = green.select(F.col("lpep_pickup_datetime").alias("pickup_datetime"),
                     "PULocationID", "total_amount")
    y = yellow.select(F.col("tpep_pickup_datetime").alias("pickup_datetime"),
                      "PULocationID", "total_amount")
    trips = union_tagged({"green": g.select(*cols), "yellow": y.select(*cols)}, "service")
    trips = trips.where(F.col("pickup_datetime") >= F.lit(since).cast("timestamp"))

    def side(name):
        mine = F.col("service") == name
        n = F.count_if(mine)
        return [
            F.when(n > 0, F.sum(F.when(mine, cents("total_amount"))) / F.lit(100.0))
             .alias(f"{name}_amount"),
            F.when(n > 0, n).alias(f"{name}_number_records"),
        ]

    hourly = (trips.groupBy(hour_start(F.col("pickup_datetime")).alias("hour"),
                            F.col("PULocationID").alias("zone"))
                   .agg(*side("green"), *side("yellow")))
    names = zones.select(F.col("locationid").alias("_loc"), "borough",
                         F.col("zone").alias("zone_name"), "service_zone")
    joined = hourly.join(maybe_broadcast(names), F.col("zone") == F.col("_loc"), "inner")
    return joined.drop("_loc")


# --- counts and rankings -----------------------------------------------------

def trips_on_day(trips: DataFrame, pickup: str, dropoff: str, day: str) -> DataFrame:
    """Trips starting on ``day``, and those that also end on it (one row)."""
    starts = day_range(F.col(pickup), day, day)
    ends = day_range(F.col(dropoff), day, day)
    return (trips.where(starts)
                 .agg(F.count(F.lit(1)).alias("started"),
                      F.count_if(ends).alias("started_and_ended"))
                 .select(F.lit(day).cast("date").alias("day"), "started", "started_and_ended"))


def trips_by_passengers(trips: DataFrame, pickup: str, day: str) -> DataFrame:
    """A day's trips counted per passenger count (null is its own row)."""
    return (trips.where(day_range(F.col(pickup), day, day))
                 .groupBy(F.col("passenger_count").try_cast("int").alias("passenger_count"))
                 .agg(F.count(F.lit(1)).alias("trips")))


def daily_max(trips: DataFrame, pickup: str, value: Column, name: str) -> DataFrame:
    """Per calendar day of pickup, the maximum of ``value``."""
    return (trips.where(value.isNotNull())
                 .groupBy(F.to_date(F.col(pickup)).alias("day"))
                 .agg(F.max(value).cast("double").alias("max_value"))
                 .select(F.lit(name).alias("measure"), "day", "max_value"))


def top_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` days with the largest maxima per measure, earlier day first on ties."""
    ranked = top_k_per_group(daily, ["measure"], [F.desc("max_value"), F.asc("day")], k)
    return ranked.select("measure", "rank", "day", "max_value")


def count_top(df: DataFrame, key: Column, key_name: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``key``, ties by value ascending."""
    counts = df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, [F.desc("trips"), F.asc(key_name)], k)


def zone_names(zones: DataFrame, key_alias: str, name_alias: str) -> DataFrame:
    return zones.select(F.col("locationid").alias(key_alias), F.col("zone").alias(name_alias))


def route_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip count and average total per ``pickup / drop-off`` zone-name route.

    Trips are first reduced to one row per location pair; names are then
    attached (a location without a zone is ``Unknown``) and pairs sharing a
    route label are merged.
    """
    pairs = (trips.groupBy("PULocationID", "DOLocationID")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(cents("total_amount")).alias("s"),
                       F.count("total_amount").alias("c")))
    names = maybe_broadcast(zones.select("locationid", "zone"))
    pu = names.select(F.col("locationid").alias("_pu"), F.col("zone").alias("_pz"))
    do = names.select(F.col("locationid").alias("_do"), F.col("zone").alias("_dz"))
    labelled = (pairs.join(pu, F.col("PULocationID") == F.col("_pu"), "left")
                     .join(do, F.col("DOLocationID") == F.col("_do"), "left")
                     .select(route_label(F.col("_pz"), F.col("_dz")).alias("route"), "n", "s", "c"))
    return (labelled.groupBy("route")
                    .agg(F.sum("n").alias("trips"),
                         F.try_divide(F.sum("s"), F.sum("c") * F.lit(100.0)).alias("avg_total")))


def top_routes(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` routes by trip count and by average total, with rank."""
    stats = route_stats(trips, zones)
    by_count = top_k(stats, [F.desc("trips"), F.asc("route")], k).withColumn("by", F.lit("count"))
    by_avg = top_k(stats, [F.desc_nulls_last("avg_total"), F.asc("route")], k).withColumn(
        "by", F.lit("avg_total"))
    return by_count.unionByName(by_avg).select("by", "rank", "route", "trips", "avg_total")


def top_destinations(trips: DataFrame, zones: DataFrame, origin: int, day: str) -> DataFrame:
    """Every drop-off zone name tied for most trips from ``origin`` on ``day``."""
    rows = trips.where((F.col("PULocationID") == origin)
                       & day_range(F.col("tpep_pickup_datetime"), day, day))
    per_loc = rows.groupBy("DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    names = maybe_broadcast(zone_names(zones, "_do", "_dz"))
    per_zone = (per_loc.join(names, F.col("DOLocationID") == F.col("_do"), "left")
                       .groupBy(F.coalesce(F.col("_dz"), F.lit("Unknown")).alias("dropoff_zone"))
                       .agg(F.sum("n").alias("trips")))
    return rows_at_max(per_zone, "trips")


def best_dropoff(trips: DataFrame, zones: DataFrame, origin_zone: str, month: str,
                 measure: str) -> DataFrame:
    """Trips at the largest ``measure`` among a month's trips from a zone name.

    The origin may name several location ids; the trip's drop-off must have a
    zone row.  Every trip at the maximum is returned with its drop-off zone.
    """
    names = zones.select("locationid", "zone")
    if has_at_most(names, MAX_BROADCAST_ROWS):
        names = F.broadcast(names)
    origin_ids = names.where(F.col("zone") == origin_zone).select(F.col("locationid").alias("_pu"))
    drop = names.select(F.col("locationid").alias("_do"), F.col("zone").alias("dropoff_zone"))
    rows = (trips.where(in_month(F.col("lpep_pickup_datetime"), month))
                 .join(origin_ids, F.col("PULocationID") == F.col("_pu"), "left_semi")
                 .join(drop, F.col("DOLocationID") == F.col("_do"), "inner")
                 .select("dropoff_zone", F.col(measure).cast("double").alias("value")))
    return rows_at_max(rows, "value")


def zone_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup count for every zone, zero for zones without trips."""
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("pickups"))
    return (counts.join(zones, F.col("PULocationID") == F.col("locationid"), "right")
                  .select("locationid", "borough", "zone",
                          F.coalesce(F.col("pickups"), F.lit(0)).alias("pickups")))


def vector_sum(df: DataFrame, array_col: str, length: int, scale: int = 2) -> DataFrame:
    """Element-wise sum of a fixed-length numeric array column (one row).

    Each position is summed as exact 64-bit units of ``10^-scale`` in one
    aggregation pass, so no row is exploded and the work is partial-aggregated
    per task.
    """
    unit = 10 ** scale
    sums = [F.sum(F.round(F.col(array_col)[i] * unit).cast("long")) / F.lit(float(unit))
            for i in range(length)]
    return df.agg(F.array(*sums).alias("sum"))


TRIP_MONEY_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                    "improvement_surcharge", "total_amount"]


def trip_money_vector(yellow: DataFrame) -> DataFrame:
    """Sum over trips of the money-component vector, nulls read as 0."""
    vec = yellow.select(F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in TRIP_MONEY_PARTS])
                        .alias("money"))
    return vector_sum(vec, "money", len(TRIP_MONEY_PARTS))


def expand_hours(trips: DataFrame, pickup: str, dropoff: str,
                 max_hours: int = 24) -> DataFrame:
    """One row per trip and clock hour it touches, for sane trips only.

    Trips ending before they start or lasting more than ``max_hours`` give
    no rows, which bounds the fan-out of each trip to ``max_hours + 1``.
    """
    ok = ((F.col(dropoff) >= F.col(pickup))
          & (F.col(dropoff) <= F.col(pickup) + F.make_dt_interval(F.lit(0), F.lit(max_hours))))
    rows = trips.select(F.monotonically_increasing_id().alias("trip_row"), pickup, dropoff).where(ok)
    return rows.select(
        "trip_row",
        F.explode(F.sequence(hour_start(F.col(pickup)), hour_start(F.col(dropoff)),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour"))


STAND_IN_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("lpep_pickup_datetime", T.TimestampType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("predicted_duration", T.DoubleType()),
])


def _score_batches(batches):
    for pdf in batches:
        out = pdf[["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID"]].copy()
        out["predicted_duration"] = pdf["trip_distance"].astype("float64") * 5.0
        yield out


def score_distance_stand_in(green: DataFrame) -> DataFrame:
    """Score trips in Arrow batches with a stand-in model (duration = distance x 5).

    Only the needed columns cross into Python, one Arrow batch at a time.
    """
    inputs = green.select("VendorID", "lpep_pickup_datetime", "PULocationID",
                          "DOLocationID", "trip_distance")
    return inputs.mapInPandas(_score_batches, STAND_IN_SCHEMA)


def service_share(fact: DataFrame, first_year: int = 2019, last_year: int = 2020) -> DataFrame:
    """Trip count and share per service, for pickups in the given years.

    The total is a scalar subquery over the per-service counts, which reuses
    their shuffle; no row is moved to a single partition.
    """
    rows = fact.where(day_range(F.col("pickup_datetime"), f"{first_year}-01-01",
                                f"{last_year}-12-31"))
    counts = rows.groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.agg(F.sum("trips")).scalar()
    return counts.select("service_type", "trips", (F.col("trips") / total).alias("share"))


def trips_per_month(fact: DataFrame) -> DataFrame:
    """Monthly trip counts, with the busiest month (ties all) flagged."""
    months = fact.groupBy(F.trunc(F.col("pickup_datetime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"))
    top = months.agg(F.max("trips")).scalar()
    return months.select("month", "trips", (F.col("trips") == top).alias("busiest"))


def hourly_occupancy(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Trips in progress during each clock hour (each sane trip counts in every hour it touches)."""
    return (expand_hours(trips, pickup, dropoff).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("trips_in_progress")))
