"""For-hire (FHV) trip models and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.trips import base_id, duration
from fareline.operators.joins import join_roles, maybe_broadcast
from fareline.operators.ranking import top_k
from fareline.plans.core import TRIP_ENDS, ZONE_ATTRIBUTES, known_zones
from fareline.plans.reports import count_top, daily_max, top_days
from fareline.plans.staging import stage_fhv

FHV_FACT_COLUMNS = ["dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                    "pickup_locationid", "dropoff_locationid", "sr_flag",
                    "affiliated_base_number", "pickup_borough", "pickup_zone",
                    "dropoff_borough", "dropoff_zone"]


def fact_fhv_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips whose two ends lie in known zones, with names."""
    known = known_zones(zones.select(F.col("locationid").cast("int").alias("locationid"),
                                     "borough", "zone"))
    joined = join_roles(staged, known, "locationid", TRIP_ENDS, ZONE_ATTRIBUTES)
    return joined.select(*FHV_FACT_COLUMNS)


def top_bases(fhv: DataFrame, k: int = 5) -> DataFrame:
    """The busiest dispatching bases, exactly as stored."""
    top = count_top(fhv, F.col("dispatching_base_num"), "dispatching_base_num", k)
    return top.select("rank", "dispatching_base_num", "trips")


def top_pickup_zones(fhv: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The busiest pickup locations that have a zone row, with name and borough."""
    counts = (fhv.where(F.col("PULocationID").isNotNull())
                 .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips")))
    named = counts.join(maybe_broadcast(zones.select("locationid", "zone", "borough")),
                        F.col("PULocationID") == F.col("locationid"), "inner")
    top = top_k(named, [F.desc("trips"), F.asc("locationid")], k)
    return top.select("rank", "locationid", "zone", "borough", "trips")


def fhv_duration_hours(fhv: DataFrame):
    return duration(F.col("pickup_datetime"), F.col("dropoff_datetime"), "hours")


def daily_max_trips(fhv: DataFrame, green: DataFrame, yellow: DataFrame, k: int = 5) -> DataFrame:
    """Top days by longest FHV duration, longest green distance, largest yellow tip."""
    daily = (daily_max(fhv, "pickup_datetime", fhv_duration_hours(fhv), "duration")
             .unionByName(daily_max(green, "lpep_pickup_datetime", F.col("trip_distance"),
                                    "distance"))
             .unionByName(daily_max(yellow, "tpep_pickup_datetime", F.col("tip_amount"), "tip")))
    return top_days(daily, k)


def base_id_codes(fhv: DataFrame) -> DataFrame:
    """The short code of each distinct dispatching base number."""
    bases = fhv.select("dispatching_base_num").distinct()
    return bases.select("dispatching_base_num", base_id(F.col("dispatching_base_num")).alias("code"))


def year_counts(fhv: DataFrame, year: int) -> DataFrame:
    """Rows and distinct bases of one pickup year (one row)."""
    rows = stage_fhv(fhv, year)
    return rows.agg(F.count(F.lit(1)).alias("trips"),
                    F.count_distinct("dispatching_base_num").alias("bases"))
