"""Trips stored by month with a revenue report beside them, and the repair of one month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.functions.trips import in_month, month_start
from fareline.plans.dashboards import money
from fareline.plans.reports import cents
from fareline.sources.layout import write_partitioned

REPORT_SCHEMA = "locationid bigint, trips bigint, revenue decimal(28,2), month date"


def location_revenue(trips: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup location and stored month."""
    return trips.groupBy(F.col("PULocationID").alias("locationid"), "month").agg(
        F.count(F.lit(1)).alias("trips"), money(F.sum(cents("total_amount"))).alias("revenue"))


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stored trips with their ``month``; a filter on it reads only that month's files."""
    return spark.read.schema(StructType(schema.fields).add("month", "date")).parquet(path)


def store_months(spark: SparkSession, trips: DataFrame, pickup: str, trips_path: str, report_path: str) -> None:
    """First load: all trips by month of pickup, and the report on them."""
    dated = trips.withColumn("month", F.to_date(month_start(F.col(pickup))))
    write_partitioned(dated, trips_path, ["month"], mode="errorifexists")
    write_partitioned(location_revenue(read_stored(spark, trips_path, trips.schema)), report_path,
                      ["month"], mode="errorifexists")


def replace_month(spark: SparkSession, corrected: DataFrame, pickup: str, month: str,
                  trips_path: str, report_path: str) -> DataFrame:
    """Put ``corrected`` in the place of the stored ``month`` (``yyyy-MM``); returns the report.

    Only the month's own folders are written, also when the corrected file is
    empty.  A file with trips of another month is refused.  After a failure,
    applying the same file again completes the repair.
    """
    if not corrected.where(~F.coalesce(in_month(F.col(pickup), month), F.lit(False))).isEmpty():
        raise ValueError(f"the corrected file holds trips outside {month}")
    first = dt.date.fromisoformat(f"{month}-01")
    corrected.write.mode("overwrite").parquet(f"{trips_path}/month={first}")
    stored = read_stored(spark, trips_path, corrected.schema).where(F.col("month") == F.lit(first))
    location_revenue(stored).drop("month").write.mode("overwrite").parquet(f"{report_path}/month={first}")
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path).select("locationid", "month", "trips", "revenue")
