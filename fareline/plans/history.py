"""The history of a lookup table: which version of each row was valid when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.sources.layout import stored_partitions

DELIVERED = "delivered"


def merge_delivery(history: DataFrame | None, lookup: DataFrame, delivered: dt.date) -> DataFrame:
    """History after a new file: changed and removed rows end, new and changed ones begin."""
    day, columns = F.lit(delivered), lookup.columns
    rows = lookup.distinct()
    begun = lambda new: new.select(*columns, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if history is None:
        return begun(rows)
    current, past = history.where("valid_to is null"), history.where("valid_to is not null")
    same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in columns]
    kept = current.join(rows, same(current, rows), "left_semi")
    ended = current.join(rows, same(current, rows), "left_anti").withColumn("valid_to", day)
    return past.unionByName(kept).unionByName(ended).unionByName(
        begun(rows.join(current, same(rows, current), "left_anti")))


def _stored(spark: SparkSession, path: str, delivered: dt.date) -> DataFrame:
    return spark.read.parquet(path).where(F.col(DELIVERED) == F.lit(delivered)).drop(DELIVERED)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history as of the latest delivery."""
    return _stored(spark, path, spark.read.parquet(path).agg(F.max(DELIVERED)).first()[0])


def load_delivery(spark: SparkSession, path: str, lookup: DataFrame, delivered: dt.date) -> None:
    """Bring the stored history at ``path`` up to date with one file of the lookup.

    Each delivery stores the whole history after it in a folder of its own, made from
    the one before, so a failed load leaves the earlier history whole.  A file that is
    already loaded changes nothing.  A different file for a past delivery is refused,
    because later ones build on it.
    """
    found = stored_partitions(spark, path, [DELIVERED])
    days = [] if found is None else sorted(row[0] for row in found.collect())
    if delivered in days:
        current = _stored(spark, path, delivered).where("valid_to is null").select(*lookup.columns)
        if current.exceptAll(lookup.distinct()).isEmpty() and lookup.distinct().exceptAll(current).isEmpty():
            return
    if any(day > delivered for day in days):
        raise ValueError(f"later files are loaded already than that of {delivered}")
    earlier = [day for day in days if day < delivered]
    history = _stored(spark, path, earlier[-1]) if earlier else None
    merge_delivery(history, lookup, delivered).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/{DELIVERED}={delivered}")
