"""Rows that differ between two deliveries of the same table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_digests(table: DataFrame, part: Column) -> DataFrame:
    """Row count and an order-free checksum of every part; 0.0 and -0.0 are the same."""
    plain = [F.col(name) + F.lit(0.0) if kind in ("double", "float") else F.col(name) for name, kind in table.dtypes]
    return table.groupBy(part.alias("part")).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*plain).cast("decimal(38,0)")).alias("digest"))


def differing_parts(old: DataFrame, new: DataFrame, part: Column) -> DataFrame:
    """Parts whose rows aren't the same in both versions, with the row counts."""
    before, after = part_digests(old, part), part_digests(new, part)
    same = before["digest"].eqNullSafe(after["digest"]) & before["rows"].eqNullSafe(after["rows"])
    return before.join(after, before["part"].eqNullSafe(after["part"]), "full").where(~same).select(
        F.coalesce(before["part"], after["part"]).alias("part"),
        F.coalesce(before["rows"], F.lit(0)).alias("old_rows"), F.coalesce(after["rows"], F.lit(0)).alias("new_rows"))


def changed_rows(old: DataFrame, new: DataFrame, part: Column, parts: DataFrame) -> DataFrame:
    """Distinct rows that the versions hold in different numbers: ``old_copies``, ``new_copies``.

    Only ``parts``, those that differ, are compared row by row.
    """
    columns = old.columns
    counted = old.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(
        new.withColumns({"_old": F.lit(0), "_new": F.lit(1)}))
    inside = counted.withColumn("_part", part).join(
        parts.select("part"), F.col("_part").eqNullSafe(F.col("part")), "left_semi")
    return inside.groupBy(*columns).agg(F.sum("_old").alias("old_copies"), F.sum("_new").alias("new_copies")).where(
        "old_copies <> new_copies")
