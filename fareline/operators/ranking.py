"""Top-k and ranking helpers with explicit tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k.

    ``order`` must end in a tie-break that makes it total.  ``orderBy`` plus
    ``limit`` plans as a bounded top-k (each task keeps ``k`` rows), not a
    full sort.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    ``row_number() <= k`` lets Spark keep at most ``k`` rows per group and
    task before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k)


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the column's maximum, ties included.

    The maximum is a scalar subquery (one value computed by its own partial
    aggregation); the rows are then filtered without any sort or shuffle.
    """
    return df.where(F.col(col) == df.agg(F.max(col)).scalar())
