"""Run SQL over named frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each frame as a temporary view under its name, then run ``query``.

    Views and DataFrame code compile to the same optimised plan, so CTEs and
    joins written in SQL get the same pushdown and join selection.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
