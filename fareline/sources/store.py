"""Persist intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.session import run_dir


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh work sub-folder and read it back.

    Later steps read the stored rows instead of recomputing the plan, and
    the lineage is cut, so a lost executor costs a re-read, not a re-run.
    """
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
