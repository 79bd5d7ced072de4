"""Table layouts: monthly partitioned trip sets, date partitions and clustering.

Partitioned writes go through a rebalancing shuffle on the partition
columns, so each output folder is written by few tasks (few files), while
adaptive execution splits a skewed folder across several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _rebalanced(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.hint("rebalance", *cols)


def write_partitioned(df: DataFrame, path: str, cols: list[str], mode: str = "overwrite",
                      max_records_per_file: int | None = 5_000_000) -> None:
    """Write partitioned by ``cols``; overwrite replaces only the partitions written."""
    writer = _rebalanced(df, cols).write.mode(mode).partitionBy(*cols).option(
        "partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def with_pickup_month(df: DataFrame, pickup: Column, service: str) -> DataFrame:
    return df.withColumns({"service": F.lit(service), "year": F.year(pickup),
                           "month": F.month(pickup)})


def partition_counts(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Rows per partition of a partitioned data set (reads no data columns)."""
    return spark.read.parquet(path).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def stored_partitions(spark: SparkSession, path: str, cols: list[str]) -> DataFrame | None:
    """Distinct partition values present under ``path``, or None if it holds no data."""
    try:
        return spark.read.parquet(path).select(*cols).distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_plain(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def add_date(df: DataFrame, ts_col: str, date_col: str) -> DataFrame:
    return df.withColumn(date_col, F.to_date(F.col(ts_col)))


def write_date_partitioned(df: DataFrame, path: str, ts_col: str, date_col: str) -> None:
    """Table partitioned by the calendar date of a timestamp."""
    write_partitioned(add_date(df, ts_col, date_col), path, [date_col], mode="errorifexists")


def write_clustered(df: DataFrame, path: str, ts_col: str, date_col: str, keys: list[str]) -> None:
    """Date-partitioned table whose rows are sorted by ``keys`` inside each file.

    Sorted files give tight Parquet row-group statistics on the keys, so
    filters on them skip row groups (the clustering of warehouse tables).
    """
    dated = add_date(df, ts_col, date_col)
    (_rebalanced(dated, [date_col]).sortWithinPartitions(date_col, *keys)
        .write.mode("errorifexists").partitionBy(date_col).parquet(path))


def rows_per_partition(spark: SparkSession, path: str, col: str) -> DataFrame:
    """Rows per partition value, largest first (null partition last among ties)."""
    counts = spark.read.parquet(path).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc_nulls_last(col))


def register_external(spark: SparkSession, name: str, path: str, source: str = "parquet",
                      schema=None) -> DataFrame:
    """Name files for SQL where they lie, without copying them or leaving a catalog entry."""
    reader = spark.read.format(source)
    (reader.schema(schema) if schema else reader).load(path).createOrReplaceTempView(name)
    return spark.table(name)


def partition_sizes(spark: SparkSession, path: str, col: str) -> DataFrame:
    """Rows, files and bytes per partition value, largest first.

    File counts and sizes come from the file metadata columns, so no data
    column is read.
    """
    rows = spark.read.parquet(path).select(col, F.col("_metadata.file_path").alias("_file"),
                                            F.col("_metadata.file_size").alias("_size"))
    per_file = rows.groupBy(col, "_file").agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"))
    return (per_file.groupBy(col).agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                      F.sum("_size").alias("bytes"))
                    .orderBy(F.desc("rows"), F.asc_nulls_last(col)))


def create_table_as(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Create or replace a catalog table at ``path`` from a query; returns the table."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)
