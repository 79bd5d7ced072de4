"""A table layout in which a filter on any one of several columns skips most files.

The rows are cut into equal parts by the first column, each part by the next column,
and so on.  Every file then spans a small range of each column, and the smallest and
largest values in its footer tell a reader whether to open it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.sources.store import materialize

ROWS_PER_FILE = 5_000_000


class RangeFilter(NamedTuple):
    """Rows whose ``column`` lies from ``low`` to ``high``, both included."""

    name: str
    column: str
    low: object
    high: object

    def bounds(self, df: DataFrame) -> tuple[Column, Column]:
        kind = df.schema[self.column].dataType
        return F.lit(self.low).cast(kind), F.lit(self.high).cast(kind)


def write_in_cells(spark: SparkSession, df: DataFrame, path: str, keys: list[str], least_files: int = 64,
                   rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` once, in files that each hold a small range of every key.

    The number of files grows with the rows; there are at least ``least_files`` if there
    are as many rows.  Keys must be numbers, dates or timestamps.
    """
    total = df.count()
    files = min(total, max(least_files, math.ceil(total / rows_per_file)))
    parts = max(2, math.ceil(files ** (1 / len(keys))))
    shares = [i / parts for i in range(1, parts)]
    placed, cells = df.withColumn("_all", F.lit(0)), ["_all"]
    for key in keys:
        value = F.col(key).cast("timestamp").cast("double") if "date" in str(
            df.schema[key].dataType).lower() else F.col(key).cast("double")
        # At most one row of cut points per part so far.
        cuts = materialize(spark, placed.groupBy(*cells).agg(
            F.percentile_approx(value, shares).alias("_cuts")), "cut-points")
        cell = F.size(F.filter("_cuts", lambda cut: cut < value))
        placed = placed.join(F.broadcast(cuts), cells).withColumn(
            f"_cell_{key}", F.coalesce(cell, F.lit(-1))).drop("_cuts")
        cells.append(f"_cell_{key}")
    # Equal values can't be cut apart, so full cells are divided by their number of rows.
    sizes = placed.groupBy(*cells).agg(F.count("*").alias("_rows"))
    order = Window.partitionBy(*cells).orderBy(*keys)
    piece = F.floor((F.row_number().over(order) - 1) * F.ceil(F.col("_rows") * files / total) / F.col("_rows"))
    (placed.join(F.broadcast(sizes), cells).withColumn("_piece", piece)
           .withColumn("cell", F.concat_ws("-", *cells[1:], "_piece")).select(*df.columns, "cell")
           .repartition("cell").write.mode("errorifexists").partitionBy("cell").parquet(path))


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("cell")


def files_needed(spark: SparkSession, path: str, filters: list[RangeFilter]) -> DataFrame:
    """Per filter: matching rows, files with rows, and files whose range of values allows a match."""
    stored = read_cells(spark, path)
    per_file, rows = [], []
    for i, f in enumerate(filters):
        low, high = f.bounds(stored)
        per_file += [F.min(f.column).alias(f"low{i}"), F.max(f.column).alias(f"high{i}"),
                     F.count_if(F.col(f.column).between(low, high)).alias(f"rows{i}")]
        needed = (F.col(f"low{i}") <= high) & (F.col(f"high{i}") >= low)
        rows.append(F.struct(F.lit(f.name).alias("filter_name"), F.col(f"rows{i}").alias("trips"),
                             F.coalesce(needed, F.lit(False)).alias("needed")))
    spans = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*per_file)
    return spans.select(F.inline(F.array(*rows))).groupBy("filter_name").agg(
        F.sum("trips").alias("trips"), F.count("*").alias("files"), F.count_if("needed").alias("files_needed"))
