"""Column types found in raw files, compared with the declared ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.sources.files import CSV_TIMESTAMP_FORMAT

INTEGER = r"^-?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def inferred_type(text: Column) -> Column:
    """The narrowest type that fits every filled field of a text column (an aggregate).

    Each field sets one bit, for the first kind that it fits; the bits of all
    fields together tell the type.
    """
    is_time = text.rlike(TIMESTAMP) & F.try_to_timestamp(text, F.lit(CSV_TIMESTAMP_FORMAT)).isNotNull()
    kind = F.when(text.rlike(INTEGER), 1).when(text.rlike(NUMBER), 2).when(is_time, 4)
    kinds = F.bit_or(F.when(text != "", F.coalesce(kind, F.lit(8))))
    return (F.when(kinds.isNull(), "none").when(kinds == 1, "bigint").when(kinds <= 3, "double")
             .when(kinds == 4, "timestamp").otherwise("string"))


def column_types(raw: DataFrame, declared: StructType, service: str) -> DataFrame:
    """One row per column of an all-text frame, from a single pass over its rows."""
    types = {f.name: f.dataType.simpleString() for f in declared}
    found = raw.agg(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"),
                 F.lit(types.get(name)).cast("string").alias("declared_type"),
                 inferred_type(F.col(f"`{name}`")).alias("inferred_type"))
        for i, name in enumerate(raw.columns, start=1)]).alias("columns"))
    return found.select(F.lit(service).alias("service"), F.inline("columns"))


def schema_drift(raw: dict[str, DataFrame], declared: dict[str, StructType]) -> DataFrame:
    """Where found types differ from the declared ones, or between services.

    The window holds one row per service and column, whatever the size of the files.
    """
    rows = reduce(DataFrame.unionByName, [column_types(df, declared[s], s) for s, df in raw.items()])
    same_name = Window.partitionBy("column_name")
    kinds = F.min("inferred_type").over(same_name) != F.max("inferred_type").over(same_name)
    return rows.withColumns({"differs": ~F.col("inferred_type").eqNullSafe(F.col("declared_type")),
                             "conflicts": kinds})
