"""Raw trip files: typed reads with a checked column order, and typed writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Stands for a null where an empty text is a value of its own.
NO_TEXT = "\u0000"


class SchemaMismatch(ValueError):
    """A file's columns differ from the declared schema."""


def read_csv(spark: SparkSession, paths, schema: StructType,
             timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> DataFrame:
    """Headed CSV (plain or compressed) read with a declared schema.

    The header is checked against the schema (``enforceSchema`` off), so a
    file whose columns come in another order fails instead of loading
    shifted values.  Empty fields are nulls.
    """
    return (spark.read.schema(schema)
                 .option("header", "true").option("enforceSchema", "false")
                 .option("timestampFormat", timestamp_format).option("mode", "FAILFAST")
                 .csv(paths))


def read_csv_inferred(spark: SparkSession, paths, sampling_ratio: float = 0.1,
                      all_strings: bool = False) -> DataFrame:
    """Headed CSV with types inferred from a sample of rows, or all as strings."""
    reader = spark.read.option("header", "true")
    if not all_strings:
        reader = reader.option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
    return reader.csv(paths)


def read_parquet_checked(spark: SparkSession, paths, schema: StructType) -> DataFrame:
    """Parquet read with a declared schema, after checking the files' column order.

    Only the footers are read for the check.
    """
    found = spark.read.parquet(*([paths] if isinstance(paths, str) else paths)).columns
    wanted = [f.name for f in schema]
    if found != wanted:
        raise SchemaMismatch(f"columns {found} do not match the declared order {wanted}")
    return spark.read.schema(schema).parquet(*([paths] if isinstance(paths, str) else paths))


def write_csv(df: DataFrame, path: str, compression: str | None = "gzip",
              timestamp_format: str = CSV_TIMESTAMP_FORMAT, mode: str = "errorifexists") -> None:
    """Headed CSV with empty fields for nulls."""
    writer = (df.write.mode(mode).option("header", "true")
                .option("timestampFormat", timestamp_format).option("nullValue", "")
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_text(spark: SparkSession, paths) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(paths)


def rewrite_files(df: DataFrame, path: str, n: int, mode: str = "errorifexists") -> None:
    """Write ``df`` as exactly ``n`` files (fewer only when it has fewer rows).

    ``repartition(n)`` spreads rows evenly; use it rather than ``coalesce`` so
    a large input is not squeezed through a few upstream tasks.
    """
    df.repartition(n).write.mode(mode).parquet(path)


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A small lookup CSV read with declared types, its text exactly as written.

    Codes such as ``NA`` and ``N/A`` stay text, and so does a quoted empty
    field; only a field with nothing in it, not even quotes, is null.
    """
    return (spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
                 .option("escape", '"').option("nullValue", NO_TEXT).option("mode", "FAILFAST")
                 .csv(path))
