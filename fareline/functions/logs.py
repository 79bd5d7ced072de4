"""Web-server access log lines in common log format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ip identity user [dd/Mon/yyyy:HH:mm:ss +zone] "METHOD endpoint PROTOCOL" status size
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)$'
)
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

ACCESS_LOG_FIELDS = ["ip", "client_identd", "user_id", "date_time", "method",
                     "endpoint", "protocol", "response_code", "content_size"]


def parse_access_logs(lines: DataFrame, text_col: str = "value",
                      keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Nine typed fields per parseable line; other lines are dropped.

    Trailing white space is removed first.  ``content_size`` is null for
    ``-``.  Columns named in ``keep`` are carried through in front.

    The pattern is matched once per line.  A line that fits it has single
    spaces between its parts and none within them, so a split gives the fields.
    """
    line = F.regexp_replace(F.col(text_col), r"\s+$", "")
    matched = lines.select(*keep, line.alias("_line")).where(F.col("_line").rlike(ACCESS_LOG_PATTERN))
    parts = F.split("_line", " ")

    def inner(part: Column, before: int, after: int) -> Column:
        return F.substring(part, F.lit(before + 1), F.length(part) - (before + after))

    moment = F.concat_ws(" ", inner(parts[3], 1, 0), inner(parts[4], 0, 1))
    return matched.select(
        *keep,
        parts[0].alias("ip"),
        parts[1].alias("client_identd"),
        parts[2].alias("user_id"),
        F.try_to_timestamp(moment, F.lit(ACCESS_LOG_TIME_FORMAT)).alias("date_time"),
        inner(parts[5], 1, 0).alias("method"),
        parts[6].alias("endpoint"),
        inner(parts[7], 0, 1).alias("protocol"),
        parts[8].cast("int").alias("response_code"),
        parts[9].try_cast("bigint").alias("content_size"),
    )
