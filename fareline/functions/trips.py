"""Trip-level Column expressions: ids, codes, labels, calendar and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their descriptions, as the trip record layout defines them.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Full-precision timestamp text used inside hashed keys.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _as_text(c: Column) -> Column:
    return c.cast("string")


def surrogate_key(*cols: Column) -> Column:
    """32-character lower-case hex MD5 of the columns joined by ``-``.

    Nulls become empty strings.  Timestamps are rendered with all six
    fractional digits so the text, and hence the key, is the same in any
    engine that formats them explicitly.
    """
    parts = []
    for c in cols:
        parts.append(F.coalesce(_as_text(c), F.lit("")))
    return F.md5(F.concat_ws("-", *parts))


def timestamp_key_text(ts: Column) -> Column:
    return F.date_format(ts, KEY_TIMESTAMP_FORMAT)


def payment_description(code: Column) -> Column:
    """Description of a payment type code; any other value or null gives null."""
    expr = None
    for value, label in PAYMENT_TYPES.items():
        expr = (F.when(code == value, F.lit(label)) if expr is None
                else expr.when(code == value, F.lit(label)))
    return expr


def route_label(pickup_zone: Column, dropoff_zone: Column,
                missing: str = "Unknown") -> Column:
    """``pickup / dropoff`` with ``missing`` in place of an absent zone."""
    return F.concat(F.coalesce(pickup_zone, F.lit(missing)), F.lit(" / "),
                    F.coalesce(dropoff_zone, F.lit(missing)))


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's calendar month."""
    return F.date_trunc("month", ts)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` label of the timestamp's month."""
    return F.date_format(ts, "yyyy-MM")


_UNIT_SECONDS = {"seconds": 1, "minutes": 60, "hours": 3600}


def duration(start: Column, end: Column, unit: str = "seconds") -> Column:
    """Elapsed time from ``start`` to ``end`` as a double in the given unit."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros.cast("double") / F.lit(1_000_000.0 * _UNIT_SECONDS[unit])


def day_range(ts: Column, first_day: str, last_day: str) -> Column:
    """Whole calendar days ``first_day`` to ``last_day`` inclusive.

    Written as a half-open range on the bare column so that it is pushed to
    the Parquet scan.
    """
    start = F.lit(first_day).cast("date").cast("timestamp")
    stop = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp")
    return (ts >= start) & (ts < stop)


def in_month(ts: Column, month: str) -> Column:
    """Timestamps in the ``yyyy-MM`` month, as a pushable half-open range."""
    start = F.to_date(F.lit(month), "yyyy-MM")
    return (ts >= start.cast("timestamp")) & (ts < F.add_months(start, 1).cast("timestamp"))


def in_year(ts: Column, year: int) -> Column:
    return day_range(ts, f"{year:04d}-01-01", f"{year:04d}-12-31")


def base_id(base_num: Column) -> Column:
    """Short code of a dispatching base number.

    The first character is dropped and the rest, white space around it
    ignored, read as a decimal integer ``n``.  The code is ``s/`` when 7
    divides ``n``, else ``a/`` when 3 does, else ``e/``, followed by ``n`` in
    lower-case hex padded to three digits.  A non-integer rest gives null.
    """
    n = F.regexp_replace(F.substring(base_num, 2, 1 << 30), r"^\s+|\s+$", "").try_cast("bigint")
    prefix = (F.when(n % 7 == 0, F.lit("s/"))
              .when(n % 3 == 0, F.lit("a/"))
              .otherwise(F.lit("e/")))
    digits = F.when(n >= 0, F.format_string("%03x", n)).otherwise(
        F.concat(F.lit("-"), F.format_string("%02x", -n)))
    return F.when(n.isNotNull(), F.concat(prefix, digits))
