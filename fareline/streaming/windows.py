"""Event-time windows: assignment, counts and keyed reductions.

Windows are half-open ``[start, end)`` with starts on multiples of the slide
since the epoch.  A row lands in ``size / slide`` windows at most, so keep
that ratio small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _window(ts: str, size: str, slide: str | None) -> Column:
    return F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)


def flatten_window(df: DataFrame, col: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != col]
    return df.select(F.col(f"{col}.start").alias("window_start"),
                     F.col(f"{col}.end").alias("window_end"), *rest)


def sliding_rows(df: DataFrame, ts: str, size: str, slide: str) -> DataFrame:
    """Each row once per window containing it, with the window bounds in front."""
    return flatten_window(df.select(_window(ts, size, slide).alias("window"), *df.columns))


def windowed_count(df: DataFrame, ts: str, size: str, slide: str | None = None,
                   keys: tuple[str, ...] = (), name: str = "count") -> DataFrame:
    """Rows per window (and per key): ``countByWindow`` / ``countByValueAndWindow``."""
    counts = df.groupBy(_window(ts, size, slide).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias(name))
    return flatten_window(counts)


def windowed_agg(df: DataFrame, ts: str, size: str, slide: str | None, keys: tuple[str, ...],
                 *aggs: Column) -> DataFrame:
    """Any keyed (or, with no keys, global) reduction per window."""
    return flatten_window(df.groupBy(_window(ts, size, slide).alias("window"), *keys).agg(*aggs))


def windowed_counts_joined(a: DataFrame, b: DataFrame, ts: str, key: str,
                           short: str, long: str, slide: str,
                           a_name: str, b_name: str, how: str = "inner") -> DataFrame:
    """Join per-key counts of two inputs over windows of different length.

    For each window end ``t`` (a multiple of ``slide``) and key, ``a_name``
    counts ``a`` rows in ``[t - short, t)`` and ``b_name`` counts ``b`` rows
    in ``[t - long, t)``.  ``how`` picks the pairs kept, as a join of the two
    count tables would: ``inner`` (both positive), ``left`` (``a`` positive),
    ``right`` (``b`` positive) or ``full`` (either); an absent side's count
    is null.  Both
    inputs are tagged, unioned and grouped once by the longer sliding window,
    a row of ``a`` counting only when it lies in the window's last ``short``;
    this runs in one stateful aggregation, also on streams.
    """
    both = (a.select(key, ts, F.lit(True).alias("_is_a"))
             .unionByName(b.select(key, ts, F.lit(False).alias("_is_a"))))
    w = F.window(F.col(ts), long, slide)
    tagged = both.select(w.alias("window"), key, ts, "_is_a")
    in_short = F.col(ts) >= F.col("window.end") - F.expr(f"INTERVAL {short}")
    counts = tagged.groupBy("window", key).agg(
        F.count_if(F.col("_is_a") & in_short).alias(a_name),
        F.count_if(~F.col("_is_a")).alias(b_name))
    has_a, has_b = F.col(a_name) > 0, F.col(b_name) > 0
    keep = {"inner": has_a & has_b, "left": has_a, "right": has_b, "full": has_a | has_b}[how]
    return counts.where(keep).select(
        F.col("window.end").alias("window_end"), key,
        F.when(has_a, F.col(a_name)).alias(a_name), F.when(has_b, F.col(b_name)).alias(b_name))
