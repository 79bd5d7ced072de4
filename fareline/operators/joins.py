"""Joins against lookups, with broadcasting only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup that is ever shipped whole to every task.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 100_000_000


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows, and ``max_bytes`` written as JSON.

    Reads no more than ``max_rows + 1`` rows, so the check stays cheap even
    when the answer is no.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def maybe_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it is proven small.

    A larger side is returned unmarked, and the planner falls back to a
    shuffle join (which adaptive execution may still convert at run time).
    """
    return F.broadcast(dim) if has_at_most(dim, max_rows) else dim


def join_roles(fact: DataFrame, dim: DataFrame, key: str, roles: dict[str, str],
               attributes: dict[str, str], how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join one dimension several times, once per role.

    ``roles`` maps a fact column to a role prefix (``pickup_locationid`` to
    ``pickup_``); ``attributes`` maps dimension columns to their suffix
    (``borough`` to ``borough``).  Each role gets ``{prefix}{suffix}``
    columns.  The size check runs once for all roles.
    """
    small = has_at_most(dim, max_rows)
    out = fact
    for fact_col, prefix in roles.items():
        side = dim.select(F.col(key).alias(f"_{prefix}key"),
                          *[F.col(a).alias(f"{prefix}{s}") for a, s in attributes.items()])
        if small:
            side = F.broadcast(side)
        out = out.join(side, out[fact_col] == side[f"_{prefix}key"], how).drop(f"_{prefix}key")
    return out


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: Column,
                  right_value: Column, left_name: str, right_name: str) -> DataFrame:
    """Per key present on either side, the sorted list of values of each side.

    Each side is aggregated on its own (partial aggregation before the
    shuffle), then the two per-key rows are full-joined; an absent side gives
    an empty array.  Nulls are kept as elements.
    """
    def side(df, value, name):
        return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(value.alias("v"))))
                                   .alias(name))

    lg = side(left, left_value, left_name)
    rg = side(right, right_value, right_name)
    joined = lg.join(rg, key, "full")
    return joined.select(
        key,
        F.coalesce(F.transform(left_name, lambda s: s["v"]), F.array()).cast(
            f"array<{left.select(left_value).schema[0].dataType.simpleString()}>").alias(left_name),
        F.coalesce(F.transform(right_name, lambda s: s["v"]), F.array()).cast(
            f"array<{right.select(right_value).schema[0].dataType.simpleString()}>").alias(right_name),
    )
