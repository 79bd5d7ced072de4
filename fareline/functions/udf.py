"""Python functions applied to columns or rows, Arrow-batched.

Prefer built-in expressions (``base_id``, ``duration``): they stay in the
JVM and inside whole-stage code generation.  These helpers exist for logic
Spark cannot express; each call hands whole Arrow batches to pandas.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_scalar(col: Column, fn: Callable, return_type: str) -> Column:
    """Apply a per-value Python function to a column, one pandas batch at a time.

    Nulls are passed through without calling ``fn``.
    """
    def batch(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or v is pd.NA or (isinstance(v, float) and v != v)
                          else fn(v))
    return F.pandas_udf(batch, return_type)(col)


def apply_row(cols: list[Column], fn: Callable, return_type: str) -> Column:
    """Apply a Python function to several columns of each row (as a pandas frame per batch).

    ``fn`` receives one row as a ``pandas.Series`` indexed by position.
    """
    def batch(*series: pd.Series) -> pd.Series:
        frame = pd.concat(series, axis=1, ignore_index=True)
        return frame.apply(fn, axis=1)
    return F.pandas_udf(batch, return_type)(*cols)
