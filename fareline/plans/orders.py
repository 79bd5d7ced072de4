"""Trading orders and trader flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.joins import cogroup_lists, maybe_broadcast


def good_traders(flags: DataFrame) -> DataFrame:
    return flags.where(F.col("good") == F.lit(True)).select("cId")


def orders_of_good_traders(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Orders whose customer is flagged good (a semi-join; rows unchanged).

    The flag table grows with the customer base, so it is broadcast only when
    a size check passes; otherwise the join shuffles, and adaptive execution
    splits a heavily traded customer's partition.
    """
    good = maybe_broadcast(good_traders(flags).withColumnRenamed("cId", "_good"))
    return orders.join(good, F.col("cId") == F.col("_good"), "left_semi")


def trader_cogroup(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Per customer, its sorted order ids and its flag values."""
    return cogroup_lists(orders, flags, "cId", F.col("oId"), F.col("good"),
                         "order_ids", "flags")


SIDES = {"buy": 1, "sell": -1}


def signed_quantity(orders: DataFrame) -> DataFrame:
    """Orders with an exact ``buy`` or ``sell`` side, quantity signed by side."""
    sign = F.when(F.col("buy") == "buy", F.lit(1)).when(F.col("buy") == "sell", F.lit(-1))
    return orders.where(sign.isNotNull()).withColumn("signed_qty", sign * F.col("qty").cast("bigint"))
