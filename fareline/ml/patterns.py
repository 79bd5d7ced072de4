"""Values that occur together more often than chance would have it."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_sets(baskets: DataFrame, items: Column, one_in: int) -> DataFrame:
    """Sets of two or more items that share at least one basket in ``one_in``.

    ``items`` is an array per row; repeats count once and rows without items aren't
    baskets.  Returns ``items`` (sorted), ``baskets`` (how many hold them all) and
    ``lift``: their share of all baskets over the product of the items' own shares.
    """
    filled = baskets.select(F.array_distinct(items).alias("items")).where(F.size("items") > 0)
    total = filled.count()
    if not total:
        return filled.sparkSession.createDataFrame([], "items array<string>, baskets bigint, lift double")
    # Half a basket less than needed, so that rounding can't move the limit.
    least = (-(-total // one_in) - 0.5) / total
    found = FPGrowth(itemsCol="items", minSupport=least).fit(filled).freqItemsets
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("own"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    chance = F.exp(F.sum(F.log(F.col("own") / total)))
    return sets.select("items", "freq", F.explode("items").alias("item")).join(single, "item").groupBy(
        "items", "freq").agg(chance.alias("chance")).select(
        "items", F.col("freq").alias("baskets"), (F.col("freq") / total / F.col("chance")).alias("lift"))
