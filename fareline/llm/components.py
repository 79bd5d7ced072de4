"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.sources.store import materialize


def _star(links: DataFrame) -> DataFrame:
    """Link each node's neighbours in ``dst`` to the smallest of them and the node."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low")).select(
        "src", F.least("src", "low").alias("low"))
    return links.join(lowest, "src")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as ``node`` and ``root``.

    ``edges`` has columns ``a`` and ``b``; nodes without an edge don't appear.
    Alternates large-star and small-star steps, which need about log2 of the
    longest path steps.  Minima are taken before each join, so a node with very
    many edges costs no task more than its share; every step is stored, and a
    lost executor costs a re-read.
    """
    links = materialize(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = _star(both).where("dst > src").select(F.col("dst").alias("src"),
                                                      F.col("low").alias("dst")).distinct()
        small = _star(large)
        links = materialize(spark, small.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                            .unionAll(small.select("src", F.col("low").alias("dst")))
                            .where("src <> dst").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
