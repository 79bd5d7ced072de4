"""Scores of the nodes of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.sources.store import materialize


def link_rank(spark: SparkSession, links: DataFrame, source: str, target: str,
              damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """PageRank of every node: ``node`` and ``score``, which sum to 1.

    Each row with a target is one link, repeats and links to oneself included;
    a row without one only names its source.  Nodes without links of their own
    share their score among all nodes.

    Scores are kept at a mean of 1, so every node holds at least ``1 -
    damping`` of it.  If no score moves by more than ``tolerance`` times that,
    every score is within a relative ``tolerance`` of the exact one.  Each
    step is stored, so a lost executor costs one step at most.
    """
    pairs = links.where(F.col(source).isNotNull() & F.col(target).isNotNull()).groupBy(
        F.col(source).alias("node"), F.col(target).alias("target")).agg(F.count(F.lit(1)).alias("n"))
    pairs = materialize(spark, pairs, "links")
    totals = pairs.groupBy("node").agg(F.sum("n").alias("total"))
    shares = materialize(spark, pairs.join(totals, "node").select(
        "node", "target", (F.col("n") / F.col("total")).alias("share")), "link_shares")
    nodes = (links.select(F.explode(F.array(source, target)).alias("node"))
                  .where(F.col("node").isNotNull()).distinct())
    ranks = materialize(spark, nodes.join(totals, "node", "left").select(
        "node", F.col("total").isNull().alias("ends"), F.lit(1.0).alias("score"),
        F.lit(1.0).alias("change")), "ranks")

    while True:
        count, ended, change = ranks.agg(
            F.count(F.lit(1)), F.sum(F.when(F.col("ends"), F.col("score")).otherwise(0.0)),
            F.max("change")).first()
        if not count or change <= tolerance * (1 - damping):
            return ranks.select("node", (F.col("score") / F.lit(float(count or 1))).alias("score"))
        received = shares.join(ranks, "node").groupBy(F.col("target").alias("node")).agg(
            F.sum(F.col("share") * F.col("score")).alias("received"))
        score = (1 - damping) + damping * (F.coalesce("received", F.lit(0.0)) + ended / count)
        ranks = materialize(spark, ranks.join(received, "node", "left").select(
            "node", "ends", score.alias("score"), F.abs(score - F.col("score")).alias("change")), "ranks")


def contact_triangles(links: DataFrame, source: str, target: str) -> DataFrame:
    """Per node of an undirected graph: its contacts, and how many pairs of them are linked.

    Each edge is directed from the end with fewer contacts to the other.  A node then
    has few edges of its own, however many contacts it has, so the pairs that are
    looked up stay few even around a hub.  Repeated rows, either direction and links
    to oneself or to nobody make no difference.  Returns ``node``, ``contacts``,
    ``triangles`` and ``cohesion`` (the share of linked pairs; null for one contact).
    """
    edges = links.where(F.col(source) != F.col(target)).select(
        F.least(source, target).alias("a"), F.greatest(source, target).alias("b")).distinct()
    contacts = edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.count("*").alias("contacts"))
    rank = lambda end: contacts.select(F.col("node").alias(end), F.struct("contacts", "node").alias(f"{end}_rank"))
    ranked = edges.join(rank("a"), "a").join(rank("b"), "b")
    lower = F.col("a_rank") < F.col("b_rank")
    directed = ranked.select(F.when(lower, F.col("a")).otherwise(F.col("b")).alias("low"),
                             F.when(lower, F.col("b")).otherwise(F.col("a")).alias("high"))
    other = directed.withColumnRenamed("high", "other")
    pairs = directed.join(other, "low").where("high < other")
    closed = pairs.join(edges, (pairs["high"] == edges["a"]) & (pairs["other"] == edges["b"]), "left_semi")
    triangles = closed.select(F.explode(F.array("low", "high", "other")).alias("node")).groupBy("node").agg(
        F.count("*").alias("triangles"))
    found = contacts.join(triangles, "node", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)))
    all_pairs = F.col("contacts") * (F.col("contacts") - 1) / 2
    return found.withColumn("cohesion", F.when(F.col("contacts") > 1, F.col("triangles") / all_pairs))
