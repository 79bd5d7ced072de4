"""Uniform shuffle of rows into shards of exact sizes.

A random permutation cut into shards takes from each block of input rows a
number of rows per shard that follows the multivariate hypergeometric law.  So
these counts are drawn first, as a matrix of blocks by shards whose row and
column sums are exact.  Each block then permutes its rows and deals them out by
its row of the matrix, the shards receive them, and each permutes again.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.sources.store import materialize
from fareline.sources.tables import read_table

SHARDS = 24
# Rows that one task sorts, on average.
PART_ROWS = 25_000
# Blocks are rows of the counts matrix, which the driver holds; beyond their
# number, blocks grow and are permuted in more parts.
MOST_BLOCKS = 1024


def draw_count(good: int, bad: int, sample: int, random: np.random.Generator) -> int:
    """How many of ``sample`` rows drawn from ``good + bad`` are good ones.

    Inverts the distribution over ten standard deviations about its mean, so
    counts beyond a billion rows are drawn as exactly as small ones.
    """
    low, high = max(0, sample - bad), min(good, sample)
    if low == high:
        return low
    total = good + bad
    mean = sample * good / total
    spread = 10 * math.sqrt(mean * (bad / total) * (total - sample) / (total - 1)) + 10
    first, last = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) * (sample - k)) - np.log((k + 1) * (bad - sample + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return first + int(np.searchsorted(chances, random.random() * chances[-1], "right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; both have the same sum."""
    random, room, matrix = np.random.default_rng(seed), list(shards), []
    for size in blocks:
        sent, rest = [], sum(room)
        for free in room:
            rest -= free
            sent.append(draw_count(free, rest, size, random))
            size -= sent[-1]
        room = [free - n for free, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def key_part(key: Column, parts: int) -> Column:
    """Which of ``parts`` equal ranges, in ascending order, holds a 64-bit key."""
    return (F.shiftrightunsigned(key.bitwiseXOR(F.lit(-1 << 63)), 32) * F.lit(parts / 2 ** 32)).cast("int")


def with_place(rows: DataFrame, parts: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Add each row's place (from 0) in its group by the order of ``key``.

    ``parts`` counts the rows (``_rows``) of each group and ``_part``, a range of
    keys.  A task sorts one part; the rows in earlier parts are added.
    """
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_part")) - F.col("_rows")
    inner = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key))
    return rows.withColumn("_inner", inner).join(
        parts.select(group, "_part", before.alias("_before")), [group, "_part"]).withColumn(
        name, F.col("_before") + F.col("_inner") - 1)


def shard_rows(spark: SparkSession, rows: DataFrame, shards: int = SHARDS,
               seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0) to every row.

    Shard sizes differ by one row at most, and every assignment of that kind is
    equally likely.  Whole rows move twice.  Random keys are hashes of a row's
    whole content: recomputing a lost task gives the same result, and rows alike
    in every column may only change places with each other.  Nulls are values
    like any other; columns named ``shard`` and ``slot`` are replaced; an empty
    table gives an empty one.
    """
    rows = rows.drop("shard", "slot")
    key = lambda purpose: F.xxhash64(F.lit(f"{purpose} {seed}"), *rows.columns)
    total = rows.count()
    blocks = min(MOST_BLOCKS, 1 + total // PART_ROWS)
    keyed = rows.withColumn("_block", F.pmod(key("block"), F.lit(blocks)).cast("int")).withColumn(
        "_key", key("deal")).withColumn("_part", key_part(F.col("_key"), 1 + total // (blocks * PART_ROWS)))
    parts = materialize(spark, keyed.groupBy("_block", "_part").agg(F.count("*").alias("_rows")), "block-parts")
    sizes = dict(parts.groupBy("_block").agg(F.sum("_rows")).collect())
    capacity = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([sizes.get(i, 0) for i in range(blocks)], capacity, seed)
    limits = F.from_json(F.lit(json.dumps(np.cumsum(matrix, axis=1).tolist())),
                         "array<array<bigint>>")
    dealt = with_place(keyed, parts, "_block", "_key", "_place").withColumn(
        "_limits", F.element_at(limits, F.col("_block") + 1)).withColumn(
        "shard", F.size(F.filter("_limits", lambda x: x <= F.col("_place"))))
    sent = materialize(spark, dealt.select(*rows.columns, "shard", key("slot").alias("_key")).withColumn(
        "_part", key_part(F.col("_key"), 1 + total // (shards * PART_ROWS))), "dealt")
    received = sent.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    return with_place(sent, received, "shard", "_key", "slot").select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text.

    The whole documents are dealt out; size and checksum are those of the texts
    that arrive in the shards.
    """
    text = F.coalesce("text", F.lit(""))
    return shard_rows(spark, read_table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
