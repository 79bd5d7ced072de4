"""Choose documents whose words are distributed like those of a target collection.

A document's features are its runs of consecutive words, hashed into a fixed
number of buckets.  What a bucket adds to a document's weight is the logarithm of
how much more often the target uses it than the documents do.  Documents are
drawn without replacement in proportion to the exponential of their weight: each
weight gets Gumbel noise, and the highest sums win.

Runs of several words overlap.  With all separators reduced to single spaces, one
expression with a boundary on either side finds every run of a given length,
including those that start inside the one before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.textblocks import sums_by_text, text_blocks
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

BUCKETS = 10_000
DRAWN_PERCENT = 10
LEAST_WORDS = 20
SEED = 2024


def _clean(code: int) -> int:
    """A-Z as a-z; digits, letters and all bytes of other alphabets stay; the rest is a space."""
    char = chr(code).lower() if code < 128 else ""
    return ord(char) if char.isalnum() else code if code > 127 else 32


WORD_BYTES = bytes(map(_clean, range(256)))


def run_pattern(words: int) -> regex.Pattern:
    """Finds every run of that many words in a text with single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))


def feature_buckets(text: str, patterns: list[regex.Pattern], buckets: int) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every feature."""
    plain = b" ".join(text.encode().translate(WORD_BYTES).split())
    found = [crc32(run[0]) % buckets for pattern in patterns
             for run in pattern.finditer(plain, overlapped=True)]
    return plain.count(b" ") + 1 if plain else 0, found


def hash_features(docs: DataFrame, shortest: int = 1, longest: int = 1,
                  buckets: int = BUCKETS) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``features`` (32-bit bucket numbers, binary)."""
    others = [c for c in docs.columns if c not in ("text", "n_words", "features")]
    patterns = [run_pattern(n).pattern for n in range(shortest, longest + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [regex.compile(pattern) for pattern in patterns]
        for block in text_blocks(batches):
            counts, packed = [], []
            for text in block.column("text").to_pylist():
                n, found = feature_buckets(text or "", compiled, buckets)
                counts.append(n)
                packed.append(np.array(found, "<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*map(block.column, others), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                [*others, "n_words", "features"])

    schema = docs.select(*others).schema.add("n_words", "long").add("features", "binary")
    return docs.select(*others, "text").mapInArrow(run, schema)


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket: every task adds up its own, so ``buckets`` rows reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("features"):
                counts += np.bincount(np.frombuffer(packed.as_buffer(), "<u4"), minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy(
            "bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source."""
    s_total, t_total, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_total + buckets)
                                                / ((s + 1) * (t_total + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def add_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``features`` by ``n_features`` and ``weight``, the floored mean of their gains."""
    others = [c for c in features.columns if c not in ("features", "n_features", "weight")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks([batch], "features"):
                packed = [row.as_buffer() for row in part.column("features")]
                sizes = np.array([row.size // 4 for row in packed], np.int64)
                values = gains[np.frombuffer(b"".join(packed), "<u4")]
                sums = sums_by_text(values, np.concatenate([[0], np.cumsum(sizes)])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, others), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))],
                    [*others, "n_features", "weight"])

    schema = features.select(*others).schema.add("n_features", "long").add("weight", "long")
    return features.mapInArrow(run, schema)


def gumbel_noise(seed: int, key) -> F.Column:
    """Thousandths of a standard Gumbel variable that the seed and a row's key decide."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


def rank_highest(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` to the highest scores among rows with enough words; null for the others.

    Scores are whole numbers within some tens of thousands, so the running count
    over distinct scores is short and small enough to broadcast.  Only the drawn
    rows are sorted, in one group per score.
    """
    enough = F.col("n_words") >= least_words
    scores = scored.where(enough).groupBy("score").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy(F.desc("score"))) - F.col("rows")
    drawn = F.floor(F.sum("rows").over(Window.partitionBy()) * percent / 100)
    places = F.broadcast(scores.select("score", before.alias("before"), drawn.alias("drawn")))
    placed = scored.join(places, "score", "left")
    inside = F.coalesce(enough & (F.col("before") < F.col("drawn")), F.lit(False))
    order = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "key")
    rank = (F.col("before") + F.row_number().over(order)).cast("bigint")
    highest = placed.where(inside).withColumn("rank", rank).withColumn(
        "rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    return highest.unionByName(placed.where(~inside).withColumn("rank", F.lit(None).cast("bigint")))


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
             shortest: int = 1, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents by how much they resemble ``target``.

    Features are runs of ``shortest`` to ``longest`` words.  Returns ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the
    highest score; null if not drawn), one row per input row.  Texts of fewer than
    ``least_words`` words are never drawn; null and empty texts have no features
    and weight 0.  Noise follows from ``doc_id``, so rows with the same id share
    it; for a row without an id it follows from the text.  Other columns are ignored.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.md5("text"), F.lit(""))
    named = docs.select("doc_id", key.alias("key"), "text")
    features = materialize(spark, hash_features(named, shortest, longest, buckets), "features")
    wanted = bucket_counts(hash_features(target.select("text"), shortest, longest, buckets), buckets)
    gains = bucket_gains(bucket_counts(features, buckets), wanted)
    scored = materialize(spark, add_weights(features, gains).withColumn(
        "score", F.col("weight") + gumbel_noise(seed, F.col("key"))), "weights")
    return rank_highest(scored, percent, least_words).select(
        "doc_id", "n_words", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the tenth drawn."""
    return resample(spark, read_table(spark, data_dir, "documents"),
                    read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
