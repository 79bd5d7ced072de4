"""Word statistics over short posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fareline.functions.text import integer_tokens, keywords, normalized_words
from fareline.operators.ranking import top_k

DEFAULT_BLOCKLIST = ["the", "and", "late"]


def words(posts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per normalised word of each non-null text."""
    return posts.where(F.col(text_col).isNotNull()).select(
        *keep, F.explode(normalized_words(F.col(text_col))).alias("word"))


def word_count(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Frequency of each normalised word."""
    return words(posts, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_keywords(posts: DataFrame, k: int = 10, text_col: str = "text") -> DataFrame:
    """The ``k`` most frequent keywords longer than three characters."""
    kw = posts.where(F.col(text_col).isNotNull()).select(
        F.explode(keywords(F.col(text_col))).alias("keyword"))
    counts = kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc("keyword")], k).select("rank", "keyword", "count")


def sum_of_squares(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """How many integers the texts contain and the exact sum of their squares."""
    nums = posts.where(F.col(text_col).isNotNull()).select(
        F.explode(integer_tokens(F.col(text_col))).alias("n"))
    return nums.agg(F.count(F.lit(1)).alias("numbers"),
                    F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).cast("bigint")
                    .alias("sum_of_squares"))


def remainder_counts(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Rows per non-negative remainder of ``key`` modulo ``n``."""
    return (df.groupBy(F.pmod(F.col(key), F.lit(n)).cast("int").alias("remainder"))
              .agg(F.count(F.lit(1)).alias("count")))


def drop_blocked_words(posts: DataFrame, blocklist: list[str] = DEFAULT_BLOCKLIST,
                       text_col: str = "text") -> tuple[DataFrame, Observation]:
    """Word counts without the blocked words, and an observed removed-token count.

    The removed count is gathered as a metric of the same job
    (``Observation``), so the words are scanned once.  It is available from
    the returned observation after the result has been computed.
    """
    blocked = F.col("word").isin(blocklist)
    seen = Observation("blocked_words")
    tokens = words(posts, text_col).observe(seen, F.count_if(blocked).alias("removed"))
    counts = tokens.where(~blocked).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts, seen
