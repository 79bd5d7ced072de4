"""Prepare a documents table for training, in stages that each store their result.

Languages are identified and texts in none of them dropped; exact copies, near
copies and documents with benchmark passages go; what stays is tokenised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.llm import bpe, decontaminate, exact, langid, simhash
from fareline.sources.store import materialize
from fareline.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that no language model accepts."""
    return langid.keep_known_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact.drop_duplicates(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and decode the ids again as a check."""
    return bpe.encode_and_decode(docs, bpe.rank_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
