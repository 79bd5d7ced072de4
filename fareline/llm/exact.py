"""Exact deduplication against an index of historical digests.

The index is a minimal perfect hash over the distinct digests: each digest owns
one slot and there are no spare slots.  A slot holds the whole digest and the
locator (document id) of the copy that stays.  A lookup compares the digest in
the slot byte by byte, so a digest that is not in the index is never mistaken
for one that is.  The hash is built per bucket of digests, as a cascade of bit
arrays: keys that meet no other in a level's array settle there, the rest go on
to the next level, and a key's slot is the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.rows import KEYS, keep_documents, with_row_keys
from fareline.llm.textblocks import BLANKS, mix
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

BUCKET_DIGESTS = 40_000
INDEX_SCHEMA = ("bucket bigint, levels array<binary>, digests binary, "
                "keep_ids array<bigint>, sizes array<bigint>")
FOUND_SCHEMA = "digest binary, keep_id bigint, group_size bigint, historical boolean"


def text_digests(docs: DataFrame) -> DataFrame:
    """All columns but the text, with ``digest`` (SHA-256 without white space) and ``size``.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.translate(text, BLANKS.decode(), ""), 256))
    return docs.select(*[c for c in docs.columns if c not in ("text", "digest", "size")],
                       digest.alias("digest"), F.length(text).cast("bigint").alias("size"))


def group_digests(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: the id that stays, and how many rows share it.

    The longest original text stays, of those the smallest id.  Grouping is
    partly done before the shuffle, so a text that many rows share costs one row
    per task.
    """
    first = F.min(F.struct((-F.col("size")).alias("size"), F.col("doc_id").isNull().alias("unnamed"),
                           "doc_id"))
    return rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")).select(
        "digest", F.col("first.doc_id").alias("keep_id"), "group_size")


def _digest_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    halves = np.ascontiguousarray(digests[:, :16]).view(np.uint64)
    with np.errstate(over="ignore"):
        return mix(halves[:, 0] + halves[:, 1] * np.uint64(2 * level + 1)) % np.uint64(size)


def build_levels(digests: np.ndarray) -> list[bytes]:
    """Bit arrays of a minimal perfect hash over distinct digests."""
    levels = []
    while len(digests):
        size = -(-2 * len(digests) // 8) * 8
        at = _positions(digests, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        digests = digests[~alone[at]]
    return levels


def find_slots(levels: list[bytes], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1, or some digest's slot, for one not in the index."""
    slots, rest, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        at = _positions(digests[rest], level, len(bits))
        ranks, there = np.cumsum(bits), bits[at] == 1
        slots[rest[there]] = before + ranks[at[there]].astype(np.int64) - 1
        before, rest = before + int(ranks[-1]), rest[~there]
    return slots


def _build_bucket(rows: pa.Table) -> pa.Table:
    digests = _digest_array(rows.column("digest"))
    levels = build_levels(digests)
    order = np.argsort(find_slots(levels, digests))
    kept = rows.take(pa.array(order))
    return pa.table([[rows.column("bucket")[0].as_py()], [levels], [digests[order].tobytes()],
                     [kept.column("keep_id").to_pylist()], [kept.column("group_size").to_pylist()]],
                    schema=pa.schema([("bucket", pa.int64()), ("levels", pa.list_(pa.binary())),
                                      ("digests", pa.binary()), ("keep_ids", pa.list_(pa.int64())),
                                      ("sizes", pa.list_(pa.int64()))]))


def _look_up_bucket(rows: pa.Table, index: pa.Table) -> pa.Table:
    """Digests found in the index get its locator; the others keep their own group."""
    schema = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()),
                        ("group_size", pa.int64()), ("historical", pa.bool_())])
    if not rows.num_rows:
        return schema.empty_table()
    own = [rows.column(c).to_pylist() for c in ("keep_id", "group_size")]
    member = np.zeros(rows.num_rows, bool)
    if index.num_rows:
        digests = _digest_array(rows.column("digest"))
        slots = find_slots(index.column("levels")[0].as_py(), digests)
        held = np.frombuffer(index.column("digests")[0].as_py(), np.uint8).reshape(-1, 32)
        member = (slots >= 0) & (held[slots] == digests).all(axis=1)
        stored = [index.column(c)[0].as_py() for c in ("keep_ids", "sizes")]
        for values, known in zip(own, stored):
            for i in np.flatnonzero(member).tolist():
                values[i] = known[slots[i]]
    return pa.table([rows.column("digest").cast(pa.binary()), *own, member], schema=schema)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def build_index(spark: SparkSession, groups: DataFrame) -> tuple[DataFrame, int]:
    """Store an index of the distinct digests in ``groups``; also gives its bucket count."""
    buckets = 1 + groups.count() // BUCKET_DIGESTS
    index = groups.select(_bucket(buckets), "*").groupBy("bucket").applyInArrow(
        _build_bucket, INDEX_SCHEMA)
    return materialize(spark, index, "digest-index"), buckets


def mark_duplicates(spark: SparkSession, docs: DataFrame,
                    history: DataFrame | None = None) -> DataFrame:
    """Say for every document which copy of its text stays.

    With ``history``, documents stored earlier, the index holds their digests: a
    document found there is a repeat of a stored one and goes, and the others
    are grouped among themselves.  Without it the documents themselves are the
    history, and each group's first document stays.

    Returns all columns but the text, with ``digest``, ``keep_id`` (the id that
    stays), ``group_size`` (rows with that text, in the history if it is there),
    ``historical`` and ``kept``.  Null texts count as empty.  Rows that repeat
    both id and text are one document and share their fate.  A row without an id
    stays only if no copy of its text has one.
    """
    rows = materialize(spark, text_digests(docs.drop("keep_id", "group_size", "historical", "kept")),
                       "digests")
    groups = materialize(spark, group_digests(rows), "digest-groups")
    known = groups if history is None else materialize(
        spark, group_digests(text_digests(history.select("doc_id", "text"))), "digest-groups")
    index, buckets = build_index(spark, known)
    found = groups.select(_bucket(buckets), "*").groupBy("bucket").cogroup(
        index.groupBy("bucket")).applyInArrow(_look_up_bucket, FOUND_SCHEMA)
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    if history is not None:
        stays = stays & ~F.col("historical")
    return rows.join(found, "digest").withColumn("kept", stays)


def drop_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one document of each distinct text."""
    marked = mark_duplicates(spark, with_row_keys(docs.select("doc_id", "text"))).where("kept")
    first = F.min(F.struct((-F.col("size")).alias("size"), *KEYS))
    kept = marked.groupBy("digest").agg(first.alias("first"))
    return keep_documents(docs, kept.select("first.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays in its place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_duplicates(spark, docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
