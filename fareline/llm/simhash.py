"""Near-duplicate detection with SimHash and covering locality-sensitive hashing.

A family of ``2**(radius + 1) - 1`` bit masks guarantees that two fingerprints
within ``radius`` bits agree on all bits of at least one mask: each of the 64
bit positions carries a random vector of ``radius + 1`` bits, a mask belongs to
each non-zero vector and leaves out the positions whose vectors are orthogonal
to it, and ``radius`` vectors always have a common orthogonal one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.rows import KEYS, keep_documents, with_row_keys
from fareline.llm.textblocks import text_blocks
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

WORDS, RADIUS = 4, 4
HASH_SEED = 42
# Buckets with more fingerprints than this are linked through midpoints.
LARGE_BUCKET = 4096


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    digest = xxhash.xxh64_intdigest
    if len(found) <= words:
        return digest(joined, HASH_SEED)
    after = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    begins = [0, *after[:len(found) - words].tolist()]
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED)
                          for i, j in zip(begins, (after[words - 1:] - 1).tolist())),
                         np.uint64, len(begins))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """All columns but the text, with its ``fingerprint`` as a signed 64-bit integer."""
    kept = [c for c in docs.columns if c not in ("text", "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            prints = np.fromiter((fingerprint((t or "").encode(), words)
                                  for t in block.column("text").to_pylist()),
                                 np.uint64, block.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*[block.column(c) for c in kept], pa.array(prints.view(np.int64))],
                [*kept, "fingerprint"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*kept, "text").mapInArrow(run, ", ".join([*fields, "fingerprint bigint"]))


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int, seed: int = 11) -> list[int]:
    """Masks of which one at least avoids any ``radius`` bit positions."""
    vectors = np.random.default_rng(seed).permutation(np.arange(64) % (1 << radius + 1)).tolist()
    return [sum(1 << i for i, vector in enumerate(vectors)
                if (vector & table).bit_count() % 2)
            for table in range(1, 1 << radius + 1)]


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of signed fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever fingerprints within ``radius`` bits connect.

    Follows links from one fingerprint to those not yet reached, so a bucket of
    ``n`` gives fewer than ``n`` links.
    """
    left = members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = distance(left, one) <= radius
            if near.any():
                hits = left[near]
                left = left[~near]
                reached.extend(hits)
                yield from ((int(one), int(other)) for other in hits)


class BucketLinker:
    """Finds links within buckets whose members arrive one after the other.

    A bucket may run over several batches.  Up to ``large`` members are
    held and linked here; those of a larger bucket pass through.
    """

    def __init__(self, radius: int, large: int = LARGE_BUCKET):
        self.radius, self.large = radius, large
        self.held = np.zeros((0, 3), np.int64)  # table, key, fingerprint
        self.passing: tuple[int, ...] | None = None

    def take(self, rows: np.ndarray, last: bool = False) -> list[tuple]:
        """Links (no table, a, b) and members of large buckets (table, a, no b)."""
        rows, out = np.concatenate([self.held, rows]), []
        self.held = rows[:0]
        if not len(rows):
            return out
        edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        edges = np.concatenate([[0], edges, [len(rows)]])
        if tuple(rows[0, :2]) == self.passing:
            out += self._pass(rows[:edges[1]])
            edges = edges[1:]
        if not last and len(edges) > 1:
            tail, edges = rows[edges[-2]:], edges[:-1]
            if len(tail) > self.large:
                self.passing = tuple(tail[0, :2])
                out += self._pass(tail)
            else:
                self.held = tail
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        a, b = rows[pairs, 2], rows[pairs + 1, 2]
        near = distance(a, b) <= self.radius
        out += [(None, x, y) for x, y in zip(a[near].tolist(), b[near].tolist())]
        for k in np.flatnonzero(sizes > 2):
            group = rows[edges[k]:edges[k + 1]]
            if len(group) > self.large:
                out += self._pass(group)
            else:
                out += [(None, x, y) for x, y in spanning_links(group[:, 2], self.radius)]
        return out

    @staticmethod
    def _pass(group: np.ndarray) -> list[tuple]:
        return [(table, member, None) for table, _, member in group.tolist()]


def _bucket_links(batches: Iterable[pa.RecordBatch], radius: int, large: int) -> Iterator[pa.RecordBatch]:
    linker = BucketLinker(radius, large)

    def batch(out: list[tuple]) -> pa.RecordBatch:
        tables, a, b = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(tables, pa.int32()), pa.array(a, pa.int64()), pa.array(b, pa.int64())],
            ["table", "a", "b"])

    for found in batches:
        yield batch(linker.take(np.stack([found.column(c).to_numpy().astype(np.int64)
                                          for c in ("table", "key", "fingerprint")], axis=1)))
    yield batch(linker.take(np.zeros((0, 3), np.int64), last=True))


def _midpoint_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links of large buckets, with rows in proportion to their members.

    Two fingerprints are within an even ``radius`` if and only if some value is
    within half of it from both.  All members of a bucket agree on its mask, so
    such values differ from them in other bits only.
    """
    steps = []
    for mask in masks:
        free = [i for i in range(64) if not mask >> i & 1]
        steps.append([signed(sum(1 << i for i in chosen)) for n in range(radius // 2 + 1)
                      for chosen in combinations(free, n)])
    flips = F.array(*[F.array(*map(F.lit, own)) for own in steps])
    near = members.select("table", "a", F.explode(F.element_at(flips, F.col("table") + 1)).alias("flip"))
    near = near.select("table", "a", F.col("a").bitwiseXOR(F.col("flip")).alias("middle"))
    lowest = near.groupBy("table", "middle").agg(F.min("a").alias("b"))
    return near.join(lowest, ["table", "middle"]).where("a <> b").select("a", "b").distinct()


def near_links(spark: SparkSession, prints: DataFrame, radius: int = RADIUS,
               large: int = LARGE_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``prints`` within ``radius`` (even) bits.

    ``prints`` has distinct values in ``fingerprint``.
    """
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(signed(mask)).alias("mask"))
                       for i, mask in enumerate(masks)])
    keyed = prints.select("fingerprint", F.inline(tables)).select(
        "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
    found = materialize(spark, keyed.repartition("table", "key")
                        .sortWithinPartitions("table", "key")
                        .mapInArrow(lambda batches: _bucket_links(batches, radius, large),
                                    "table int, a bigint, b bigint"), "links")
    links = found.where("b is not null").select("a", "b")
    crowded = found.where("b is null")
    if crowded.isEmpty():
        return links
    return links.unionAll(_midpoint_links(crowded, masks, radius))


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked within ``radius`` bits.

    Returns all columns but the text, with ``fingerprint`` and ``component_id``,
    the smallest ``doc_id`` that links reach, and ``component_root``, a
    fingerprint that all of the component share.  Texts without words (null and
    empty ones too) have fingerprint 0 and are linked like any other.  Rows
    without an id belong to a component but never name it.
    """
    rows = materialize(spark, add_fingerprints(docs, words).drop("component_id", "component_root"),
                       "fingerprints")
    prints = materialize(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                         "fingerprints")
    roots = connected_components(spark, near_links(spark, prints, radius))
    rooted = materialize(spark, prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "roots")
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(names, "root").select(
        "fingerprint", "component_id", F.col("root").alias("component_root")), "fingerprint")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one document of each component: the one with the smallest id, if any has one."""
    found = near_duplicates(spark, with_row_keys(docs.select("doc_id", "text")))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", *KEYS)
    kept = found.groupBy("component_root").agg(F.min(first).alias("first"))
    return keep_documents(docs, kept.select("first.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = near_duplicates(spark, docs)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
