"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes, so a token is an interval.  All intervals are
sorted by their start and a running maximum of their ends is kept: where an
interval starts at or beyond it, both tokenizers end a token, and a new group
begins.  Within a group every token of one side is linked to every token of the
other.  How many documents of the corpus hold a linked pair of ids says how far
the link can be trusted.

Both vocabularies join nothing across a space that follows another character, so
a text falls into segments there, and each segment is aligned once and
remembered.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.bpe import SPLIT_PATTERN
from fareline.llm.textblocks import sums_by_text, text_blocks
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
KNOWN_SEGMENTS = 120_000
BLOCK_BYTES = 1 << 20
# Pairs whose counts every task holds; the counts of all others are joined.
FREQUENT_PAIRS = 1 << 20
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "pairs binary, times binary")
# After a token within its side of a group, at the end of either side, and after a segment.
MARKS = ",|;\n"
# A space that may not end the segment before it: white space or nothing precedes it.
RAGGED = regex.compile(r"(?<!\S) ")
SEGMENT_END = regex.compile(r"(?<=\S) ")


def byte_level_tokens(path: str) -> list[bytes]:
    """Bytes of every token of a byte-level vocabulary.

    There, printable Latin-1 characters stand for their own byte, and the
    characters from 256 on for the remaining bytes in order.
    """
    own = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    hidden = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, special = spec["model"]["vocab"], {token["content"] for token in spec["added_tokens"]}
    tokens = [b""] * (1 + max(vocabulary.values()))
    for token, i in vocabulary.items():
        if token not in special:
            tokens[i] = bytes(byte_of[char] for char in token)
    return tokens


def piece_tokens(model) -> list[bytes]:
    """Bytes of every piece of a sentence-piece model; some pieces stand for one byte."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def piece_count(path: str) -> int:
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()


class Links(NamedTuple):
    """Groups of two tokenizations of the same bytes, and the id pairs linked in them."""

    group_starts: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    link_group: np.ndarray
    a_id: np.ndarray
    b_id: np.ndarray
    times: np.ndarray


def expand(counts: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, the ``counts[i]`` numbers from ``firsts[i]`` on; also says which i each is of."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - firsts, counts)


def coalesce_intervals(a_ids: np.ndarray, a_sizes: np.ndarray,
                       b_ids: np.ndarray, b_sizes: np.ndarray) -> Links:
    """Group tokens whose byte ranges overlap, and link them within each group.

    Equal ids within a group are counted, not repeated, so that a long run of one
    character costs little.
    """
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), bool)
    fresh[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(fresh) - 1
    a_group, b_group = group[:len(a_ids)], group[len(a_ids):]
    a_most, b_most = int(a_ids.max(initial=0)) + 1, int(b_ids.max(initial=0)) + 1
    a_keys, a_times = np.unique(a_group * a_most + a_ids, return_counts=True)
    b_keys, b_times = np.unique(b_group * b_most + b_ids, return_counts=True)
    b_first = np.searchsorted(b_keys, np.arange(fresh.sum() + 1) * b_most)
    linked = a_keys // a_most
    left, right = expand(np.diff(b_first)[linked], b_first[linked])
    return Links(starts[order][fresh], a_group, b_group, linked[left], a_keys[left] % a_most,
                 b_keys[right] % b_most, a_times[left] * b_times[right])


class SegmentAligner:
    """Alignments of segments, each made when the segment first occurs."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece
        import tiktoken
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a_tokens, self.b_tokens = byte_level_tokens(a_path), piece_tokens(self.b)
        # Ids of a byte-level vocabulary are in merge order, so they serve as ranks.
        ranks = {token: i for i, token in enumerate(self.a_tokens) if token}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens)), np.int64)
                                      for tokens in (self.a_tokens, self.b_tokens))
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        # Tokens of either side, groups and links; a segment without tokens has -1 of each.
        self.stats = np.zeros((0, 4), np.int64)
        self.groups: list[str] = []
        self.firsts = np.zeros(1, np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of both sides for texts that start with a space; None if the bytes differ."""
        found = map(self.a.encode_ordinary, texts)
        # The model adds the first space itself, but not to an empty text.
        pieces = [ids or [self.b.piece_to_id("▁")]
                  for ids in self.b.encode([text[1:] for text in texts], num_threads=1)]
        for text, a, b in zip(texts, found, pieces):
            plain = text.encode()
            same = (b"".join(map(self.a_tokens.__getitem__, a)) == plain
                    and b"".join(map(self.b_tokens.__getitem__, b)) == plain)
            yield (a, b) if same else None

    def learn(self, segments: list[str]) -> None:
        closed = [s for s in segments if not (" " + s)[-1].isspace()]
        single = [s for s in segments if (" " + s)[-1].isspace()]
        chunks = [closed[i:i + 200] for i in range(0, len(closed), 200)]
        known, a_ids, b_ids, bad = [], [], [], []
        for chunk, ids in zip(chunks, self._encode(["".join(" " + s for s in c) for c in chunks])):
            if ids is None:
                single += chunk
            else:
                known += chunk
                a_ids += ids[0]
                b_ids += ids[1]
        for segment, ids in zip(single, self._encode([" " + s for s in single])):
            if ids is None:
                bad.append(segment)
            else:
                known.append(segment)
                a_ids += ids[0]
                b_ids += ids[1]
        if known:
            self._align(known, np.array(a_ids, np.int64), np.array(b_ids, np.int64))
        for segment in bad:
            self.codes[segment] = len(self.codes)
        self.stats = np.concatenate([self.stats, np.full((len(bad), 4), -1)])
        self.groups += [""] * len(bad)
        self.firsts = np.concatenate([self.firsts, np.full(len(bad), self.firsts[-1])])

    def _align(self, segments: list[str], a_ids: np.ndarray, b_ids: np.ndarray) -> None:
        links = coalesce_intervals(a_ids, self.a_sizes[a_ids], b_ids, self.b_sizes[b_ids])
        ends = np.cumsum([1 + len(s.encode()) for s in segments])
        segment = np.searchsorted(ends, links.group_starts, "right")
        count = lambda groups: np.bincount(segment[groups], minlength=len(segments))
        owner = segment[links.link_group]
        n_links = np.bincount(owner, links.times, len(segments)).astype(np.int64)
        stats = [count(links.a_group), count(links.b_group),
                 np.bincount(segment, minlength=len(segments)), n_links]
        self.stats = np.concatenate([self.stats, np.stack(stats, 1)])
        self.groups += self._texts(links, segment, a_ids, b_ids)
        sizes = np.bincount(owner, minlength=len(segments))
        self.firsts = np.concatenate([self.firsts, self.firsts[-1] + np.cumsum(sizes)])
        self.pairs = np.concatenate([self.pairs, links.a_id * len(self.b_tokens) + links.b_id])
        self.times = np.concatenate([self.times, links.times])
        self.codes.update(zip(segments, range(len(self.codes), len(self.codes) + len(segments))))

    @staticmethod
    def _texts(links: Links, segment: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> list[str]:
        """The groups of every segment, written out; one line per segment, then split."""
        groups = np.concatenate([links.a_group, links.b_group])
        side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
        order = np.lexsort((side, groups))
        groups, side = groups[order], side[order]
        last = np.append(np.diff(groups * 2 + side) != 0, True)
        line = np.append(np.diff(segment[groups]) != 0, True)
        marks = np.where(line, 3, np.where(last, 1 + side, 0)).tolist()
        ids = np.concatenate([a_ids, b_ids])[order].tolist()
        written = "".join([f"{i}{MARKS[mark]}" for i, mark in zip(ids, marks)])
        return written.split("\n")[:-1]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[bytes], list[bytes]]:
        """Per text: its counts, its groups, and its distinct linked pairs with their numbers."""
        split = [[] if not text else SEGMENT_END.split(text) if RAGGED.search(text) else text.split(" ")
                 for text in texts]
        if len(self.codes) > KNOWN_SEGMENTS:
            self.forget()
        new = set().union(*split).difference(self.codes)
        if new:
            self.learn(list(new))
        codes = list(map(self.codes.__getitem__, chain.from_iterable(split)))
        flat = np.array(codes, np.int64)
        sizes = np.array(list(map(len, split)), np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        text = np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(text[self.stats[flat, 0] < 0], minlength=len(texts)) == 0
        stats = sums_by_text(self.stats[flat], first).astype(np.int64) * whole[:, None]
        groups = [";".join(map(self.groups.__getitem__, codes[i:j])) if ok else ""
                  for i, j, ok in zip(first.tolist(), first[1:].tolist(), whole.tolist())]
        # Segments repeat within a text, and so do pairs in different segments.
        used = whole[text]
        keys, repeats = np.unique(text[used] * len(self.codes) + flat[used], return_counts=True)
        text, code = np.divmod(keys, max(len(self.codes), 1))
        owner, at = expand(np.diff(self.firsts)[code], self.firsts[:-1][code])
        most = len(self.a_tokens) * len(self.b_tokens)
        keys, place = np.unique(text[owner] * most + self.pairs[at], return_inverse=True)
        times = np.bincount(place, self.times[at] * repeats[owner], len(keys)).astype(np.int32)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * most).tolist()
        pairs = keys % most
        cut = lambda values: [values[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]
        return stats, groups, cut(pairs), cut(times)


@lru_cache(maxsize=1)
def load_aligner(a_path: str, b_path: str) -> SegmentAligner:
    """The aligner of two tokenizer files, once per worker."""
    return SegmentAligner(a_path, b_path)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align a byte-level tokenizer (a) with a sentence-piece one (b) on every text.

    Returns ``doc_id``; the numbers of tokens, groups and links; ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``); and the distinct linked pairs (``a`` times the size of
    the other vocabulary plus ``b``, 64 bits each) with how often each is linked
    (32 bits each).  Null and empty texts have no tokens, nor has a text whose tokens
    don't give back its bytes after one space: all counts are 0.  Repeated rows
    each get their own result.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(a_path, b_path)
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            stats, groups, pairs, times = aligner.align(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, stats.T.copy()), pa.array(groups, pa.string()),
                 pa.array(pairs, pa.binary()), pa.array(times, pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def count_documents(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair is linked; ``pairs`` holds each once per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "pairs", 16 << 20):
            held = b"".join(row.as_buffer() for row in block.column("pairs"))
            pairs, docs = np.unique(np.frombuffer(held, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    return aligned.select("pairs").mapInArrow(run, "pair bigint, docs bigint").groupBy("pair").agg(
        F.sum("docs").alias("docs"))


def frequent_pairs(rated: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs in most documents, at most ``most`` of them, with their counts and marks.

    The least count that is included is a power of two.
    """
    digits = F.length(F.bin("docs"))
    held, least = 0, 64
    for size, n in sorted(rated.groupBy(digits).count().collect(), reverse=True):
        held += n
        if held > most:
            break
        least = size - 1
    found = rated.where(F.col("docs") >= 2.0 ** least).toArrow()
    columns = [found.column(c).to_numpy() for c in ("pair", "docs", "best")]
    order = np.argsort(columns[0])
    return tuple(column[order] for column in columns)


def _rate(pairs: np.ndarray, docs: np.ndarray, best: np.ndarray):
    """Sums over the links of frequent pairs; each other link goes on by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "pairs"):
            rows = block.column("row").to_numpy()
            sizes = np.array([len(x.as_buffer()) // 8 for x in block.column("pairs")], np.int64)
            held, times = (np.frombuffer(b"".join(x.as_buffer() for x in block.column(c)), kind)
                           for c, kind in (("pairs", np.int64), ("times", np.int32)))
            at = np.minimum(np.searchsorted(pairs, held), max(len(pairs) - 1, 0))
            known = pairs[at] == held if len(pairs) else np.zeros(len(held), bool)
            first = np.concatenate([[0], np.cumsum(sizes)])
            values = np.zeros((len(held), 2))
            values[known] = np.stack([docs[at[known]], best[at[known]]], 1) * times[known, None]
            sums = sums_by_text(values, first).astype(np.int64)
            # A document's own sums go under a number that is no pair's.
            rest = ~known
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                np.concatenate([rows, np.repeat(rows, sizes)[rest]]),
                np.concatenate([-1 - rows, held[rest]]),
                np.concatenate([np.ones(len(rows), np.int64), times[rest]]),
                np.concatenate([sums[:, 0], np.zeros(rest.sum(), np.int64)]),
                np.concatenate([sums[:, 1], np.zeros(rest.sum(), np.int64)]))],
                ["row", "pair", "times", "sum", "best_sum"])
    return run


def rate_links(spark: SparkSession, aligned: DataFrame, b_size: int,
               most: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    A link's count is the number of documents with its pair.  ``count_sum`` adds up
    the counts of a document's links; ``n_best`` is how many of them have the
    highest count among all pairs with the same first id.  The counts of the most
    frequent pairs go to every task, so common tokens aren't shuffled; the links
    of all other pairs are joined with their counts.
    """
    stored = materialize(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "links")
    counts = materialize(spark, count_documents(stored), "pair-counts").withColumn(
        "a", F.floor(F.col("pair") / b_size))
    # One row per id of the first vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("highest")))
    rated = counts.join(highest, "a").select(
        "pair", "docs", (F.col("docs") == F.col("highest")).cast("bigint").alias("best"))
    links = stored.select("row", "pairs", "times").mapInArrow(
        _rate(*frequent_pairs(rated, most)),
        "row bigint, pair bigint, times bigint, sum bigint, best_sum bigint")
    found = lambda value: F.coalesce(F.col(value) * F.col("times"), F.lit(0))
    sums = links.join(rated, "pair", "left").groupBy("row").agg(
        F.sum(F.col("best_sum") + found("best")).alias("n_best"),
        F.sum(F.col("sum") + found("docs")).alias("count_sum"))
    return stored.drop("pairs", "times").join(sums, "row").drop("row")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers on every document, and rate the links over all."""
    folder = os.environ["TOKENIZER_DIR"]
    a_path, b_path = (os.path.join(folder, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokenizers(read_table(spark, data_dir, "documents"), a_path, b_path).withColumn(
        "groups_sha256", digest).drop("groups")
    return rate_links(spark, aligned, piece_count(b_path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
