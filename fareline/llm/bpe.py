"""Byte-level BPE encoding and decoding with a bitmap rank queue.

Merging always takes the adjacent pair with the lowest merge rank, leftmost
first.  The queue that finds it keeps one bucket of positions per rank and a
hierarchy of bitmaps over the ranks: a set bit marks a filled bucket or a word
below that is not zero, so find-first-set leads from the top word to the lowest
rank in two steps.  Positions are those of a linked list of parts;
entries whose pair has changed since are skipped when they come up.  A merge
costs the same in a pre-token of a million bytes as in a short one.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.textblocks import text_blocks
from fareline.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of this vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CACHED_PIECES = 300_000


class Recent(dict):
    """Remembers results of ``make`` for recently used keys.

    Two generations bound it: when the younger is full it becomes the older,
    and what the older held unused is forgotten.  Long keys are not kept.
    """

    LONGEST = 64

    def __init__(self, make, size: int = CACHED_PIECES):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if len(key) > self.LONGEST:
                return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class RaggedSpace(Exception):
    """A space stands next to other white space, so it may not start a pre-token."""


class RankQueue:
    """Positions by merge rank; ``pop`` gives the lowest rank, then the leftmost.

    A bit of ``top`` is set if the word of that number in ``words`` is not zero;
    a bit there is set if its rank has positions.  Words have 256 bits.
    """

    def __init__(self, ranks: int):
        self.words = [0] * ((ranks >> 8) + 1)
        self.top = 0
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
            return
        self.buckets[rank] = [position]
        self.words[rank >> 8] |= 1 << (rank & 255)
        self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, int]:
        top = self.top
        at = (top & -top).bit_length() - 1
        word = self.words[at]
        low = word & -word
        rank = at << 8 | low.bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.words[at] = word = word ^ low
            if not word:
                self.top = top & (top - 1)
        return rank, position


class BytePairCodec:
    """Encodes texts to token ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.queue = RankQueue(len(self.tokens))
        self.split = regex.compile(pattern).findall
        self.pieces = Recent(lambda piece: self._pack(self.merge(piece.encode())))
        self.chunks = Recent(self._chunk)

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        rank_of = self.ranks.get
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        n, queue = len(piece), self.queue
        after = list(range(1, n + 2))  # where the next part starts
        before = list(range(-1, n))
        pair = [-1] * (n + 1)  # rank of the pair that starts here; -1: none
        for i in range(n - 1):
            rank = rank_of(piece[i:i + 2])
            if rank is not None:
                pair[i] = rank
                queue.push(rank, i)
        while queue.top:
            rank, i = queue.pop()
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = -1
            if end < n:
                before[end] = i
                joined = rank_of(piece[i:after[end]])
            else:
                joined = None
            pair[i] = -1 if joined is None else joined
            if joined is not None:
                queue.push(joined, i)
            left = before[i]
            if left >= 0:
                joined = rank_of(piece[left:end])
                pair[left] = -1 if joined is None else joined
                if joined is not None:
                    queue.push(joined, left)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def _chunk(self, chunk: str) -> bytes:
        word = chunk.removeprefix(" ")
        if chunk and (not word or word[0].isspace() or word[-1].isspace()):
            raise RaggedSpace
        return self._join(chunk)

    def _join(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        A space between two other characters always starts a pre-token, so what
        lies between such spaces is encoded on its own and remembered.
        """
        first, *rest = text.split(" ")
        try:
            return b"".join(map(self.chunks.__getitem__, [first, *[" " + w for w in rest]]))
        except RaggedSpace:
            return self._join(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_codec(rank_path: str) -> BytePairCodec:
    """The codec of a rank file (base64 token and rank per line), once per worker."""
    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return BytePairCodec(ranks)


def encode_and_decode(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token ids of every text, and the bytes that the ids decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (binary, little-endian unsigned
    32-bit integers) and ``decoded`` (binary), one row per input row.  A null
    text counts as empty and has no tokens; repeated rows each get their own.
    ``rank_path`` must exist on every worker.  Other input columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(rank_path)
        for block in text_blocks(batches):
            ids = [codec.encode(text or "") for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_tokens bigint, ids binary, decoded binary")


def rank_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), rank_path())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
