"""Token ids in compressed files from which single documents can be read.

A file is a series of independent Zstandard frames, followed by a seek table in
the published seekable format: a skippable frame with the compressed size, the
plain size and a checksum of every frame.  Frames hold the ids of whole
documents as little-endian unsigned 32-bit integers; the last frame lists the
documents' ids and token counts.  A reader fetches the table from the end of the
file and decompresses only the frames it needs.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import normalize, ucd_3_2_0

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.textblocks import text_blocks
from fareline.session import run_dir
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
KNOWN_WORDS = 400_000  # that a worker remembers
ENCODED_BYTES = 8 << 20  # of text whose words are looked up together
MANIFEST = "part int, path string, n_docs bigint, n_tokens bigint"


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to one file, frame by frame."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int, int]] = []
        self.pending: list[bytes] = []
        self.size = 0
        self.docs: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.pending.append(ids)
        self.size += len(ids)
        if self.size >= self.frame_bytes:
            self._flush()

    def _flush(self) -> None:
        if self.pending:
            self._frame(b"".join(self.pending))
            self.pending, self.size = [], 0

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), checksum(data)))

    def close(self) -> None:
        self._flush()
        named = np.array([i is not None for i, _ in self.docs], np.uint8)
        self._frame(np.array([i or 0 for i, _ in self.docs], "<i8").tobytes()
                    + np.array([n for _, n in self.docs], "<i8").tobytes() + named.tobytes())
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Reads documents from a file opened for random access."""

    def __init__(self, source):
        self.source = source
        source.seek(-9, os.SEEK_END)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("the file has no seek table with checksums")
        source.seek(-9 - 12 * count, os.SEEK_END)
        self.frames = list(struct.iter_unpack("<III", source.read(12 * count)))
        self.offsets = np.cumsum([0, *[size for size, _, _ in self.frames]]).tolist()
        self.plain = np.cumsum([0, *[size for _, size, _ in self.frames[:-1]]])
        listed = self.frame(count - 1)
        n = len(listed) // 17
        self.counts = np.frombuffer(listed, "<i8", n, 8 * n)
        self.starts = np.cumsum(self.counts) - self.counts
        self.doc_ids = [i if named else None for i, named in zip(
            np.frombuffer(listed, "<i8", n).tolist(), listed[16 * n:])]

    @lru_cache(maxsize=1)
    def frame(self, number: int) -> bytes:
        size, plain, expected = self.frames[number]
        self.source.seek(self.offsets[number])
        data = zstandard.ZstdDecompressor().decompress(self.source.read(size), plain)
        if checksum(data) != expected:
            raise ValueError(f"frame {number} is damaged")
        return data

    def ids(self, position: int) -> bytes:
        """Ids of the document at a position of the file; reads one frame at most."""
        begin, size = 4 * int(self.starts[position]), 4 * int(self.counts[position])
        if not size:
            return b""
        number = int(np.searchsorted(self.plain, begin, "right")) - 1
        begin -= int(self.plain[number])
        return self.frame(number)[begin:begin + size]


@lru_cache(maxsize=1 << 16)
def is_letter(character: str) -> bool:
    """Whether a character, normalised, ends with a letter in every Unicode version a tokenizer may know."""
    last = normalize("NFC", character).lower()[-1]
    return last.isalpha() and ucd_3_2_0.category(last)[0] == "L"


def without_punctuation(word: str) -> str:
    """The word up to its last letter, if only ASCII punctuation follows; else the word."""
    stem = word.rstrip(punctuation)
    return stem if stem and is_letter(stem[-1]) else word


class WordEncoder:
    """Ids of texts from a tokenizer that never joins what white space separates.

    The distinct words of many texts are looked up together.  A word and the
    punctuation at its end are tokens of their own; both are encoded by the
    library the first time they occur, many at once, and remembered.  The last
    token of a run of letters is marked in the vocabulary, which tells where one
    word of letters ends and the next begins; other words are encoded one by one.
    """

    WORD_END = "</w>"

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(self.WORD_END)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}  # not used since ``known`` was begun

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4")
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        letters = [word for word in words if word.isalpha()]
        single = [word for word in words if not word.isalpha()]
        groups = [letters[i:i + 200] for i in range(0, len(letters), 200)]
        for group, ids in zip(groups, self._encode([" ".join(group) for group in groups])):
            cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(cuts) != len(group):  # a letter that normalisation takes apart
                single += group
                continue
            packed = ids.tobytes()
            self.known.update(zip(group, [packed[i:j] for i, j in zip([0, *cuts], cuts)]))
        for word, ids in zip(single, self._encode(single)):
            self.known[word] = ids.tobytes()

    def _recall(self, words: set[str]) -> set[str]:
        """Make words known again that were used some time ago; returns all others."""
        again = words.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        return words - again

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS // 2:
            self.known, self.older = {"": b""}, self.known
        missing = self._recall(set(words).difference(self.known))
        stems = {word: without_punctuation(word) for word in missing}
        closed = [(word, stem, word[len(stem):]) for word, stem in stems.items() if stem != word]
        parts = set(stems.values()).union(closing for _, _, closing in closed)
        self._learn(self._recall(parts.difference(self.known)))
        for word, stem, closing in closed:
            self.known[word] = self.known[stem] + self.known[closing]
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null counts as an empty text."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        known = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(known, pa.large_binary()).take(words.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))
        cuts = ends[split.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for i, j in zip(cuts[:-1], cuts[1:]):
            yield bytes(data[i:j])


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, once per worker."""
    return WordEncoder(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file: local, HDFS or an object store."""
    return fs.FileSystem.from_uri(uri.replace("file:///", "/", 1))


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                      folder: str) -> DataFrame:
    """Encode all texts and write their ids, in ascending ``doc_id`` order.

    Each document's ids end with ``END_ID``; a null or empty text has that one
    only.  Rows without an id come first; repeated rows are all written.
    Returns the stored list of files: ``part`` (their order), ``path``,
    ``n_docs`` and ``n_tokens``.  Every attempt of a task writes a file of its
    own name, and only files of completed tasks are listed.
    """
    end = struct.pack("<I", END_ID)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, base) = load_encoder(tokenizer_path), open_store(folder)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
        writer = out = None
        for block in text_blocks(batches, max_bytes=ENCODED_BYTES):
            if writer is None:
                store.create_dir(base)
                out = store.open_output_stream(f"{base}/{name}", compression=None)
                writer = TokenFileWriter(out)
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(block.column("text"))):
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]),
                 pa.array([len(writer.docs)]), pa.array([sum(n for _, n in writer.docs)])],
                ["part", "path", "n_docs", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(spark, ordered.mapInArrow(run, MANIFEST), "token-files")


def read_token_files(files: DataFrame, wanted: Callable[[int | None], bool] | None = None) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids`` (binary).

    ``start`` counts the ids of all documents before it.  With ``wanted``, only
    the frames that hold documents it accepts are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(path) as source:
                    reader = TokenFileReader(source)
                    chosen = [i for i, doc_id in enumerate(reader.doc_ids) if not wanted or wanted(doc_id)]
                    for k in range(0, len(chosen), 1000):
                        part = chosen[k:k + 1000]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([reader.doc_ids[i] for i in part], pa.int64()),
                             pa.array(reader.starts[part] + row["before"]), pa.array(reader.counts[part]),
                             pa.array([reader.ids(i) for i in part], pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])

    # One row per file, so the running sum is over a short list.
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    placed = files.select("part", "path", before.alias("before"))
    return placed.repartitionByRange(max(1, files.count()), "part").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and say where each lies."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_token_files(spark, read_table(spark, data_dir, "documents"), tokenizer,
                              run_dir(spark, "tokens"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
