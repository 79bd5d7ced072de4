"""Removal of passages that already stand in an earlier document.

A passage is a window of consecutive words.  Comparing every window would send
every word of the corpus through a shuffle, so shorter windows are hashed first, as
anchors, and only at positions whose remainder by a period lies in a difference
cover: for any two positions there is a shift, smaller than the period, that
takes both into the cover.  Two equal passages therefore share an anchor at the
same distance from their starts, wherever they stand in their documents.  Only
the windows around shared anchors are then compared in full.

A text that repeats an earlier one whole is found by its hash and needs no windows.
For the others, each task first settles what its own block of texts decides, so a
passage that very many documents hold costs one row per block and not one per
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.textblocks import WordHasher, Words, mix, text_blocks, utf8
from fareline.sources.tables import read_table

WINDOW_WORDS = 13
LONGEST_PERIOD = 31
# Rows without an id count as later than all others.
LAST_ID = 2**63 - 1
# The position of what concerns a text as a whole: that another document has an
# anchor too, or that the text is a copy.
NOWHERE = -1


@lru_cache
def difference_cover(period: int) -> tuple[int, ...]:
    """The smallest set of remainders whose differences give every remainder."""
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    raise ValueError("a period is at least 1")


class PassageHasher:
    """Keys of word windows, and which positions hold anchors."""

    def __init__(self, window: int):
        self.window = window
        self.period = min((window + 1) // 2, LONGEST_PERIOD)
        self.anchor = window + 1 - self.period
        self.in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        self.words = WordHasher()
        # Letter case counts here.
        self.words.values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Word keys; then for every word its text, its place there, and the words from it on."""
        words = self.words(*utf8(texts))
        counts = np.diff(words.first)
        text = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(text)) - words.first[text]
        return words, text, place, counts[text] - place

    @staticmethod
    def keys(words: np.ndarray, size: int) -> np.ndarray:
        """Key of the ``size`` words from every position on; the last ones run over the end."""
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        keys = np.zeros(len(words), np.uint64)
        for i in range(size):
            keys = keys * np.uint64(0x9FB21C651E98DF25) + padded[i:i + len(words)]
        return mix(keys)


@lru_cache(maxsize=2)
def _hasher(window: int) -> PassageHasher:
    return PassageHasher(window)


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start in sorted columns."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(new)


def _spread(values: np.ndarray, heads: np.ndarray, total: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.append(heads, total)))


def _anchors(window: int):
    """Anchors of every text: those that the block decides as found, the others to compare."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher(window)
        for block in text_blocks(batches):
            words, text, place, rest = hasher.read(block.column("text"))
            chosen = np.flatnonzero(hasher.in_cover[place % hasher.period] & (rest >= hasher.anchor)
                                    & (place + rest >= window))
            if not len(chosen):
                continue
            keys = hasher.keys(words.keys, hasher.anchor)[chosen]
            # 48 bits do: an anchor shared by chance only costs a comparison.  They are
            # the upper ones, so that they lie next to the place and compress well.
            keys = (keys & np.uint64(2**64 - 2**16)).view(np.int64)
            rows = block.column("row").to_numpy()[text[chosen]]
            order = np.argsort(keys, kind="stable")
            heads = _heads(keys[order])
            low, high = (f.reduceat(rows[order], heads) for f in (np.minimum, np.maximum))
            shared = low != high
            found = np.empty(len(keys), bool)
            found[order] = _spread(shared, heads, len(keys))
            told = keys[order[heads[shared]]]
            # Rows stay in text order, in which they compress well.
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                # What is found needs no partner, so it is spread by document.
                np.concatenate([np.where(found, rows, keys), told, told]),
                np.concatenate([place[chosen], np.full(2 * len(told), NOWHERE)]).astype(np.int32),
                np.concatenate([rows, low[shared], high[shared]]),
                np.concatenate([found, np.zeros(2 * len(told), bool)]))],
                ["anchor", "place", "row", "found"])
    return run


def _passages(window: int):
    """Whole windows around shared anchors, less those that an earlier text of the block repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher(window)
        for block in text_blocks(batches):
            words, text, _, rest = hasher.read(block.column("text"))
            anchors = block.column("places")
            at = anchors.flatten().to_numpy() + np.repeat(
                words.first[:-1], anchors.value_lengths().to_numpy())
            near = np.zeros(len(text) + hasher.period, bool)
            for shift in range(hasher.period):
                near[np.maximum(at[at < len(text)] - shift, 0)] = True
            starts = np.flatnonzero(near[:len(text)] & (rest >= window))
            if not len(starts):
                continue
            first = hasher.keys(words.keys, window)[starts].view(np.int64)
            second = hasher.keys(mix(words.keys + np.uint64(1)), window)[starts]
            second = (second & np.uint64(2**64 - 2**32)).view(np.int64)
            ids = block.column("doc_id").fill_null(LAST_ID).to_numpy()[text[starts]]
            order = np.lexsort((ids, second, first))
            heads = _heads(first[order], second[order])
            found = np.empty(len(ids), bool)
            found[order] = ids[order] > _spread(ids[order[heads]], heads, len(ids))
            rows, tags = (block.column(c).to_numpy()[text[starts]] for c in ("row", "tag"))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                np.where(found, tags, second), np.where(found, rows, first),
                (starts - words.first[text[starts]]).astype(np.int32), ids, rows, tags, found)],
                ["second", "first", "place", "id", "row", "tag", "found"])
    return run


def _cut(window: int):
    """Each text without the words that its repeated windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sizes, removed, kept = [], [], []
            for text, places in zip(block.column("text"), block.column("places")):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if places.is_valid and NOWHERE in (at := places.values.to_numpy()):
                    words = words if len(words) < window else []
                elif places.is_valid:
                    n = len(words) + 1
                    covered = np.cumsum(np.bincount(at, minlength=n)
                                        - np.bincount(at + window, minlength=n))[:-1] > 0
                    words = list(compress(words, (~covered).tolist()))
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])
    return run


def whole_copies(texts: DataFrame) -> DataFrame:
    """``row`` and ``tag`` of texts that a smaller id has too; only narrow rows move.

    Fewer than a thousand texts can each make up a thousandth of the table.  These are
    broadcast, so no task gets all copies of one text.
    """
    rows = texts.select("row", "tag", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
                        F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    groups = rows.groupBy("one", "two").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    often = F.col("n") * 1000 > rows.select(F.count("*")).scalar()
    known = rows.join(F.broadcast(groups.where(often)), ["one", "two"], "left")
    others = known.where("first is null").drop("first", "n").join(groups.where(~often), ["one", "two"])
    return known.unionByName(others).where("first < id").select("row", "tag")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside a window that also starts in a document with a smaller id.

    Words are what white space separates; windows are judged on the texts as
    given, not on what is left of them.  Returns ``doc_id``, ``text`` (the kept
    words, joined by one space), ``n_words`` and ``n_removed``, one row per input
    row.  Null and empty texts have no words.  Rows without an id count as later
    than those with one, and neither they nor rows with equal ids repeat each
    other.  Other columns are ignored.
    """
    # All joins shuffle the same columns of the texts by ``row``, so Spark does it once.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumns({
        "row": F.coalesce("doc_id", F.xxhash64("text")),
        "tag": F.shiftright(F.xxhash64("text"), 32).cast("int")})
    copies = whole_copies(texts)
    copied = F.array_contains("tags", F.col("tag"))
    originals = texts.join(copies.groupBy("row").agg(F.collect_set("tag").alias("tags")), "row", "left").where(
        ~F.coalesce(copied, F.lit(False))).select(*texts.columns)
    same = Window.partitionBy("anchor")
    anchors = originals.mapInArrow(_anchors(window), "anchor bigint, place int, row bigint, found boolean")
    shared = anchors.withColumns({"low": F.min("row").over(same), "high": F.max("row").over(same)}).where(
        (F.col("found") | (F.col("low") < F.col("high"))) & (F.col("place") != NOWHERE))
    near = shared.groupBy("row").agg(F.collect_list("place").alias("places"))
    passages = texts.join(near, "row").mapInArrow(
        _passages(window), "second bigint, first bigint, place int, id bigint, row bigint, tag int, "
                           "found boolean")
    earliest = F.min("id").over(Window.partitionBy("first", "second"))
    repeated = passages.withColumn("earliest", earliest).where(
        F.col("found") | (F.col("earliest") < F.col("id")))
    # Texts with the same id keep their own places.
    places = repeated.select("row", "tag", "place").unionAll(copies.withColumn("place", F.lit(NOWHERE)))
    cuts = places.groupBy("row", "tag").agg(F.collect_set("place").alias("places")).groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "places"))).alias("cuts"))
    return texts.join(cuts, "row", "left").select(
        "doc_id", "text", F.col("cuts")[F.col("tag")].alias("places")).mapInArrow(
        _cut(window), "doc_id bigint, text string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once earlier documents' passages are removed."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
