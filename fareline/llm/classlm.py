"""Score texts with a class-based bigram language model.

``P(word | previous) = P(class | previous class) * P(word | class)``.  Exchange
clustering assigns words to classes: a word moves to the class that raises the
likelihood of the training text most.  The most frequent words move one by one,
all others at first in groups by their last letters.  Then every word of the
training text chooses a class of its own by the classes of its neighbours, all
words in parallel, for some rounds.  Words not seen in training have the class of
their group.  The counts behind all this cover the whole training text.

Every class keeps a little of its probability for words not seen in training,
and class transitions are smoothed with the frequencies of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.textblocks import WordHasher, Words, sums_by_text, text_blocks, utf8
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

CLASSES = 64
FREQUENT = 1500  # words that are clustered one by one
GROUPS = 500  # groups of all other words at first, by their last three bytes
END = FREQUENT + GROUPS  # the end of a text
ITEMS = END + 1
ADDED = 0.1  # added to every count of a word
SWEEPS = 12
# Words whose counts every task holds; the others are looked up by a join.
HELD_WORDS = 250_000
ROUNDS = 2  # in which all words choose their classes
BUCKETS, BUCKET_WORDS = 512, 10_000  # words choose in so many buckets at least, of about so many words
WORK_COLUMNS = ("_training", "logs", "codes", "rare", "found", "rest")
BLOCK_BYTES = 1 << 19  # of text that a task works on at once
COUNTED_TOKENS = 500_000  # tokens whose neighbours a task counts at once
LOOKED_UP = 128  # marks the class of a word that a task doesn't hold


class Vocabulary(NamedTuple):
    """Sorted keys of frequent words and a value for each."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the keys, and which keys are there."""
        if not len(self.keys):
            return np.zeros(len(keys), self.values.dtype), np.zeros(len(keys), bool)
        # Keys are evenly spread, so their upper bits lead to within a few places.
        shift = np.uint64(64 - len(self.keys).bit_length())
        starts = np.searchsorted(self.keys, np.arange(1 << 64 - int(shift), dtype=np.uint64) << shift)
        at = np.minimum(starts[keys >> shift], len(self.keys) - 1)
        last = len(self.keys) - 1
        behind = np.flatnonzero((self.keys[at] < keys) & (at < last))
        while len(behind):
            at[behind] += 1
            behind = behind[(self.keys[at[behind]] < keys[behind]) & (at[behind] < last)]
        return self.values[at], self.keys[at] == keys


def word_groups(data: np.ndarray, words: Words) -> np.ndarray:
    """Group of each word by its last three bytes, A-Z counted as a-z."""
    low = np.arange(256, dtype=np.uint32)
    low[65:91] += 32
    code = np.zeros(len(words.keys), np.uint32)
    for back in (1, 2, 3):
        at = words.ends - back
        code = code * 257 + np.where(at >= words.starts, low[data[np.maximum(at, 0)]], 256)
    return ((code * np.uint32(2654435761)) >> np.uint32(8)) % GROUPS


def count_words(texts: DataFrame) -> DataFrame:
    """Count of every distinct word: ``word`` (its key), ``part`` (its group), ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, parts, counts = map(np.concatenate, zip(*held))
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            return keys[first], parts[order][first], np.add.reduceat(counts[order], first)

        def batch() -> pa.RecordBatch:
            keys, parts, counts = merged()
            return pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(parts.astype(np.int32)), pa.array(counts)],
                ["word", "part", "n"])

        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            data, offsets = utf8(block.column("text"))
            words = hasher(data, offsets)
            if len(words.keys):
                keys, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
                held.append((keys, word_groups(data, words.only(first)), counts))
                size += len(keys)
            if size > 1_000_000:
                held = [merged()]
                size = len(held[0][0])
                if size > 750_000:
                    yield batch()
                    held, size = [], 0
        if held:
            yield batch()

    partial = texts.select("text").mapInArrow(run, "word bigint, part int, n bigint")
    return partial.groupBy("word", "part").agg(F.sum("n").alias("n"))


def items_of(data: np.ndarray, words: Words, frequent: Vocabulary) -> np.ndarray:
    """The clustered item of every word: itself if frequent, else its group."""
    item, there = frequent.find(words.keys)
    item = item.astype(np.int64)
    item[~there] = FREQUENT + word_groups(data, words.only(~there))
    return item


def with_ends(values: np.ndarray, words: Words, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Values in text order with ``end`` after each text, and where each text starts."""
    return (np.insert(values, words.first[1:], end),
            words.first + np.arange(len(words.first)))


def count_pairs(texts: DataFrame, frequent: Vocabulary) -> np.ndarray:
    """How often each item follows each other one, as a matrix of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(ITEMS * ITEMS, np.int64)
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            data, offsets = utf8(block.column("text"))
            words = hasher(data, offsets)
            items, _ = with_ends(items_of(data, words, frequent), words, END)
            pairs = np.append(END, items[:-1]) * ITEMS + items
            found, n = np.unique(pairs, return_counts=True)
            counts[found] += n
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])],
                                         ["pair", "n"])

    found = texts.select("text").mapInArrow(run, "pair int, n bigint").groupBy("pair").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(ITEMS * ITEMS)
    out[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return out.reshape(ITEMS, ITEMS)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def cluster(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Exchange clustering: the class of each item; the end has the last one alone.

    Items move in order of frequency.  Moving an item changes one row and one
    column of the class transition counts, so all target classes are compared
    with a few array operations.
    """
    n, last = len(pairs), classes - 1
    sizes = pairs.sum(axis=1) + pairs.sum(axis=0)
    order = np.argsort(-sizes[:n - 1], kind="stable")
    chosen = np.full(n, last)
    chosen[order] = np.arange(n - 1) % last
    member = np.eye(classes)[chosen]
    after, before = pairs @ member, pairs.T @ member  # counts by item and class
    moves = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for i in order:
            if not sizes[i]:
                continue
            old, self_count = chosen[i], pairs[i, i]
            right, left = after[i].copy(), before[i].copy()
            right[old] -= self_count
            left[old] -= self_count
            moves[old] -= right
            moves[:, old] -= left
            moves[old, old] -= self_count
            gain = (_xlogx(moves + right) - _xlogx(moves)).sum(axis=1)
            gain += (_xlogx(moves + left[:, None]) - _xlogx(moves)).sum(axis=0)
            own = np.diagonal(moves)
            gain += (_xlogx(own + right + left + self_count) + _xlogx(own)
                     - _xlogx(own + right) - _xlogx(own + left))
            rows, columns = moves.sum(axis=1), moves.sum(axis=0)
            gain -= _xlogx(rows + right.sum() + self_count) - _xlogx(rows)
            gain -= _xlogx(columns + left.sum() + self_count) - _xlogx(columns)
            new = int(gain[:last].argmax())
            moves[new] += right
            moves[:, new] += left
            moves[new, new] += self_count
            if new != old:
                moved += 1
                chosen[i] = new
                after[:, old] -= pairs[:, i]
                after[:, new] += pairs[:, i]
                before[:, old] -= pairs[i]
                before[:, new] += pairs[i]
        if not moved:
            break
    return chosen


class Classes(NamedTuple):
    """Classes as every task holds them; the size does not depend on the corpus."""

    held: Vocabulary  # counts of the most frequent words
    own: np.ndarray  # their classes
    groups: np.ndarray  # classes of the groups, for all other words

    def of(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class and count of every word, and which words are held."""
        at, there = Vocabulary(self.held.keys, np.arange(len(self.own))).find(words.keys)
        own, n = np.zeros(len(at), np.uint8), np.zeros(len(at), np.int64)
        own[there], n[there] = self.own[at[there]], self.held.values[at[there]]
        own[~there] = self.groups[word_groups(data, words.only(~there))]
        return own, n, there


def count_neighbours(texts: DataFrame, classes: Classes, buckets: int) -> DataFrame:
    """How often each class stands before and after each word, packed by bucket of words."""
    def pack(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, before, after = map(np.concatenate, zip(*held))
        keys, word = np.unique(keys, return_inverse=True)
        bucket = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(keys), np.int32 if len(keys) < 1 << 24 else np.int64)
        place[order] = np.arange(len(keys))
        word = place[word] * (2 * CLASSES)
        pairs, counts = np.unique(np.concatenate([word + before, word + CLASSES + after]), return_counts=True)
        keys, bucket = keys[order], bucket[order]
        owner, slots = pairs // (2 * CLASSES), (pairs % (2 * CLASSES)).astype(np.uint8)
        sizes = np.bincount(owner, minlength=len(keys)).astype(np.uint8)
        found, first = np.unique(bucket, return_index=True)
        words = np.append(first, len(keys))
        entries = np.searchsorted(owner, words)
        cut = lambda values, at: pa.array([values[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(found), cut(keys, words), cut(sizes, words), cut(slots, entries),
             cut(counts.astype(np.uint32), entries)], ["bucket", "words", "sizes", "slots", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            data, offsets = utf8(block.column("text"))
            words = hasher(data, offsets)
            if not len(words.keys):
                continue
            line, _ = with_ends(classes.of(data, words)[0], words, CLASSES - 1)
            at = np.flatnonzero(line != CLASSES - 1)
            held.append((words.keys, np.append(CLASSES - 1, line)[at], line[at + 1]))
            size += len(at)
            if size > COUNTED_TOKENS:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    return texts.select("text").mapInArrow(
        run, "bucket int, words binary, sizes binary, slots binary, counts binary")


def choose_classes(neighbours: DataFrame, moves: np.ndarray, frequent: Vocabulary) -> DataFrame:
    """Every word's count ``n`` and the ``class`` that fits its neighbours best.

    Moving a word adds its neighbours to the transitions of its new class; the
    likelihood gained is linear in them as long as the word is rare beside the
    class.  ``frequent`` words keep the classes given there.
    """
    some = moves + 0.1
    fit = np.concatenate([np.log(some / some.sum(axis=0)), np.log(some / some.sum(axis=1, keepdims=True)).T])

    def choose(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        keys, word = np.unique(joined("words", np.uint64), return_inverse=True)
        pairs = np.repeat(word, joined("sizes", np.uint8)) * (2 * CLASSES) + joined("slots", np.uint8)
        counts = np.bincount(pairs, joined("counts", np.uint32), len(keys) * 2 * CLASSES).reshape(len(keys), -1)
        fixed, there = frequent.find(keys)
        best = np.where(there, fixed, (counts @ fit)[:, :CLASSES - 1].argmax(axis=1))
        return pa.table({"word": keys.view(np.int64), "n": counts[:, :CLASSES].sum(axis=1).astype(np.int64),
                         "class": best.astype(np.int32)})

    return neighbours.groupBy("bucket").applyInArrow(choose, "word bigint, n bigint, class int")


def code_blocks(texts: DataFrame, classes: Classes) -> DataFrame:
    """The classes of many texts in a row, each with its end, as ``codes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            data, offsets = utf8(block.column("text"))
            words = hasher(data, offsets)
            line, _ = with_ends(classes.of(data, words)[0], words, CLASSES - 1)
            yield pa.RecordBatch.from_arrays([pa.array([line.tobytes()], pa.binary())], ["codes"])

    return texts.select("text").mapInArrow(run, "codes binary")


def count_moves(coded: DataFrame) -> np.ndarray:
    """How often each class follows each other one in texts with their ``codes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for codes in batch.column("codes").to_pylist():
                line = np.frombuffer(codes, np.uint8).astype(np.int64)
                counts += np.bincount(np.append(CLASSES - 1, line[:-1]) * CLASSES + line, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["pair", "n"])

    out = np.zeros(CLASSES * CLASSES)
    for pair, n in coded.select("codes").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(
            F.sum("n")).collect():
        out[pair] = n
    return out.reshape(CLASSES, CLASSES)


def train(spark: SparkSession, texts: DataFrame) -> tuple[Classes, DataFrame]:
    """Classes of the training texts' words, and a table of all words with count and class."""
    counts = materialize(spark, count_words(texts), "word-counts")
    # The count that HELD_WORDS words exceed at most, from how often each count occurs.
    heights = sorted(counts.groupBy("n").count().collect(), reverse=True)
    room, least = HELD_WORDS, heights[0][0] + 1 if heights else 1
    for height, words in heights:
        room -= words
        if room < 0:
            break
        least = height
    top = counts.where(F.col("n") >= least).toArrow()
    keys = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    held = Vocabulary(keys[order], top.column("n").to_numpy()[order])
    chosen = np.sort(np.argsort(-held.values, kind="stable")[:FREQUENT])
    frequent = Vocabulary(held.keys[chosen], np.arange(len(chosen)))
    pairs = count_pairs(texts, frequent)
    items = cluster(pairs)
    member = np.eye(CLASSES)[items]
    moves = member.T @ pairs @ member
    own = items[FREQUENT + top.column("part").to_numpy()[order]]
    own[chosen] = items[:len(chosen)]
    classes = Classes(held, own, items[FREQUENT:END])
    fixed = Vocabulary(frequent.keys, items[:len(chosen)])
    buckets = BUCKETS + sum(n for _, n in heights) // BUCKET_WORDS
    for done in range(ROUNDS):
        moves = count_moves(code_blocks(texts, classes)) if done else moves
        table = materialize(spark, choose_classes(
            count_neighbours(texts, classes, buckets), moves, fixed), "word-classes")
        top = table.where(F.col("n") >= least).toArrow()
        keys = top.column("word").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        classes = classes._replace(held=Vocabulary(keys[order], top.column("n").to_numpy()[order]),
                                   own=top.column("class").to_numpy()[order])
    return classes, table


def score_texts(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under the class model and under word counts alone.

    Learns from the rows where ``training`` holds.  Words are separated by ASCII
    white space, A-Z count as a-z, and every text ends with one more token.
    Returns the columns other than the text with ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``.
    Columns named like a result or in ``WORK_COLUMNS`` are left out.
    Null and empty texts consist of their end only.  Without training rows every
    token is unknown.
    """
    classes, table = train(spark, docs.where(training))
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in ("text", *added, *WORK_COLUMNS)]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            data, offsets = utf8(block.column("text"))
            words = hasher(data, offsets)
            own, n, there = classes.of(data, words)
            codes, first = with_ends(np.where(there, own, own | LOOKED_UP).astype(np.uint8), words, CLASSES - 1)
            known = sums_by_text(there.astype(np.int64), words.first).astype(np.int64)
            logs = sums_by_text(np.where(there, np.log10(n + ADDED), 0.0), words.first)
            rare = np.concatenate([[0], np.cumsum(~there)])[words.first]
            yield pa.RecordBatch.from_arrays(
                [*[block.column(c) for c in [*kept, "_training"]], pa.array(np.diff(first)), pa.array(known),
                 pa.array(logs), pa.array([codes[i:j].tobytes() for i, j in zip(first[:-1], first[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()),
                                          pa.array(words.keys[~there].view(np.int64)))],
                [*kept, "_training", "n_tokens", "n_known", "logs", "codes", "rare"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = []
            for codes, found in zip(batch.column("codes").to_pylist(), batch.column("found")):
                line = np.frombuffer(codes, np.uint8).copy()
                if found.is_valid:
                    own = found.values.to_numpy(zero_copy_only=False)
                    at = np.flatnonzero(line >= LOOKED_UP)
                    line[at] = np.where(own >= 0, own, line[at] - LOOKED_UP)
                filled.append(line.tobytes())
            at = batch.schema.get_field_index("codes")
            yield batch.set_column(at, "codes", pa.array(filled, pa.binary())).select(names)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    coded = materialize(spark, docs.select(*kept, "text", F.coalesce(training, F.lit(False)).alias(
        "_training")).mapInArrow(code, ", ".join(
            [*fields, "_training boolean, n_tokens bigint, n_known bigint, logs double, codes binary",
             "rare array<bigint>"])).withColumn("_row", F.monotonically_increasing_id()), "coded-texts")
    rare = coded.select("_row", F.posexplode("rare").alias("at", "word")).join(table, "word", "left")
    looked_up = rare.groupBy("_row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rest"),
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("class", F.lit(-1)).alias("class")))).alias("found"))
    names = [*kept, "_training", "n_tokens", "n_known", "logs", "codes"]
    whole = materialize(spark, coded.join(looked_up, "_row", "left").select(
        *kept, "_training", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rest", F.lit(0.0))).alias("logs"), "codes",
        F.col("found.class").alias("found")).mapInArrow(fill, ", ".join(
            [*fields, "_training boolean, n_tokens bigint, n_known bigint, logs double, codes binary"])),
        "classed-texts")

    moves = count_moves(whole.where("_training"))
    size = moves.sum(axis=0)
    total, ends = int(size.sum()), int(size[-1])
    kinds = np.zeros(CLASSES)
    for own, n in table.groupBy("class").count().collect():
        kinds[own] = n
    weight = size + ADDED * kinds + ADDED
    share = weight / weight.sum()
    chance = (moves + CLASSES * share) / (moves.sum(axis=1, keepdims=True) + CLASSES)
    weight[-1] = ends + ADDED  # a text's end is the only member of its class
    steps = np.log10(chance / weight)
    base_weight = total + ADDED * (kinds.sum() + (ends > 0) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [np.frombuffer(codes, np.uint8) for codes in batch.column("codes").to_pylist()]
            sums = [steps[np.append(CLASSES - 1, line[:-1]), line].sum() for line in lines]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in [*kept, "n_tokens", "n_known", "logs"]], pa.array(sums, pa.float64())],
                [*kept, "n_tokens", "n_known", "logs", "steps"])

    scored = whole.mapInArrow(score, ", ".join(
        [*fields, "n_tokens bigint, n_known bigint, logs double, steps double"]))
    logs = F.col("logs") + float(np.log10(ends + ADDED))
    return scored.select(
        *kept, "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(base_weight))).alias("base_score"),
        (logs + F.col("steps")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a tenth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    found = score_texts(spark, docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
