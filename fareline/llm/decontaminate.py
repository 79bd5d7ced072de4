"""Find benchmark passages in training texts, with words exchanged or not.

Spaced seeds are fixed masks over neighbouring words: the hash of a mask leaves
out some positions, so a passage still gives equal hashes where exchanged words
fall on those.  Hashes that training and benchmark texts share are joined, and
around each hit the two texts are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.rows import KEYS, drop_documents, with_row_keys
from fareline.llm.textblocks import WordHasher, mix, text_blocks, utf8
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

# 1: the word counts; 0: it may differ.
MASKS = ("11111", "1110011", "1101011", "1110010101", "10100110011")
# Compared side by side: this many words, or the whole item if it is shorter.
WINDOW = 13
# Shorter items are found where they occur word for word.
LEAST_WORDS = 8
SIMILARITY = 0.8
# All bytes that separate words: ASCII except letters and digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
FILTER_BITS = 24
CONTEXT = WINDOW + max(map(len, MASKS))
OWN_COLUMNS = ["item_id", "item_words", "word_at", "words", "seeds", "places", "seed", "item_at", "shift",
               "same_words"]


def seed_hashes(keys: np.ndarray, mask: str, number: int) -> np.ndarray:
    """Hash of the mask laid over the words from each position on."""
    size = len(keys) - len(mask) + 1
    out = np.full(max(size, 0), number + 1, np.uint64)
    for i, counts in enumerate(mask):
        if counts == "1" and size > 0:
            out = mix(out ^ keys[i:i + size])
    return out


def masks_of(sizes: Iterable[int]) -> dict[int, str]:
    """Masks by number for items of these sizes: the fixed ones, and one for each short size."""
    short = {len(MASKS) + size: "1" * size for size in sizes if size < LEAST_WORDS}
    return short if short and max(sizes) < LEAST_WORDS else dict(enumerate(MASKS)) | short


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """Word keys of every item that has words: ``item_id``, ``item_words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for block in text_blocks(batches):
            words = hasher(*utf8(block.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()),
                                             pa.array(words.keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column("item_id"), lists],
                                             ["item_id", "item_words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = benchmark.select("item_id", "text").mapInArrow(
        run, f"item_id {kind}, item_words array<bigint>")
    return found.where(F.size("item_words") > 0)


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """Every seed of every item, with its position: ``seed``, ``item_id``, ``item_at``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column("item_id"), batch.column("item_words")):
                keys = words.values.to_numpy().view(np.uint64)
                seeds = [seed_hashes(keys, mask, i) for i, mask in masks_of([len(keys)]).items()]
                places = np.concatenate([np.arange(len(s)) for s in seeds])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(seeds).view(np.int64)),
                     pa.array([item.as_py()] * len(places), item.type),
                     pa.array(places, pa.int32())], ["seed", "item_id", "item_at"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(run, f"seed bigint, item_id {kind}, item_at int")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds with two bits each, of one fixed size.

    The bits are gathered by Spark; 2**18 words at most come to the driver.
    """
    parts = F.explode(F.array(F.col("seed"), F.shiftrightunsigned("seed", 32)))
    bits = seeds.select(parts.alias("part")).select(
        F.col("part").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)


def in_filter(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    found = np.ones(len(seeds), bool)
    for part in (seeds, seeds >> np.uint64(32)):
        bit = part & np.uint64((1 << FILTER_BITS) - 1)
        found &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)) == 1
    return found


def candidate_passages(docs: DataFrame, table: np.ndarray, masks: dict[int, str]) -> DataFrame:
    """Stretches of the texts whose seeds the filter may hold, with some words around.

    Gives the columns other than the text, where the stretch starts, its word
    keys, and its seeds with their positions in the stretch.
    """
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for block in text_blocks(batches):
            words = hasher(*utf8(block.column("text")))
            places, seeds = [], []
            for i, mask in masks.items():
                hashes = seed_hashes(words.keys, mask, i)
                at = np.flatnonzero(in_filter(table, hashes))
                ends = words.first[np.searchsorted(words.first, at, "right")]
                at = at[at + len(mask) <= ends]  # a seed lies within one text
                places.append(at)
                seeds.append(hashes[at])
            at, seed = np.concatenate(places), np.concatenate(seeds)
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, seed = at[order], seed[order]
            text = np.searchsorted(words.first, at, "right") - 1
            new = np.flatnonzero((np.diff(at) > CONTEXT) | (np.diff(text) > 0)) + 1
            first, last = np.append(0, new), np.append(new, len(at))
            text = text[first]
            begin = np.maximum(at[first] - CONTEXT, words.first[text])
            end = np.minimum(at[last - 1] + CONTEXT, words.first[text + 1])
            yield pa.RecordBatch.from_arrays(
                [*[block.column(c).take(pa.array(text)) for c in kept],
                 pa.array(begin - words.first[text]),
                 pa.array([words.keys[i:j].view(np.int64) for i, j in zip(begin, end)],
                          pa.list_(pa.int64())),
                 pa.array([seed[i:j].view(np.int64) for i, j in zip(first, last)],
                          pa.list_(pa.int64())),
                 pa.array([(at[i:j] - b).astype(np.int32) for i, j, b in zip(first, last, begin)],
                          pa.list_(pa.int32()))],
                [*kept, "word_at", "words", "seeds", "places"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*kept, "text").mapInArrow(run, ", ".join(
        [*fields, "word_at bigint, words array<bigint>, seeds array<bigint>, places array<int>"]))


def overlap(words: str, item: str, shift: str) -> str:
    """SQL for the best window: most words that are equal side by side.

    Word ``i`` of the item stands beside word ``i + shift`` of the text.
    """
    same = (f"transform({item}, (w, i) -> if(i + {shift} >= 0 and i + {shift} < size({words}) "
            f"and {words}[i + {shift}] = w, 1, 0))")
    width = f"least({WINDOW}, size({item}))"
    sums = (f"transform(sequence(1, size({item}) - {width} + 1), "
            f"i -> aggregate(slice(same, i, {width}), 0, (a, x) -> a + x))")
    return f"array_max(transform(array({same}), same -> array_max({sums})))"


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A passage counts if ``WINDOW`` neighbouring words (or the whole item, if
    shorter) agree in at least ``SIMILARITY`` of the places; an item of fewer than
    ``LEAST_WORDS`` words counts where it occurs word for word.  Returns, for each
    document and item, the columns other than the text with ``item_id``,
    ``word_at`` (where the item would start in the text) and ``same_words`` of
    the best window; columns named in ``OWN_COLUMNS`` are replaced or left out.  Null and empty texts hold nothing; an empty benchmark
    finds nothing.
    """
    items = materialize(spark, benchmark_words(benchmark), "benchmark-words")
    seeds = materialize(spark, benchmark_seeds(items), "benchmark-seeds")
    # At most one row per short size, and one for all others.
    size = F.least(F.size("item_words"), F.lit(LEAST_WORDS))
    masks = masks_of([row[0] for row in items.select(size).distinct().collect()])
    found = with_row_keys(docs).drop(*OWN_COLUMNS)
    passages = materialize(spark, candidate_passages(found, seed_filter(seeds), masks), "passages")
    hits = passages.select(*KEYS, "word_at", F.inline(F.arrays_zip("seeds", "places")))
    pairs = hits.join(seeds, hits.seeds == seeds.seed).select(
        *KEYS, "word_at", "item_id", (F.col("places") - F.col("item_at")).alias("shift")).distinct()
    side = passages.dropDuplicates([*KEYS, "word_at"]).join(pairs, [*KEYS, "word_at"]).join(
        items, "item_id")
    width = F.least(F.lit(WINDOW), F.size("item_words"))
    best = side.withColumn("same_words", F.expr(overlap("words", "item_words", "shift"))).where(
        F.col("same_words") >= F.ceil(width * SIMILARITY))
    own = [c for c in docs.columns if c in passages.columns]
    return best.groupBy(*KEYS, "item_id").agg(
        F.max(F.struct("same_words", (F.col("word_at") + F.col("shift")).alias("word_at"),
                       *own)).alias("best")).select(
        *[F.col(f"best.{c}") for c in own], *KEYS, "item_id", "best.word_at", "best.same_words")


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return drop_documents(docs, find_contamination(spark, docs.select("doc_id", "text"), benchmark))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage."""
    found = find_contamination(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "word_at", "same_words")
