"""Language identification with character n-gram language models.

One interpolated Kneser-Ney model per language is trained on a bounded sample
of labelled texts.  The models share sorted arrays of packed n-grams, one per
order, with a row of log probabilities that has a column per language; a single
binary search scores a character in every language at once.  A text gets the
language with the lowest cross-entropy per character; texts that fit none of
the models as well as held-back training texts do are rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.textblocks import sums_by_text, text_blocks
from fareline.sources.tables import read_table

ORDER = 5
SYMBOL_BITS = 12
MASK = (1 << SYMBOL_BITS) - 1
DISCOUNT = 0.75
UNKNOWN = "und"
# Bounds of the training sample, per language.
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 2_000_000
# Bits per character by which a text may fit worse than every held-back one.
# Unusual but clean texts exceed them by under one bit, gibberish by many.
MARGIN = 2.0
BLOCK = 1 << 20


def symbol_table() -> np.ndarray:
    """A symbol for each code point: letters by their lower case, all others 0.

    Letters of scripts beyond the first 4,095 code points share symbols.
    """
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(unicodedata.normalize("NFC", char.lower())[0])
            table[point] = low if 0 < low < MASK else 1 + low * 2654435761 % (MASK - 1)
    return table


def symbols(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts with runs of non-letters reduced to one 0.

    Each text follows ``ORDER - 1`` boundary symbols, so no context reaches
    into another text.  Also returns where each text's own symbols start and end.
    """
    pad = ORDER - 1
    filled = pc.fill_null(texts, "")
    sizes = pc.utf8_length(filled).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = ("\0" * pad).join(["", *filled.to_pylist(), ""])
    found = table[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    starts = np.cumsum(sizes + pad) - sizes
    keep = found != 0
    keep[1:] |= found[:-1] != 0
    edge = (starts[:, None] - np.arange(1, pad + 1)).ravel()
    tail = np.arange(len(found) - pad, len(found))
    found[edge] = found[tail] = MASK
    keep[edge] = keep[tail] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    return found[keep], np.stack([place[starts], place[starts + sizes]], axis=1)


def grams(found: np.ndarray, order: int) -> np.ndarray:
    """The packed n-gram that ends at each position from ``order - 1`` on."""
    out = np.zeros(len(found) - order + 1, np.uint64)
    for i in range(order):
        out = (out << np.uint64(SYMBOL_BITS)) | found[i:len(found) - order + 1 + i]
    return out


def locate(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each wanted key in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModels(NamedTuple):
    """Per order (from 1): sorted n-grams, log2 probabilities and back-off weights."""

    languages: list[str]
    table: np.ndarray
    keys: list[np.ndarray]
    scores: list[np.ndarray]
    weights: list[np.ndarray]
    base: np.ndarray
    limits: np.ndarray

    def bits(self, found: np.ndarray) -> np.ndarray:
        """Log2 probability in each language of every symbol after the first four."""
        top = grams(found, ORDER)
        out = np.zeros((len(top), len(self.languages)), np.float32)
        rest = np.arange(len(top))
        for order in range(ORDER, 0, -1):
            key = top[rest] & np.uint64((1 << SYMBOL_BITS * order) - 1)
            at, there = locate(self.keys[order - 1], key)
            out[rest[there]] += self.scores[order - 1][at[there]]
            rest, key = rest[~there], key[~there]
            if order > 1 and len(rest):
                at, there = locate(self.keys[order - 2], key >> np.uint64(SYMBOL_BITS))
                out[rest[there]] += self.weights[order - 2][at[there]]
        out[rest] += self.base
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per symbol of each text in each language, and its count of letters."""
        found, spans = symbols(texts, self.table)
        sums, pad = np.zeros((len(spans), len(self.languages))), ORDER - 1
        for begin in range(0, len(found) - pad, BLOCK):
            stop = min(begin + BLOCK, len(found) - pad)
            scored = self.bits(found[begin:stop + pad])
            cuts = np.clip(spans - pad, begin, stop) - begin
            # Boundary symbols between texts belong to no text.
            first = np.append(cuts.ravel(), stop - begin)
            sums += sums_by_text(scored, first)[::2]
        letters = np.concatenate([[0], np.cumsum((found != 0) & (found != MASK))])
        size = np.maximum(spans[:, 1] - spans[:, 0], 1)
        return -sums / size[:, None], letters[spans[:, 1]] - letters[spans[:, 0]]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Language, confidence (0 to 1) and rejection of each text."""
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        low = entropy[np.arange(len(best)), best]
        sure = np.minimum(letters, 50)[:, None]
        score = 1 / np.exp2(-np.minimum((entropy - low[:, None]) * sure, 1000)).sum(axis=1)
        named = letters > 0
        return {"lang_pred": np.where(named, np.array(self.languages, object)[best], UNKNOWN),
                "score": np.where(named, score, 0.0),
                "entropy": np.where(named, low, 0.0),
                "rejected": ~named | (low > self.limits[best] + slack(letters))}


def slack(letters: np.ndarray) -> np.ndarray:
    """Bits by which a short text's mean may exceed that of a long one."""
    return 8 / np.sqrt(np.maximum(letters, 1))


def train(languages: list[str], texts: list[list[str]]) -> LanguageModels:
    """Kneser-Ney models of the languages; every tenth text is held back to set limits."""
    table = symbol_table()
    found = [symbols(pa.array([t for i, t in enumerate(own) if i % 10] or own), table)[0]
             for own in texts]
    seen = [[np.unique(grams(f, n), return_counts=True) for n in range(1, ORDER + 1)]
            for f in found]
    keys, scores, weights = [], [], []
    base = np.full(len(languages), -float(SYMBOL_BITS), np.float32)
    lower = None
    for n in range(1, ORDER + 1):
        union = np.unique(np.concatenate([own[n - 1][0] for own in seen]))
        chance = np.zeros((len(union), len(languages)))
        context = union >> np.uint64(SYMBOL_BITS)
        for k, own in enumerate(seen):
            grams_n, counts = own[n - 1]
            if n < ORDER:  # how many different symbols stand before the n-gram
                grams_n, counts = np.unique(
                    own[n][0] & np.uint64((1 << SYMBOL_BITS * n) - 1), return_counts=True)
            count = np.zeros(len(union))
            count[np.searchsorted(union, grams_n)] = counts
            groups, group = np.unique(context, return_inverse=True)
            total = np.bincount(group, count, len(groups))
            kinds = np.bincount(group, count > 0, len(groups))
            spread = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if n == 1:
                below = np.full(len(union), 2.0 ** -SYMBOL_BITS)
                base[k] += np.log2(spread[0])
            else:
                at, there = locate(keys[-1], union & np.uint64((1 << SYMBOL_BITS * (n - 1)) - 1))
                below = np.where(there, lower[at, k], 2.0 ** -SYMBOL_BITS)
                at, there = locate(keys[-1], groups)
                weights[-1][at[there], k] = np.log2(spread[there])
            chance[:, k] = (np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[group]
                            + spread[group] * below)
        keys.append(union)
        scores.append(np.log2(chance).astype(np.float32))
        weights.append(np.zeros(chance.shape, np.float32))
        lower = chance
    models = LanguageModels(languages, table, keys, scores, weights, base,
                            np.full(len(languages), np.inf))
    for k, own in enumerate(texts):
        entropy, letters = models.entropies(pa.array(own[::10]))
        models.limits[k] = (entropy[:, k] - slack(letters)).max() + MARGIN
    return models


def training_sample(docs: DataFrame, usable: Column) -> tuple[list[str], list[list[str]]]:
    """Whole labelled texts, at most ``SAMPLE_DOCS`` and about ``SAMPLE_CHARS`` per language.

    Texts are picked by a hash of their id and content, so the sample covers
    all sources and is the same on every run.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", F.length("text").alias("size"), F.xxhash64("doc_id", "text").alias("pick"))
    # The lowest hashes hold the sample: about twice its size passes, however
    # many texts a language has, so ranking them is a small task.
    shares = {lang: min(1.0, 2 * SAMPLE_DOCS / texts) for lang, texts in labelled.groupBy(
        "lang").agg(F.approx_count_distinct("pick")).collect()}
    if not shares:
        return [], []
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    labelled = labelled.where(F.col("pick") / 2.0 ** 64 + 0.5 <= share).groupBy(
        "lang", "pick").agg(F.min("size").alias("size"))
    order = Window.partitionBy("lang").orderBy("pick")
    few = labelled.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= SAMPLE_DOCS)
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    picked = few.withColumn("before", F.coalesce(before, F.lit(0))).where(
        F.col("before") < SAMPLE_CHARS).select("pick")
    rows = (docs.where(usable & F.col("lang").isNotNull())
            .select("lang", "text", F.xxhash64("doc_id", "text").alias("pick"))
            .join(F.broadcast(picked.distinct()), "pick").dropDuplicates(["pick"])
            .orderBy("lang", "pick").select("lang", "text").toArrow().to_pydict())
    by_language: dict[str, list[str]] = {}
    for language, text in zip(rows["lang"], rows["text"]):
        by_language.setdefault(language, []).append(text)
    return list(by_language), list(by_language.values())


def identify_languages(docs: DataFrame, usable: Column | None = None,
                       keep_text: bool = False) -> DataFrame:
    """Predict the language of every text from the text alone.

    ``usable`` says which rows may serve for training (default: all); rows need
    a text and a ``lang`` for that.  Returns the input columns (with the text
    only if ``keep_text`` is set), less any that clash, with ``lang_pred``,
    ``score`` (confidence, 0 to 1), ``entropy`` (bits per character) and ``rejected``.  A text that is null
    or has no letter gets ``und``, score 0, and is rejected.  If no row can serve
    for training, every text gets ``und`` and score 0, but those with letters are
    not rejected.
    """
    languages, texts = training_sample(docs, F.lit(True) if usable is None else usable)
    models = train(languages, texts) if languages else None
    added = {"lang_pred": "string", "score": "double", "entropy": "double",
             "rejected": "boolean"}
    kept = [c for c in docs.columns if c not in added and (keep_text or c != "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            if models:
                found = models.predict(block.column("text"))
            else:
                n = block.num_rows
                blank = [not any(map(str.isalpha, t or "")) for t in block.column("text").to_pylist()]
                found = {"lang_pred": np.full(n, UNKNOWN, object), "score": np.zeros(n),
                         "entropy": np.zeros(n), "rejected": np.array(blank, bool)}
            yield pa.RecordBatch.from_arrays(
                [*[block.column(c) for c in kept], *[pa.array(found[c]) for c in added]],
                [*kept, *added])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(
        run, ", ".join(fields + [f"{c} {t}" for c, t in added.items()]))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose language is recognised."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("_others")
    judged = identify_languages(docs.select("doc_id", "lang", "text", others), keep_text=True)
    return judged.where(~F.col("rejected")).select(
        *[c if c == "text" else f"_others.{c}" for c in docs.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them never serve for training."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    found = identify_languages(docs.select("doc_id", "text", "lang"), fold != 2)
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "rejected")
