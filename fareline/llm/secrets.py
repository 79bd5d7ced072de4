"""Find secrets in texts: known forms, and tokens that look random.

Known forms are found by pattern.  Other long tokens go through a battery of
randomness tests in the alphabet that their characters suggest: a chi-squared
test of how evenly the characters occur, a runs test and a test of serial
correlation.  A token that all three let pass as random is reported if ordinary
words of its length would hardly look as even; the share of false reports is
controlled over the whole corpus, separately for each range of lengths.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.sources.store import materialize
from fareline.sources.tables import read_table

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
# Kind, pattern, group whose length counts, least length.
KNOWN_FORMS = [("assign", ASSIGNMENT, 2, 6),
               ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
               ("hex", "[0-9a-f]{24,}", 0, 24)]
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# The first alphabet that holds all of a token's characters is taken as its encoding.
ALPHABETS = [DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, LOWER.upper() + "234567",
             DIGITS + LOWER, DIGITS + LOWER.upper(), LOWER.upper() + LOWER + DIGITS + "+/",
             LOWER.upper() + LOWER + DIGITS + "-_", LOWER.upper() + LOWER + DIGITS + "+/-_"]
# Two letters of a text are equal with this chance, and 1.73 times as often as
# in an even mix of 26 letters.
TEXT_REPEATS, TEXT_EXCESS = 0.065, 1.73
LARGEST_Z = 3.3
FALSE_SHARE = 0.01
LENGTH_STEP, LENGTH_RANGES = 8, 16
BIN = 0.01
# Chebyshev fit of log(erfc(x) / t) + x * x in powers of t = 1 / (1 + x / 2).
ERFC = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398,
        1.48851587, -0.82215223, 0.17087277]


def match_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Where a pattern matches: array of (start, end, found), in code points, end exclusive.

    Matches whose ``group`` is shorter than ``least`` are dropped.  The text
    between matches gives their positions.
    """
    pieces, found, inner = (F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    kind = "array<struct<start:bigint,end:bigint,found:string,inner:string>>"
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(kind).alias("spans"))

    def step(done: Column, one: Column) -> Column:
        start = done["at"] + F.length(one["piece"])
        end = start + F.length(one["found"])
        span = F.struct(start.alias("start"), end.alias("end"), one["found"].alias("found"),
                        one["inner"].alias("inner"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    matches = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("piece"), found.alias("found"),
                           inner.alias("inner"))
    spans = F.aggregate(matches, begin, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.length(s["inner"]) >= least)).otherwise(
        F.array().cast(kind))


def normal_tail(z: Column) -> Column:
    """Chance that a standard normal value is at most ``z``, to seven digits however small it is."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + x / 2)
    half = t * F.exp(-x * x + reduce(lambda done, c: done * t + c, reversed(ERFC), F.lit(0.0))) / 2
    return F.when(z < 0, half).otherwise(1 - half)


def text_chance(token: Column) -> Column:
    """Chance that a token of ordinary text looks as even; 1 if it fails a randomness test."""
    characters = F.filter(F.split(token, ""), lambda c: c != "")
    n = F.length(token).cast("double")
    alphabet = F.coalesce(*[F.when(F.translate(token, own, "") == "", F.lit(own)) for own in ALPHABETS])
    size = F.length(alphabet).cast("double")

    def tests(given: Column) -> Column:
        n, size, places = given["n"], given["size"], given["places"]
        counts = F.transform(F.array_distinct(places),
                             lambda p: F.size(F.filter(places, lambda q: q == p)).cast("double"))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        uneven = total(F.transform(counts, lambda c: c * c)) * size / n - n
        even_z = (uneven - (size - 1)) / F.sqrt(2 * (size - 1))
        # Runs of characters in the same half of the alphabet.
        high = F.transform(places, lambda p: (p >= size / 2).cast("double"))
        ones = total(high)
        changes = total(F.zip_with(F.slice(high, 2, F.size(high)), F.slice(high, 1, F.size(high) - 1),
                                   lambda a, b: F.abs(a - b)))
        mean = 2 * ones * (n - ones) / n
        runs_z = F.when(mean > 1, (changes - mean) / F.sqrt(mean * (mean - 1) / (n - 1))).otherwise(99.0)
        center = total(places) / n
        variance = total(F.transform(places, lambda p: (p - center) * (p - center)))
        serial = total(F.zip_with(F.slice(places, 2, F.size(places)), F.slice(places, 1, F.size(places) - 1),
                                  lambda a, b: (a - center) * (b - center)))
        serial_z = F.when(variance > 0, F.sqrt(n) * serial / variance).otherwise(99.0)
        random = (even_z <= LARGEST_Z) & (F.abs(runs_z) <= LARGEST_Z) & (F.abs(serial_z) <= LARGEST_Z)
        excess = F.greatest(size * TEXT_REPEATS, F.lit(TEXT_EXCESS))
        text_z = (uneven - (size - 1) - (excess - 1) * (n - 1)) / (F.sqrt(2 * (size - 1)) * F.sqrt(excess))
        return F.when(random, normal_tail(text_z)).otherwise(1.0)

    given = F.struct(n.alias("n"), size.alias("size"), F.transform(
        characters, lambda c: F.instr(alphabet, c).cast("double") - 1).alias("places"))
    return F.element_at(F.transform(F.array(given), tests), 1)


def false_discovery_limits(found: DataFrame) -> list[float]:
    """Largest chance to report, for each range of lengths (Benjamini and Hochberg).

    ``found`` has ``range`` and ``chance``.  Chances are counted in bins of a
    hundredth of a power of ten, so the ranking is over a bounded table.
    """
    bins = found.select("range", F.least(F.floor(-F.log10("chance") / BIN), F.lit(3000)).alias("bin")).groupBy(
        "range", "bin").count()
    by_range = Window.partitionBy("range")
    ranked = bins.select("range", F.pow(F.lit(10.0), -F.col("bin") * BIN).alias("chance"),
                         F.sum("count").over(by_range).alias("all"),
                         F.sum("count").over(by_range.orderBy(F.desc("bin"))).alias("rank"))
    limits = ranked.where(F.col("chance") * F.col("all") <= FALSE_SHARE * F.col("rank")).groupBy(
        "range").agg(F.max("chance")).collect()
    return [dict(limits).get(i, -1.0) for i in range(LENGTH_RANGES)]


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Secrets of every text, as ``secrets``: an array of (start, order, end, kind, found).

    Kinds are ``assign``, ``access`` and ``hex`` for the known forms, and
    ``random`` for tokens that pass the tests and overlap none of those.
    Positions are in code points, the end exclusive; the array is sorted by
    start.  Null texts count as empty; every input row gives one row, with its
    columns other than the text.
    """
    kept = [c for c in docs.columns if c not in ("text", "secrets")]
    text = F.coalesce("text", F.lit(""))

    def of_kind(spans: Column, kind: str, order: int) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["found"].alias("found")))

    known = F.concat(*[of_kind(match_spans(text, pattern, group, least), kind, order)
                       for order, (kind, pattern, group, least) in enumerate(KNOWN_FORMS)])
    length = lambda s: F.least(F.floor((s["end"] - s["start"]) / LENGTH_STEP), F.lit(LENGTH_RANGES - 1))
    others = F.transform(
        F.filter("tokens", lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))),
        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["found"].alias("found"),
                           length(t).cast("int").alias("range"), text_chance(t["found"]).alias("chance")))
    stored = materialize(spark, docs.select(*kept, known.alias("known"),
                                            match_spans(text, TOKEN, 0, 20).alias("tokens")).select(
        *kept, "known", others.alias("others")), "secret-candidates")
    limits = F.lit(false_discovery_limits(stored.select(F.inline("others"))))
    random = F.filter("others", lambda t: t["chance"] <= F.element_at(limits, t["range"] + 1))
    return stored.select(*kept, F.array_sort(F.concat(
        "known", of_kind(random, "random", len(KNOWN_FORMS)))).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and where all secrets lie."""
    found = find_secrets(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
