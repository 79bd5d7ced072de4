"""Importance resampling against a plain calculation, and its effect on a mixture."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from fareline.llm import resample
from tests.llm.conftest import odd_rows


def features_by_hand(text: str | None, shortest: int, longest: int, buckets: int):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in range(shortest, longest + 1)
            for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % buckets for run in runs]


def by_hand(docs, target, shortest, longest, buckets, percent, least_words, seed):
    found = [(i, *features_by_hand(text, shortest, longest, buckets)) for i, text in docs]
    s = Counter(b for row in found for b in row[2])
    t = Counter(b for text in target for b in features_by_hand(text, shortest, longest, buckets)[1])
    top = lambda b: (t[b] + 1) * (s.total() + buckets)
    gain = lambda b: math.floor(1000 * math.log(top(b) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, n, features in found:
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, n, len(features), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((row for row in rows if row[1] >= least_words), key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("shortest, longest", [(1, 1), (1, 3), (2, 2)])
def test_equals_a_plain_calculation(spark, shortest, longest):
    rng = random.Random(5)
    words = ["ab", "ABC", "x1", "ü", "Ünd", "don't", "--", "a_b", "漢字", "q\n", "\t"] + list("defghij")
    docs = [(i, rng.choice([" ", ", ", "  "]).join(rng.choices(words, k=rng.randint(0, 50))))
            for i in range(300)]
    target = [" ".join(rng.choices(words[:5], k=30)) for _ in range(20)]
    got = resample.resample(
        spark, spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4),
        spark.createDataFrame([(text,) for text in target], "text string"), percent=25,
        shortest=shortest, longest=longest, buckets=50, least_words=10, seed=3)
    assert sorted(map(tuple, got.collect())) == by_hand(
        docs, target, shortest, longest, 50, 25, 10, 3)


def test_draws_the_texts_that_resemble_the_target(spark):
    rng = random.Random(1)
    wanted, others = ([f"{kind}{i}" for i in range(200)] for kind in "wo")
    docs = [(i, " ".join(rng.choices(wanted if i % 10 == 0 else others, k=40))) for i in range(1000)]
    target = spark.createDataFrame([(" ".join(rng.choices(wanted, k=40)),) for _ in range(500)], "text string")
    drawn = resample.resample(spark, spark.createDataFrame(docs, "doc_id bigint, text string"),
                              target, percent=5).where("rank is not null").collect()
    assert sorted(row.rank for row in drawn) == list(range(1, 51))
    # The weights make a tenth of the texts about 900 times as likely as the others,
    # so about one draw in 70 falls on another text.
    assert sum(row.doc_id % 10 == 0 for row in drawn) >= 45


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    rows = resample.resample(spark, odd_docs, odd_docs, percent=100).collect()
    assert len(rows) == len(odd_rows())
    able = [row for row in rows if row.n_words >= 20]
    assert sorted(row.rank for row in able) == list(range(1, len(able) + 1))
    assert all(row.weight == 0 and row.rank is None for row in rows if not row.n_features)
    assert resample.resample(spark, no_docs, odd_docs).collect() == []
    assert resample.resample(spark, odd_docs, no_docs).count() == len(odd_rows())


def test_query_columns(spark, small_dir):
    from fareline.sources.tables import read_table
    read = lambda name, *columns: [tuple(r) for r in read_table(spark, small_dir, name).select(*columns).collect()]
    expected = by_hand(read("documents", "doc_id", "text"), [t for t, in read("benchmark", "text")],
                       1, 1, 10_000, 10, 20, 2024)
    got = resample.documents_like_benchmark(spark, small_dir).collect()
    assert sorted(map(tuple, got)) == [(row[0], *row[2:]) for row in expected]
