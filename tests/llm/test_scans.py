"""Secrets, licenses, benchmark passages and shards against brute force."""

from __future__ import annotations

import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import decontaminate, licenses, secrets, shards
from tests.llm.conftest import odd_rows, sentence

DOC = "doc_id bigint, text string"


def brute_secrets(text: str | None) -> list[tuple]:
    known = [("assign", re.compile(secrets.ASSIGNMENT, re.ASCII), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(known)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


# Credentials below are made up for the test.
SECRET_TEXTS = [
    "AKIA" + "Q7" * 8 + " then PassWord = 'hunter2hunter2' \U0001F600 token: abc, api-key: x",
    "api_key: token = abcdefgh secret=token=abcdefg passwd==abcdef", "0123456789abcdef" * 3 + "g",
    "é漢 secret : 0a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d", "token=" * 40, "AKIAAKIA" + "Z" * 9]


def test_known_forms_equal_brute_force(spark, odd_docs, no_docs):
    made_up = spark.createDataFrame(list(enumerate(SECRET_TEXTS)), DOC)
    for docs, texts in ((made_up, SECRET_TEXTS), (odd_docs, [r[1] for r in odd_rows()])):
        found = secrets.find_secrets(spark, docs).collect()
        spans = [[(s.start, s.order, s.end, s.kind) for s in r.secrets if s.kind != "random"] for r in found]
        assert sorted(spans) == sorted(map(brute_secrets, texts))
    assert secrets.find_secrets(spark, no_docs).count() == 0


def test_random_tokens_are_told_from_words(spark):
    rng = random.Random(4)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(alphabet, k=48)) for _ in range(60)]  # made up for the test
    words = ["the", "station", "there", "another", "nation", "letter", "seen", "on", "hereafter"]
    plain = ["".join(rng.choices(words, k=9)) for _ in range(60)] + ["ab" * 20, "=" * 40, "-" * 50, "a" * 44]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(keys + plain)], DOC)
    hits = {r.doc_id for r in secrets.find_secrets(spark, docs).collect()
            if any(s.kind == "random" and s.start == 4 for s in r.secrets)}
    assert len(hits & set(range(60))) >= 54 and len(hits - set(range(60))) <= 1


def test_few_random_keys_are_found_among_many_words(spark):
    rng = random.Random(5)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choices(alphabet, k=36)) for _ in range(60)]  # made up for the test
    words = ["The", "Station", "There", "Another", "Nation", "Letter", "Seen", "On", "Hereafter"]
    plain = ["".join(rng.choices(words, k=9))[:36] for _ in range(3000)]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(keys + plain)], DOC)
    hits = {r.doc_id for r in secrets.find_secrets(spark, docs).collect() if r.secrets}
    assert len(hits & set(range(60))) >= 50 and len(hits - set(range(60))) <= 3


def test_normal_tail_keeps_its_digits(spark):
    values = [-12.0, -6.0, -4.3, -1.0, -0.01, 0.0, 0.5, 3.0]
    found = spark.createDataFrame([(z,) for z in values], "z double").select(
        "z", secrets.normal_tail(F.col("z")).alias("chance")).collect()
    assert all(r.chance == pytest.approx(math.erfc(-r.z / math.sqrt(2)) / 2, rel=1e-6) for r in found)


def brute_containment(text: str, notice: str) -> float:
    def shingles(value):
        words = [w for w in re.split("[^a-z0-9]+", value.lower()) if w]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    wanted = shingles(notice)
    return len(wanted & shingles(text)) / len(wanted)


def test_licenses_equal_brute_force(spark, odd_docs, no_docs):
    texts = [f"{sentence(i, 30 * i)}\n{notice.upper() if i % 2 else notice} {sentence(i + 50, 90)}"
             for i, (_, notice) in enumerate(licenses.NOTICES)]
    texts += ["license of the mit", "", None, licenses.NOTICES[4][1].replace("copy", "move"),
              " ".join(n for _, n in licenses.NOTICES)]
    expected = {(i, name) for i, text in enumerate(texts) for name, notice in licenses.NOTICES
                if brute_containment(text or "", notice) >= 0.8}
    found = licenses.find_licenses(spark, spark.createDataFrame(list(enumerate(texts)), DOC)).collect()
    assert {(r.doc_id, r.license) for r in found} == expected and len(found) == len(expected)
    assert licenses.find_licenses(spark, odd_docs).count() == 0
    assert licenses.find_licenses(spark, no_docs).count() == 0


def test_every_pair_of_notices_is_found_in_one_text(spark):
    texts = [f"{first}. {sentence(3, 9)} {second}" for _, first in licenses.NOTICES for _, second in licenses.NOTICES]
    expected = {(i, name) for i, text in enumerate(texts) for name, notice in licenses.NOTICES
                if brute_containment(text, notice) >= 0.8}
    found = licenses.find_licenses(spark, spark.createDataFrame(list(enumerate(texts)), DOC)).collect()
    assert {(r.doc_id, r.license) for r in found} == expected and len(found) == len(expected)


def test_long_notice_is_found_in_pieces(spark):
    notice = sentence(77, 400)
    docs = spark.createDataFrame([(1, sentence(5, 100) + " " + notice), (2, notice[:len(notice) // 2])], DOC)
    found = licenses.find_licenses(spark, docs, [("Long", notice)]).collect()
    assert [(r.doc_id, r.containment) for r in found] == [(1, 1.0)]


def test_benchmark_passages_are_found_despite_exchanged_words(spark, odd_docs, no_docs):
    items = [(i, sentence(100 + i, 30)) for i in range(6)] + [(6, "too short"), (7, None), (None, sentence(9, 20))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    changed = items[1][1].split()
    changed[5::8] = ["other"] * len(changed[5::8])
    docs = [(0, f"{sentence(1, 500)} {items[0][1]} {sentence(2, 9)}"), (1, ", ".join(changed).upper()),
            (2, sentence(3, 2000)), (3, " ".join(items[2][1].split()[8:22])), (4, "too short"),
            (5, " ".join(items[3][1].split()[:7])), (6, None), (None, items[4][1]), (7, items[5][1]),
            (7, items[5][1]), (8, " ".join(reversed(items[0][1].split())))]
    table = spark.createDataFrame(docs, DOC)
    found = decontaminate.find_contamination(spark, table, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=repr) == sorted(
        [(0, 0), (1, 1), (3, 2), (4, 6), (None, 4), (7, 5)], key=repr)
    assert next(r.word_at for r in found if r.doc_id == 0) == 500
    clean = decontaminate.drop_contaminated(spark, table, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 5, 6, 8]
    assert decontaminate.drop_contaminated(spark, odd_docs, benchmark).count() == len(odd_rows())
    assert decontaminate.find_contamination(spark, no_docs, benchmark).count() == 0
    assert decontaminate.find_contamination(spark, table, benchmark.limit(0)).count() == 0


def test_items_of_every_size_are_found_with_every_allowed_exchange(spark):
    items, docs = [], []
    for size in range(1, 14):
        words = [f"item{size}word{k}" for k in range(size)]
        items.append((size, " ".join(words)))
        # Short items count where they occur word for word, longer ones if 8 words of 10 agree.
        allowed = size - math.ceil(0.8 * size) if size >= decontaminate.LEAST_WORDS else 0
        for n in range(allowed + 2 if size > 2 else 1):
            for places in combinations(range(size), n):
                changed = ["other" if k in places else word for k, word in enumerate(words)]
                docs.append((len(docs), f"before {' '.join(changed)} after", size if n <= allowed else None))
    table = spark.createDataFrame(docs, "doc_id bigint, text string, shift bigint").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_contamination(spark, table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, size) for i, _, size in docs if size]


@pytest.mark.parametrize("count", [0, 5, 24, 1003])
def test_shards_are_exact_and_slots_gapless(spark, count):
    rows = spark.range(count).selectExpr("if(id % 50 = 0, null, id) id", "'x' shard", "7 slot")
    found = [(r.id, r.shard, r.slot) for r in shards.shard_rows(spark, rows).collect()]
    assert len(found) == count
    sizes = [sorted(slot for _, shard, slot in found if shard == k) for k in range(24)]
    assert all(own == list(range(len(own))) for own in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    again = [(r.id, r.shard, r.slot) for r in shards.shard_rows(spark, rows.repartition(3)).collect()]
    assert sorted(found, key=repr) == sorted(again, key=repr)


def test_rows_are_dealt_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(shards, "PART_ROWS", 20)
    monkeypatch.setattr(shards, "MOST_BLOCKS", 5)
    found = shards.shard_rows(spark, spark.range(3001), 7).collect()
    assert sorted(r.id for r in found) == list(range(3001))
    assert sorted((r.shard, r.slot) for r in found) == [(k, i) for k in range(7) for i in range(428 + (k < 5))]
    # Neither shard nor slot follows the input's order.
    assert abs(np.corrcoef([r.id for r in found], [r.shard for r in found])[0, 1]) < 0.1
    assert abs(np.corrcoef([r.id for r in found], [r.slot for r in found])[0, 1]) < 0.1


def test_repeated_rows_are_all_dealt(spark, odd_docs):
    found = shards.shard_rows(spark, odd_docs, 4).collect()
    assert sorted((r.doc_id, r.text) for r in found if r.doc_id) == sorted(
        r[:2] for r in odd_rows() if r[0] and r[1] is not None) or len(found) == len(odd_rows())
    assert sorted((r.shard, r.slot) for r in found) == [(k, i) for k in range(4) for i in range(
        len(odd_rows()) // 4 + (k < len(odd_rows()) % 4))]


def test_whole_documents_reach_the_shards(spark, odd_docs, monkeypatch):
    dealt = []

    def deal(spark, rows, *more, own=shards.shard_rows):
        dealt.append(own(spark, rows, *more))
        return dealt[-1]

    monkeypatch.setattr(shards, "shard_rows", deal)
    monkeypatch.setattr(shards, "read_table", lambda *_: odd_docs)
    found = shards.document_shards(spark, "").collect()
    texts = {(r.shard, r.slot): (r.text or "").encode() for r in dealt[0].collect()}
    assert len(texts) == len(found) == len(odd_rows())
    assert all((r.size, r.text_crc32) == (len(texts[r.shard, r.slot]) + 8, zlib.crc32(texts[r.shard, r.slot]))
               for r in found)


def test_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    drawn = np.array([shards.draw_count(30, 70, 20, rng) for _ in range(20_000)])
    assert abs(drawn.mean() - 6) < 0.05 and abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.12
    blocks, room = [10**10, 3, 0, 10**9], [11 * 10**9 // 2, 11 * 10**9 // 2 + 3]
    matrix = np.array(shards.communication_matrix(blocks, room, 1))
    assert matrix.sum(axis=1).tolist() == blocks and matrix.sum(axis=0).tolist() == room
