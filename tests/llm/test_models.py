"""Language identification and language-model scores on held-out texts."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fareline.llm import classlm, langid
from fareline.llm.textblocks import WordHasher, utf8
from tests.llm.conftest import odd_rows

# Syllables of three languages made up for the test.
SYLLABLES = {"aa": "the an ing er on sh".split(), "bb": "sch ein ung ü ber ß".split(),
             "cc": "ция на про ст ый".split()}


def text_in(language: str, seed: int, words: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_languages_are_told_apart(spark, odd_docs, no_docs):
    rows = [(i, text_in(name, i, 5 + i), name) for i in range(90) for name in SYLLABLES]
    rows += [(500, None, "aa"), (501, "12 !?", "bb"), (502, "qxqx zzkq wwvj " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = langid.identify_languages(docs, F.col("doc_id") % 3 != 0).collect()
    held = [r for r in found if r.doc_id < 90 and r.doc_id % 3 == 0]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert not any(r.rejected for r in held) and all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: (r.lang_pred, r.rejected) for r in found if r.doc_id >= 500}
    assert odd[500] == odd[501] == ("und", True) and odd[502][1]
    assert langid.identify_languages(odd_docs).count() == len(odd_rows())
    kept = langid.keep_known_languages(odd_docs)
    assert kept.columns == odd_docs.columns
    assert all(any(c.isalpha() for c in r.text) for r in kept.collect())
    assert langid.identify_languages(no_docs).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in langid.identify_languages(unlabelled).collect()} == {"und"}
    lettered = {r.doc_id for r in unlabelled.collect() if any(map(str.isalpha, r.text or ""))}
    assert {r.doc_id for r in langid.keep_known_languages(unlabelled).collect()} == lettered


def test_prediction_does_not_depend_on_neighbours():
    models = langid.train(list(SYLLABLES), [[text_in(n, i, 50) for i in range(30)] for n in SYLLABLES])
    texts = [text_in(n, 99, 3) for n in SYLLABLES] + ["", "é", None, text_in("aa", 7, 900)]
    together = models.predict(pa.array(texts))["entropy"]
    alone = [models.predict(pa.array([t], pa.string()))["entropy"][0] for t in texts]
    assert np.allclose(together, alone)


def test_next_symbol_chances_sum_to_one():
    models = langid.train(["aa"], [[text_in("aa", i, 50) for i in range(30)]])
    context = [ord(c) for c in "ther"]
    every = np.array([[*context, symbol] for symbol in range(1 << langid.SYMBOL_BITS)], np.uint16)
    chances = [2.0 ** models.bits(row)[0, 0] for row in every]
    assert abs(sum(chances) - 1) < 0.01


def tokens(text: str | None) -> list:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low) + [None]


def test_scores_beat_word_counts_on_held_out_texts(spark, odd_docs, no_docs):
    rows = [(i * 3 + k, text_in(name, i, 200)) for i in range(40) for k, name in enumerate(SYLLABLES)]
    rows += [(900, None), (900, None), (None, "the The THE unheard"), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    training = F.coalesce(F.col("doc_id") % 10 != 0, F.lit(True))
    counts = collections.Counter(t for i, text in rows if i is None or i % 10 for t in tokens(text))
    total = sum(counts.values())
    weight = total + 0.1 * (len(counts) + 1)
    expected = [(i, len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                 round(sum(math.log10((counts[w] + 0.1) / weight) for w in tokens(t)), 6)) for i, t in rows]
    found = classlm.score_texts(spark, docs, training).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                   for r in found), key=repr) == sorted(expected, key=repr)
    held = [r for r in found if r.doc_id and r.doc_id < 900 and r.doc_id % 10 == 0]
    assert all(r.score > r.base_score for r in held)
    assert classlm.score_texts(spark, odd_docs, F.lit(True)).count() == len(odd_rows())
    assert classlm.score_texts(spark, no_docs, F.lit(True)).count() == 0
    assert classlm.score_texts(spark, docs, F.lit(False)).where("n_known = 0").count() == len(rows)


def test_rare_words_of_equal_ending_have_their_own_classes(spark):
    rng = random.Random(6)
    common = {side: [f"{side}{i}" for i in range(900)] for side in "ab"}

    def line(side: str, rare: str) -> str:
        return " ".join([*rng.choices(common[side], k=12), rare, *rng.choices(common[side], k=12)])

    rows = [(1, line(side, f"{side}{i % 100}xing")) for side in "ab" for i in range(400)]
    for i in range(100):  # the same text with a rare word of its own side and of the other one
        text = line("a", "?")
        rows += [(10 + 10 * i, text.replace("?", f"a{i}xing")), (15 + 10 * i, text.replace("?", f"b{i}xing"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in classlm.score_texts(spark, docs, F.col("doc_id") == 1).collect()}
    pairs = [(found[10 + 10 * i], found[15 + 10 * i]) for i in range(100)]
    assert all(abs(own.base_score - other.base_score) < 1e-6 for own, other in pairs)
    assert sum(own.score > other.score + 0.5 for own, other in pairs) >= 90


def test_exchange_separates_languages():
    rng = np.random.default_rng(2)
    pairs = np.zeros((41, 41))
    for side in (0, 20):  # items of one half never follow those of the other
        pairs[side:side + 20, side:side + 20] = rng.integers(1, 9, (20, 20))
    pairs[40, :40] = pairs[:40, 40] = 1
    chosen = classlm.cluster(pairs, classes=3)
    assert len(set(chosen[:20])) == len(set(chosen[20:40])) == 1 and len(set(chosen)) == 3


def test_word_keys_do_not_depend_on_place():
    texts = pa.array(["one Two", None, "", "  two\tone\n", "x" * 100 + " one", "one", "eno"])
    words = WordHasher()(*utf8(texts))
    assert words.first.tolist() == [0, 2, 2, 2, 4, 6, 7, 8]
    one, two = words.keys[0], words.keys[1]
    assert words.keys[[2, 3, 5, 6]].tolist() == [two, one, one, one] and words.keys[7] != one
    assert WordHasher()(*utf8(texts.slice(3, 1))).keys.tolist() == [two, one]


def test_language_sample_is_bounded_and_skips_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(langid, "SAMPLE_DOCS", 100)
    rows = spark.range(3000).selectExpr("id AS doc_id", "'en' AS lang", "concat('text ', id) AS text")
    hot = spark.range(2000).selectExpr("7L AS doc_id", "'de' AS lang", "'ein Satz' AS text")
    languages, texts = langid.training_sample(rows.unionByName(hot), F.lit(True))
    assert languages == ["de", "en"]
    assert texts[0] == ["ein Satz"]
    assert len(texts[1]) == len(set(texts[1])) == 100
    assert langid.training_sample(rows.limit(0), F.lit(True)) == ([], [])


def test_word_tables_are_as_long_as_the_texts_need():
    hasher = WordHasher()
    short = hasher(*utf8(pa.array(["one two", None, "Two"])))
    assert len(hasher.powers) < 100 and len(hasher.inverses) < 100
    longer = hasher(*utf8(pa.array(["one two", None, "Two", "three " * 500])))
    assert longer.keys[:3].tolist() == short.keys.tolist()
    assert short.keys[1] == short.keys[2] != short.keys[0]
    assert len(set(longer.keys[3:].tolist())) == 1 and len(hasher.powers) < 10_000
