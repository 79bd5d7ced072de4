"""Removal of repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

import pytest

from fareline.llm import repeats
from tests.llm.conftest import odd_rows


def by_hand(rows: list[tuple], window: int) -> list[tuple]:
    """Kept text of every row, from a table of the first id of each window."""
    split = [(i, (text or "").encode().split()) for i, text in rows]
    order = lambda i: float("inf") if i is None else i
    first: dict[tuple, float] = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, order(i)), order(i))
    out = []
    for i, words in split:
        gone = {at + k for at in range(len(words) - window + 1) for k in range(window)
                if first[tuple(words[at:at + window])] < order(i)}
        kept = [word for k, word in enumerate(words) if k not in gone]
        out.append((i, b" ".join(kept).decode(), len(words), len(gone)))
    return sorted(out, key=repr)


def found(docs, window: int) -> list[tuple]:
    return sorted((tuple(r) for r in repeats.remove_repeats(docs, window).collect()), key=repr)


@pytest.mark.parametrize("period", range(1, 32))
def test_covers_hold_every_shift(period):
    cover = repeats.difference_cover(period)
    for a in range(period):
        for b in range(period):
            assert any((a + s) % period in cover and (b + s) % period in cover for s in range(period))


@pytest.mark.parametrize("window", [1, 2, 5, 13, 70])
def test_equals_a_search_over_all_windows(spark, window):
    rng = random.Random(window)
    words = [f"w{i}" for i in range(300)] + ["é", "Aa", "aA"]
    passages = [rng.choices(words, k=rng.randint(window, 3 * window)) for _ in range(12)]
    rows = []
    for i in range(150):
        text = rng.choices(words, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            part = list(rng.choice(passages))
            at = rng.randint(0, len(text))
            text[at:at] = part[rng.randint(0, 2):]
        rows.append((rng.choice([i, i, i, 7, None]), rng.choice([" ", "\n", "  \t"]).join(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert found(docs, window) == by_hand(rows, window)


def test_a_passage_in_every_document_and_one_word_over_and_over(spark):
    shared = " ".join(f"s{k}" for k in range(40))
    rows = [(i, f"own{i} {shared} end{i}") for i in range(400)] + [
        (1000 + i, "same " * (20 + i % 50)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert found(docs, 13) == by_hand(rows, 13)


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    assert found(odd_docs, 13) == by_hand([row[:2] for row in odd_rows()], 13)
    assert found(no_docs, 13) == []


def test_query_columns(spark, small_dir):
    from hashlib import sha256

    from fareline.sources.tables import read_table
    rows = [tuple(r) for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()]
    expected = [(i, n, gone, sha256(text.encode()).hexdigest())
                for i, text, n, gone in by_hand(rows, repeats.WINDOW_WORDS)]
    got = repeats.documents_without_repeats(spark, small_dir).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert any(row.n_removed for row in got)
