"""Small documents tables that hold the odd cases every operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "score string, fingerprint string, shard string, keep_id string, item_id string")


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
                    for _ in range(words))


def odd_rows() -> list[tuple]:
    """Rows with null ids and texts, repeats, blanks, one long text and other alphabets."""
    texts = [(1, sentence(1, 60)), (2, sentence(1, 60)), (3, sentence(1, 60).replace(" ", "\n ")),
             (4, None), (5, ""), (6, " \t\n "), (7, sentence(2, 40)), (7, sentence(2, 40)),
             (None, sentence(3, 30)), (None, sentence(3, 30)), (None, None), (8, "a"),
             (9, "Ünï 漢字 \U0001F600 don't 123 ¶ \0 x́"), (10, sentence(4, 20_000)),
             (11, "x" * 50_000), (12, "A" + sentence(1, 60)[1:].upper()), (None, sentence(1, 60))]
    return [(i, t, "aa", None if i == 3 else "src", None, "s", "f", "h", "k", "m") for i, t in texts]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
