"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from fareline.llm import exact, simhash
from fareline.llm.components import connected_components
from tests.llm.conftest import odd_rows, sentence


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_copies_equal_brute_force(spark, odd_docs, no_docs):
    groups: dict[str, list] = {}
    for row in odd_rows():
        groups.setdefault(plain(row[1]), []).append((-len(row[1] or ""), row[0] is None, row[0]))
    expected = []
    for text, members in groups.items():
        first = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        expected += [(m[2], first, len(members), m[2] == first,
                      hashlib.sha256(text.encode()).digest()) for m in members]
    found = exact.mark_duplicates(spark, odd_docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found),
                  key=repr) == sorted(expected, key=repr)
    assert exact.mark_duplicates(spark, no_docs).count() == 0


def test_one_document_of_each_text_stays_whole(spark, odd_docs):
    kept = exact.drop_duplicates(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [plain(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({plain(r[1]) for r in odd_rows()})


def test_repeats_of_history_go_and_the_rest_is_grouped(spark):
    history = spark.createDataFrame([(1, "old text"), (2, "oldtext")], "doc_id bigint, text string")
    docs = spark.createDataFrame([(5, "old  text"), (6, "new"), (7, "new "), (8, "other")],
                                 "doc_id bigint, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.historical, r.kept)
             for r in exact.mark_duplicates(spark, docs, history).collect()}
    assert found == {5: (1, 2, True, False), 6: (7, 2, False, False), 7: (7, 2, False, True),
                     8: (8, 1, False, True)}


def test_hash_is_minimal_perfect_and_rejects_others():
    make = lambda prefix, n: np.frombuffer(b"".join(
        hashlib.sha256(f"{prefix}{i}".encode()).digest() for i in range(n)), np.uint8).reshape(-1, 32)
    inside, outside = make("a", 5000), make("b", 5000)
    levels = exact.build_levels(inside)
    slots = exact.find_slots(levels, inside)
    assert sorted(slots.tolist()) == list(range(5000))
    stored = inside[np.argsort(slots)]
    found = exact.find_slots(levels, outside)
    assert found.max() < 5000
    assert not ((found >= 0) & (stored[found] == outside).all(axis=1)).any()


def brute_fingerprint(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: list[int], radius: int) -> list[int]:
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(prints))]


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rows = odd_rows()
    prints = [brute_fingerprint(r[1]) for r in rows]
    roots = brute_components(prints, simhash.RADIUS)
    name = {root: min((r[0] for r, own in zip(rows, roots) if own == root and r[0] is not None),
                      default=None) for root in roots}
    found = simhash.near_duplicates(spark, odd_docs).collect()
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found), key=repr) == sorted(
        ((r[0], simhash.signed(p), name[root]) for r, p, root in zip(rows, prints, roots)), key=repr)
    assert simhash.near_duplicates(spark, no_docs).count() == 0
    kept = simhash.drop_near_duplicates(spark, odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(roots))


@pytest.mark.parametrize("large", [2, 5, 4096])
def test_links_connect_what_brute_force_connects(spark, large):
    """Chains and clouds of fingerprints, with large buckets linked through midpoints or not."""
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(0, 2**63, 40)}
    for center in list(prints)[:6]:
        for _ in range(25):
            flips = rng.choice(64, rng.integers(1, 9), replace=False)
            prints.add(center ^ sum(1 << int(b) for b in flips))
    prints = sorted(prints, key=simhash.signed)
    roots = brute_components(prints, 4)
    table = spark.createDataFrame([(simhash.signed(p),) for p in prints], "fingerprint bigint")
    links = simhash.near_links(spark, table, 4, large)
    assert links.where("bit_count(a ^ b) > 4").count() == 0
    found = {r.node: r.root for r in connected_components(spark, links).collect()}
    own = [found.get(simhash.signed(p), simhash.signed(p)) for p in prints]
    assert own == [simhash.signed(prints[root]) for root in roots]


def test_near_copies_without_id_go(spark):
    words = sentence(5, 400).split()
    near = " ".join([*words[:-1], "other"])
    prints = [simhash.fingerprint(t.encode()) for t in (" ".join(words), near)]
    assert 0 < (prints[0] ^ prints[1]).bit_count() <= 4
    docs = spark.createDataFrame([(None, " ".join(words)), (None, near), (None, sentence(10, 400))],
                                 "doc_id bigint, text string")
    assert simhash.drop_near_duplicates(spark, docs).count() == 2


def test_every_close_pair_agrees_under_some_mask():
    masks = simhash.covering_masks(4)
    rng = np.random.default_rng(5)
    for _ in range(3000):
        flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not mask & flips for mask in masks)
    assert all(24 <= mask.bit_count() <= 40 for mask in masks)


def test_buckets_may_run_over_batches():
    rows = np.array([[0, k, 100 * k + i] for k in range(30) for i in range(1 + k % 9)], np.int64)
    whole = simhash.BucketLinker(64, 6)
    expected = whole.take(rows) + whole.take(rows[:0], last=True)
    cut = simhash.BucketLinker(64, 6)
    found = [x for i in range(0, len(rows), 4) for x in cut.take(rows[i:i + 4])]
    found += cut.take(rows[:0], last=True)
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(spark, edges).collect()}
    assert found == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_fingerprint_of_text_without_words_is_zero():
    assert simhash.fingerprint(b" \n") == 0 == simhash.fingerprint(b"")
    text = sentence(9, 300)
    assert simhash.fingerprint(text.encode()) == brute_fingerprint(text)
