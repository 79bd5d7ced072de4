"""Token alignment against a plain reading of both tokenizers' bytes."""

from __future__ import annotations

import os
import random
from base64 import b64decode
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fareline.llm import alignment
from tests.llm.conftest import odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]
A_PATH, B_PATH = (os.path.join(FOLDER, name) for name in
                  (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER))


@lru_cache
def libraries():
    a = Tokenizer.from_file(A_PATH)
    a.encode_special_tokens = True
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as lines:
        tokens = {int(rank): b64decode(token) for token, rank in map(bytes.split, lines)}
    return a, sentencepiece.SentencePieceProcessor(model_file=B_PATH), tokens


def groups_by_hand(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Whole texts through the libraries, cut where both tokenizers end a token."""
    a, b, a_tokens = libraries()
    plain = (" " + (text or "")).encode()
    if not text or "▁" in text:
        return []
    found = a.encode(" " + text, add_special_tokens=False)
    a_bytes = [a_tokens[i] for i in found.ids]
    b_ids = b.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
    assert b"".join(a_bytes) == b"".join(b_bytes) == plain
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    cuts = sorted(set(a_ends) & set(b_ends))
    out = [([], []) for _ in cuts]
    for side, ids, places in ((0, found.ids, a_ends), (1, b_ids, b_ends)):
        for i, end in zip(ids, places):
            out[bisect_left(cuts, end)][side].append(i)
    return out


def by_hand(rows: list[tuple]) -> list[tuple]:
    aligned = [(i, groups_by_hand(text)) for i, text in rows]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in aligned]
    docs = Counter(pair for found in links for pair in found)
    best: dict[int, int] = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    out = []
    for (i, groups), found in zip(aligned, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                    found.total(), sum(n for pair, n in found.items() if docs[pair] == best[pair[0]]),
                    sum(docs[pair] * n for pair, n in found.items()),
                    sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(out, key=repr)


def found(spark, docs, most: int) -> list[tuple]:
    from pyspark.sql import functions as F
    rated = alignment.rate_links(spark, alignment.align_tokenizers(docs, A_PATH, B_PATH),
                                 alignment.piece_count(B_PATH), most)
    return sorted((tuple(r) for r in rated.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).collect()), key=repr)


def texts() -> list[str]:
    rng = random.Random(2)
    parts = ["the", "don't", "internationalisation", "x9", "1234567", "...", "a\nb", "\t", "", "", " ",
             "naïve", "漢字かな", "\U0001F600\U0001F601", "<|endoftext|>", "<s>", "<0x41>", "q\r\n", "é",
             " ", "　", "\0", "\x1c", "zzzzzzzzzz", "-----", "  ", "Ａ"]
    made = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(300)]
    return made + ["▁", "a ▁b", "a▁ b", " ", "\n", "a ", "ab" * 3000]


# All pairs held by the tasks, some of them, and none.
@pytest.mark.parametrize("most", [1 << 20, 60, 0])
def test_equals_the_libraries_on_whole_texts(spark, most):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert found(spark, docs, most) == by_hand(rows)


def test_segments_are_forgotten_and_learnt_again(monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_SEGMENTS", 5)
    aligner = alignment.SegmentAligner(A_PATH, B_PATH)
    for text in texts():
        _, groups, *_ = aligner.align([text])
        assert groups == [";".join("|".join(",".join(map(str, side)) for side in group)
                                   for group in groups_by_hand(text))]


def test_a_long_run_costs_few_pairs():
    stats, _, pairs, _ = alignment.load_aligner(A_PATH, B_PATH).align(["x" * 200_000])
    assert stats[0][3] >= stats[0][0] and len(pairs[0]) < 8000


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    assert found(spark, odd_docs, 100) == by_hand([row[:2] for row in odd_rows()])
    assert found(spark, no_docs, 100) == []


def test_query_columns(spark, small_dir):
    from fareline.sources.tables import read_table
    rows = [tuple(r) for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, alignment.document_alignments(spark, small_dir).collect())) == sorted(by_hand(rows))
