"""BPE codec and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareline.llm import bpe, tokenfiles
from tests.llm.conftest import odd_rows


@pytest.fixture(scope="module")
def codec():
    return bpe.load_codec(bpe.rank_path())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks,
                             special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("ab '\n\t 　.1s"), st.characters(
    exclude_categories=["Cs"])), max_size=60))
def test_ids_equal_the_library(codec, library, text):
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_rank_queue_pops_by_rank_then_position():
    queue = bpe.RankQueue(70_000)
    entries = [(300, 5), (2, 9), (300, 1), (65_000, 0), (2, 3), (255, 7)]
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert not queue.top


def test_cache_forgets_but_stays_right():
    made = []
    recent = bpe.Recent(lambda key: made.append(key) or key * 2, size=3)
    assert [recent[key] for key in "abcdabcdee"] == [key * 2 for key in "abcdabcdee"]
    assert len(recent) + len(recent.older) <= 6


def test_documents_are_encoded_and_decoded(odd_docs, no_docs, library):
    found = bpe.encode_and_decode(odd_docs, bpe.rank_path()).collect()
    expected = [(r[0], np.array(library.encode_ordinary(r[1] or ""), "<u4").tobytes(),
                 (r[1] or "").encode()) for r in odd_rows()]
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found), key=repr) == sorted(
        expected, key=repr)
    assert bpe.encode_and_decode(no_docs, bpe.rank_path()).count() == 0


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.TOKENIZER_FILE)


END = struct.pack("<I", tokenfiles.END_ID)


def library_ids(text: str | None) -> bytes:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, tokenfiles.END_ID], "<u4").tobytes()


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    monkeypatch.setattr(tokenfiles, "KNOWN_WORDS", 12)
    encoder, asked = tokenfiles.WordEncoder(tokenizer_path()), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    texts = ["Été été, été!! (été) ÉTÉ?!", None, "", " \t", "été. été"]
    assert [ids + END for ids in encoder.encode(pa.array(texts))] == [library_ids(text) for text in texts]
    assert sum(text.split().count("été") for text in asked) == 1
    # Made up for the test: marks, digits, contractions and signs before the punctuation.
    odd = ["it's. dogs' rock'n'roll!", "x²! 5. a\u0301. e\u0301a, \u2026. \u2026", "한국어? ǆ. İ. ß; ﬁ. \u0958. \ufb1d!",
           "<|endoftext|>. a<|endoftext|>", "x\u00a0y; \x85. \x1c. a.b.c. ...", "\U0002ebf0. \U0002ebf0", "was été,"]
    for _ in range(3):  # words are forgotten and learned again in between
        for part in (odd, odd[::-1], texts):
            column = pa.array(["left out", *part]).slice(1)
            assert [ids + END for ids in encoder.encode(column)] == [library_ids(text) for text in part]


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_out):
    files = tokenfiles.write_token_files(spark, odd_docs, tokenizer_path(), f"{tmp_out}/a")
    found = sorted(tokenfiles.read_token_files(files).collect(), key=lambda r: r.start)
    assert sorted(((r.doc_id, bytes(r.ids)) for r in found), key=repr) == sorted(
        ((r[0], library_ids(r[1])) for r in odd_rows()), key=repr)
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]]).tolist()[:-1]
    some = tokenfiles.read_token_files(files, lambda doc_id: doc_id == 9).collect()
    assert [bytes(r.ids) for r in some] == [bytes(r.ids) for r in found if r.doc_id == 9]
    none = tokenfiles.write_token_files(spark, no_docs, tokenizer_path(), f"{tmp_out}/b")
    assert tokenfiles.read_token_files(none).count() == 0


def test_reader_opens_only_the_frames_it_needs_and_checks_them(tmp_out):
    path = f"{tmp_out}/one.zst"
    docs = [(i, struct.pack("<3I", i, i + 1, i + 2) * i) for i in range(50)]
    with open(path, "wb") as out:
        writer = tokenfiles.TokenFileWriter(out, frame_bytes=500)
        for doc in docs:
            writer.add(*doc)
        writer.close()
    with open(path, "rb") as source:
        reader = tokenfiles.TokenFileReader(source)
        assert [(i, reader.ids(k)) for k, i in enumerate(reader.doc_ids)] == docs
        spot = reader.offsets[3] + 12
    data = bytearray(open(path, "rb").read())
    data[spot] ^= 255
    with open(path, "wb") as out:
        out.write(data)
    with open(path, "rb") as source:
        reader = tokenfiles.TokenFileReader(source)
        assert reader.ids(1) == docs[1][1]  # in an undamaged frame
        with pytest.raises(Exception):
            [reader.ids(k) for k in range(50)]


def test_frames_are_plain_zstandard(tmp_out):
    import zstandard
    with open(f"{tmp_out}/two.zst", "wb") as out:
        writer = tokenfiles.TokenFileWriter(out)
        writer.add(1, b"abcd")
        writer.close()
    with open(f"{tmp_out}/two.zst", "rb") as source:
        plain = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read()
    assert plain[:4] == b"abcd" and zlib.crc32(plain[:4])
