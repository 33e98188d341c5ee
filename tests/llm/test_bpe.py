"""Byte-level BPE against the tiktoken library on the same ranks."""

import hashlib
import os
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import bpe


@pytest.fixture(scope="module")
def rank_file():
    return bpe.read_rank_file()


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("same ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe._ranks(rank_file),
                             special_tokens={})


@pytest.fixture(scope="module")
def encoder(rank_file):
    return bpe.Encoder(bpe._ranks(rank_file))


# made-up texts with odd white space, long runs, special-token look-alikes and several scripts
ODD = ["", " ", "  ", "a", " a  b   c\n\n d \t\n", "\n\n\nx", "x   ", "don't you'll 'S", "<|endoftext|> <|x|>",
       "naïve Straße 北京 ١٢٣ 🙂🙂", "a b c  d", "a\x1cb\x1f c\x85d᠎e", "1234567890" * 30, "ab" * 3000,
       "é" * 700, "\u0000\u0001", "word " * 2000, "!" * 900 + "?", "x\r\n y"]


def test_matches_library_on_odd_texts(encoder, library):
    assert encoder.encode(ODD).to_pylist() == [library.encode_ordinary(text) for text in ODD]


def test_matches_library_on_every_character(encoder, library):
    points = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}{c}b {c}" for c in points[i:i + 64]) for i in range(0, len(points), 64)]
    wrong = [i for i, ids in enumerate(encoder.encode(texts).to_pylist()) if ids != library.encode_ordinary(texts[i])]
    assert wrong == []


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab 's\n\t.9é  \x1c"), max_size=40))
def test_matches_library_on_mixed_white_space(encoder, library, text):
    assert encoder.encode([text]).to_pylist() == [library.encode_ordinary(text)]


def test_long_pieces_merge_alike(rank_file):
    ranks = bpe._ranks(rank_file)
    piece = b"thethingandthere" * 15
    assert bpe._merge_long(piece, ranks) == bpe.merge(piece, ranks)


def test_round_trip_and_digests(spark, rank_file, library):
    rows = [(i, text) for i, text in enumerate(ODD)] + [(99, None), (0, "")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, ids int")
    decoded = bpe.decode(bpe.encode(docs, rank_file), rank_file)
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in decoded.collect()) == \
        sorted((i, t or "") for i, t in rows)
    for row in bpe.digests(decoded).where("doc_id not in (0, 99)").collect():
        ids = library.encode_ordinary(ODD[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(ODD[row.doc_id].encode()).hexdigest()
    assert bpe.digests(bpe.decode(bpe.encode(docs.limit(0), rank_file), rank_file)).count() == 0
