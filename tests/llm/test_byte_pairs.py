"""Byte pair encoding against the public implementation, on texts made up for the tests."""

import hashlib
import random

import pytest
import tiktoken

from ledgerflow.llm import byte_pairs

SIGNS = [" ", "  ", "a", "e", "n", "\n", "\t", "\r", "'", "s", "ll", "1", "é", "漢", "🙂", "\x1c", "\xa0", "aaaa", "the", "ing", "-", "İ", "е"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.vocabulary(byte_pairs.rank_file())


@pytest.fixture(scope="module")
def public(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PIECES.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_any_text_is_encoded_as_merging_would(vocabulary, public, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 10)
    monkeypatch.setattr(byte_pairs, "KNOWN_PIECES", 50)
    r, pieces = random.Random(2), byte_pairs.Pieces(vocabulary)
    for _ in range(5000):
        text = "".join(r.choice(SIGNS) for _ in range(r.randint(0, 40)))
        assert list(byte_pairs.encode(pieces, text)) == public.encode_ordinary(text)


def test_edits_encode_only_what_is_near(vocabulary):
    r = random.Random(3)
    for _ in range(500):
        prefixes = byte_pairs.Prefixes(vocabulary, bytes(r.choices(b"aaeinthx. ", k=r.randint(1, 200))))
        for _ in range(4):
            start = r.randint(0, len(prefixes.last))
            prefixes.replace(start, min(len(prefixes.last), start + r.randint(0, 6)), bytes(r.choices(b"aeinth", k=r.randint(0, 8))))
            assert prefixes.last == byte_pairs.Prefixes(vocabulary, prefixes.text.encode("latin-1")).last
    long = byte_pairs.Prefixes(vocabulary, b"then another thing " * 500)
    assert long.replace(20, 22, b"xy") <= 2 + 3 * vocabulary.longest


def test_documents_are_encoded_and_decoded(spark, public, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BATCH_TOKENS", 7)
    texts = [None, "", "same row", "same row", "x" * 3000, "Ab é漢 " * 500, " \n\n a"]
    rows = [(None if i == 4 else min(i, 3), t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    definition = byte_pairs.rank_file()
    got = byte_pairs.decoded(byte_pairs.encoded(docs, definition), definition).collect()
    want = [(row[0], public.encode_ordinary(row[1] or ""), (row[1] or "").encode()) for row in rows]
    order = lambda row: hashlib.sha256(repr((row[0], list(row[1]))).encode()).digest()
    assert sorted(((r.doc_id, r.ids, bytes(r.content)) for r in got), key=order) == sorted(want, key=order)
    assert byte_pairs.decoded(byte_pairs.encoded(docs.limit(0), definition), definition).count() == 0
