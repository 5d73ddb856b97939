"""Resampling towards a target against plain Python, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import target_resampling

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target):
    s, t = (Counter(b for x in texts for b in features(x)[1]) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    out = []
    for key, text in docs:
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    order = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for i, r in enumerate(order[:25 * len(order) // 100]):
        r[4] = i + 1
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = ["the", "Of", "é漢", "x1", "Ab", "q" * 70, *(f"w{i}" for i in range(90))]
    made = [r.choice([" ", ", ", "\n"]).join(r.choices(words, k=r.randint(1, 60))) for _ in range(300)]
    return [*made, None, "", "--- !", "one", "a" * 50_000, "B c " * 20_000], [made[3], "w1 w2 w3 the", None, ""]


def test_scores_and_ranks_equal_plain_python(spark, texts, monkeypatch):
    monkeypatch.setattr(target_resampling, "PIVOTS", 2)
    docs = [*enumerate(texts[0]), (None, texts[0][5] + " once more" * 9)]
    rows = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(5)
    got = target_resampling.resampled(rows, spark.createDataFrame([(t,) for t in texts[1]], "text string"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.select(columns).collect()), key=repr) == expected(docs, texts[1])


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.range(400).select(F.lit(1).alias("doc_id"), F.repeat(F.lit("same words "), 12).alias("text"))
    got = target_resampling.resampled(docs, docs)
    assert sorted(r["rank"] for r in got.collect() if r["rank"]) == list(range(1, 101))
    assert target_resampling.resampled(docs.limit(0), docs.limit(0)).count() == 0
