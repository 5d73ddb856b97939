"""Ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def expected(docs, items, top=10):
    counts = [(k, Counter(terms(t))) for k, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item, text in set(items):
        scores = []
        for key, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        out += [(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:top])]
    return sorted(out, key=repr)


def test_ranks_equal_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    monkeypatch.setattr(ranked_search, "INDEX_ENTRIES", 400)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 600)
    r = random.Random(6)
    words = ["the", "Of", "é漢", "x1", *(f"w{i}" for i in range(60))]
    text = lambda n: r.choice([" ", ", ", "\n"]).join(r.choices(words, [60 // (i + 1) + 1 for i in range(len(words))], k=n))
    texts = [text(r.randint(1, 50)) for _ in range(300)] + [None, "", "?!", "the", "w5 " * 9000, *["copy of w7 w8"] * 30]
    docs = [*enumerate(texts), (None, texts[2]), (7, texts[2]), (7, texts[2])]
    items = [(i, text(n)) for i, n in enumerate((1, 3, 8, 20, 60, 100))]
    items += [(6, None), (7, "unheard"), (8, "copy w7 w8"), (8, "copy w7 w8"), (None, "THE of, w9"), (9, "")]
    got = ranked_search.best_documents(
        spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, rank int").repartition(4),
        spark.createDataFrame([(k, t, 0) for k, t in items], "item_id int, text string, doc_id int"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
