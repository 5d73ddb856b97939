"""The best documents for each of many search texts, by reading lists of impacts from the top.

Each task indexes its own documents in memory: for every searched term the
documents that hold it, in order of how much the term adds to their score. For a
search text all its terms' lists are read side by side, from the greatest impact
down. What was read bounds a document's score from below; what its other lists
can still give bounds it from above. Reading goes on until every document whose
upper bound reaches the last place has its final score, so that neither members,
ties nor scores are left open. Only the best few of each task are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.shared import stored
from ledgerflow.llm.terms import term_spans
from ledgerflow.llm.words import text_groups, word_hashes

# Search texts are handled in blocks of about this size, so that what goes to every task is bounded.
BLOCK_BYTES = 4 << 20
# A task indexes documents until they hold so many searched terms, then searches them and starts anew.
INDEX_ENTRIES = 1 << 21
FIRST_READ = 256


def term_counts(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: first row, terms per text, and text, place in `vocabulary` and number of each term found.

    `vocabulary` holds 64-bit hashes of lower-cased terms in ascending order.
    """
    for row, data, at in text_groups(column):
        starts, ends, first = term_spans(data, at)
        hashes = word_hashes(data, starts, ends)
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        found = np.flatnonzero(vocabulary[place] == hashes)
        text = np.searchsorted(first, found, "right") - 1
        both, n = np.unique(text * len(vocabulary) + place[found], return_counts=True)
        yield row, np.diff(first), both // len(vocabulary), both % len(vocabulary), n


class ImpactIndex:
    """Documents of one task: for each term, who holds it, greatest impact first."""

    def __init__(self, keys: pa.Array, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.keys = keys
        # Equal scores go by key, nulls last.
        self.place = np.empty(len(keys), np.int64)
        self.place[pc.sort_indices(keys).to_numpy()] = np.arange(len(keys))

    def best(self, terms: list[tuple[int, int]], top: int, least: int) -> list[tuple[int, int]]:
        """(document, score) of the `top` best documents that score at least `least`, for terms with their weights."""
        lists = [(self.starts[t], self.starts[t + 1], w) for t, w in terms if w and self.starts[t] < self.starts[t + 1]]
        at = np.array([a for a, _, _ in lists], np.int64)
        low = np.zeros(len(self.keys), np.int64)
        seen = np.zeros((len(lists), len(self.keys)), bool)
        ahead = np.array([self.impact[a] * w for a, _, w in lists], np.int64)
        size, reading, rivals = FIRST_READ, range(len(lists)), None
        while len(reading):
            for i in reading:
                _, end, weight = lists[i]
                until = min(at[i] + size, end)
                docs = self.doc[at[i]:until]
                low[docs] += self.impact[at[i]:until] * weight
                seen[i, docs] = True
                at[i] = until
                ahead[i] = self.impact[until] * weight if until < end else 0
            size *= 4
            last = max(least, int(np.partition(low, -top)[-top]) if len(low) >= top else 0, 1)
            # A document in no list yet can reach the sum of all that lies ahead; once that is too little, rivals only get fewer.
            rivals = np.flatnonzero(low + ahead.sum() >= last)
            missing = ~seen[:, rivals]
            reach = low[rivals] + ahead @ missing
            rivals, missing = rivals[reach >= last], missing[:, reach >= last]
            reading = np.flatnonzero((ahead > 0) & missing.any(1))
        if rivals is None:
            return []
        chosen = rivals[np.lexsort((self.place[rivals], -low[rivals]))][:top]
        return list(zip(chosen.tolist(), low[chosen].tolist(), strict=True))


def _searches(texts: list[str | None]) -> tuple[np.ndarray, list[Counter]]:
    """The distinct terms of all search texts as sorted hashes, and how often each text holds which."""
    found = []
    for _, data, at in text_groups(pa.array(texts, pa.string())):
        starts, ends, first = term_spans(data, at)
        hashes = word_hashes(data, starts, ends)
        found += [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    vocabulary = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    return vocabulary, [Counter(np.searchsorted(vocabulary, h).tolist()) for h in found]


def _collection(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and how many documents hold each term of `vocabulary`."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, lengths, _, term, _ in term_counts(batch.column(0), vocabulary):
                n[:size] += np.bincount(term, minlength=size)
                n[size:] += (lengths > 0).sum(), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["term", "n"])

    n = np.zeros(size + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        n[row.term] = row.n
    return int(n[size]), int(n[size + 1]), n[:size]


def _search_block(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """search (place in `texts`), key and score of the best documents of every task."""
    vocabulary, searches = _searches(texts)
    if not len(vocabulary):
        return docs.limit(0).select(F.lit(0).alias("search"), "key", F.lit(0).cast("long").alias("score"))
    n_docs, n_terms, holding = _collection(docs, vocabulary)
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()]
    weighted = [[(t, n * weight[t]) for t, n in search.items()] for search in searches]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, bool, object]]] = [[] for _ in weighted]
        keys, parts, entries, n_keys = [], [], 0, 0

        def search_index() -> None:
            index = ImpactIndex(pa.concat_arrays(keys), *map(np.concatenate, zip(*parts, strict=True)), len(vocabulary))
            for i, terms in enumerate(weighted):
                least = -found[i][-1][0] if len(found[i]) == top else 1
                for doc, score in index.best(terms, top, least):
                    key = index.keys[doc].as_py()
                    found[i].append((-score, key is None, key))
                found[i] = sorted(found[i], key=lambda f: (f[0], f[1], 0 if f[1] else f[2]))[:top]

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for row, lengths, doc, term, n in term_counts(batch.column(1), vocabulary):
                # Documents longer than the average dampen their terms; whole numbers of any size, one a document.
                damping = np.array([25 + 75 * x * n_docs // max(n_terms, 1) for x in lengths.tolist()], np.int64)
                parts.append((doc + n_keys, term, 1_000_000_000 * n // (1000 * n + 8 * damping[doc])))
                keys.append(batch.column(0).slice(row, len(lengths)))
                n_keys, entries = n_keys + len(lengths), entries + len(doc)
                if entries >= INDEX_ENTRIES:
                    search_index()
                    keys, parts, entries, n_keys = [], [], 0, 0
        if keys:
            search_index()
        if kind is not None:
            rows = [(i, key, -score) for i, best in enumerate(found) for score, _, key in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], kind), pa.array([r[2] for r in rows], pa.int64())],
                ["search", "key", "score"])

    return docs.mapInArrow(search, f"search int, key {docs.schema['key'].dataType.simpleString()}, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """`item`, rank from 1, `key` and score of the `top` documents with the highest score above 0 for every item.

    Equal scores go by `key`, nulls last. Every row of `docs` is a document of its
    own; repeated rows of `items` are one item, and different texts under one item
    id are ranked each for itself. A null text has no terms and finds nothing.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    wanted = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for i in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()
        names = docs.sparkSession.createDataFrame([(n, r.item) for n, r in enumerate(rows)], f"search int, item {wanted.schema['item'].dataType.simpleString()}")
        best = _search_block(docs, [r.text for r in rows], top)
        rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("key")))
        best = best.withColumn("rank", rank).filter(F.col("rank") <= top).join(F.broadcast(names), "search")
        found.append(stored(best.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score"), "found"))
    return reduce(DataFrame.union, found)
