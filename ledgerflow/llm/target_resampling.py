"""Draw the documents that look most like a target collection, at random but in proportion.

Runs of words are hashed into a fixed number of buckets. How much more often the
target holds a bucket than the documents is its gain; a document's weight is its
mean gain, and random noise added to the weight turns taking the highest scores
into drawing without replacement in proportion to it.

The lowest score drawn is found by a distributed quickselect: a few random keys
split the rows that are still open, exact counts below, at and above them tell in
which part the wanted key lies, and only that part stays open. So only the
documents drawn are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.shared import stored
from ledgerflow.llm.terms import term_spans
from ledgerflow.llm.words import LOWER, text_groups

PIVOTS = 16
# Longer words are checksummed one by one.
SHORT_WORD = 40

# How the checksum's state changes with a byte, for each value of its lowest eight bits.
_STEP = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def _after(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 states, each carried on over its span of `data`."""
    sizes, out = ends - starts, state.copy()
    order = np.argsort(np.minimum(sizes, SHORT_WORD + 1).astype(np.uint8), kind="stable")[::-1]
    long = int((sizes > SHORT_WORD).sum())
    for i in order[:long]:
        out[i] = zlib.crc32(data[starts[i]:ends[i]], int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    order = order[long:]
    now, first = state[order], starts[order]
    left = len(order) - np.cumsum(np.bincount(sizes[order], minlength=1))
    for k, n in enumerate(left[left > 0].tolist()):
        now[:n] = _STEP[(now[:n] ^ data[first[:n] + k]) & 255] ^ (now[:n] >> 8)
    out[order] = now
    return out


def feature_hashes(data: np.ndarray, at: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC-32 of all runs of 1, 2, ... `size` words joined by one space, with the text of each run."""
    data = LOWER[data]
    starts, ends, first = term_spans(data, at)
    text, runs = np.repeat(np.arange(len(at) - 1), np.diff(first)), np.arange(len(starts))
    state = np.full(len(runs), 0xFFFFFFFF, np.uint32)
    for n in range(size):
        if n:
            longer = runs + n < first[text[runs] + 1]
            runs, state = runs[longer], state[longer]
            state = _STEP[(state ^ 32) & 255] ^ (state >> 8)
        state = _after(state, data, starts[runs + n], ends[runs + n])
        yield ~state, text[runs]


def bucket_counts(texts: DataFrame, text: str, size: int, buckets: int) -> np.ndarray:
    """How many runs of 1 to `size` words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, at in text_groups(batch.column(0)):
                for hashes, _ in feature_hashes(data, at, size):
                    found += np.bincount(hashes % buckets, minlength=buckets)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], ["bucket", "n"])

    counted = texts.select(F.col(text)).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more often the target holds each bucket, rounded down; each bucket counts once more."""
    s, t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def weighted(docs: DataFrame, gain: np.ndarray, size: int, key: str, text: str) -> DataFrame:
    """`key`, n_words, n_features and weight of every row; a text without words weighs 0."""
    rows = docs.select(F.col(key), F.col(text))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in text_groups(batch.column(1)):
                n = len(at) - 1
                total, features, words = np.zeros(n), np.zeros(n, np.int64), None
                for hashes, owner in feature_hashes(data, at, size):
                    # Sums of whole numbers this small are exact in doubles.
                    total += np.bincount(owner, gain[hashes % len(gain)], n)
                    features += np.bincount(owner, minlength=n)
                    words = features.copy() if words is None else words
                weight = total.astype(np.int64) // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(words), pa.array(features), pa.array(weight)],
                    [key, "n_words", "n_features", "weight"])

    return rows.mapInArrow(work, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def smallest(rows: DataFrame, order: Column, n: int) -> Column:
    """The condition that holds for the `n` rows of least `order`, a struct that differs between any two rows.

    `n` is at least 1 and at most the number of rows.
    """
    rows = rows.select(order.alias("k"))
    kind = rows.schema["k"].dataType
    value = lambda r: F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in kind])
    wanted, after, until, turn = n, None, None, 0
    while True:
        left, turn = rows, turn + 1
        if after is not None:
            left = left.filter(F.col("k") > value(after))
        if until is not None:
            left = left.filter(F.col("k") < value(until))
        pivots = [r.k for r in left.orderBy(F.xxhash64("k", F.lit(turn))).limit(PIVOTS).orderBy("k").collect()]
        counts = left.agg(F.array(*[F.count_if(F.col("k") < value(p)) for p in pivots]),
                          F.array(*[F.count_if(F.col("k") == value(p)) for p in pivots])).first()
        settled = 0
        for pivot, less, equal in zip(pivots, *counts, strict=True):
            if wanted <= less:
                until = pivot
                break
            if wanted <= less + equal:
                return order <= value(pivot)
            after, settled = pivot, less + equal
        wanted -= settled


def ranked(rows: DataFrame, order: Column) -> DataFrame:
    """`rows` with their rank from 1 by `order`, sorted in ranges over all tasks."""
    place, within = F.col("_place"), (1 << 33) - 1
    ordered = rows.withColumn("_order", order)
    placed = stored(ordered.repartitionByRange("_order").sortWithinPartitions("_order").drop("_order")
                    .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright(place, 33).alias("_part")
    # One row a task.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        "rank", F.col("_start") + place.bitwiseAND(within) + 1).drop("_part", "_start", "_place")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, size: int = 2,
              buckets: int = 10_000, seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words by their likeness to the texts of `target`.

    Returns for every row `key`, n_words, n_features, weight, score and rank, which
    is null for rows not drawn. Equal scores go by `key`, nulls last, and then by the
    place in an intermediate table, so repeated rows are drawn one by one. Rows
    without a key share their random noise. A null text has no words.
    """
    gain = gains(bucket_counts(docs, text, size, buckets), bucket_counts(target, text, size, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + F.lit(0.5)) / F.lit(4294967296.0))))
    scored = stored(weighted(docs, gain, size, key, text).withColumns(
        {"score": F.col("weight") + noise, "_row": F.monotonically_increasing_id()}), "scores")
    order = F.struct((-F.col("score")).alias("score"), F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("_row").alias("row"))
    open_rows = scored.filter(F.col("n_words") >= least_words)
    n = open_rows.count() * percent // 100
    drawn = (F.col("n_words") >= least_words) & smallest(open_rows, order, n) if n else F.lit(False)
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked(scored.filter(drawn), order).unionByName(rest).drop("_row")
