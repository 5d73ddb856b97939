"""Cross-entropy difference: how much more a text resembles a target than the background.

Two n-gram models of the same form are counted over all documents, one over the
target documents and one over all of them. Their tokens are bytes, so both share
one vocabulary that no text leaves. The loss of every token under each model gives
a difference; its mean is the document's score, lower for texts like the target.

Every n-gram has its own exact counts in a stored table that grows with the corpus.
No task holds that table. It is dealt in parts by the four bytes before the last one, so
that a part has all counts from which the losses of its longest n-grams follow. Documents
are scored in chunks: a chunk sends each part its distinct n-grams and gets their counts.
Only the longest n-grams are shuffled, in order and packed, not a row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import shared_folder, stored
from ledgerflow.llm.words import mix, text_groups

LENGTHS = (1, 2, 4, 5, 6, 7)
STEPS = ((1, 2), (4, 5), (6, 7))  # lengths of a context and of the n-gram that extends it
LONGEST = 7
DIGIT = 9  # bits of a byte in an n-gram's number; 0 is a place before the text
END = 257  # stands for the place after a text's last byte, so that each context is counted with what follows it
CHUNK_BYTES = 12 << 20
PARTS = 128  # of the table at least; larger collections have one for each CHUNK_BYTES
TRUST = 4.0  # how many observations of a context weigh as much as the shorter context's estimate


def longest_grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For every byte the last LONGEST bytes of its text up to it, as a number; text i is data[at[i]:at[i + 1]]."""
    digits = data.astype(np.int64) + 1
    grams = digits.copy()
    into = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    for k in range(1, min(LONGEST, len(data))):
        grams[k:] += np.where(into[k:] >= k, digits[:-k], 0) << DIGIT * k
    return grams


def shortened(grams: np.ndarray, length: int) -> np.ndarray:
    """The last `length` bytes of each n-gram; the top digit, larger than any byte's, tells lengths apart."""
    if length == LONGEST:
        return grams
    return grams & (1 << DIGIT * length) - 1 | 300 + length << DIGIT * (LONGEST - 1)


def summed(grams: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct n-grams in order, with the sums of their counts."""
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))[:len(grams)])
    return grams[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)


def turned(grams: np.ndarray) -> np.ndarray:
    """Longest n-grams with the four bytes before the last one in front, which brings those of one part together."""
    return (grams >> DIGIT & (1 << 4 * DIGIT) - 1) << 3 * DIGIT | grams >> 5 * DIGIT << DIGIT | grams & (1 << DIGIT) - 1


def turned_back(keys: np.ndarray) -> np.ndarray:
    return (keys >> DIGIT & (1 << 2 * DIGIT) - 1) << 5 * DIGIT | keys >> 3 * DIGIT << DIGIT | keys & (1 << DIGIT) - 1


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed by place of their bytes, since most of the upper ones are equal."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def dealt(parts: int, grams: np.ndarray, *counts: np.ndarray) -> Iterator[dict]:
    """Distinct longest n-grams with their counts as one packed row for each part of the table."""
    keys = turned(grams)
    if np.any(keys[1:] < keys[:-1]):
        order = np.argsort(keys)
        keys, counts = keys[order], [c[order] for c in counts]
    part = (mix((keys >> 3 * DIGIT).astype(np.uint64)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    part, keys = part[order].astype(np.int64), keys[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        yield {"part": int(part[a]), "n": b - a, "grams": packed(np.diff(keys[a:b], prepend=0)),
               **{f"count{i}": packed(c[order[a:b]].astype(np.int64)) for i, c in enumerate(counts)}}


def grams_of(row: dict) -> np.ndarray:
    return turned_back(np.cumsum(unpacked(row["grams"], row["n"])))


def tally(groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct longest n-grams of groups of texts, with their occurrences in all texts and in targets.

    A group is its bytes, offsets, and whether each text is a target. N-grams are sorted in
    place, as numbers whose last bit tells targets: one for each byte and a few for each distinct n-gram.
    """
    marked = np.empty(sum(len(data) + np.count_nonzero(np.diff(at)) for data, at, _ in groups), np.uint64)
    end = 0
    for data, at, own in groups:
        grams, n = longest_grams(data, at), np.diff(at)
        last = (grams[at[1:][n > 0] - 1] & (1 << DIGIT * (LONGEST - 1)) - 1) << DIGIT | END
        for some, target in ((grams, np.repeat(own, n)), (last, own[n > 0])):
            marked[end:end + len(some)] = turned(some).view(np.uint64) << np.uint64(1) | target.astype(np.uint64)
            end += len(some)
    marked.sort()
    first = np.flatnonzero(np.concatenate(([True], marked[1:] != marked[:-1]))[:len(marked)])
    times = np.diff(first, append=len(marked)).astype(np.int32)
    marked = marked[first]
    targets = times * (marked & np.uint64(1)).astype(np.int32)
    keys = (marked >> np.uint64(1)).view(np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    return turned_back(keys[first]), *(np.add.reduceat(c, first, dtype=np.int32) if len(first) else c for c in (times, targets))


def count(docs: DataFrame, text: str, target: str, parts: int) -> DataFrame:
    """(part, gram, n_all, n_target): occurrences of each n-gram of four and more bytes; `target` is a boolean column."""
    fields = pa.schema([("part", pa.int64()), ("n", pa.int64()), ("grams", pa.binary()), ("count0", pa.binary()), ("count1", pa.binary())])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            if found:
                yield pa.RecordBatch.from_pylist([*dealt(parts, *tally(found))], fields)

        for batch in batches:
            chosen = np.array(batch.column(1).fill_null(False).to_pylist(), bool)
            for row, data, at in text_groups(batch.column(0)):
                found.append((data, at, chosen[row:row + len(at) - 1]))
                size += len(data)
                if size >= CHUNK_BYTES:
                    yield from rows()
                    found, size = [], 0
        yield from rows()

    def whole(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        grams, *counts = summed(*map(np.concatenate, zip(*[
            (grams_of(r), unpacked(r["count0"], r["n"]), unpacked(r["count1"], r["n"])) for r in rows.to_pylist()], strict=True)))
        before, inside = grams >> DIGIT, grams & (1 << DIGIT) - 1 != END
        out = []
        for length in LENGTHS[2:]:
            # Contexts are counted by all that follows them.
            of, which = (grams, inside) if length in (5, LONGEST) else (before, before > 0)
            out.append(summed(shortened(of[which], length), *(c[which] for c in counts)))
        grams, n_all, n_target = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"part": np.full(len(grams), part), "gram": grams, "n_all": n_all, "n_target": n_target})

    rows = docs.select(text, target).mapInArrow(partial, "part bigint, n bigint, grams binary, count0 binary, count1 binary")
    return rows.groupBy("part").applyInArrow(whole, "part bigint, gram bigint, n_all bigint, n_target bigint")


def of_length(length: int) -> Column:
    return F.shiftright("gram", DIGIT * (LONGEST - 1)) == 300 + length


def fit(docs: DataFrame, text: str = "text", target: str = "target") -> str:
    """Count both models over all of `docs` and store them as a table, one row an n-gram; returns its path."""
    path = shared_folder(docs.sparkSession, "ngrams")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(PARTS, size // CHUNK_BYTES)
    store = lambda rows: rows.withColumn("parts", F.lit(parts).cast("long")).write.mode("append").option("compression", "zstd").parquet(path)
    store(count(docs, text, target, parts))
    # N-grams of one and two bytes are few and belong to no part.
    ending = [F.col("gram").bitwiseAND((1 << DIGIT * n) - 1).bitwiseOR(F.lit(300 + n << DIGIT * (LONGEST - 1))) for n in LENGTHS[:2]]
    short = docs.sparkSession.read.parquet(path).filter(of_length(5)).select(F.explode(F.array(*ending)).alias("gram"), "n_all", "n_target")
    store(short.groupBy("gram").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).select(
        F.lit(None).cast("long").alias("part"), "gram", "n_all", "n_target"))
    return path


def distinct(grams: np.ndarray) -> np.ndarray:
    """The distinct n-grams in order."""
    grams = np.sort(grams)
    return grams[np.concatenate(([True], grams[1:] != grams[:-1]))[:len(grams)]]


def times(grams: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """By step, context or extended n-gram, model and longest n-gram: the counts from four bytes on; counts[model] belong to the sorted n-grams `known`."""

    def of(wanted: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.zeros((2, len(wanted)), np.int64)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, counts[:, at], 0)

    before = grams >> DIGIT
    return np.stack([np.stack((np.where(before > 0, of(shortened(before, context)), 0), of(shortened(grams, gram)))) for context, gram in STEPS[1:]])


def losses(grams: np.ndarray, longer: np.ndarray, singles: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Bits of the last byte of each longest n-gram, by model and n-gram, from its `times` and the counts of all single bytes and pairs."""
    every = singles.sum(axis=1, keepdims=True)
    last, before = grams & (1 << DIGIT) - 1, grams >> DIGIT & (1 << DIGIT) - 1
    p = (singles[:, last] + TRUST / 256) / (every + TRUST)
    for seen, both in ((np.where(before > 0, singles[:, before], 0), pairs[:, grams & (1 << 2 * DIGIT) - 1]), *longer):
        p = (np.minimum(both, seen) + TRUST * p) / (seen + TRUST)
    return -np.log2(p)


def in_chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(chunk, key, text), stored: neighbouring documents of about CHUNK_BYTES share a chunk."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.random.default_rng()
        chunk, size = names.integers(1 << 62), 0
        for batch in batches:
            for row, data, at in text_groups(batch.column(1)):
                part = batch.slice(row, len(at) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), chunk)), *part.columns], ["chunk", "key", "text"])
                size += len(data)
                if size >= CHUNK_BYTES:
                    chunk, size = names.integers(1 << 62), 0

    kinds = [docs.schema[c].dataType.simpleString() for c in (key, text)]
    return stored(docs.select(key, text).mapInArrow(deal, "chunk bigint, key {}, text {}".format(*kinds)), "chunks")


def entropy_difference(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, n_tokens, target_bits and background_bits per token, and score, their difference.

    `path` is a fitted pair of models. A text without bytes has null bits and score.
    """
    table = docs.sparkSession.read.parquet(path)
    parts = table.agg(F.max("parts")).first()[0] or PARTS
    short = table.filter("part is null").select("gram", "n_all", "n_target").toArrow()
    singles, pairs = np.zeros((2, 1 << DIGIT)), np.zeros((2, 1 << 2 * DIGIT))
    gram, *counts = (short[c].to_numpy() for c in short.column_names)
    for into, length in ((singles, 1), (pairs, 2)):
        own = gram >> DIGIT * (LONGEST - 1) == 300 + length
        into[:, gram[own] & into.shape[1] - 1] = [n[own] for n in counts]
    chunks = in_chunks(docs, key, text)
    wanted_fields = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("n", pa.int64()), ("grams", pa.binary())])

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, []

        def rows() -> Iterator[pa.RecordBatch]:
            if found:
                yield pa.RecordBatch.from_pylist([{"chunk": now, **row} for row in dealt(parts, turned_back(distinct(np.concatenate(found))))], wanted_fields)

        for batch in batches:
            names = batch.column(0).to_pylist()
            cuts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
            for a, b in zip(cuts, [*cuts[1:], len(names)], strict=True):
                if names[a] != now:
                    yield from rows()
                    now, found = names[a], []
                found += [distinct(turned(longest_grams(data, at))) for _, data, at in text_groups(batch.column(1).slice(a, b - a))]
        yield from rows()

    def answered(model: pa.Table, asked: pa.Table) -> pa.Table:
        known, *counts = (model[c].to_numpy() for c in ("gram", "n_all", "n_target"))
        order = np.argsort(known)
        known, counts = known[order], np.stack(counts)[:, order]
        return asked.select(["chunk", "n", "grams"]).append_column(
            "times", pa.array([packed(times(grams_of(row), known, counts).ravel()) for row in asked.to_pylist()], pa.binary()))

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        ends = np.cumsum([0, *found["n"].to_pylist()])
        known, bits = np.empty(ends[-1], np.int64), np.empty((2, ends[-1]))
        for batch in found.to_batches(max_chunksize=64):
            for r in batch.to_pylist():
                a, ends = ends[0], ends[1:]
                known[a:ends[0]] = grams_of(r)
                bits[:, a:ends[0]] = losses(known[a:ends[0]], unpacked(r["times"], 8 * r["n"]).reshape(2, 2, 2, -1), singles, pairs)
        order = np.argsort(known)
        known = known[order]
        out = []
        for batch in texts.select(["key", "text"]).to_batches():
            for row, data, at in text_groups(batch.column(1)):
                n = np.diff(at)
                own = pa.array(longest_grams(data, at)).dictionary_encode()
                wanted = own.dictionary.to_numpy()
                by_size = np.argsort(wanted)
                place = np.empty(len(wanted), np.int64)
                place[by_size] = order[np.searchsorted(known, wanted[by_size])]
                sums = np.zeros((2, len(data) + 1))
                np.cumsum(bits[:, place][:, own.indices.to_numpy()], axis=1, out=sums[:, 1:])
                background, target = ((s[at[1:]] - s[at[:-1]]) / np.maximum(n, 1) for s in sums)
                means = [pa.array(x, mask=n == 0) for x in (target, background, target - background)]
                out.append(pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(n)), pa.array(n), *means],
                                                      [key, "n_tokens", "target_bits", "background_bits", "score"]))
        return pa.Table.from_batches(out)

    kind = docs.schema[key].dataType.simpleString()
    # Two tasks may read parts of one chunk and want an n-gram twice; score takes either answer.
    asked = chunks.select("chunk", "text").mapInArrow(wanted, "chunk bigint, part bigint, n bigint, grams binary")
    model = table.filter("part is not null").select("part", "gram", "n_all", "n_target")
    found = model.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(answered, "chunk bigint, n bigint, grams binary, times binary")
    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        score, f"`{key}` {kind}, n_tokens bigint, target_bits double, background_bits double, score double")
