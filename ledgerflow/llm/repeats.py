"""Remove byte strings of 200 bytes that occur more than once in a collection.

Every window of 200 bytes is assigned to an anchor: the stretch of GRAM bytes in it
with the smallest hash. Equal windows have equal anchors at the same distance, so
only texts around anchors that occur twice can hold repeats. These pieces are laid
out with their anchors in one column, and each task sorts its pieces column by
column from the right: every round inserts one symbol per piece before its suffix,
which makes the round's block of the collection's Burrows-Wheeler transform, and
updates the common prefixes of neighbours. Suffixes of different columns never
compare, so a round reads and writes its block only. Columns and marks lie in
temporary files, read and written in order; memory holds one round.

A window is repeated when its suffix shares 200 bytes with a neighbour.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.shared import stored
from ledgerflow.llm.words import _BASE, _BYTE, _INVERSE, _power, mix, text_groups

SIZE = 200
GRAM = 48
REACH = SIZE - GRAM + 1  # places of an anchor within a window
COLUMNS = REACH - 1 + SIZE
SLICE = 1 << 23
PLACE_BITS = np.uint64(24)


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: text, first start, number of starts, distance to the anchor, its hash.

    Starts are counted from the beginning of `data`, in which text i is data[at[i]:at[i + 1]].
    """
    found = [_anchors(data[s:s + SLICE + SIZE - 1], s, at) for s in range(0, max(len(data), 1), SLICE)]
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _anchors(data: np.ndarray, base: int, at: np.ndarray) -> tuple[np.ndarray, ...]:
    n = len(data) - SIZE + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[GRAM:] - sums[:-GRAM]) * _power(_INVERSE, len(data))[:len(data) - GRAM + 1])
    low = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < REACH:
        step = min(span, REACH - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    place = (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    text = np.searchsorted(at, np.arange(base, base + n), "right") - 1 if len(at) > 2 else np.zeros(n, np.int64)
    whole = np.arange(base + SIZE, base + SIZE + n) <= at[text + 1]
    change = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))))
    length = np.diff(np.concatenate((change, [n])))
    keep = whole[change]
    first, length = change[keep], length[keep]
    return text[first], first + base, length, place[first] - first, hashes[place[first]]


def mark_repeats(blocks: Iterator[np.ndarray], starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Which window starts of each piece are repeated, as rows of REACH flags, block by block.

    A block holds pieces as rows of COLUMNS bytes; piece i fills the columns from
    starts[i] to ends[i].
    """
    m = len(starts)
    with tempfile.TemporaryFile() as symbols, tempfile.TemporaryFile() as marks:
        sizes = []
        for block in blocks:
            symbols.write(np.ascontiguousarray(block.T).tobytes())
            sizes.append(len(block))
        offsets = np.cumsum([0, *sizes])

        def column(file, c: int, width: int) -> np.ndarray:
            parts = []
            for offset, size in zip(offsets[:-1].tolist(), sizes, strict=True):
                file.seek(offset * width + c * size)
                parts.append(np.frombuffer(file.read(size), np.uint8))
            return np.concatenate(parts)

        order, common = np.arange(m), np.zeros(m + 1, np.int16)
        for c in range(COLUMNS - 1, -1, -1):
            symbol = np.where((starts <= c) & (c < ends), column(symbols, c, COLUMNS).astype(np.uint16) + 1, 0).astype(np.uint16)
            before = symbol[order]  # this round's block of the transform
            moved = np.argsort(before, kind="stable")
            order, before = order[moved], before[moved]
            # Neighbours with the same symbol share one more than the least of what lay between them.
            same = np.flatnonzero((before[1:] == before[:-1]) & (before[1:] > 0)) + 1
            new = np.zeros(m + 1, np.int16)
            if len(same):
                cuts = np.stack((moved[same - 1] + 1, moved[same] + 1), 1).reshape(-1)
                new[same] = np.minimum(np.minimum.reduceat(common, cuts)[::2] + 1, SIZE)
            common = new
            if c < REACH:
                repeated = np.zeros(m, np.uint8)
                repeated[order] = np.maximum(common[:-1], common[1:]) >= SIZE
                for offset, size in zip(offsets[:-1].tolist(), sizes, strict=True):
                    marks.seek(offset * REACH + c * size)
                    marks.write(repeated[offset:offset + size].tobytes())
        for offset, size in zip(offsets[:-1].tolist(), sizes, strict=True):
            marks.seek(offset * REACH)
            yield np.frombuffer(marks.read(size * REACH), np.uint8).reshape(REACH, size).T


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags, [0])).astype(np.int8)))
    return edges[::2], edges[1::2]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, at in text_groups(batch.column(1)):
            text, first, _, _, hashes = anchors(data, at)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + text)), pa.array(first - at[text]), pa.array(hashes.view(np.int64))],
                                             ["id", "start", "anchor"])


def _pieces(batches: Iterator[pa.RecordBatch], with_bytes: bool) -> Iterator[pa.RecordBatch]:
    """The pieces that begin at the wanted places of each text: where they are, or what they hold."""
    for batch in batches:
        for row, data, at in text_groups(batch.column(1)):
            text, first, length, distance, hashes = anchors(data, at)
            wanted = batch.column(2).slice(row, len(at) - 1).to_pylist()
            keep = np.concatenate([np.isin(first[text == i] - at[i], own) for i, own in enumerate(wanted)])
            text, first, length = text[keep], first[keep], length[keep]
            bodies = [data[a:b].tobytes() for a, b in zip(first.tolist(), (first + length + SIZE - 1).tolist(), strict=True)]
            names = pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in bodies], pa.binary())
            anchor = pa.array(hashes[keep].view(np.int64))
            if with_bytes:
                yield pa.RecordBatch.from_arrays([pa.array(distance[keep]), names, pa.array(bodies, pa.binary()), anchor],
                                                 ["distance", "name", "piece", "anchor"])
            else:
                ids = batch.column(0).take(pa.array(row + text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(first - at[text]), pa.array(length), names, anchor],
                                                 ["id", "start", "length", "name", "anchor"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _pieces(batches, False)


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _pieces(batches, True)


def _mark_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, from, to): runs of repeated window starts of each distinct piece."""
    names, starts, ends = [], [], []
    with tempfile.TemporaryFile() as rows:
        sizes = []
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, len(batch), 4096)):
                block = np.zeros((len(part), COLUMNS), np.uint8)
                for i, (distance, name, piece) in enumerate(zip(*(part.column(k).to_pylist() for k in range(3)), strict=True)):
                    start = REACH - 1 - distance
                    block[i, start:start + len(piece)] = np.frombuffer(piece, np.uint8)
                    names.append(name)
                    starts.append(start)
                    ends.append(start + len(piece))
                rows.write(block.tobytes())
                sizes.append(len(part))
        if not names:
            return
        rows.seek(0)
        blocks = (np.frombuffer(rows.read(n * COLUMNS), np.uint8).reshape(n, COLUMNS) for n in sizes)
        done, i = set(), 0
        for flags in mark_repeats(blocks, np.array(starts), np.array(ends)):
            out = []
            for own in flags:
                if names[i] not in done and own.any():
                    out += [(names[i], int(a) - starts[i], int(b) - starts[i]) for a, b in zip(*_runs(own), strict=True)]
                done.add(names[i])
                i += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["name", "from", "to"])


def _digest(data: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str, bytes]:
    """Bytes removed, maximal runs, digest of the rest, and the rest."""
    merged: list[list[int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    cuts = [0, *(x for span in merged for x in span), len(data)]
    rest = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
    return len(data) - len(rest), len(merged), hashlib.sha256(rest).hexdigest(), rest


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, n_bytes, n_removed, n_spans, kept_sha256, and kept, the remaining bytes where any were removed.

    Removed is every byte of the UTF-8 text inside a string of SIZE bytes that also
    starts anywhere else in the collection, the same text included. Null texts are
    empty. `key` must be unique and not null.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    same = Window.partitionBy("anchor").orderBy("id", "start")
    found = docs.mapInArrow(_find_anchors, f"id {kind}, start bigint, anchor bigint")
    twice = found.withColumn("twice", F.lag("start").over(same).isNotNull() | F.lead("start").over(same).isNotNull()).filter("twice")
    wanted = twice.groupBy("id").agg(F.collect_list("start").alias("wanted"))

    # Texts without a repeated anchor are finished here; only the others are kept for the next steps.
    joined = docs.join(wanted, "id", "left").select(
        "id", F.when(F.col("wanted").isNotNull(), F.col("data")).alias("data"), "wanted",
        F.octet_length("data").cast("long").alias("n_bytes"), F.sha2("data", 256).alias("kept_sha256"))
    texts = stored(joined, "texts")
    open_texts = texts.filter("wanted is not null")
    places = stored(open_texts.select("id", "data", "wanted").mapInArrow(
        _places, f"id {kind}, start bigint, length bigint, name binary, anchor bigint"), "places")

    # Equal pieces are repeats as a whole. Only anchors with different pieces need sorting, one copy of each.
    distinct = places.groupBy("anchor", "name").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("at"), F.first("length").alias("length"))
    distinct = stored(distinct, "distinct")
    copies = distinct.filter("n > 1").select("name", F.lit(0).cast("long").alias("from"), F.col("length").alias("to"))
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("pieces")).filter("pieces > 1")
    cut = distinct.join(mixed, "anchor", "left_semi").groupBy(F.col("at.id").alias("id")).agg(F.collect_list("at.start").alias("wanted"))
    bodies = open_texts.select("id", "data").join(cut, "id").mapInArrow(
        _bodies, "distance bigint, name binary, piece binary, anchor bigint").repartition("anchor")
    marks = stored(copies.union(bodies.mapInArrow(_mark_pieces, "name binary, `from` bigint, `to` bigint")), "marks")
    spans = places.select("id", "start", "name").join(marks, "name").groupBy("id").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("from")).alias("a"), (F.col("start") + F.col("to") + SIZE - 1).alias("b"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_digest(data.as_py(), [(s["a"], s["b"]) for s in own])
                    for data, own in zip(batch.column(1), batch.column(2).to_pylist(), strict=True)]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_removed", "n_spans", "sha", "kept"])

    cut = open_texts.select("id", "data").join(spans, "id").mapInArrow(
        remove, f"id {kind}, n_removed bigint, n_spans bigint, sha string, kept binary")
    zero = F.lit(0).cast("long")
    return texts.select("id", "n_bytes", "kept_sha256").join(cut, "id", "left").select(
        F.col("id").alias(key), "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("sha", "kept_sha256").alias("kept_sha256"), "kept")
