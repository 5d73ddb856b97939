"""Groups of documents whose sets of word shingles overlap, by parity sketches.

Every shingle flips one bit of a long, sparse sketch, so the bits in which two
sketches differ are never more than the shingles that only one of two sets has.
For a given similarity and size that number has a bound d. Sketches of one size
band are cut into more than d chunks: similar sets agree in a whole chunk, and
only documents that agree in one are compared, on their exact sets.

A shingle's chunk is given by its leading bits, and a chunk is keyed by the XOR
of its shingles. Chunks with fewer than two shingles say little (a passage that
many documents share would fill them), so a document leaves them out as long as
it has more than d others, and by the bound none of its partners is missed.

Equal sets are reduced to one representative first. Each document is
compared with the first one that it meets in any chunk, which settles groups of
near copies of any size. Where a chunk still joins several groups, members of
different groups are compared, in blocks.

Every comparison begins with dense sketches, which grow with the sets. Only for
documents that they can't tell apart are the sets themselves made and shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.shared import components, stored
from ledgerflow.llm.words import mix, shingle_hashes, text_groups, word_hashes, word_spans
from ledgerflow.sources.tables import bounded_broadcast

BLOCK = 4096
SKETCH_BITS, MOST_SKETCH_BITS = 1 << 10, 1 << 16
# So many keys are sent to every task rather than shuffling all texts to meet them.
KEY_ROWS = 1_000_000
# Chunk keys keep their upper 48 bits: the rest would only add to what is shuffled.
CHUNK_BITS = np.uint64((1 << 64) - (1 << 16))


def bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, most differing shingles, chunks) of the two size bands in which a set meets its partners."""
    ratio = 100 / percent
    own = int(math.log(size) / math.log(ratio) + 1e-9)
    found = []
    for band in (own, own + 1):
        largest = math.floor(ratio ** (band + 1) + 1e-6)
        differ = 2 * largest * (100 - percent) // (100 + percent)
        # So many chunks that more than may differ are filled: empty ones would bring unrelated long texts together.
        found.append((band, differ, differ + 3 + differ // 8))
    return found


def chunk_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set of shingle hashes, in order, meets all similar sets but equal ones."""
    keys = []
    folded = np.zeros(len(shingles) + 1, np.uint64)
    np.bitwise_xor.accumulate(mix(shingles), out=folded[1:])
    for band, differ, chunks in bands(len(shingles), percent):
        if not differ:
            continue
        width = (1 << 64) // chunks
        cuts = np.array([i * width for i in range(1, chunks)], np.uint64)
        cuts = np.concatenate(([0], np.searchsorted(shingles, cuts), [len(shingles)]))
        filled = np.diff(cuts)
        least = next((n for n in (2, 1) if np.count_nonzero(filled >= n) > differ), 0)
        use = np.flatnonzero(filled >= least)
        value = folded[cuts[use + 1]] ^ folded[cuts[use]]
        keys.append(mix(value + mix(np.uint64(band << 32) + use.astype(np.uint64))))
    return np.concatenate(keys) & CHUNK_BITS if keys else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> bytes:
    """Parity bits: every shingle flips one. There are at least twice as many bits as shingles, up to MOST_SKETCH_BITS."""
    bits = min(max(SKETCH_BITS, 1 << (2 * len(shingles)).bit_length()), MOST_SKETCH_BITS)
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of one width: a longer one becomes what it would be with the bits of the shortest."""
    width = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), 0) for s in sketches])


def _sets(docs: DataFrame, key: str, text: str, size: int, percent: int, what: str) -> DataFrame:
    """Per document its `n` shingles and a signature of their set with a sketch or the chunk keys, or the set itself."""
    kind = docs.schema[key].dataType.simpleString()
    fields = {"sketch": "signature bigint, sketch binary", "keys": "signature bigint, keys array<bigint>", "set": "shingles array<bigint>"}[what]
    names = ["id", "n", *[f.split()[0] for f in fields.split(", ")]]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in text_groups(batch.column(1)):
                starts, ends, first = word_spans(data, at)
                words = word_hashes(data, starts, ends)
                sets = [shingle_hashes(words[a:b], size) for a, b in zip(first[:-1], first[1:], strict=True)]
                out = [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64())]
                if what != "set":
                    out.append(pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)))
                if what == "sketch":
                    out.append(pa.array([sketch(s) for s in sets], pa.binary()))
                else:
                    lists = [chunk_keys(s, percent) if len(s) else s for s in sets] if what == "keys" else sets
                    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
                    flat = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
                    out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64))))
                yield pa.RecordBatch.from_arrays(out, names)

    return docs.select(key, text).mapInArrow(rows, f"id {kind}, n bigint, {fields}")


def _alike(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't rule out that their sets are similar enough."""
    of = lambda side: members.select(F.col("id").alias(side), F.col("n").alias(f"{side}_n"), F.col("sketch").alias(f"{side}_sketch"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["a_sketch"].to_pylist(), batch["b_sketch"].to_pylist(), strict=True)
            differ = np.array([np.bitwise_count(np.bitwise_xor(*folded([*x]))).sum(dtype=np.int64) for x in both], np.int64)
            n = batch["a_n"].to_numpy() + batch["b_n"].to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(differ * (100 + percent) <= (100 - percent) * n))

    kind = pairs.schema["a"].dataType.simpleString()
    both = pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "a_n", "b_n", "a_sketch", "b_sketch")
    return both.mapInArrow(near, f"a {kind}, b {kind}").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. Sets are made of these documents only."""
    pairs = stored(pairs)
    few = lambda rows: bounded_broadcast(rows, KEY_ROWS)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    texts = texts.join(few(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "id", "left_semi")
    sets = stored(_sets(texts, "id", "text", size, percent, "set"))
    of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"{side}_set"))
    # The second documents go to the first ones, of which a group of near copies has only one.
    both = of("b").join(few(pairs), "b").join(of("a").join(few(pairs.select("a").distinct()), "a", "left_semi"), "a")
    both = both.withColumn("common", F.size(F.array_intersect("a_set", "b_set")))
    return both.filter(F.col("common") * (100 + percent) >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `key`, n_shingles, component_id.

    Two documents are linked when their sets of `size`-word shingles, in lower
    case, share at least `percent` of their union. component_id is the smallest
    key reachable over links, the document's own if it has none. A text of fewer
    words is one shingle; null and empty texts have none and link with nothing.
    `key` must be unique and not null.
    """
    members = stored(_sets(docs, key, text, size, percent, "sketch"))
    firsts = members.filter("n > 0").groupBy("signature", "n").agg(F.min("id").alias("first"))

    # Only the first document of equal sets gives its chunks.
    copies = stored(members.join(firsts, ["signature", "n"]).filter("id <> first").select("id", "signature").distinct())
    one = _sets(docs, key, text, size, percent, "keys").join(bounded_broadcast(copies, KEY_ROWS), ["id", "signature"], "left_anti")
    met = one.select("id", F.explode("keys").alias("chunk"))
    in_chunk = Window.partitionBy("chunk").orderBy("id")
    met = met.select("chunk", "id", F.first("id").over(in_chunk).alias("a"), F.lag("id").over(in_chunk).alias("before"))
    met = stored(met.filter("id <> a and id <> before").drop("before"))

    # Most documents of a group are similar to its first one; what that settles needs no other comparison.
    closest = met.groupBy(F.col("id").alias("b")).agg(F.min("a").alias("a"))
    links = stored(_verified(_alike(closest, members, percent), docs, key, text, size, percent))
    chunks = met.select("chunk", "id").union(met.select("chunk", "a").distinct())
    groups = components(links)
    placed = chunks.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    groups = components(links.union(_verified(_near(placed, members, percent), docs, key, text, size, percent)))

    of_first = firsts.join(groups.withColumnRenamed("node", "first"), "first", "left")
    of_first = of_first.select("signature", "n", F.coalesce("component", "first").alias("component_id"))
    out = members.join(of_first, ["signature", "n"], "left")
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _near(placed: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share a chunk, lie in different components and have sketches near enough.

    Of chunks with the same documents one is enough. A chunk's documents are dealt
    into blocks of about BLOCK, and each task compares two blocks, bit by bit; only
    pairs within the bound leave it.
    """
    chunks = placed.groupBy("chunk").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("m"),
        F.bit_xor(F.xxhash64("id")).alias("s"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("t")).filter("x <> y")
    chunks = chunks.groupBy("m", "s", "t").agg(F.min("chunk").alias("chunk"))
    blocks = F.ceil(F.col("m") / BLOCK)
    rows = placed.join(chunks.select("chunk", blocks.alias("blocks")), "chunk").join(members.select("id", "n", "sketch"), "id")
    own = F.pmod(F.xxhash64(F.lit(2), "id"), F.col("blocks"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("chunk", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                       "id", F.xxhash64("component").alias("component"), "n", "sketch")
    kind = placed.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        own, ids = group["own"].to_numpy(), group["id"].combine_chunks()
        inside, n = group["component"].to_numpy(), group["n"].to_numpy()
        bits = folded(group["sketch"].to_pylist())
        cross = group["low"][0].as_py() != group["high"][0].as_py()
        found = []
        for i in range(len(own)):
            rest = slice(i + 1, None)
            differ = np.bitwise_count(bits[rest] ^ bits[i]).sum(1, dtype=np.int64)
            near = differ * (100 + percent) <= (100 - percent) * (n[rest] + n[i])
            near &= inside[rest] != inside[i]
            if cross:
                near &= own[rest] != own[i]
            found.append(np.stack((np.full(np.count_nonzero(near), i), np.flatnonzero(near) + i + 1)))
        left, right = np.concatenate(found, 1)
        return pa.table({"a": ids.take(pa.array(left)), "b": ids.take(pa.array(right))})

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch])
            keys = np.stack([table[c].to_numpy() for c in ("chunk", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                yield from compare(table.slice(start, end - start)).to_batches()
            kept = table.slice(cuts[-1]) if len(table) else None
        if kept is not None:
            yield from compare(kept).to_batches()

    dealt = rows.repartition("chunk", "low", "high").sortWithinPartitions("chunk", "low", "high")
    near = dealt.mapInArrow(tasks, f"a {kind}, b {kind}")
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with only the smallest key of each group of similar documents, and each of its texts once.

    Rows without a key are all kept: nothing tells which of them to prefer.
    """
    named = docs.filter(F.col(key).isNotNull())
    groups = similar_groups(named, key, text, size, percent).groupBy(key).agg(F.max(F.col("component_id") == F.col(key)).alias("first"))
    few = lambda rows: bounded_broadcast(stored(rows.select(key)), KEY_ROWS)
    kept = docs.join(few(groups.filter("not first")), key, "left_anti").select(*docs.columns)
    repeated = few(named.groupBy(key).count().filter("count > 1"))
    return kept.join(repeated, key, "left_anti").select(*docs.columns).union(
        kept.join(repeated, key, "left_semi").select(*docs.columns).dropDuplicates([key, text]))
