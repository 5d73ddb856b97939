"""Token ids of a collection as files: one wavelet matrix per shard.

Documents are dealt by ranges of their key, tokenized, and written in ascending
key order. A shard file holds the keys, where each document ends, and the ids as
a wavelet matrix, so that one file serves reading a document, counting a token
and finding its occurrences. A task that runs again writes new files; only those
named by the manifest count.
"""

from __future__ import annotations

import itertools
import os
import struct
import sys
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.files import reader, writer
from ledgerflow.llm.shared import dealt_files, shared_folder, stored
from ledgerflow.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 21
KNOWN_PIECES = 800_000
TEXTS_AT_ONCE = 2048
UNITS_AT_ONCE = 1 << 16


# How this kind of byte-level vocabulary splits a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
OTHER_SPACE = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace() and c != " "]

# ASCII letters, and printable ASCII characters that are neither letters nor digits.
LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
MARK = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])


def joined_runs(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ids, given by all ids and the end of each run, followed by other runs."""
    return np.concatenate((one[0], other[0])), np.concatenate((one[1], other[1] + len(one[0])))


def copied_runs(runs: tuple[np.ndarray, np.ndarray], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ids that `which` names, in its order."""
    ids, ends = runs
    sizes = np.diff(ends, prepend=0)
    size = sizes[which]
    to = np.cumsum(size)
    return ids.take(np.repeat((ends - sizes)[which] - to + size, size) + np.arange(size.sum())), to


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    A byte-level vocabulary with the usual split never merges across pieces, so
    each distinct piece is encoded once and its ids are looked up afterwards.
    Any other tokenizer, and texts that hold one of its added tokens, are encoded
    whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        split = self.tokenizer.pre_tokenizer
        self.by_piece = self.tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False" in repr(split) and "use_regex=True" in repr(split)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        size = self.tokenizer.get_vocab_size()
        self.marks = self._alone([chr(i) if MARK[i] else "" for i in range(128)])
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])

    def _learn(self, pieces: list[str]) -> None:
        """Words after a blank are encoded as one text, whose ids their lengths in bytes tell apart."""
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(w.encode()) for w in words])
            cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
            data, start = ids.tobytes(), 0
            for word, end in zip(words, (cuts * 4).tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end
        rest = [p for p in pieces if p not in self.known]
        for piece, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()

    def _encoded(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of units that follow a blank, and where those of each end; they are encoded as one text, whose ids their lengths in bytes tell apart."""
        parts = [np.zeros(0, "<u4")]
        for i in range(0, len(units), UNITS_AT_ONCE):
            joined = " " + " ".join(units.slice(i, UNITS_AT_ONCE).to_pylist())
            parts.append(np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4"))
        ids = np.concatenate(parts)
        ends = np.cumsum(pc.binary_length(units).to_numpy() + 1)
        return ids, np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1

    def _alone(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that follow nothing, and where those of each end."""
        found = [np.array(f.ids, "<u4") for f in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(found), np.cumsum([len(f) for f in found])

    def _by_unit(self, texts: list[str]) -> list[bytes]:
        """The ids of texts in which blanks stand alone.

        A piece never goes on past a single blank, so what follows each blank is a
        unit with ids of its own. A mark after a last letter is a piece, too: a word
        is encoded once, whatever mark follows it. The ids of each distinct unit are
        then copied to all its places together.
        """
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        at = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        which = coded.indices.to_numpy().copy()
        # The first unit of a text follows no blank.
        first = np.zeros(len(which), bool)
        first[at[:-1]] = True
        firsts = self._alone(coded.dictionary.take(pa.array(which[first])).to_pylist())
        inner = np.zeros(len(coded.dictionary), bool)
        inner[which[~first]] = True
        units = coded.dictionary.filter(pa.array(inner))
        which[~first] = (np.cumsum(inner) - 1)[which[~first]]
        which[first] = np.arange(len(texts)) + len(units)

        last = np.zeros(len(units), np.int64)
        if len(units):
            ends, data = np.frombuffer(units.buffers()[1], np.int64)[1:len(units) + 1], np.frombuffer(units.buffers()[2], np.uint8)
            last = np.where((np.diff(ends, prepend=0) > 1) & MARK[data[ends - 1]] & LETTER[data[ends - 2]], data[ends - 1], 0).astype(np.int64)
        words = pc.if_else(pa.array(last > 0), pc.utf8_slice_codeunits(units, 0, -1), units).dictionary_encode()
        parts = joined_runs(self._encoded(words.dictionary), self.marks)
        after = np.stack((words.indices.to_numpy(), last + len(words.dictionary)), axis=1).ravel()
        ids, ends = copied_runs(parts, after)
        ids, ends = copied_runs(joined_runs((ids, ends[1::2]), firsts), which)
        cuts = np.concatenate(([0], ends))[at] * 4
        data = ids.tobytes()
        return [data[a:b] for a, b in itertools.pairwise(cuts.tolist())]

    def forget(self) -> None:
        """Free the memory of the pieces known so far."""
        self.known = {"": b""}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Where blanks stand next to other white space, the text is split into pieces first."""
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        out: list[bytes] = [b""] * len(texts)
        plain = []
        for i, text in enumerate(texts):
            if not self.by_piece or any(a in text for a in self.added):
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            elif "  " in text or text.endswith(" ") or any(c in text and (c + " " in text or " " + c in text) for c in OTHER_SPACE):
                pieces = PIECES.findall(text)
                self._learn(list(set(pieces) - self.known.keys()))
                out[i] = b"".join(map(self.known.__getitem__, pieces))
            else:
                plain.append(i)
        if plain:
            for i, ids in zip(plain, self._by_unit([texts[i] for i in plain]), strict=True):
                out[i] = ids
        return out


@lru_cache(1)
def encoder(definition: str) -> Encoder:
    """The encoder of a worker, which keeps the vocabulary from task to task."""
    return Encoder(definition)


def write_shard(uri: str, keys: list[int | None], ends: list[int], ids: np.ndarray) -> None:
    with writer(uri) as f:
        f.write(struct.pack("<Q", len(keys)))
        f.write(np.array([k or 0 for k in keys], "<i8").tobytes() + np.array([k is not None for k in keys], np.uint8).tobytes())
        f.write(np.array(ends, "<i8").tobytes())
        WaveletMatrix.of(ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32)).write(f)


def read_shard(uri: str) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Keys, the end of each document, and the ids."""
    with reader(uri) as f:
        n, = struct.unpack("<Q", f.read(8))
        keys, filled = np.frombuffer(f.read(8 * n), "<i8").tolist(), f.read(n)
        ends = np.frombuffer(f.read(8 * n), "<i8")
        return [k if x else None for k, x in zip(keys, filled, strict=True)], ends, WaveletMatrix.read(f)


def write_tokens(docs: DataFrame, definition: str, folder: str, key: str = "doc_id", text: str = "text",
                 end_id: int = 0) -> DataFrame:
    """Tokenize `text`, end each document with `end_id`, and write shards below `folder`.

    `definition` is a tokenizer's JSON, `key` an integer column; a null key comes
    first, a null text has only the end id. Returns the manifest, one row per
    shard: path, first (smallest key), n_docs, n_tokens, and start, the number of
    tokens in all shards before it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition), np.array([end_id], "<u4").tobytes()
        keys: list[int | None] = []
        parts: list[bytes] = []
        ends, size = [], 0

        def flush() -> pa.RecordBatch:
            uri = f"{folder}/{uuid.uuid4().hex}.wvm"
            write_shard(uri, keys, ends, np.frombuffer(b"".join(parts), "<u4"))
            row = {"path": uri, "first": keys[0], "n_docs": len(keys), "n_tokens": size}
            return pa.RecordBatch.from_pylist([row], schema)

        def encoded(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                yield from zip(part.column(0).to_pylist(), encode([t or "" for t in part.column(1).to_pylist()]), strict=True)

        for batch in batches:
            for k, ids in encoded(batch):
                ids += end
                size += len(ids) // 4
                keys.append(k)
                parts.append(ids)
                ends.append(size)
                if size >= SHARD_TOKENS:
                    yield flush()
                    keys, parts, ends, size = [], [], [], 0
        if keys:
            yield flush()
        # The worker goes on with other tasks, which need the memory.
        encode.forget()

    schema = pa.schema([("path", pa.string()), ("first", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    rows = docs.select(F.col(key).cast("long"), F.col(text)).repartitionByRange(key).sortWithinPartitions(key)
    shards = stored(rows.mapInArrow(write, "path string, first bigint, n_docs bigint, n_tokens bigint"), "manifest")
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of the shard files: `key`, start, n_tokens and ids_crc32, of the ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                keys, ends, matrix = read_shard(shard["path"])
                ids, starts = matrix.values().astype("<u4"), np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_pydict({
                    key: pa.array(keys, pa.int64()),
                    "start": starts + shard["start"],
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                })

    dealt = dealt_files(stored(manifest.select("path", "start"), "manifest"))
    return dealt.mapInArrow(read, f"{key} bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write `docs` as token shards in the shared folder and describe each document from the files.

    `tokenizer` is the path of a tokenizer's JSON file, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return read_tokens(write_tokens(docs, definition, shared_folder(docs.sparkSession, "tokens"), key, text), key)
