"""Byte pair encoding by prefixes, and decoding.

The encoding of a prefix of a piece ends in exactly one token: the one that ends
there and that merging leaves beside the last token of what comes before it. One
pass over the bytes stores this last token for every prefix, so the cost grows
with the length of the piece only, a longer piece goes on where a shorter one
ended, and an edit changes the stored tokens near it alone.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are split before merging; no token crosses a split.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank after a visible character and before a letter always begins a piece.
BORDER = regex.compile(r"(?<=\S) (?=\p{L})")
PART_CHARS = 1 << 18
BATCH_TOKENS = 1 << 20
KNOWN_PIECES = 200_000
KNOWN_PAIRS = 500_000


class Vocabulary:
    """Tokens by rank: lower ranks merge first, single bytes are never merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = [len(t) for t in self.tokens]
        self.longest = max(self.sizes)
        # The two tokens that a token is merged from; a single byte, or a token that merging never makes, has none.
        self.parts: list[tuple[int, int] | None] = [None] * len(self.tokens)
        self.beside: dict[tuple[int, int], bool] = {}
        self.finder = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            if len(token) > 1:
                self.parts[rank] = self._merged_from(rank, token)
            if len(token) == 1 or self.parts[rank]:
                self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()
        self.beside.clear()

    def _merged_from(self, rank: int, token: bytes) -> tuple[int, int] | None:
        for cut in range(1, len(token)):
            pair = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            if max(pair) < rank and all(self.sizes[p] == 1 or self.parts[p] for p in pair) and self._stay_apart(*pair, rank):
                return pair
        return None

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether merging leaves these two tokens side by side before it comes to rank `until`.

        Goes back in time from the finished tokens, undoing the later merge of the
        two that touch the border, and looks for a pair across the border that
        would have merged first. Of equal merges the one further left comes first.
        """
        left_merges = right_merges = until
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < left_merges and across <= right_merges:
                return False
            made_left = left if self.parts[left] else -1
            made_right = right if self.parts[right] else -1
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                left_merges, left = left, self.parts[left][1]
            else:
                right_merges, right = right, self.parts[right][0]

    def extend(self, last: list[int], text: str) -> None:
        """Add the last tokens of the longer prefixes of `text`, a piece's bytes as Latin-1, to those in `last`."""
        sizes, beside, add = self.sizes, self.beside, last.append
        for at, token in self.finder.iter(text, max(0, len(last) - self.longest + 1)):
            if at != len(last):
                continue
            before = at - sizes[token]
            if before >= 0:
                pair = last[before], token
                fits = beside.get(pair)
                if fits is None:
                    if len(beside) >= KNOWN_PAIRS:
                        beside.clear()
                    fits = beside[pair] = self._stay_apart(*pair, len(self.tokens))
                if not fits:
                    continue
            add(token)

    def ids(self, last: list[int]) -> list[int]:
        """The encoding, read backwards from the last token of the whole piece."""
        out, at = [], len(last)
        while at:
            token = last[at - 1]
            out.append(token)
            at -= self.sizes[token]
        return out[::-1]


class Prefixes:
    """The last token of every prefix of one piece, which can grow and change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, "", []
        self.append(data)

    def append(self, data: bytes) -> None:
        self.replace(len(self.last), len(self.last), data)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put `data` in place of the bytes from `start` to `end`; returns how many prefixes were encoded anew.

        A last token depends on as many last tokens before it as the longest token
        has bytes. Once so many in a row are as they were, so are all others.
        """
        old, step = self.last[end:], self.vocabulary.longest
        self.text = self.text[:start] + data.decode("latin-1") + self.text[end:]
        self.last = self.last[:start]
        changed = start + len(data)
        self.vocabulary.extend(self.last, self.text[:changed])
        for at in range(0, len(old), step):
            self.vocabulary.extend(self.last, self.text[:changed + at + step])
            if self.last[changed + at:] == old[at:at + step]:
                anew = len(self.last) - start
                self.last += old[at + step:]
                return anew
        return len(self.last) - start

    def ids(self) -> list[int]:
        return self.vocabulary.ids(self.last)


class Pieces(dict):
    """The ids of each piece, found when first asked for. A piece that is a token is that token."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            ids: tuple[int, ...] = (whole,)
        else:
            last: list[int] = []
            self.vocabulary.extend(last, data.decode("latin-1"))
            ids = tuple(self.vocabulary.ids(last))
        if len(self) < KNOWN_PIECES:
            self[piece] = ids
        return ids


def text_parts(text: str) -> Iterator[str]:
    """The text in parts of bounded size where it has places that always begin a piece."""
    start = 0
    while len(text) - start > PART_CHARS and (border := BORDER.search(text, start + PART_CHARS)):
        yield text[start:border.start()]
        start = border.start()
    yield text[start:]


def encode(pieces: Pieces, text: str) -> array:
    ids = array("i")
    for part in text_parts(text):
        ids.extend(chain.from_iterable(map(pieces.__getitem__, PIECES.findall(part))))
    return ids


@lru_cache(1)
def vocabulary(definition: bytes) -> Vocabulary:
    """The vocabulary of a rank file: lines of a token in base64 and its rank. A worker keeps it from task to task."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())})


def rank_file(path: str | None = None) -> bytes:
    """A rank file, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoded(docs: DataFrame, definition: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and the token `ids` of every whole text.

    Every row is encoded by itself, also repeated rows and rows without a key; a
    null or empty text has no ids. Other columns are left out.
    """
    rows = docs.select(F.col(key), F.col(text).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabulary(definition))

        def finished() -> pa.RecordBatch:
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
            return pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], [key, "ids"])

        for batch in batches:
            first, ids, ends = 0, array("i"), [0]
            for i, value in enumerate(batch.column(1)):
                ids.extend(encode(pieces, value.as_py() or ""))
                ends.append(len(ids))
                if len(ids) >= BATCH_TOKENS:
                    yield finished()
                    first, ids, ends = i + 1, array("i"), [0]
            if len(ends) > 1:
                yield finished()

    return rows.mapInArrow(work, f"{key} {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decoded(tokens: DataFrame, definition: bytes, ids: str = "ids", to: str = "content") -> DataFrame:
    """`tokens` with the bytes that each row's ids stand for in column `to`; no ids, or null, are no bytes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array(vocabulary(definition).tokens, pa.large_binary())
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            sizes = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
            # The bytes of tokens taken one after the other lie side by side.
            taken = words.take(lists.flatten())
            at = np.frombuffer(taken.buffers()[1], np.int64)[sizes]
            content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(at), taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, content.cast(pa.binary())], [*batch.schema.names, to])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(work, f"{kinds}, `{to}` binary")
