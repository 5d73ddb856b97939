"""Find test items inside documents, allowing for edits.

An item may differ from its place in a document by ten in a hundred of
its characters, inserted, deleted or changed. Cut into one piece more than that
budget, at least one piece must occur unchanged, so one pass with an automaton
over all pieces finds every possible place. The same holds for blocks of four
pieces with three errors, which settles most places on a few characters; what
remains is measured against the whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

ITEM_BLOCK = 20_000
PIECES_IN_BLOCK = 4


def lower(text: str) -> str:
    """`text` in lower case, with every character in its place; one that would become several stays."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class Pattern:
    """A text to search for with at most `budget` edits."""

    def __init__(self, text: str, budget: int):
        self.length, self.budget = len(text), budget
        self.at: dict[str, int] = {}
        for i, c in enumerate(text):
            self.at[c] = self.at.get(c, 0) | 1 << i

    def nearest(self, text: str, start: int, end: int, anchored: int = 0) -> tuple[int, int]:
        """(edits, end position) of the best match within text[start:end], or at its beginning if `anchored` is 1.

        Of equals, the first.
        """
        full, top = (1 << self.length) - 1, self.length - 1
        up, down, score, best = full, 0, self.length, (self.length, start)
        for i in range(max(0, start), min(end, len(text))):
            same = self.at.get(text[i], 0)
            x = same | down
            d = ((same & up) + up ^ up) | x
            plus, minus = down | full & ~(d | up), up & d
            score += (plus >> top & 1) - (minus >> top & 1)
            plus, minus = (plus << 1 | anchored) & full, minus << 1 & full
            up, down = minus | full & ~(d | plus), plus & d
            if score < best[0]:
                best = score, i + 1
        return best


class Items:
    """A block of test items as one automaton over their pieces."""

    def __init__(self, items: list[tuple], percent: int):
        self.whole, self.blocks, found = [], [], {}
        for number, (_, text) in enumerate(items):
            text = lower(text)
            budget = len(text) * percent // 100
            pieces = budget + 1
            cuts = [i * len(text) // pieces for i in range(pieces + 1)]
            self.whole.append((Pattern(text, budget), Pattern(text[::-1], budget)))
            for first in range(0, pieces, PIECES_IN_BLOCK):
                last = min(first + PIECES_IN_BLOCK, pieces)
                self.blocks.append((cuts[first], Pattern(text[cuts[first]:cuts[last]], last - first - 1)))
                for i in range(first, last):
                    found.setdefault(text[cuts[i]:cuts[i + 1]], []).append((number, len(self.blocks) - 1, cuts[i]))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Per item number the best (edits, start, end) in a text."""
        low = lower(text)
        best: dict[int, tuple[int, int, int]] = {}
        done: dict[int, int] = {}
        for end, (length, places) in self.automaton.iter(low):
            for number, block, offset in places:
                zero = end + 1 - length - offset
                if done.get(number) == zero:
                    continue
                at, part = self.blocks[block]
                if part.budget and part.nearest(low, zero + at - part.budget, zero + at + part.length + part.budget)[0] > part.budget:
                    continue
                done[number] = zero
                whole, backwards = self.whole[number]
                edits, stop = whole.nearest(low, zero - whole.budget, zero + whole.length + whole.budget)
                if edits <= whole.budget and (number not in best or edits < best[number][0]):
                    # Read from its end backwards, the match shows where it begins.
                    back = low[max(0, stop - whole.length - edits):stop][::-1]
                    size = backwards.nearest(back, 0, len(back), 1)[1] if edits else whole.length
                    best[number] = edits, stop - size, stop
        return best


def item_blocks(items: DataFrame, item_key: str, item_text: str) -> Iterator[list[tuple]]:
    """The items that have a text, in blocks of about ITEM_BLOCK; at least one block."""
    items = items.select(item_key, item_text).filter(F.length(item_text) > 0)
    blocks = -(-items.count() // ITEM_BLOCK) or 1
    for b in range(blocks):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64(item_key, item_text), F.lit(blocks)) == b).collect()]


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                 item_text: str = "text", percent: int = 10) -> DataFrame:
    """One row per document and test item that it contains: `key`, `item_key`, edits, start and end.

    A match has at most `percent` edits per hundred characters of the item, in lower
    case; start and end are character positions of the best one. Null and
    empty texts and items match nothing. Items are taken in blocks of ITEM_BLOCK,
    each in one pass over the documents, so their number has no bound.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, key), (items, item_key)))
    schema = f"`{key}` {kind}, `{item_key}` {item_kind}, edits bigint, start bigint, end bigint"
    item_type, out = to_arrow_type(items.schema[item_key].dataType), None
    for block in item_blocks(items, item_key, item_text):

        def search(batches: Iterator[pa.RecordBatch], block: list[tuple] = block) -> Iterator[pa.RecordBatch]:
            known = Items(block, percent)
            for batch in batches:
                rows = []
                for i, t in enumerate(batch.column(1)):
                    if block and t.is_valid:
                        rows += [(i, number, *found) for number, found in known.matches(t.as_py()).items()]
                if rows:
                    at, numbers, *rest = zip(*rows, strict=True)
                    names = pa.array([block[n][0] for n in numbers], item_type)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), names, *map(pa.array, rest)],
                                                     [key, item_key, "edits", "start", "end"])

        found = docs.select(key, text).mapInArrow(search, schema)
        out = found if out is None else out.union(found)
    return out


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
                  percent: int = 10) -> DataFrame:
    """The rows of `docs` whose text contains no test item, each judged by its own text, whatever its key."""
    for block in item_blocks(items, item_key, item_text):

        def clean(batches: Iterator[pa.RecordBatch], block: list[tuple] = block) -> Iterator[pa.RecordBatch]:
            known = Items(block, percent)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text))
                yield batch.filter(pa.array([not (block and t.is_valid and known.matches(t.as_py())) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
