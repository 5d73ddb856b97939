"""Find licence texts and notices in documents, whole or with small changes.

Each template is reduced to winnowed fingerprints: of every few neighbouring word
pairs the one with the smallest hash. An inverted index of fingerprints picks the
places where a template may stand; templates too many of whose words the document
lacks are passed over. At the others the longest common subsequence of words gives
the coverage, and the words that tell a licence from its siblings must all be there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.licence_notices import NOTICES
from ledgerflow.llm.words import mix, text_groups, word_hashes, word_spans

WINNOW = 3
TELLING = re.compile(r"\[\[(.*?)\]\]", re.DOTALL)
LETTER = np.array([i > 127 or chr(i).isalnum() for i in range(256)])


def plain_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words with a letter or digit, and each text's first; hashes leave out punctuation around a word."""
    starts, ends, _ = word_spans(data, at)
    letters = np.flatnonzero(LETTER[data])
    low, high = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    some = low < high
    starts, ends = starts[some], ends[some]
    return starts, ends, word_hashes(data, letters[low[some]], letters[high[some] - 1] + 1), np.searchsorted(starts, at)


def hashed(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return plain_words(data, np.array([0, len(data)]))[2]


def pair_hashes(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(31) + words[1:])


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """The places of the smallest hash in every run of WINNOW hashes, the last of equals."""
    size = min(WINNOW, len(hashes))
    runs = np.lib.stride_tricks.sliding_window_view(hashes, size)
    return np.unique(np.arange(len(runs)) + size - 1 - runs[:, ::-1].argmin(axis=1))


def common(places: dict[int, int], length: int, words: list[int], enough: int) -> tuple[int, int]:
    """(words in common in order, end of the first part of `words` that has them all), read no further than `enough`.

    `places` has for each word of the template a bit for every place where it stands.
    """
    full = (1 << length) - 1
    open_, best, end = full, 0, 0
    for i, word in enumerate(words):
        same = places.get(word)
        if same:
            hit = open_ & same
            open_ = (open_ + hit | open_ - hit) & full
            score = length - open_.bit_count()
            if score > best:
                best, end = score, i + 1
                if best == enough:
                    break
    return best, end


class Template:
    def __init__(self, name: str, text: str):
        self.name = name
        self.telling = [hashed(part).tobytes() for part in TELLING.findall(text)]
        self.words = hashed(TELLING.sub(r"\1", text))
        self.band = 2 + len(self.words) // 10
        self.places: tuple[dict[int, int], dict[int, int]] | None = None

    def align(self, words: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
        """(matched words, first, end) of the best order-keeping match within words[low:high]."""
        n = len(self.words)
        if self.places is None:
            self.places = {}, {}
            for i, word in enumerate(self.words.tolist()):
                self.places[0][word] = self.places[0].get(word, 0) | 1 << i
                self.places[1][word] = self.places[1].get(word, 0) | 1 << n - 1 - i
        part = words[low:high].tolist()
        score, end = common(self.places[0], n, part, n)
        # Read from its end backwards, the match shows where it begins.
        return score, low + end - common(self.places[1], n, part[:end][::-1], score)[1], low + end


class Templates:
    def __init__(self, notices: dict[str, tuple[str, ...]]):
        self.all = [Template(name, text) for name, texts in notices.items() for text in texts]
        pairs = [pair_hashes(t.words) for t in self.all]
        places = [winnowed(p) for p in pairs]
        hashes = np.concatenate([p[at] for p, at in zip(pairs, places, strict=True)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.number = np.repeat(np.arange(len(self.all)), [len(at) for at in places])[order]
        self.offset = np.concatenate(places)[order]
        self.lengths = np.array([len(t.words) for t in self.all])
        self.vocabulary = np.unique(np.concatenate([t.words for t in self.all]))
        self.uses = np.zeros((len(self.vocabulary), len(self.all)), np.int32)
        for i, t in enumerate(self.all):
            np.add.at(self.uses[:, i], np.searchsorted(self.vocabulary, t.words), 1)

    def matches(self, words: np.ndarray, percent: int) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first word, end word), best first, without overlaps."""
        if len(words) < 2:
            return []
        pairs = pair_hashes(words)
        low = np.searchsorted(self.hashes, pairs)
        known = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == pairs)
        if not len(known):
            return []
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        used, times = np.unique(at[self.vocabulary[at] == words], return_counts=True)
        possible = 100 * np.minimum(self.uses[used], times[:, None]).sum(axis=0) >= percent * self.lengths
        if not possible.any():
            return []
        low, many = low[known], np.searchsorted(self.hashes, pairs[known], "right") - low[known]
        index = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        number, start = self.number[index], np.repeat(known, many) - self.offset[index]
        found = []
        for k in np.flatnonzero(possible).tolist():
            t = self.all[k]
            n, band = len(t.words), t.band
            # One window for all places whose beginnings lie within a band of each other.
            for begin in (np.unique(start[number == k] // band) * band).tolist():
                score, first, end = t.align(words, max(0, begin - band), max(0, begin + 2 * band + n))
                if 100 * score >= percent * n and all(part in words[first:end].tobytes() for part in t.telling):
                    found.append((score, score / n, first, end, t.name))
        chosen: list[tuple[str, float, int, int]] = []
        for _, coverage, first, end, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3], x[4])):
            if all(end <= a or first >= b for _, _, a, b in chosen):
                chosen.append((name, coverage, first, end))
        return chosen


def licences(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, key: str = "doc_id", text: str = "text",
             percent: int = 80) -> DataFrame:
    """One row per notice in a document: `key`, licence, coverage, start and end.

    A notice counts when at least `percent` of its template's words stand in order,
    A-Z read as a-z and punctuation around words left out, and the words marked as
    telling are all there. start and end are byte positions in the UTF-8 text. Where
    notices overlap, the one with most matching words is reported. Null and empty
    texts have none.
    """
    notices = NOTICES if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            for row, data, at in text_groups(batch.column(1)):
                starts, ends, hashes, first = plain_words(data, at)
                rows = [(row + i, name, coverage, starts[a + x] - at[i], ends[a + y - 1] - at[i])
                        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
                        for name, coverage, x, y in templates.matches(hashes[a:b], percent)]
                if rows:
                    docs_at, *rest = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(docs_at)), *map(pa.array, rest)],
                                                     [key, "licence", "coverage", "start", "end"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(scan, f"`{key}` {kind}, licence string, coverage double, start bigint, end bigint")
