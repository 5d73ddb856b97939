"""A small byte-level convolutional network that scores the quality of whole texts.

Every byte is looked up in a learned table, which has a second half for bytes that
repeat what came shortly before. Learned filters run over the text in overlapping
chunks; each filter's maximum per chunk is pooled over the document, as maximum
and as mean, and a logistic unit turns that into one probability. Training and
scoring are plain numpy; documents are scored where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_groups

DIMS, WIDTH, STRIDE, FILTERS = 6, 16, 4, 16
CHUNK = 1024  # bytes that begin a filter window; a chunk also reads the WIDTH - STRIDE bytes that follow
LONGEST_PERIOD = 24
GRAM = 6

# Bounds of the training sample, which is the only part that the driver sees.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 32_768


def symbols(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bytes as table rows: 256 more where the last GRAM bytes also end up to LONGEST_PERIOD bytes earlier in their text."""
    wide = np.zeros(len(data), np.uint64)
    for k in range(min(GRAM, len(data))):
        wide[k:] |= data[:len(data) - k].astype(np.uint64) << np.uint64(8 * k)
    run = np.zeros(len(data), bool)
    for lag in range(1, min(LONGEST_PERIOD, len(data) - 1) + 1):
        run[lag:] |= wide[lag:] == wide[:-lag]
    # Near its start a text must not be compared with the one before it.
    into = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    head = np.flatnonzero(into < LONGEST_PERIOD + GRAM - 1)
    run[head] = False
    for lag in range(1, LONGEST_PERIOD + 1):
        own = head[into[head] >= lag + GRAM - 1]
        run[own] |= wide[own] == wide[own - lag]
    return data + run.astype(np.int16) * 256


class QualityNet:
    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        self.weights = {
            "table": r.normal(0, 0.5, (512, DIMS)).astype(np.float32),
            "filters": r.normal(0, 0.15, (WIDTH * DIMS, FILTERS)).astype(np.float32),
            "shift": np.zeros(FILTERS, np.float32),
            "out": r.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def _pooled(self, data: np.ndarray, at: np.ndarray) -> tuple:
        """Features of each text in `data`, with what training needs: windows, chunk maxima and their places."""
        w = self.weights
        # Each text starts at a window and ends with room for a whole one, so filters never cross texts.
        sizes = np.diff(at)
        windows = np.maximum(1, -(-np.maximum(sizes - (WIDTH - STRIDE), 0) // STRIDE))
        first = np.concatenate(([0], np.cumsum(windows + WIDTH // STRIDE - 1)))
        rows = np.zeros(int(first[-1]) * STRIDE, np.int16)
        where = np.repeat(first[:-1] * STRIDE - at[:-1], sizes) + np.arange(len(data))
        rows[where] = symbols(data, at)
        x = w["table"][rows].reshape(-1)
        n = int(first[-1]) - WIDTH // STRIDE + 1
        view = np.lib.stride_tricks.as_strided(x, (n, WIDTH * DIMS), (STRIDE * DIMS * 4, 4), writeable=False)
        hits = view @ w["filters"] + w["shift"]
        per = CHUNK // STRIDE
        chunks = -(-windows // per)
        doc = np.repeat(np.arange(len(sizes)), chunks)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = first[doc] + place * per
        end = np.minimum(start + per, first[doc] + windows[doc])
        cuts = np.stack((start, np.minimum(end, n - 1)), 1).reshape(-1)
        cuts[-1] = max(cuts[-1], cuts[-2])
        best = np.maximum.reduceat(hits, cuts)[::2]
        best[-1] = hits[start[-1]:end[-1]].max(0)
        best = np.maximum(best, 0)
        own = np.cumsum(chunks) - chunks
        top, mean = np.maximum.reduceat(best, own), np.add.reduceat(best, own) / chunks[:, None]
        return np.concatenate((top, mean), 1), rows, view, hits, best, doc, start, end, chunks, top

    def scores(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The probability of good quality of each text; data[at[i]:at[i + 1]] is text i."""
        z = self._pooled(data, at)[0] @ self.weights["out"] + self.weights["bias"]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30).astype(np.float64)))

    def gradients(self, data: np.ndarray, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        pooled, rows, view, hits, best, doc, start, end, chunks, top = self._pooled(data, at)
        p = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["bias"], -30, 30)))
        dz = ((p - labels) / len(labels)).astype(np.float32)
        dpool = dz[:, None] * w["out"]
        dbest = dpool[doc, FILTERS:] / chunks[doc, None] + dpool[doc, :FILTERS] * (best == top[doc])
        dbest *= best > 0
        # Only the window that holds a chunk's maximum passes a gradient on.
        peak = np.stack([s + hits[s:e].argmax(0) for s, e in zip(start, end, strict=True)])
        dfilters, dtable = np.zeros_like(w["filters"]), np.zeros_like(w["table"])
        for f in range(FILTERS):
            use = np.flatnonzero(dbest[:, f])
            dfilters[:, f] = view[peak[use, f]].T @ dbest[use, f]
            seen = rows[peak[use, f][:, None] * STRIDE + np.arange(WIDTH)]
            np.add.at(dtable, seen, dbest[use, f][:, None, None] * w["filters"][:, f].reshape(WIDTH, DIMS))
        return {"table": dtable, "filters": dfilters, "shift": dbest.sum(0), "out": pooled.T @ dz, "bias": dz.sum(keepdims=True)}

    def fit(self, texts: list[bytes], labels: list[int], least_steps: int = 250, batch: int = 32, rate: float = 0.01) -> QualityNet:
        """Adam on the log loss, in whole passes of at least `least_steps` batches; both classes weigh what they hold."""
        r, step = np.random.default_rng(1), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        y = np.array(labels, np.float32)
        passes = -(-least_steps // -(-len(texts) // batch))
        for _ in range(passes):
            order = r.permutation(len(texts))
            for some in np.split(order, range(batch, len(order), batch)):
                own = [texts[i] for i in some]
                at = np.cumsum([0, *map(len, own)])
                step += 1
                for k, g in self.gradients(np.frombuffer(b"".join(own), np.uint8), at, y[some]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityNet:
    """A network fitted on a sample of labelled documents.

    The sample is the SAMPLE_DOCUMENTS labelled texts of at most SAMPLE_BYTES bytes
    whose hashed keys are smallest. Rows without a label or text are left out; of
    repeated keys one text and the higher label count. With no rows the network
    stays as it was made. Only keys are shuffled to choose the sample.
    """
    short = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).filter(F.octet_length("_text") <= SAMPLE_BYTES)
    known = labels.filter(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_label"))
    chosen = known.join(short.select("_key"), "_key", "left_semi").orderBy(F.xxhash64("_key"), "_key").limit(SAMPLE_DOCUMENTS)
    rows = short.join(F.broadcast(chosen), "_key").groupBy("_key").agg(F.min("_text"), F.max("_label")).collect()
    rows.sort()
    return QualityNet().fit([r[1].encode() for r in rows], [r[2] for r in rows]) if rows else QualityNet()


def scored(docs: DataFrame, net: QualityNet, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key` and score, from 0 to 1. A null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in text_groups(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(at) - 1), pa.array(net.scores(data, at))], [key, "score"])

    return docs.select(key, text).mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
