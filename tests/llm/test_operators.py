"""The text operators against brute-force versions, on small texts made up for the tests."""

import base64
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import decontaminate, entropy, jaccard, licence_scan, mixing, quality_rules, repeats, token_shards, warc
from ledgerflow.llm.licence_notices import NOTICES
from ledgerflow.llm.quality_net import QualityNet
from ledgerflow.llm.wavelet import WaveletMatrix

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(r.choice(words) for _ in range(n)) for n in (60, 80, 300, 1000)]
    near = base[2].split()
    near[7] = "other"
    odd = [None, "", " \n\t ", "a", "a b c", "A B C", "x y " * 150, "é漢 " * 90, base[0] + "\n" + base[1], "# $ " * 60]
    return [*base, *base[:2], " ".join(near), " ".join(near[:200] + near[210:]), *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")


def test_rules_measure_as_defined(docs, texts):
    for row in quality_rules.ledger(docs).collect():
        words = re.findall(WORD, texts[row.doc_id] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)} if len(set(windows)) < len(windows) else set()
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
    kept = quality_rules.apply_policy(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality_rules.ledger(docs).filter(~quality_rules.rejected(quality_rules.F.col("failed"))).count()


def test_groups_equal_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(WORD, (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, size=4, percent=85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_first_of_each_group_keeps_rows_without_key_and_repeated_rows_once(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (None, "m n o p q r"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(tuple(r) for r in jaccard.first_of_each_group(docs).collect()) == Counter([rows[0], *rows[3:]])


def test_sketches_tell_long_unrelated_sets_apart():
    r = np.random.default_rng(1)
    a, b = (np.unique(r.integers(0, 1 << 64, n, np.uint64)) for n in (5000, 7000))
    assert len(jaccard.sketch(a)) < len(jaccard.sketch(np.concatenate((a, b))))
    both = jaccard.folded([jaccard.sketch(a), jaccard.sketch(np.concatenate((a, b)))])
    # 80% of the union: no more than a ninth of both sizes may differ.
    assert np.bitwise_count(both[0] ^ both[1]).sum() * 9 > len(a) + len(a) + len(b)
    assert (both[0] ^ both[1] == jaccard.folded([jaccard.sketch(b), jaccard.sketch(a)])[0]).all()


def test_repeats_equal_a_search_for_every_string(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for row in repeats.without_repeats(docs).collect():
        d, gone = data[row.doc_id], set()
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        rest = bytes(b for i, b in enumerate(d) if i not in gone)
        assert (row.n_removed, row.kept_sha256) == (len(gone), hashlib.sha256(rest).hexdigest())


def test_token_files_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, want = 0, {}
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_shards.tokenized(docs).collect()} == want


def test_wavelet_matrix_answers():
    values = np.random.default_rng(1).integers(0, 90, 3000).astype(np.uint16)
    matrix = WaveletMatrix.of(values)
    places = np.flatnonzero(values == 7)
    assert (matrix.values() == values).all() and matrix[1234] == values[1234]
    assert matrix.rank(7, 2000) == (values[:2000] == 7).sum()
    assert [matrix.select(7, k) for k in range(len(places))] == places.tolist()


def test_mixture_meets_targets_and_repeats(docs):
    rows = mixing.mixture(docs).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mixing.mixture(docs).collect()}
    assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size for r in rows)
    assert mixing.mixed(docs).columns == docs.columns


def test_items_are_found_with_edits():
    r = random.Random(2)
    item = "".join(r.choice("abcdefgh ") for _ in range(120))
    found = decontaminate.Items([(5, item)], 8)
    changed = "zz" + item[:40] + "X" + item[41:90] + item[92:] + "zz"
    assert found.matches(changed) == {0: (3, 2, len(changed) - 2)}
    assert found.matches(item[:60]) == {} == found.matches("")


def test_an_item_may_have_a_tenth_of_its_characters_changed(spark):
    item = "".join(random.Random(2).choice("abcdefgh ") for _ in range(98)).join("xy")
    changed = lambda n: "".join("#" if i % 9 == 4 and i // 9 < n else c for i, c in enumerate(item))
    docs = spark.createDataFrame([(n, f"-- {changed(n)} --") for n in (8, 9, 10, 11)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(tuple(r)[:3] for r in decontaminate.contaminated(docs, items).collect()) == [(8, 1, 8), (9, 1, 9), (10, 1, 10)]
    assert [r.doc_id for r in decontaminate.without_items(docs, items).collect()] == [11]


def test_licence_notice_in_a_text(spark):
    df = spark.createDataFrame([(1, "é Released under the MIT License. More"), (2, "the license"), (3, None)], "doc_id long, text string")
    assert [tuple(r) for r in licence_scan.licences(df).collect()] == [(1, "MIT", 1.0, 3, 34)]


def test_siblings_of_a_licence_are_told_apart():
    templates = licence_scan.Templates(NOTICES)
    named = lambda text: [m[0] for m in templates.matches(licence_scan.hashed(text), 80)]
    plain = lambda text: text.replace("[[", "").replace("]]", "")
    assert named("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert named("Released under the Other License.") == []
    assert named("Licensed under CC BY-NC-SA 4.0.") == ["CC-BY-NC-SA-4.0"]
    for name, texts in NOTICES.items():
        for text in texts:
            assert named(f"Some words before. {plain(text)} And some after.") == [name], text[:200]


def test_a_whole_licence_text_is_one_notice():
    templates = licence_scan.Templates(NOTICES)
    for name in ("MIT", "ISC", "Unlicense", "BSD-2-Clause", "GPL-3.0"):
        words = licence_scan.hashed((files("ledgerflow.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8"))
        assert templates.matches(words, 80) == [(name, 1.0, 0, len(words))]


def test_losses_follow_from_exact_counts(spark):
    r = random.Random(6)
    texts = [bytes(r.choices(range(33, 127), k=n)).decode() + "the same end" for n in (3000, 900, 40)] + ["", None, "a", "é the same"]
    docs = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate(texts)], "doc_id long, text string, target boolean")
    last = lambda data, end, n: data[max(0, end - n):end].rjust(n, b"\0")
    models = []
    for step in (1, 2):
        known = [t.encode() for t in texts[::step] if t]
        models.append(Counter((n, last(t, i + 1, n)) for t in known for i in range(len(t)) for n in entropy.LENGTHS))
    path = entropy.fit(docs)
    assert spark.read.parquet(path).count() == len(models[0])

    def bits(data, model):
        total = 0
        for i in range(len(data)):
            p = (model[1, last(data, i + 1, 1)] + 4 / 256) / (sum(v for (n, _), v in model.items() if n == 1) + 4)
            for context, gram in entropy.STEPS:
                seen = model[context, last(data, i, context)] if i else 0
                p = (min(model[gram, last(data, i + 1, gram)], seen) + 4 * p) / (seen + 4)
            total -= np.log2(p)
        return total / len(data)

    got = {row.doc_id: row for row in entropy.entropy_difference(docs, path).collect()}
    assert len(got) == len(texts) and got[3].score is None and got[4].score is None
    for i in (2, 5, 6):
        want = [bits(texts[i].encode(), m) for m in models]
        assert [got[i].background_bits, got[i].target_bits] == pytest.approx(want)


def test_encoder_learns_nothing_from_plain_texts():
    """Words with and without marks have the library's ids, and distinct words don't pile up in memory."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_shards.Encoder(f.read())
    # Made up for the test.
    texts = ["", "sea", "sea, sea. sea! (sea) sea' don't don't, 1. é. ...", "sea's, rain\n\nand, sea.\n", ",sea ,"]
    assert encoder(texts) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert len(encoder.known) == 1


def test_ngrams_travel_packed():
    words = random.Random(7).choices(["rain", "sea", "light", "and", "the", "over"], k=20_000)
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    grams = entropy.distinct(entropy.longest_grams(data, np.array([0, len(data)])))
    rows = list(entropy.dealt(16, grams, grams))
    assert len(rows) <= 16 and sum(len(r["grams"]) for r in rows) < 6 * len(grams)
    found = np.concatenate([entropy.grams_of(r) for r in rows])
    assert np.array_equal(np.sort(found), grams)
    assert np.array_equal(found, np.concatenate([entropy.unpacked(r["count0"], r["n"]) for r in rows]))


def test_tally_takes_little_memory():
    """A chunk of distinct n-grams takes a few numbers for each of its bytes, not copies of them for every step."""
    r = np.random.default_rng(5)
    groups = [(r.integers(0, 256, 1 << 18, dtype=np.uint8), np.array([0, 1 << 17, 1 << 18]), np.array([True, False])) for _ in range(16)]
    tracemalloc.start()
    grams, n_all, n_target = entropy.tally(groups)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    size = 16 * ((1 << 18) + 2)
    assert peak < 60 * size
    assert n_all.sum() == size and n_target.sum() == size // 2 and len(np.unique(grams)) == len(grams)


def test_archives_round_trip(spark):
    html = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "é\r\n\r\n"}
    pages = spark.createDataFrame([(k, None if k == 1 else "http://a/\n b", v) for k, v in html.items()], "page_id long, url string, html string")
    got = {r[0]: tuple(r[1:]) for r in warc.archived(pages).collect()}
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    first = {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert got == {k: (len((v or "").encode()), digest(v), "revisit" if first[k] else "response", first[k]) for k, v in html.items()}


def test_network_learns_held_out_texts():
    r = random.Random(1)
    make = lambda good: " ".join(r.choice(["the", "sea", "rain", "was"]) + ("" if good else "!!") for _ in range(r.randrange(20, 90))).encode()
    labels = [i % 2 for i in range(240)]
    data = [make(y) for y in labels]
    net = QualityNet().fit(data[:160], labels[:160])
    at = np.cumsum([0, *map(len, data[160:])])
    scores = net.scores(np.frombuffer(b"".join(data[160:]), np.uint8), at)
    assert np.mean((scores > 0.5) == np.array(labels[160:])) > 0.95


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (quality_rules.ledger(none), token_shards.tokenized(none), repeats.without_repeats(none), licence_scan.licences(none)):
        assert result.count() == 0
