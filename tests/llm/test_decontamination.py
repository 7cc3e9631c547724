"""Benchmark phrases against a plain search over word lists, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from souk.llm.decontamination import FmIndex, benchmark_hits, contaminated, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, phrase in items:
        phrase = words(phrase)
        size = min(window, len(phrase))
        windows = {tuple(phrase[i:i + size]) for i in range(len(phrase) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None), 0 < len(hit) and 20 * len(hit) >= len(doc)


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(11)
    some = lambda n: [pick.choice(["aa", "B", "c9", "é", "ÉÉ", "漢字", "dd", "e"]) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([30, 13, 14, 5, 40, 20])] + [(2, "extra of item two"), (7, None), (8, "--"), (None, "no name here")]
    texts = [None, "", "...", "w" * 9000, "extra of item", "EXTRA, of item\n\ntwo", "no name here", items[3][1]]
    for _ in range(60):
        parts = [some(pick.randrange(30))]
        for _ in range(pick.randrange(4)):
            source = items[pick.randrange(6)][1].split()
            cut = pick.randrange(len(source))
            parts += [source[cut:] if pick.random() < 0.5 else source, some(pick.randrange(200))]
        texts.append(pick.choice([" ", "; ", "\x00"]).join(w for p in parts for w in p))
    return texts, items


@pytest.mark.parametrize("broadcast_up_to", [16 << 20, 0])
@pytest.mark.parametrize("window", [13, 3])
def test_against_plain_search(spark, tables, monkeypatch, window, broadcast_up_to):
    texts, items = tables
    monkeypatch.setattr("souk.llm.decontamination.BENCHMARK_BYTES", broadcast_up_to)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(3)
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"), window=window)
    got = {r[0]: tuple(r)[1:] for r in found.select("row.doc_id", "n_words", hit_words(), "items", contaminated()).collect()}
    want = {i: plain(t, items, window) for i, t in enumerate(texts)}
    assert got == want and any(w[1] for w in want.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:] for r in benchmark_hits(docs, none).collect()] == [(2, [], [])]
    assert benchmark_hits(docs.limit(0), none).count() == 0
    nothing = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert [tuple(r)[1:] for r in benchmark_hits(docs, nothing).collect()] == [(2, [], [])]


def test_spans_and_copies_are_the_same_for_a_large_benchmark(spark, tables, monkeypatch):
    texts, items = tables
    docs = spark.createDataFrame([(i % 9, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    rows = lambda: sorted(map(str, benchmark_hits(docs, benchmark, window=5).collect()))
    searched = rows()
    monkeypatch.setattr("souk.llm.decontamination.BENCHMARK_BYTES", 0)
    assert rows() == searched and len(searched) == 2 * len(texts)
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_index_finds_every_occurrence():
    some = np.random.default_rng(2)
    text = np.append(some.integers(0, 4, 3000), 0)
    index = FmIndex(text, 3)
    phrases = np.array([[1, 2, 3], [2, 2, 2], [3, 1, 1]])
    which, at = index.search(phrases)
    want = {(p, i) for p in range(3) for i in range(len(text) - 2) if (text[i:i + 3] == phrases[p]).all()}
    assert set(zip(which.tolist(), at.tolist())) == want and len(at) == len(want)
