"""Removal of repeated strings against a dictionary of all strings, on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from souk.llm.repeated_text import without_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, kept))
    return out


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = lambda n: " ".join("".join(pick.choice("abcdefghiéß") for _ in range(pick.randrange(2, 9))) for _ in range(n))
    passages = [words(n) for n in (12, 20, 30, 60, 200)]
    texts = ["", None, "short", "ab" * 300, "x" * 700, passages[4], passages[4]]
    for i in range(80):
        parts = [words(pick.randrange(1, 60))]
        for _ in range(pick.randrange(4)):
            shared = pick.choice(passages)
            cut = pick.randrange(0, len(shared) // 2)
            parts += [shared[cut:] if pick.random() < 0.4 else shared, words(pick.randrange(30))]
        texts.append(" ".join(parts))
    return texts


@pytest.mark.parametrize("length, largest", [(64, 5000), (100, 2), (400, 5000)])
def test_against_all_strings(spark, texts, length, largest):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[20], "y"), (30, texts[30], "y"), (31, texts[40], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    got = without_repeats(docs, length=length, largest_group=largest).select(
        "doc_id", "kept", F.size("_removed" if "_removed" in docs.columns else "removed").alias("n"), F.col("_kept"), "removed").collect()
    want = plain([r[1] for r in rows], length)
    assert any(w[1] for w in want)
    key = lambda *x: str((x[0], x[1], x[2], x[3], hashlib.sha256(x[4]).hexdigest()))
    assert sorted(key(r.doc_id, r.kept, sum(s.end - s.start for s in r.removed), r.n, bytes(r._kept)) for r in got) == sorted(
        key(r[0], r[2], w[1], w[2], w[3]) for r, w in zip(rows, want))


def test_whole_characters_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "é" * 50 + "a"), (2, "ß" + "é" * 50)], "doc_id long, text string")
    kept = [r.kept.decode() for r in without_repeats(docs, length=65, whole_characters=True).collect()]
    assert sorted(kept) == ["a", "ß"]
    assert without_repeats(docs.limit(0)).count() == 0
