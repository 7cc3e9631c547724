"""SimHash against its definition written out bit by bit, on texts made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash

from souk.llm.simhash import SIDE, _near, fingerprint, near_duplicate_groups
from tests.test_components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["Eins", "zwei", "drei", "VIER", "fünf", "ÉÄ", "\xa0x", "a\x1cb", "7"]
    rows = [(i, t) for i, t in enumerate(["", None, " \n", "one", "One two", "one  two\tthree", "\x85", "word " * 5000])]
    for i in range(60):
        base = [pick.choice(words) + str(pick.randrange(50)) for _ in range(300)]
        for copy in range(pick.choice([1, 1, 3, 12])):
            text = list(base)
            for _ in range(copy % 3):
                text[pick.randrange(300)] = "changed"
            rows.append((1000 - len(rows), " ".join(text)))
    return rows + rows[20:25] + [(None, "one"), (None, "alone here")]


def test_fingerprints_follow_the_definition(rows):
    for _, text in rows:
        assert fingerprint(text or "") == plain_fingerprint(text or "")


def test_components_against_all_pairs(spark, rows):
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    bits = [plain_fingerprint(t or "") for _, t in rows]
    links = [(a, b) for a in set(bits) for b in set(bits) if a < b and (a ^ b).bit_count() <= 2]
    assert links
    group = components(links)
    smallest = {}
    for (doc, _), b in zip(rows, bits):
        if doc is not None:
            smallest[group.get(b, b)] = min(doc, smallest.get(group.get(b, b), doc))
    want = [(doc, b, smallest.get(group.get(b, b))) for (doc, _), b in zip(rows, bits)]
    assert sorted(map(str, want)) == sorted(str((r[0], r[1] % 2**64, r[2])) for r in got)


def test_large_tiles_lose_no_pair():
    some = np.random.default_rng(0)
    bits = np.unique(some.integers(0, 1 << 12, 3 * SIDE).astype(np.uint64))
    counts = np.bitwise_count(bits).astype(int)
    bits, counts = bits[np.argsort(counts, kind="stable")], np.sort(counts)
    left, right = _near(bits, counts, 2)
    near = np.bitwise_count(bits[:, None] ^ bits) <= 2
    assert set(zip(left.tolist(), right.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near, 1)))))


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
