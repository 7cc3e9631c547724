"""Vector codes against a plain version in Python's own numbers, on vectors made up for the test."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from souk.llm import vector_codes


def plain(rows, parts=8, entries=16, rounds=6):
    """{row number: (code, error)} and the digest, written as the definition reads."""
    kept = [(vec, i, v) for i, (vec, v, _) in enumerate(rows) if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = -(-max((len(v) for _, _, v in kept), default=0) // parts)
    whole = lambda v: [math.floor(4096 * Fraction(x)) for x in v] + [0] * (parts * size - len(v))
    kept = [(vec, i, [whole(v)[p * size:(p + 1) * size] for p in range(parts)]) for vec, i, v in kept]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0))
    books = [[list(v[p]) for _, _, v in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min((far(x, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = {}
            for _, _, v in kept:
                mine.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, vs in mine.items():
                book[i] = [sum(c) // len(vs) for c in zip(*vs)]
    found = {}
    for _, i, v in kept:
        chosen = [nearest(v[p], books[p]) for p in range(parts)]
        found[i] = "".join(f"{c[1]:02x}" for c in chosen), sum(c[0] for c in chosen)
    text = ",".join(str(x) for book in books for e in book for x in e)
    return found, hashlib.sha256(text.encode()).hexdigest()


def vectors(n, width, seed, spread=1.0):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, spread) for _ in range(width)] for _ in range(7)]
    near = lambda c: [float(np.float32(x + pick.gauss(0, spread / 3))) for x in c]
    return [(i, near(pick.choice(centres)), pick.choice([None, 1, 2])) for i in range(n)]


ODD = [(1000, None, 1), (1001, [], 1), (1002, [1.0, None], 2), (1003, [float("nan")], 2), (1004, [float("-inf")], 2), (1005, [0.0] * 16, None)]
CASES = {
    "clusters and odd rows": vectors(300, 64, 1) + ODD,
    "repeated and equal vectors": vectors(40, 16, 2) * 3 + [(-1, [0.5] * 16, 1)] * 20,
    "parts of three components": vectors(60, 24, 3),
    "lengths differ": vectors(30, 13, 4) + [(i + 500, v[:5], label) for i, v, label in vectors(30, 13, 5)],
    "few vectors": vectors(5, 16, 6),
    "beyond 64 bits": vectors(50, 16, 7, 1e30) + [(i + 50, v, label) for i, v, label in vectors(20, 16, 8)],
}


@pytest.mark.parametrize("name", CASES)
def test_codes_follow_the_definition(spark, name):
    rows = CASES[name]
    df = spark.createDataFrame([(i, vec, v) for i, (vec, v, _) in enumerate(rows)], "row int, vec_id long, embedding array<float>")
    codebooks = vector_codes.fit_codebooks(df.repartition(5))
    want, digest = plain(rows)
    got = {r.row: (r.code, r.error) for r in vector_codes.encode_vectors(df, codebooks, ["row"]).collect()}
    assert got == {i: (code, error if error < 2**63 else None) for i, (code, error) in want.items()}
    assert vector_codes.codebooks_digest(codebooks) == digest


def test_errors_add_up_over_labels(spark, tmp_path):
    rows = CASES["clusters and odd rows"]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    want, digest = plain(rows)
    total = {}
    for i, (_, error) in want.items():
        total[rows[i][2]] = total.get(rows[i][2], 0) + error
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in vector_codes.vector_codes_job(spark, str(tmp_path)).collect()}
    assert got == {rows[i][0]: (*found, total[rows[i][2]], digest) for i, found in want.items()}


def test_transform_scales_squared_distances():
    parts = np.random.default_rng(0).integers(-99, 99, (20, 6))
    changed = vector_codes.walsh_hadamard(parts)
    assert np.array_equal(((changed[:, None] - changed) ** 2).sum(2), 8 * ((parts[:, None] - parts) ** 2).sum(2))
    signs = vector_codes.walsh_hadamard(np.eye(8, dtype=np.int64))
    assert [(np.diff(signs[:, i]) != 0).sum() for i in range(8)] == list(range(8))


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0
