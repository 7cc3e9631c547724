"""SimHash near-duplicate detection by exact tiled comparison of 64-bit fingerprints.

A fingerprint sums the hash bits of a text's word shingles. Two texts are linked if
their fingerprints differ in at most ``radius`` bits, and linked texts form components.

Each distinct fingerprint is compared once, however many texts have it. With the bits
cut into ``radius`` + 2 blocks, two linked fingerprints agree in two blocks at least, so
fingerprints are dealt into tiles by every pair of blocks. Inside a tile numpy compares
all rows with exclusive-or and bit counts; a tile is sorted by population count, and
parts whose counts differ by more than ``radius`` are skipped. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.texts import map_texts, read
from souk.operators.components import linked_components
from souk.session import shared_dir

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SIDE = 1024  # rows of a part of a tile that are compared at once
SHINGLES = 1 << 16  # hashes of a long text whose bits are counted at once


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of ``text``; 0 if it has no words.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is 1 if it is
    set in over half of the XXH64 hashes of all shingles, repeats included. A text of
    fewer words than a shingle is one shingle.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES):
        spans = zip(starts[at:min(n, at + SHINGLES)].tolist(), ends[at:at + SHINGLES].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                 shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """Columns ``keep`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def worker():
        def run(texts):
            bits = np.array([fingerprint(t, shingle_words, seed) for t in texts], np.uint64)
            return [pa.array(bits.view(np.int64))]

        return run

    return map_texts(documents, keep, text, "fingerprint long", worker)


def _near(bits: np.ndarray, counts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in one tile, sorted by population count, within ``radius``."""
    left, right = [], []
    for a in range(0, len(bits), SIDE):
        for b in range(a, len(bits), SIDE):
            if counts[b] - counts[min(a + SIDE, len(bits)) - 1] > radius:
                break
            near = np.bitwise_count(bits[a:a + SIDE, None] ^ bits[None, b:b + SIDE]) <= radius
            i, j = np.nonzero(np.triu(near, 1) if a == b else near)
            left.append(i + a)
            right.append(j + b)
    return np.concatenate(left), np.concatenate(right)


def _first_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the first one that the given pairs connect it to."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[left], first[right])
        after = first.copy()
        for side in (left, right):
            np.minimum.at(after, first[side], low)
            np.minimum.at(after, side, low)
        after = after[after]
        if np.array_equal(after, first):
            return first
        first = after


def _tile_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what is near in each tile; rows come sorted by tile."""
    def links(tile: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        counts = np.bitwise_count(bits).astype(np.int64)
        edges = np.flatnonzero(np.diff(tile)) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(tile)]))
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        small = ends - starts <= 32
        for apart in range(1, 32):  # all small tiles together, by distance of their rows
            i = np.flatnonzero(tile[apart:] == tile[:-apart]) if len(tile) > apart else left[0]
            if not len(i):
                break
            i = i[np.repeat(small, ends - starts)[i]]
            i = i[np.bitwise_count(bits[i] ^ bits[i + apart]) <= radius]
            left.append(i)
            right.append(i + apart)
        for start, end in zip(starts[~small].tolist(), ends[~small].tolist()):
            i, j = _near(bits[start:end], counts[start:end], radius)
            first = _first_reachable(end - start, i, j)
            moved = np.flatnonzero(first != np.arange(end - start))
            left.append(moved + start)
            right.append(first[moved] + start)
        return pa.RecordBatch.from_arrays([pa.array(bits.view(np.int64)[np.concatenate(x)]) for x in (left, right)],
                                          ["a", "b"])

    held = [np.empty(0, np.int64), np.empty(0, np.uint64)]
    for batch in batches:
        if not len(batch):
            continue
        new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)]
        tile, bits = (np.concatenate(x) for x in zip(held, new))
        whole = int(np.argmax(tile == tile[-1]))  # the last tile may go on in the next batch
        if whole:
            yield links(tile[:whole], bits[:whole])
        held = [tile[whole:], bits[whole:]]
    if len(held[0]):
        yield links(*held)


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b): links that connect all fingerprints of ``distinct`` within ``radius`` bits."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for i in chosen for bit in range(edges[i], edges[i + 1]))
             for chosen in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    bits = F.col("fingerprint")
    tiles = distinct.select(bits, F.explode(F.array(*[
        F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("tile"))
    return (tiles.select("tile", "fingerprint").repartition("tile")
                 .sortWithinPartitions("tile", F.bit_count("fingerprint"), "fingerprint")
                 .mapInArrow(lambda batches: _tile_links(batches, radius), "a long, b long"))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the row's own included. A
    null text has no words and the fingerprint 0, which links like any other. A row
    with a null id takes part; its component is null if no row in it has an id.
    """
    shared_dir(documents.sparkSession)
    rows = fingerprints(documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")),
                        ["id"], "text", shingle_words, seed).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    found = linked_components(fingerprint_links(distinct, radius), "a", "b")
    group = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
                    .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = group.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = group.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    found = near_duplicate_groups(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
