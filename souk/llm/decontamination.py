"""Find benchmark phrases in training texts with one FM-index per shard of documents.

A shard is a slice of a task's documents. Its words become numbers; words that no phrase
has, and runs of other words too short for any phrase, cannot lie in an occurrence and
only separate the rest. Of what remains the shard gets an FM-index: the symbols before
each suffix in sorted order, kept in a wavelet tree. All phrases are searched backwards
at once through its ranks, occurrences are located by walking to the nearest sampled
suffix position, and the spans of words that they cover are merged.

Every task searches for all phrases, so a benchmark is broadcast only up to a size. The
phrases of a larger one are joined to the windows of the texts by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.llm.texts import read, slices
from souk.session import shared_dir

#: Lower-cased letters, digits and bytes of other scripts as they are, all others 0.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                       for b in range(256)], np.uint8)
SAMPLED = 16  # every so many positions are kept with the index
AT_ONCE = 1 << 20  # bytes whose words are hashed at once
BENCHMARK_BYTES = 16 << 20  # a larger benchmark is joined instead of broadcast
ITEM_BYTES = 100  # what an item takes beside its text
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PLACES = 4096
_values = np.append(0, np.random.default_rng(7).integers(1, 1 << 63, 255, np.uint64)).astype(np.uint64)
_powers = np.multiply.accumulate(np.array([1] + [0x9E3779B97F4A7C15] * (PLACES - 1), np.uint64))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(start, 64-bit hash) of every word in ``data``, with A-Z lower-cased.

    A hash is the sum of a random value for each byte times a power for its place.
    """
    found = WORD_BYTES[np.frombuffer(data, np.uint8)]
    inside = found != 0
    start = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(start):
        return start, np.empty(0, np.uint64)
    found = found[start[0]:]
    place = np.arange(len(found)) - np.repeat(start - start[0], np.diff(start, append=len(data)))
    weight = _powers[place % PLACES]
    if len(found) > PLACES and place.max() >= PLACES:  # very long words
        weight *= (2 * (place // PLACES) + 1).astype(np.uint64)
    hashes = np.add.reduceat(_values[found] * weight, start - start[0])
    return start, (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, given the words' hashes."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, np.uint64)
    for place in range(size):
        total += hashes[place:place + n] * _powers[place + 1]
    return (total ^ total >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)


class WaveletTree:
    """Ranks of symbols in a sequence, one array of bits a level, answered for many at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), len(symbols) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before position ``at``."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            right = symbol >> bit & 1 == 1
            start = np.where(right, zeros + ones[start], start - ones[start])
            at = np.where(right, zeros + ones[at], at - ones[at])
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            right = ones[at + 1] > ones[at]
            out |= right.astype(at.dtype) << bit
            at = np.where(right, zeros + ones[at], at - ones[at])
        return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order; each 0 is a symbol of its own, so repeats end there."""
    n = len(text)
    zeros = text == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, text + n)
    _, rank = np.unique(rank, return_inverse=True)
    reach = 1
    while True:
        after = np.concatenate((rank[reach:] + 1, np.zeros(min(reach, n), rank.dtype)))
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if new[-1] == n - 1:
            return order
        rank[order] = new
        reach *= 2


class FmIndex:
    """An index of one shard; 0 separates parts, and the text must end with it."""

    def __init__(self, text: np.ndarray, largest: int):
        order = suffix_order(text)
        before = text[order - 1]
        self.tree = WaveletTree(before, max(1, int(largest).bit_length()))
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        kept = (order % SAMPLED == 0) | (before == 0)
        self.kept, self.position = kept, order[kept]
        self.place = np.cumsum(kept) - 1

    def search(self, phrases: np.ndarray, rows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; ``phrases`` has one in each row, or in each of ``rows``."""
        rows = np.arange(len(phrases)) if rows is None else rows
        which = np.arange(len(rows))
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.kept))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[rows[which], column]
            low = self.smaller[symbol] + self.tree.rank(symbol, low)
            high = self.smaller[symbol] + self.tree.rank(symbol, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        n = high - low
        row = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.repeat(which, n), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        steps, found, left = 0, np.zeros(len(row), np.int64), np.arange(len(row))
        while len(left):
            here = self.kept[row]
            found[left[here]] = self.position[self.place[row[here]]] + steps
            row, left, steps = row[~here], left[~here], steps + 1
            symbol = self.tree.symbol(row)
            row = self.smaller[symbol] + self.tree.rank(symbol, row)
        return found


class Phrases:
    """All windows of consecutive words of benchmark items, ready to be searched.

    A phrase is kept as the place where it first stands in the items' words.
    """

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int):
        self.names = [item for item, _ in items]
        hashed = [word_hashes(text.encode())[1] for _, text in items]
        length = np.array([len(h) for h in hashed], np.int64)
        hashes = np.concatenate([np.empty(0, np.uint64), *hashed])
        self.words = np.unique(hashes)
        self.text = np.searchsorted(self.words, hashes) + 1
        self.some = np.zeros(1 << 16, bool)
        self.some[self.words >> np.uint64(48)] = True
        self.first: dict[int, np.ndarray] = {}
        self.owners: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        begin, sizes = np.cumsum(length) - length, np.minimum(length, window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            of = np.flatnonzero(sizes == size)
            n = length[of] - size + 1
            at = np.repeat(begin[of] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            _, first, phrase = np.unique(window_hashes(hashes, size)[at], return_index=True, return_inverse=True)
            self.first[size] = at[first]
            pairs = np.unique(phrase * len(items) + np.repeat(of, n))
            self.owners[size] = np.searchsorted(pairs, np.arange(len(first) + 1) * len(items)), pairs % len(items)

    def search(self, index: FmIndex, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of phrases of ``size`` words."""
        return index.search(sliding_window_view(self.text, size), self.first[size])

    def items(self, size: int, phrase: int) -> set[str | None]:
        ends, owner = self.owners[size]
        return {self.names[i] for i in owner[ends[phrase]:ends[phrase + 1]].tolist()}

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words in no phrase."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.some[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        same = self.words[at] == hashes[maybe]
        out[maybe[same]] = at[same] + 1
        return out


def search_shard(texts: Sequence[str], phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set]]:
    """For each text its number of words, merged spans of hit words, and items found."""
    counts, numbers, held, size = np.zeros(len(texts), np.int64), [], [], 0
    encoded = [t.encode() for t in texts]
    for i, data in enumerate(encoded):
        held.append(data)
        size += len(data) + 1
        if size < AT_ONCE and i + 1 < len(texts):
            continue
        start, hashes = word_hashes(b"\n".join(held))
        ends = np.cumsum([len(d) + 1 for d in held])
        words = np.searchsorted(start, ends)
        counts[i + 1 - len(held):i + 1] = np.diff(words, prepend=0)
        # A 0 after each text keeps phrases from crossing into the next one.
        numbers.append(np.insert(phrases.numbers(hashes), words, 0) if len(phrases.words) else np.zeros(len(hashes) + len(held), np.int64))
        held, size = [], 0
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set] = [set() for _ in texts]
    if not phrases.first:
        return counts, spans, items
    text = np.concatenate(numbers)
    edge = np.flatnonzero(np.diff(np.concatenate(([False], text != 0, [False])).astype(np.int8)))
    first, n = edge[::2], edge[1::2] - edge[::2]
    first, n = first[n >= min(phrases.first)], n[n >= min(phrases.first)]
    if not len(first):
        return counts, spans, items
    # Parts that can hold a phrase, with the 0 behind each, and where they came from.
    origin = np.repeat(first - (np.cumsum(n + 1) - n - 1), n + 1) + np.arange((n + 1).sum())
    index = FmIndex(text[origin], len(phrases.words))
    begins = np.cumsum(counts + 1) - counts - 1  # of texts, each with its 0
    covered = np.zeros(len(text) + 1, np.int64)
    for size in phrases.first:
        which, at = phrases.search(index, size)
        at = origin[at]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + size, -1)
        where = np.searchsorted(begins, at, "right") - 1
        for doc, phrase in np.unique(np.stack((where, which)), axis=1).T.tolist():
            items[doc].update(phrases.items(size, phrase))
    edge = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(covered) > 0))))
    where = np.searchsorted(begins, edge[::2], "right") - 1
    for doc, a, b in zip(where.tolist(), (edge[::2] - begins[where]).tolist(), (edge[1::2] - begins[where]).tolist()):
        spans[doc].append((a, b))
    return counts, spans, items


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 13,
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(row, n_words, spans, items) for each row of ``documents``; ``row`` holds all its columns.

    A phrase is any ``window`` consecutive words of an item, or all words of a shorter one.
    ``spans`` are the (start, end) ranges of words that occurrences cover, merged;
    ``items`` names the items with a phrase in the text, each once and sorted as strings.
    A null text has no words, an item without words has no phrase, and hits of an item
    without an id count but name nothing. A benchmark of up to BENCHMARK_BYTES is broadcast
    and searched for in one pass without a shuffle; a larger one gives the same result
    through a join.
    """
    phrases = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")).filter("text != ''")
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size = phrases.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("item"), F.lit(0)) + ITEM_BYTES)).first()[0]
    find = _searched if (size or 0) <= BENCHMARK_BYTES else _joined
    return find(rows, phrases, window)


def _searched(rows: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Hits from an FM-index per slice of texts; the whole ``benchmark`` is broadcast."""
    shared = rows.sparkSession.sparkContext.broadcast([tuple(r) for r in benchmark.collect()])
    schema = StructType([rows.schema["row"], *StructType.fromDDL(
        "n_words long, spans array<struct<start: int, end: int>>, items array<string>").fields])
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(shared.value, window)
        for batch in batches:
            for part in slices(batch, 1):
                counts, spans, items = search_shard(part.column(1).to_pylist(), phrases)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(counts),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(span)),
                    pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string()))], schema.names)

    return rows.mapInArrow(run, schema)


def _joined(rows: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The same hits from a join of hashed windows, for a ``benchmark`` of any size.

    Texts are told apart by two hashes, so copies of a text count once. A bitmap of fixed
    size keeps most windows that are in no item from being shuffled.
    """
    spark = rows.sparkSession
    shared_dir(spark)

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1).to_pylist()):
                hashes = word_hashes(text.encode())[1]
                size = min(window, len(hashes))
                found = window_hashes(hashes, size).view(np.int64) if size else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size, np.int32)), pa.array(found),
                                                  pa.repeat(item, len(found))], ["size", "phrase", "item"])

    phrases = benchmark.mapInArrow(of_items, "size int, phrase long, item string").distinct().checkpoint()
    sizes = [r[0] for r in phrases.select("size").distinct().collect()]  # at most ``window``
    # One bit for each value of a hash's first 27 bits: at most 2^21 rows of 64 bits.
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(phrase, 37) & 63 as int))")
    table = phrases.groupBy(F.shiftrightunsigned("phrase", 43).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << 21, np.uint64)
    bitmap[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(bitmap)

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, one = shared.value, np.uint64(1)
        for batch in batches:
            for part in slices(batch, 2):
                hashed = [word_hashes(t.encode())[1] for t in part.column(2).to_pylist()]
                for size in sizes:
                    found = [window_hashes(h, size) for h in hashed]
                    start = np.concatenate([np.arange(len(f), dtype=np.int32) for f in found])
                    text = np.repeat(np.arange(len(found)), [len(f) for f in found])
                    found = np.concatenate(found)
                    maybe = known[found >> np.uint64(43)] >> (found >> np.uint64(37) & np.uint64(63)) & one == one
                    text = pa.array(text[maybe])
                    yield pa.RecordBatch.from_arrays([
                        part.column(0).take(text), part.column(1).take(text), pa.array(start[maybe]),
                        pa.array(np.full(len(text), size, np.int32)), pa.array(found[maybe].view(np.int64))], ["a", "b", "start", "size", "phrase"])

    key, phrase = ["a", "b"], ["size", "phrase"]
    hashes = [F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")]
    hits = rows.select(*hashes, "text").mapInArrow(of_texts, "a long, b long, start int, size int, phrase long") \
               .join(phrases.select(*phrase).distinct(), phrase, "left_semi").distinct().checkpoint()
    items = hits.select(*key, *phrase).distinct().join(phrases, phrase).groupBy(*key).agg(F.sort_array(F.collect_set("item")).alias("items"))
    before = Window.partitionBy(*key).orderBy("start", "size")
    end = F.col("start") + F.col("size")
    apart = F.coalesce(F.col("start") > F.max(end).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    spans = hits.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0))) \
                .groupBy(*key, "span").agg(F.min("start").alias("start"), F.max(end).alias("end")) \
                .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    found = rows.select("row", F.regexp_count("text", F.lit(WORDS)).cast("long").alias("n_words"), *hashes).join(spans.join(items, key), key, "left")
    return found.select("row", "n_words", F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias("spans"),
                        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def hit_words():
    """Column: words that the spans of ``benchmark_hits`` cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated():
    """Column: whether hits cover a twentieth of a text's words or more."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, those that 13-word phrases of ``benchmark`` cover, and the items found."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return benchmark_hits(documents, read(spark, folder, "benchmark")).select(
        "row.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"))
