"""How far the word use of each source is from the other sources of its language.

The index of terms is built in one pass over the texts. A task collects the postings of a
block of documents in memory; when they fill their share of it, the block's term frequencies
leave as a run sorted by term, and the next block starts. Spark deals the runs by a hash of
(language, term) and merges them in order, spilling to disk as needed, and equal terms that
arrive one after the other are added up.

Two sources are compared over all terms of their language, though most terms are in neither.
A sum that takes every term as absent is exact for those. Terms that one of the two has are
corrected by how often each frequency occurs in it, and only terms that both have are
visited one by one, with their corrections added up inside the task.

All arithmetic is on whole numbers. Null text, language and source count as empty strings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.texts import read, slices
from souk.operators.ranking import global_row_number
from souk.session import shared_dir

LEAST_DOCUMENTS = 3  # that a term must be in, of one language
LEADING_TERMS = 200  # reported for each source
POSTINGS = 2_000_000  # in memory before they are added up, and again before a run leaves
KNOWN_TERMS = 500_000  # different ones in a block
PAIRS = 1 << 20  # corrections at once
RUN_ROWS = 20_000  # of a run sent at once
RUNS = "lang string, term string, documents long, sources array<string>, counts array<long>"

# Bytes that are in no term become spaces, and A-Z are lower-cased; bytes over 127 stay.
TERMS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _added_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` in order, and for each the sums of ``values``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = _starts(keys)
    return keys[starts], *[np.add.reduceat(v[order], starts) if len(starts) else v for v in values]


class Block:
    """Postings of the documents seen since the last run left."""

    def __init__(self):
        self.terms: dict[bytes, int] = defaultdict(count().__next__)
        self.groups: dict[tuple[str, str], int] = defaultdict(count().__next__)
        self.pending: list[tuple[np.ndarray, ...]] = []  # term and group in one number, occurrences, documents
        self.held = 0

    def add(self, langs: list[str], sources: list[str], texts: list[str]) -> None:
        number, found, lengths = self.terms.__getitem__, [], []
        for text in texts:
            words = text.encode().translate(TERMS).split()
            found.append(np.fromiter(map(number, words), np.int64, len(words)))
            lengths.append(len(words))
        groups = np.fromiter(map(self.groups.__getitem__, zip(langs, sources)), np.int64, len(texts))
        keys = np.concatenate(found) << 24 | np.repeat(np.arange(len(texts)), lengths)  # a slice has fewer texts than that
        keys, occurrences = np.unique(keys, return_counts=True)
        self.pending.append((keys >> 24 << 32 | groups[keys & (1 << 24) - 1], occurrences, np.ones(len(keys), np.int64)))
        self.held += len(keys)
        if self.held > POSTINGS:
            self.add_up()

    def add_up(self) -> None:
        if self.pending:
            self.pending = [_added_up(*map(np.concatenate, zip(*self.pending)))]
            self.held = len(self.pending[0][0])

    def full(self) -> bool:
        return self.held > POSTINGS // 2 and len(self.pending) == 1 or len(self.terms) > KNOWN_TERMS

    def run(self) -> Iterator[pa.RecordBatch]:
        """One row for each language and term, in order."""
        self.add_up()
        if not self.held:
            return
        keys, occurrences, documents = self.pending[0]
        terms = sorted(self.terms)
        rank = np.empty(len(terms), np.int64)
        rank[np.fromiter(map(self.terms.__getitem__, terms), np.int64, len(terms))] = np.arange(len(terms))
        langs, sources = zip(*self.groups)
        names = sorted(set(langs))
        lang_of = np.array([names.index(x) for x in langs])
        group = keys & (1 << 32) - 1
        term, lang = rank[keys >> 32], lang_of[group]
        order = np.lexsort((term, lang))
        term, lang, group, occurrences, documents = (x[order] for x in (term, lang, group, occurrences, documents))
        starts = np.append(_starts(lang, term), len(term))
        terms, names, sources = pa.array(terms, pa.binary()).cast(pa.string()), pa.array(names), pa.array(sources)
        for at in range(0, len(starts) - 1, RUN_ROWS):
            some = starts[at:at + RUN_ROWS + 1]
            a, b, ends = some[0], some[-1], pa.array(some - some[0], pa.int32())
            yield pa.RecordBatch.from_arrays([
                names.take(pa.array(lang[some[:-1]])), terms.take(pa.array(term[some[:-1]])),
                pa.array(np.add.reduceat(documents[a:b], some[:-1] - a)),
                pa.ListArray.from_arrays(ends, sources.take(pa.array(group[a:b]))),
                pa.ListArray.from_arrays(ends, pa.array(occurrences[a:b]))], ["lang", "term", "documents", "sources", "counts"])


def _block_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = Block()
    for batch in batches:
        for part in slices(batch, 2):
            block.add(*[column.to_pylist() for column in part.columns])
            if block.full():
                yield from block.run()
                block = Block()
    yield from block.run()


def _merged(rows: pa.Table) -> pa.Table:
    """Rows of the same language and term, which follow each other, as one."""
    lengths = pc.list_value_length(rows["sources"]).to_numpy()
    starts = np.concatenate(([0], np.flatnonzero(pc.or_(*[pc.not_equal(rows[c][1:], rows[c][:-1]) for c in ("lang", "term")]).to_numpy()) + 1))
    row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
    sources = pc.list_flatten(rows["sources"]).combine_chunks().dictionary_encode()
    keys, counts = _added_up(np.repeat(row, lengths) << 32 | sources.indices.to_numpy(), pc.list_flatten(rows["counts"]).to_numpy())
    ends = pa.array(np.searchsorted(keys >> 32, np.arange(len(starts) + 1)), pa.int32())
    first = rows.select(["lang", "term"]).take(pa.array(starts))
    return pa.table({"lang": first["lang"], "term": first["term"], "documents": np.add.reduceat(rows["documents"].to_numpy(), starts),
                     "sources": pa.ListArray.from_arrays(ends, sources.dictionary.take(pa.array(keys & (1 << 32) - 1))),
                     "counts": pa.ListArray.from_arrays(ends, pa.array(counts))})


def _merge_runs(batches: Iterator[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """Frequencies of all terms in enough documents, from rows in order of language and term."""
    held = None
    for batch in batches:
        if len(batch):
            rows = pa.Table.from_batches([batch])
            rows = _merged(rows if held is None else pa.concat_tables([held, rows]))
            held, whole = rows.slice(len(rows) - 1), rows.slice(0, len(rows) - 1)  # the last term may go on in the next batch
            yield from whole.filter(pc.greater_equal(whole["documents"], least_documents)).to_batches()
    if held is not None:
        yield from held.filter(pc.greater_equal(held["documents"], least_documents)).to_batches()


def term_frequencies(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, documents, sources, counts): how often each source has each term.

    Terms are runs of ASCII letters and other characters beyond ASCII, with A-Z lower-cased.
    Kept are those in at least ``least_documents`` documents of the language.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = texts.mapInArrow(_block_runs, RUNS)
    return runs.repartition("lang", "term").sortWithinPartitions("lang", "term") \
               .mapInArrow(lambda batches: _merge_runs(batches, least_documents), RUNS)


def div(a: Column, b: Column) -> Column:
    """Whole-number quotient; both are positive."""
    return F.call_function("div", a, b)


def share(occurrences: Column, total: Column, terms: Column) -> Column:
    """1 + floor(1000000000 * (occurrences + 1) / (total + terms)), three digits at a time so that no product overflows."""
    whole, rest, quotient = total + terms, occurrences + 1, F.lit(0).cast("long")
    for _ in range(3):
        quotient, rest = quotient * 1000 + div(rest * 1000, whole), rest * 1000 % whole
    return quotient + 1


def divergence(p: Column, q: Column) -> Column:
    """One term's part in how far shares ``p`` are from ``q``."""
    return div((p - q) * (p - q), q)


def _shared_term_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of sources, what terms that both have add to the sum of their one-sided corrections."""
    names = ["a", "b", "value"]
    far = lambda p, q: (p - q) ** 2 // q
    held, size = [], 0

    def added_up() -> tuple[np.ndarray, np.ndarray]:
        return _added_up(*map(np.concatenate, zip(*held)))

    def rows(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys >> 32), pa.array(keys & (1 << 32) - 1), pa.array(values)], names)

    for batch in batches:
        lengths = pc.list_value_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64)
        group, p, absent = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
        partners = np.repeat(lengths, lengths)  # each entry meets all entries of its term
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        upto = np.cumsum(partners)
        at = 0
        while at < len(group):
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS, "right")))
            n = partners[at:end]
            a = np.repeat(np.arange(at, end), n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:end], n)
            a, b = a[group[a] != group[b]], b[group[a] != group[b]]
            value = far(p[a], p[b]) - far(p[a], absent[b]) - far(absent[a], p[b]) + far(absent[a], absent[b])
            held.append(_added_up(group[a] << 32 | group[b], value))
            size += len(held[-1][0])
            at = end
            if size > PAIRS:
                held = [added_up()]
                size = len(held[0][0])
                if size > PAIRS // 2:
                    yield rows(*held[0])
                    held, size = [], 0
    if held:
        yield rows(*added_up())


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, leading_terms: int = LEADING_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): each source against the others and against its language.

    Part ``pair`` has every other source of the language and the divergence from it, summed
    over all terms kept for the language; 0 where there are none. Part ``term`` has the terms
    that the source uses more than its language does, up to rank ``leading_terms``. Ranks go by
    falling value, then by item.
    """
    shared_dir(documents.sparkSession)
    found = term_frequencies(documents, least_documents).select(
        "lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("in_lang"),
        F.arrays_zip("sources", "counts").alias("entries")).checkpoint()
    langs = found.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    entries = found.select("lang", "term", "in_lang", F.explode("entries").alias("e")).select(
        "lang", "term", "in_lang", F.col("e.sources").alias("source"), F.col("e.counts").alias("n"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = every.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))))
    groups = global_row_number(groups, ["lang", "source"], "group").checkpoint()

    p, q = F.col("p"), F.col("q")
    used = entries.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    typical = used.withColumn("q", share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))).filter(p > q).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(p, q).alias("value"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("b"), F.col("absent").alias("q"))
    # Terms that one source has: all with the same share are corrected at once.
    shares = used.groupBy("lang", F.col("group").alias("a"), "absent", "p").agg(F.count("*").alias("n")).join(other, "lang").filter("a != b")
    ones = shares.select(F.inline(F.array(*[
        F.struct(F.col(x).cast("long").alias("a"), F.col(y).cast("long").alias("b"), (F.col("n") * change).alias("value")) for x, y, change in (
            ("a", "b", divergence(p, q) - divergence(F.col("absent"), q)), ("b", "a", divergence(q, p) - divergence(q, F.col("absent"))))])))
    both = used.groupBy("lang", "term").agg(F.collect_list(F.struct("group", "p", "absent")).alias("e")).select(
        F.col("e.group").cast("array<long>").alias("group"), F.col("e.p").alias("p"), F.col("e.absent").alias("absent")).mapInArrow(_shared_term_corrections, "a long, b long, value long")
    corrections = ones.unionByName(both).groupBy("a", "b").agg(F.sum("value").alias("correction"))
    pairs = groups.withColumnRenamed("group", "a").join(other, "lang").filter("a != b").join(corrections, ["a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.when(F.col("terms") > 0, (
        F.col("terms") * divergence(F.col("absent"), q) + F.coalesce("correction", F.lit(0)))).otherwise(0).alias("value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value).alias("rank")
    return pairs.select("*", rank).unionByName(typical.select("*", rank).filter(F.col("rank") <= leading_terms))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of table ``documents`` differs from the others of its language."""
    return source_divergence(read(spark, folder, "documents"))
