"""Remove every byte that lies in a string of ``length`` bytes found more than once.

This is a radix sort of all suffixes, most significant digit first, that stops at depth
``length``: suffixes still in one group there start with the same string, and suffixes
alone in their group leave early, which nearly all do in the first pass. A digit is the
64-bit fingerprint of a block of bytes, so a pass takes many bytes at once.

1. Of the ``length``-byte string at each position, the first digit is the smallest
   fingerprint of its ``core``-byte blocks. Equal strings have it at the same place, and
   neighbouring positions mostly share it, so a run of positions is one row.
2. Runs whose whole text occurs again are repeated throughout.
3. What is left are the runs at the ends of repeated passages. Their bytes meet by first
   digit, and further passes of ``core`` bytes each sort their suffixes to the full depth.
   First digits with very many different runs are counted window by window instead, in
   an aggregation that any number of tasks can share.

Texts are judged as they came in, all of them against all. Matches never cross rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.llm.texts import map_texts, read, scratch_table, slices, unused
from souk.session import shared_dir

ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]  # odd multipliers
PLACE = np.uint64((1 << 22) - 1)  # low bits of a digit that hold its position while the smallest is sought
LONG = 1 << 21  # bytes of a long text that are cut into runs at once
SORTED = 4 << 20  # bytes of runs whose suffixes are sorted at once


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * ODD[0]
    x ^= x >> np.uint64(32)
    x += b
    x *= ODD[1]
    x ^= x >> np.uint64(29)
    return x


def digits(data: bytes, width: int) -> np.ndarray:
    """The fingerprint of the ``width`` bytes at each position; ``width`` is a power of two from 8."""
    x = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * ODD[2]
    at = 8
    while at < width:
        x = _mixed(x[:len(data) - 2 * at + 1], x[at:])
        at *= 2
    return x


def core_of(length: int) -> int:
    """Bytes of a digit: the largest power of two of at most half of ``length``."""
    if length < 32:
        raise ValueError("repeated strings must have 32 bytes or more")
    return 1 << (length // 2).bit_length() - 1


def runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(first, last, place, digit) of runs of positions whose strings share their first digit.

    ``place`` is where the block with that digit starts. Long texts come in parts.
    """
    core = core_of(length)
    span = length - core + 1
    for at in range(0, max(0, len(data) - length + 1), LONG):
        found = digits(data[at:at + LONG + length - 1], core)
        n = len(found) - span + 1
        key = np.full(-(-len(found) // span) * span, np.uint64(2**64 - 1))
        key[:len(found)] = found & ~PLACE | np.arange(len(found), dtype=np.uint64)
        key = key.reshape(-1, span)
        ahead = np.minimum.accumulate(key, 1).ravel()[span - 1:span - 1 + n]
        behind = np.minimum.accumulate(key[:, ::-1], 1)[:, ::-1].ravel()[:n]
        place = (np.minimum(ahead, behind) & PLACE).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        last = np.concatenate((first[1:] - 1, [n - 1]))
        yield first + at, last + at, place[first] + at, found[place[first]]


def _run_rows(rows: DataFrame, length: int) -> DataFrame:
    """One row (id, text_hash, first, last, digit, whole) for each run of each text."""
    schema = StructType(rows.select("id", "text_hash").schema.fields
                        + StructType.fromDDL("first int, last int, digit long, whole long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                row, columns = [], [[np.empty(0, np.int64)] for _ in range(4)]
                for i, text in enumerate(part.column(2)):
                    data = text.as_buffer().to_pybytes() if text.is_valid else b""
                    for first, last, _, digit in runs(data, length):
                        whole = [xxhash.xxh3_64_intdigest(data[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                        row.append(np.full(len(first), i))
                        for column, new in zip(columns, (first, last, digit.view(np.int64), np.array(whole, np.uint64).view(np.int64))):
                            column.append(new)
                if row:
                    keys = part.select([0, 1]).take(pa.array(np.concatenate(row)))
                    first, last, digit, whole = (np.concatenate(c).astype(np.int64) for c in columns)
                    yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                                                      pa.array(digit), pa.array(whole)], schema.names)

    return rows.select("id", "text_hash", "text").mapInArrow(run, schema)


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text`` compressed, for a smaller shuffle."""
    others = [c for c in rows.columns if c != "text"]

    def worker():
        pack = zstandard.ZstdCompressor(level=1).compress
        return lambda texts: [pa.array([pack(t.encode()) for t in texts], pa.binary())]

    return map_texts(rows, others, "text", "packed binary", worker)


def _edge_texts(rows: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``edges`` with the bytes of each run, and where its first digit is among them."""
    wanted = edges.groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("digit", "times", "first", "last")).alias("runs"))
    joined = _same_text(_packed(rows), wanted, "inner").select("id", "text_hash", "packed", "runs")
    schema = StructType(edges.select("id", "text_hash", "digit", "times", "first").schema.fields
                        + StructType.fromDDL("place int, bytes binary").fields)

    def run(batches):
        unpack, core = zstandard.ZstdDecompressor().decompress, core_of(length)
        for batch in batches:
            for i in range(len(batch)):
                data, wanted = unpack(batch.column(2)[i].as_py()), batch.column(3)[i].as_py()
                texts = [data[r["first"]:r["last"] + length] for r in wanted]
                place = [int(np.flatnonzero(digits(t, core).view(np.int64) == r["digit"])[0]) for t, r in zip(texts, wanted)]
                keys = batch.slice(i, 1).select([0, 1]).take(pa.array([0] * len(wanted)))
                made = [pa.array([r[k] for r in wanted], kind)
                        for k, kind in (("digit", pa.int64()), ("times", pa.int32()), ("first", pa.int32()))]
                yield pa.RecordBatch.from_arrays([*keys.columns, *made, pa.array(place, pa.int32()), pa.array(texts, pa.binary())], schema.names)

    return joined.mapInArrow(run, schema)


def _positions(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of the given runs: its run, its position there, and that in the joined runs."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    n = sizes - length + 1
    run = np.repeat(np.arange(len(texts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return run, at, at + (np.cumsum(sizes) - sizes)[run]


def _depths(length: int) -> list[int]:
    """Where the digits start that together cover a string of ``length`` bytes."""
    core = core_of(length)
    return [*range(0, length - core, core), length - core]


def repeated_at(groups: np.ndarray, places: np.ndarray, texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(run, position) of strings that occur again in a run of the same group."""
    run, at, where = _positions(texts, length)
    digit = digits(b"".join(texts), core_of(length))
    # Equal strings have the first digit at the same place.
    group = groups[run].astype(np.uint64) * ODD[0] + (places[run] - at).astype(np.uint64)
    for depth in _depths(length):
        key = _mixed(group, digit[where + depth])
        order = np.argsort(key)
        key = key[order]
        same = key[1:] == key[:-1]
        more = np.concatenate((same, [False])) | np.concatenate(([False], same))
        left = order[more]  # suffixes alone in their group are not repeated
        run, at, where, group = run[left], at[left], where[left], key[more]
        if not len(left):
            break
    return run, at


def _sorted_edges(edges: DataFrame, length: int) -> DataFrame:
    """(id, text_hash, first, last): repeated positions of runs that occur once as a whole."""
    schema = StructType(edges.select("id", "text_hash").schema.fields + StructType.fromDDL("first int, last int").fields)

    def found(table: pa.Table) -> list[pa.RecordBatch]:
        group, times, first, place = (table.column(c).to_numpy() for c in ("digit", "times", "first", "place"))
        run, at = repeated_at(group, place, table.column("bytes").to_pylist(), length)
        once = times[run] == 1
        order = np.lexsort((at[once], run[once]))
        run, at = run[once][order], at[once][order]
        begins = np.ones(len(run), bool)
        begins[1:] = (np.diff(run) != 0) | (np.diff(at) != 1)
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(run))[:len(start)] - 1
        keys = table.select(["id", "text_hash"]).take(pa.array(run[start]))
        at = [pa.array((first[run[i]] + at[i]).astype(np.int32)) for i in (start, end)]
        return pa.Table.from_arrays([*keys.columns, *at], schema.names).to_batches()

    def run(batches):
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for part in slices(batch, batch.schema.get_field_index("bytes")):
                held.append(part)
                size += part.nbytes
                if size < SORTED:
                    continue
                table = pa.Table.from_batches(held)
                digit = table.column("digit").to_numpy()
                whole = int(np.argmax(digit == digit[-1]))  # the last group may go on
                if whole:
                    yield from found(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield from found(pa.Table.from_batches(held))

    return edges.repartition("digit").sortWithinPartitions("digit").mapInArrow(run, schema)


def _counted_edges(edges: DataFrame, length: int) -> DataFrame:
    """As ``_sorted_edges``, with one row for each string, for groups too large to sort in one task."""
    keys = edges.select("id", "text_hash", "times")
    schema = StructType(keys.schema.fields + StructType.fromDDL("first int, high long, low long").fields)

    def run(batches):
        for batch in batches:
            for part in slices(batch, batch.schema.get_field_index("bytes")):
                texts = part.column("bytes").to_pylist()
                run, at, where = _positions(texts, length)
                digit = digits(b"".join(texts), core_of(length))
                high = low = np.zeros(len(where), np.uint64)
                for depth in _depths(length):
                    high, low = _mixed(high, digit[where + depth]), _mixed(digit[where + depth], low)
                columns = part.select(["id", "text_hash", "times"]).take(pa.array(run)).columns
                first = part.column("first").to_numpy()[run] + at
                yield pa.RecordBatch.from_arrays([*columns, pa.array(first.astype(np.int32)), pa.array(high.view(np.int64)),
                                                  pa.array(low.view(np.int64))], schema.names)

    strings = edges.mapInArrow(run, schema)
    again = strings.groupBy("high", "low").count().filter("count > 1")
    return strings.filter("times = 1").join(again, ["high", "low"], "left_semi").select(
        "id", "text_hash", "first", F.col("first").alias("last"))


def _same_text(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (id, text_hash), null ids included; the columns of ``right`` come last."""
    right = right.withColumnsRenamed({"id": "_id", "text_hash": "_hash"})
    return left.join(right, left["id"].eqNullSafe(right["_id"]) & (left["text_hash"] == right["_hash"]), how).drop("_id", "_hash")


def repeated_strings(rows: DataFrame, length: int, largest_group: int = 5000) -> DataFrame:
    """(id, text_hash, first, last): runs of positions in ``rows`` whose strings occur again.

    ``rows`` has the columns id, text_hash and text. First digits with more than
    ``largest_group`` different runs are counted instead of sorted in one task.
    """
    shared_dir(rows.sparkSession)
    with scratch_table(_run_rows(rows, length)) as all_runs:
        # Stored first, so that the join can split a digit that very many runs have.
        again = all_runs.groupBy("digit").count().filter("count > 1").select("digit").checkpoint()
        some = all_runs.join(again, "digit", "left_semi").checkpoint()
    kinds = some.groupBy("digit", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "text_hash", "first", "last")).alias("one")).checkpoint()
    throughout = some.join(kinds.filter("times > 1"), ["digit", "whole"], "left_semi").select("id", "text_hash", "first", "last")
    mixed = kinds.groupBy("digit").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).filter("kinds > 1 and least = 1")
    edges = kinds.join(mixed, "digit").select("digit", F.col("times").cast("int"), "kinds", "one.*").checkpoint()
    few, many = F.col("kinds") <= largest_group, F.col("kinds") > largest_group
    found = throughout.unionByName(_sorted_edges(_edge_texts(rows, edges.filter(few), length), length))
    if not edges.filter(many).isEmpty():
        found = found.unionByName(_counted_edges(_edge_texts(rows, edges.filter(many), length), length))
    return found


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 400,
                    largest_group: int = 5000, whole_characters: bool = False) -> DataFrame:
    """The columns of ``documents`` without ``text``, then what is left of it and what went.

    ``kept`` (binary) is the rest and ``removed`` lists the (start, end) spans of bytes that
    are gone: those in a string of ``length`` bytes that also starts anywhere else, in
    another row or the same one. With ``whole_characters``, the parts of characters that a
    span has cut through go too. A null text counts as empty. Spans belong to an id and
    text, so ids may be null or repeated. If ``documents`` has columns named kept or
    removed, the new ones get an underscore in front.
    """
    kept, removed = unused(documents, "kept", "removed")
    others = [c for c in documents.columns if c != text]
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(value).alias("text_hash"), value.alias("text"),
                            F.struct(*others).alias("row"))
    spans = repeated_strings(rows.drop("row"), length, largest_group).groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = _same_text(_packed(rows), spans, "left").select("row", "packed", "runs")
    schema = StructType(joined.select("row").schema.fields + StructType.fromDDL(
        "kept binary, removed array<struct<start: int, end: int>>").fields)

    def run(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in slices(batch, 1):
                kepts, cuts = [], []
                for packed, found in zip(part.column(1).to_pylist(), part.column(2)):
                    data = unpack(packed)
                    if spans := merged_spans(found, length):
                        ends = [0, *(x for s in spans for x in s), len(data)]
                        data = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                        if whole_characters:
                            data = data.decode(errors="ignore").encode()
                    kepts.append(data)
                    cuts.append([{"start": a, "end": b} for a, b in spans])
                span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kepts, pa.binary()), pa.array(cuts, pa.list_(span))], schema.names)

    return joined.mapInArrow(run, schema).select(
        *[F.col("row").getField(c).alias(c) for c in others], F.col("kept").alias(kept), F.col("removed").alias(removed))


def merged_spans(found: pa.Scalar, length: int) -> list[tuple[int, int]]:
    """Spans of bytes that runs of positions cover, in order and joined where they touch."""
    if not found.is_valid:
        return []
    first, last = (found.values.field(k).to_numpy() for k in (0, 1))
    order = np.argsort(first, kind="stable")
    start, end = first[order], np.maximum.accumulate(last[order] + length)
    cut = np.flatnonzero(start[1:] > end[:-1]) + 1
    return list(zip(start[np.concatenate(([0], cut))].tolist(), end[np.concatenate((cut, [len(end)])) - 1].tolist()))


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the bytes and spans that repeated 400-byte strings cover, and a digest of the rest."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(documents).select(
        "doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
