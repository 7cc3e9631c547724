"""Compress vectors to one byte for each of a few parts, in exact integer arithmetic.

Vectors become whole numbers and are cut into parts. Each part position has a codebook of a
few entries, and a vector's code names the nearest entry for each part. Codebooks start from
the vectors with the smallest ids and improve in rounds of k-means.

The nearest entry is sought after an integer Walsh-Hadamard transform, which multiplies all
squared distances by the padded length of a part and moves most of a difference into the
first coefficients. Squared differences are added up coefficient by coefficient, in order of
sequency (sign changes), and an entry is dropped once its sum exceeds the distance of another.

Whole numbers are 64-bit where no sum can overflow them, and Python's own elsewhere, so the
result is exact for all finite vectors and does not depend on how Spark splits the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.llm.texts import read
from souk.session import shared_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LIMB_BITS = 40  # sums travel in limbs, so that Spark can add any number of them up as longs
LONGEST = 2**63 - 1


def whole(value: float, scale: int = SCALE) -> int:
    """floor(scale * value), exact for any finite value if ``scale`` is a power of two."""
    return int(value) * scale if abs(value) > 2**53 else int(np.floor(value * scale))


def whole_numbers(vectors: pa.Array, width: int, scale: int = SCALE) -> np.ndarray:
    """A row of ``width`` whole numbers for each vector; short vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) and np.abs(values).max() >= 2**40:
        rows, numbers = np.zeros((len(lengths), width), object), np.array([whole(v, scale) for v in values.tolist()], object)
    else:
        rows, numbers = np.zeros((len(lengths), width), np.int64), np.floor(values * scale).astype(np.int64)
    rows[np.arange(width) < lengths[:, None]] = numbers
    return rows


def _butterflies(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform over the last axis, coefficients in natural order."""
    half = 1
    while half < parts.shape[-1]:
        pairs = parts.reshape(*parts.shape[:-1], -1, 2, half)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        parts = np.stack((a + b, a - b), -2).reshape(parts.shape)
        half *= 2
    return parts


@cache
def sequency_order(length: int) -> np.ndarray:
    """Positions of the coefficients of a transform of ``length``, by number of sign changes."""
    signs = _butterflies(np.eye(length, dtype=np.int64))
    return np.argsort((np.diff(signs, axis=0) != 0).sum(0))


def walsh_hadamard(parts: np.ndarray) -> np.ndarray:
    """The transform of zero-padded ``parts`` in order of sequency; squared distances grow by the padded length."""
    length = 1 << max(0, parts.shape[-1] - 1).bit_length()
    padded = np.zeros((*parts.shape[:-1], length), parts.dtype)
    padded[..., :parts.shape[-1]] = parts
    return _butterflies(padded)[..., sequency_order(length)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry (the first, in ties) and their squared Euclidean distance."""
    n, length = len(parts), 1 << max(0, parts.shape[-1] - 1).bit_length()
    largest = max((int(abs(x).max()) for x in (parts, entries) if x.size), default=0)
    if 4 * length * length * largest * largest >= 2**62:
        parts, entries = parts.astype(object), entries.astype(object)
    x, e = walsh_hadamard(parts), walsh_hadamard(entries)
    if not n or not len(e):
        return np.zeros(n, np.int64), np.zeros(n, np.int64)
    first = (x[:, :1] - e[:, 0]) ** 2
    likely = e[np.argmin(first, 1)]
    bound = ((x - likely) ** 2).sum(1)  # no entry farther than this is nearest
    row, entry = np.nonzero(first <= bound[:, None])
    far = first[row, entry]
    for i in range(1, length):
        far = far + (x[row, i] - e[entry, i]) ** 2
        near = far <= bound[row]
        row, entry, far = row[near], entry[near], far[near]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(far, starts)
    found = np.flatnonzero(far == least[row])  # rows are in order, and so are the entries of each
    found = found[np.diff(row[found], prepend=-1) != 0]
    return entry[found], least // length


def _assigned(vectors: pa.Array, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts (row, part, component), chosen entries (row, part) and squared distances (row, part)."""
    n_parts, _, size = codebooks.shape
    parts = whole_numbers(vectors, n_parts * size).reshape(len(vectors), n_parts, size)
    found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(n_parts)]
    return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def usable(vector: str) -> F.Column:
    """Whether a vector is set and all its components are finite."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))  # NaN counts as larger than infinity
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def _sums(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Per part position and entry the sum of its assigned parts, with their count as last component."""
    n_parts, n_entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, n_entries, size + 1), object)
        for batch in batches:
            parts, chosen, _ = _assigned(batch.column(0), codebooks)
            for p in range(n_parts):
                for e in np.unique(chosen[:, p]).tolist():
                    mine = parts[chosen[:, p] == e, p]
                    total[p, e] += np.append(mine.sum(0), len(mine)).astype(object)
        rows = []
        for place, value in enumerate(total.ravel().tolist()):
            sign, value, limb = (-1 if value < 0 else 1), abs(value), 0
            while value:
                rows.append((place, limb, sign * (value & ((1 << LIMB_BITS) - 1))))
                value, limb = value >> LIMB_BITS, limb + 1
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else ((),) * 3,
                                                                              (pa.int32(), pa.int32(), pa.int64()))], ["place", "limb", "value"])

    limbs = vectors.mapInArrow(run, "place int, limb int, value long").groupBy("place", "limb").agg(F.sum("value").alias("value"))
    total = np.zeros(n_parts * n_entries * (size + 1), object)
    for place, limb, value in limbs.collect():  # a few numbers for each component of a codebook
        total[place] += value << (LIMB_BITS * limb)
    return total.reshape(n_parts, n_entries, size + 1)


def fit_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` rounds over all usable vectors.

    They start from the ``entries`` vectors with the smallest ids, nulls last and ties by
    components; fewer vectors make fewer entries. Vectors count as ending in zeros up to the
    longest one's length, and that up to a multiple of ``parts``.
    """
    kept = vectors.filter(usable(vector)).select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
    size = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    codebooks = whole_numbers(first.column(0), parts * size).reshape(first.num_rows, parts, size).transpose(1, 0, 2)
    for _ in range(rounds if size else 0):
        total = _sums(kept.select("vector"), codebooks)
        count = total[..., -1:]
        codebooks = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), codebooks)
        if not codebooks.size or int(abs(codebooks).max()) <= LONGEST:
            codebooks = codebooks.astype(np.int64)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, keep: Sequence[str] = ("vec_id",), vector: str = "embedding") -> DataFrame:
    """Columns ``keep``, ``code`` and ``error`` of every usable vector.

    ``code`` has two hexadecimal digits for each part. ``error`` sums the squared distances
    of the parts to their entries; it is null if it exceeds a long.
    """
    kept = vectors.filter(usable(vector)).select(*keep, F.col(vector).alias(""))
    schema = StructType(kept.schema.fields[:-1] + StructType.fromDDL("code string, error long").fields)
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            _, chosen, far = _assigned(batch.column(width), codebooks)
            digits, n = chosen.astype(np.uint8).tobytes().hex(), 2 * chosen.shape[1]
            codes = [digits[i:i + n] for i in range(0, n * len(batch), n)]
            errors = [e if e <= LONGEST else None for e in far.astype(object).sum(1).tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(codes), pa.array(errors, pa.int64())], schema.names)

    return kept.mapInArrow(run, schema)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable row of ``embeddings``, with the error summed over its label."""
    shared_dir(spark)
    vectors = read(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(vectors)
    coded = encode_vectors(vectors, codebooks, ["vec_id", "label"]).checkpoint()
    total = F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long")
    labels = coded.groupBy(F.col("label").alias("same")).agg(
        F.when(F.count("error") == F.count("*"), total).alias("label_error"))
    return coded.join(labels, coded["label"].eqNullSafe(labels["same"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
