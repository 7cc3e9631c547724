"""Token ids on disk: one zstandard frame for each document, with a dictionary shared by all.

A store is a folder with two Parquet tables, so it can lie wherever Spark can write.
``dictionary`` holds the compression dictionary and its hash. Each row of ``blocks`` has
a run of documents in ascending order of their id: the frames one after the other, and
as index their ids, where their frames end and their numbers of tokens. A short document
is read by fetching its block and decompressing its frame alone. Every block names the
dictionary's hash, and reading with another dictionary fails.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souk.llm.texts import read, slices, tokenizer_file
from souk.session import shared_dir

KEPT_WORDS = 800_000  # whose ids a Python worker keeps, in some 180 MB
TOGETHER = 500  # new words that are encoded as one text
BLOCK_BYTES = 1 << 20  # compressed bytes after which a block ends
BLOCKS = ("part int, block int, dictionary_hash string, tokens_before long, n_tokens long, first_id long, last_id long, "
          "doc_ids array<long>, ends array<int>, lengths array<int>, frames binary")
LATIN = "ɐ"  # letters before it can be told from marks without looking further


class WordIds(dict):
    """Packed ids (little-endian unsigned 32-bit) by word between spaces, from the tokenizers library.

    The library splits at white space and behind a letter before punctuation in any case,
    so each distinct word, and what punctuation it ends with, is encoded once.
    """

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a process for each core
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self[""] = b""

    def learn(self, words: set[str]) -> None:
        parts = {}
        for word in words:
            stem = word.rstrip(".,;:!?")
            parts[word] = (stem, word[len(stem):]) if stem.isalpha() and max(stem) < LATIN else (word, "")
        stems = list({stem for stem, _ in parts.values() if stem not in self and stem.isalpha() and max(stem) < LATIN})
        for at in range(0, len(stems), TOGETHER):
            self._learn_letters(stems[at:at + TOGETHER])
        new = list({p for pair in parts.values() for p in pair if p not in self})
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[part] = np.array(found.ids, "<u4").tobytes()
        for word, (stem, end) in parts.items():
            self[word] = self[stem] + self[end]

    def _learn_letters(self, stems: list[str]) -> None:
        """Encode words of letters as one text, which is faster, and part their ids where a word ends."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(stems):
            for stem, a, b in zip(stems, [0, *ends[:-1].tolist()], ends.tolist()):
                self[stem] = ids[a:b].tobytes()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if len(self) > KEPT_WORDS:
            self.clear()
            self[""] = b""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self.learn({word for word in set().union(*split) if word not in self})
        return [b"".join(map(self.__getitem__, words)) for words in split]


_words: dict[str, WordIds] = {}  # one per Python worker, shared by its tasks


def _encode(file: str, texts: Sequence[str], end_id: int) -> list[bytes]:
    if file not in _words:
        _words[file] = WordIds(file)
    return [ids + np.uint32(end_id).tobytes() for ids in _words[file].encode(texts)]


def train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """A zstandard dictionary of about ``size`` bytes; the samples' own end if they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, list(samples)).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) or bytes(8))[-size:]


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1, dictionary_bytes: int = 1 << 16,
                 dictionary_documents: int = 2000) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the store at ``path``.

    Each document ends with ``end_id``; a null or empty text has that id alone. Null ids
    come first, and rows that share an id follow each other by a hash of their text. The
    dictionary is trained on how ``dictionary_documents`` documents begin, which bears on size only.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    beginnings = rows.limit(dictionary_documents).select(F.substring("text", 1, 1 << 16).alias("text"))
    samples = _encode(tokenizer, [r.text for r in beginnings.toLocalIterator()], end_id)
    dictionary = train_dictionary(samples, dictionary_bytes)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        part, block, before = TaskContext.get().partitionId(), 0, 0
        ids, frames, lengths, size = [], [], [], 0

        def finished() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = {"part": part, "block": block, "dictionary_hash": name, "tokens_before": before, "n_tokens": sum(lengths),
                   "first_id": min(known, default=None), "last_id": max(known, default=None), "doc_ids": ids,
                   "ends": list(accumulate(map(len, frames))), "lengths": lengths, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for some in slices(batch, 1):
                for doc, packed in zip(some.column(0).to_pylist(), _encode(tokenizer, some.column(1).to_pylist(), end_id)):
                    ids.append(doc)
                    frames.append(pack(packed))
                    lengths.append(len(packed) // 4)
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield finished()
                        block, before = block + 1, before + sum(lengths)
                        ids, frames, lengths, size = [], [], [], 0
        if ids:
            yield finished()

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("dictionary_hash", pa.string()), ("tokens_before", pa.int64()),
                        ("n_tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", longs), ("ends", ints),
                        ("lengths", ints), ("frames", pa.binary())])
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, ids: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, start, token_ids) of all documents in the store, or of those with the given ids.

    ``start`` counts the tokens of all documents before it and ``token_ids`` (binary) are
    little-endian unsigned 32-bit integers. With ``ids``, only blocks that may hold one of
    them are read, and only their frames are decompressed.
    """
    name, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each part of the table, so this stays small.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    wanted = None if ids is None else set(ids)
    if wanted is not None:
        blocks = blocks.filter((F.col("last_id") >= min(wanted, default=0)) & (F.col("first_id") <= max(wanted, default=-1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        unpack = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in batches:
            for i in range(len(batch)):
                used, start, docs, ends, lengths = (batch.column(c)[i].as_py() for c in range(5))
                if used != name:
                    raise ValueError(f"block was compressed with dictionary {used}, not {name}")
                frames = memoryview(batch.column(5)[i].as_buffer())
                out = []
                for doc, a, b, before, n in zip(docs, [0, *ends], ends, accumulate(lengths, initial=start), lengths):
                    if wanted is None or doc in wanted:
                        out.append((doc, before, unpack(frames[a:b], max_output_size=4 * n)))
                columns = zip(*out) if out else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                                                 ["doc_id", "start", "token_ids"])

    return blocks.join(F.broadcast(parts), "part").select(
        "dictionary_hash", (F.col("part_start") + F.col("tokens_before")).alias("start"), "doc_ids", "ends", "lengths", "frames"
    ).mapInArrow(run, "doc_id long, start long, token_ids binary")


def stored_tokens_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write table ``documents`` as a token store, read it back, and return place, size and checksum of each document."""
    path = f"{shared_dir(spark).rstrip('/')}/tokens-{uuid.uuid4()}"
    write_tokens(read(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
