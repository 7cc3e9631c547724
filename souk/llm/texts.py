"""Run a Python function over the text column of a DataFrame, in Arrow batches of bounded size."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.session import shared_dir

#: Text handed to a function at once: whole texts, split off once they hold this many bytes.
SLICE_BYTES = 8 << 20

Worker = Callable[[Sequence[str]], Sequence[pa.Array]]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``; any location and extra columns that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to the shared folder and read back, until the block ends.

    Several passes then read columns of it without computing it again, also after
    executors are lost. What the block returns must not read it any more.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows that hold about SLICE_BYTES of ``column``, one row at least."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast("int64"))
    start = done = 0
    for row, end in enumerate(ends.to_pylist(), 1):
        if end - done >= SLICE_BYTES or row == len(ends):
            yield batch.slice(start, row - start)
            start, done = row, end


def map_texts(df: DataFrame, keep: Sequence[str], text: str, results: str,
              make_worker: Callable[[], Worker]) -> DataFrame:
    """Columns ``keep`` of ``df``, then the columns ``results`` (DDL) computed from ``text``.

    ``make_worker`` runs once per task and returns a function from texts (null as "")
    to one Arrow array per result column. Only ``keep`` and ``text`` are read, so other
    columns of ``df`` can have any name. There is no shuffle.
    """
    kept = df.select(*keep)
    schema = StructType(kept.schema.fields + StructType.fromDDL(results).fields)
    width, names = len(keep), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = make_worker()
        for batch in batches:
            for part in slices(batch, width):
                texts = pc.fill_null(part.column(width), "").to_pylist()
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *worker(texts)], names)

    return df.select(*keep, F.col(text).cast("string").alias("")).mapInArrow(run, schema)
