"""Tables that grow by runs: each load adds a folder with the rows of the keys it changed.

Nothing that is stored gets rewritten, and readers see only runs that were written whole.
For each key the rows of its last run count. After RUNS runs the current rows are written as
one new run, and the folders before it are emptied, so outdated rows are gone by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.plans.loads import _fs, exists
from souk.session import shared_dir

RUNS = 30


def whole_runs(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the runs to read: the last one that holds the whole table, and those after it."""
    fs, path = _fs(spark, table)
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    done = sorted(int(n[4:]) for n in names if n.startswith("run=") and exists(spark, f"{table}/{n}/_SUCCESS"))
    whole = [int(n[6:]) for n in names if n.startswith("whole=") and exists(spark, f"{table}/{n}/_SUCCESS")]
    return [n for n in done if n >= max(whole, default=0)]


def read_runs(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of all runs, with ``run``; None before the first."""
    runs = whole_runs(spark, table)
    return spark.read.option("basePath", table).parquet(*[f"{table}/run={n}" for n in runs]) if runs else None


def add_run(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Store ``rows``; a folder left by a run that was stopped is written over."""
    number = max(whole_runs(spark, table), default=0) + 1
    rows.write.mode("overwrite").parquet(f"{table}/run={number}")


def last_rows(rows: DataFrame, key: str) -> DataFrame:
    """The rows of each key's last run."""
    last = F.max("run").over(Window.partitionBy(key))
    return rows.withColumn("__last", last).filter("run = __last").drop("__last", "run")


def gather_runs(spark: SparkSession, table: str, current: DataFrame, runs: int = RUNS) -> None:
    """If ``table`` has more than ``runs`` runs, write its ``current`` rows as one and empty the others."""
    old = whole_runs(spark, table)
    if len(old) <= runs:
        return
    add_run(spark, table, current)
    nothing = current.limit(0)
    # From here on readers start at the new run.
    nothing.write.mode("overwrite").parquet(f"{table}/whole={old[-1] + 1}")
    for number in old:
        nothing.write.mode("overwrite").parquet(f"{table}/run={number}")


def unseen(spark: SparkSession, log: str, rows: DataFrame, unique: list[str]) -> DataFrame:
    """Those of ``rows`` that the runs of ``log`` don't have yet, told apart by ``unique``."""
    shared_dir(spark)
    stored = read_runs(spark, log)
    return (rows if stored is None else rows.join(stored.select(*unique), unique, "left_anti").select(*rows.columns)).checkpoint()


def with_stored(spark: SparkSession, log: str, new: DataFrame, key: str) -> DataFrame:
    """``new`` and all rows of the same keys in ``log``."""
    stored = read_runs(spark, log)
    return new if stored is None else new.unionByName(stored.join(new.select(key).distinct(), key, "left_semi").select(*new.columns))
