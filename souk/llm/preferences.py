"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations start with are rendered once, as prompt. What follows
is rendered for each, with the spans of characters that a model learns from: the
assistant's words and the mark that ends its turn. All other characters are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _rendered(turns: Column) -> Column:
    """Turns as text: ``<|im_start|>role``, the words, ``<|im_end|>``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(f"{END}\n"))), "")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def _learned(turns: Column) -> Column:
    """(start, end) spans of characters of ``_rendered(turns)`` that the assistant wrote, its end marks included."""
    empty = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(done, turn):
        start = done["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, add, lambda done: done["spans"])


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair_id of ``turns`` (pair_id, chosen, turn, role, text; more columns are ignored).

    Returns pair_id, n_common (turns in the prompt), prompt, and for both sides the
    completion and its learned spans. ``usable`` says that the assistant speaks in both
    completions; it is false for equal conversations and for those with one side only.

    Turns go by their number; repeated turns count once, and turns that share a number
    follow each other by role and text. A null text is empty and a null role is ``user``.
    Marks inside a text get a space after ``<``, so that no text can end its turn.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), text.alias("text"))
    sides = turns.groupBy("pair_id").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("chosen") == side, turn))).alias(name)
        for name, side in (("yes", True), ("no", False))])
    spoken = lambda turns: F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    sides = sides.select("pair_id", spoken(F.col("yes")).alias("yes"), spoken(F.col("no")).alias("no"))
    # The first place where the two differ; one array's end counts as different.
    same = F.zip_with("yes", "no", lambda a, b: F.coalesce(a == b, F.lit(False)))
    first = F.coalesce(F.array_position(same, False), F.lit(0)).cast("int")
    common = F.when(first == 0, F.size("yes")).otherwise(first - 1)
    rest = lambda side: F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side) - F.col("n_common"), F.lit(0)))
    parts = sides.withColumn("n_common", common).select(
        "pair_id", "n_common", F.slice("yes", F.lit(1), F.col("n_common")).alias("both"), rest("yes").alias("yes"), rest("no").alias("no"))
    return parts.select(
        "pair_id", "n_common", _rendered(F.col("both")).alias("prompt"),
        _rendered(F.col("yes")).alias("chosen"), _learned(F.col("yes")).alias("chosen_learned"),
        _rendered(F.col("no")).alias("rejected"), _learned(F.col("no")).alias("rejected_learned"),
        (F.exists("yes", lambda t: t["role"] == "assistant") & F.exists("no", lambda t: t["role"] == "assistant")).alias("usable"))
