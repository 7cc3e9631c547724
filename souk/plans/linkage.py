"""Accounts of the same person whose names are spelled differently.

Two accounts are compared if they have the same market and birth year, or the same email, and
their names agree once at most one letter is left out of each. A candidate's probability comes from how often
such an agreement happens by chance: the same comparison between accounts of one market and
the next, which are taken for different people, shows how many of the pairs found are none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import conform, norm_email
from souk.functions.text import norm_text
from souk.session import shared_dir

LINK_COLUMNS = "id_a bigint, id_b bigint, p_match double"


def spellings(name: Column) -> Column:
    """The name itself and with each letter left out."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), without))


def _agreements(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of rows with the same key, each once, with ``kind``: how they agree."""
    a, b = left.select("key", F.struct("id", "name", "email", "known").alias("a")), right.select("key", F.struct("id", "name", "email").alias("b"))
    # Spellings are many times larger than the table they come from, so Spark must not take them for small enough to broadcast.
    pairs = a.join(b.hint("merge"), "key").filter("a.id < b.id").select("a", "b").dropDuplicates(["a", "b"])
    letters = lambda n: F.array_sort(F.split(n, ""))
    slip = (F.when(F.col("a.name") == F.col("b.name"), "same")
             .when(F.length("a.name") != F.length("b.name"), "letter more")
             .when(letters(F.col("a.name")) == letters(F.col("b.name")), "letter moved").otherwise("letter changed"))
    email = F.when(F.col("a.email") == F.col("b.email"), "same email").when(F.col("a.email") != F.col("b.email"), "other email").otherwise("no email")
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.concat_ws(", ", slip, email, F.col("a.known").cast("string")).alias("kind"))


def linked_accounts(accounts: DataFrame) -> DataFrame:
    """(id_a, id_b, p_match): pairs of ``accounts`` that belong to one person more likely than not.

    ``accounts`` has the columns id, full_name, email, market_id and birth_year. Letter case,
    white space and Unicode composition don't matter; ids do not count as evidence.
    """
    shared_dir(accounts.sparkSession)
    rows = accounts.select("id", norm_text("full_name").alias("name"), norm_email("email").alias("email"), "market_id", "birth_year").filter(
        "name != ''").checkpoint()
    # One row for each market: the next market stands in for people who are surely others.
    markets = rows.select("market_id").distinct()
    ring = Window.orderBy("market_id")
    markets = markets.select("market_id", F.coalesce(F.lead("market_id").over(ring), F.min("market_id").over(Window.partitionBy())).alias("next"))
    key = lambda market: F.xxhash64(market, F.coalesce("birth_year", F.lit(-1)), "spelling")
    spelled = rows.withColumn("known", F.col("birth_year").isNotNull()).withColumn("spelling", F.explode(spellings(F.col("name"))))
    by_email = F.when(F.col("email").isNotNull(), F.xxhash64("email", "spelling"))
    own = spelled.withColumn("key", F.explode(F.array_compact(F.array(key(F.col("market_id")), by_email))))
    moved = spelled.join(F.broadcast(markets), "market_id").filter("next != market_id").withColumn("key", key(F.col("next")))
    found = _agreements(own, own).checkpoint()
    chance = _agreements(own, moved).groupBy("kind").agg(F.count("*").alias("by_chance"))

    # How many pairs each of the two comparisons looked at, in effect.
    sizes = rows.groupBy("market_id", "birth_year").agg(F.count("*").alias("n"))
    others = sizes.join(F.broadcast(markets), "market_id").select(F.col("next").alias("market_id"), F.col("birth_year").alias("year"), F.col("n").alias("m"))
    looked = sizes.join(others.withColumnRenamed("market_id", "to"), (F.col("market_id") == F.col("to")) & F.col("birth_year").eqNullSafe(F.col("year")), "left") \
                  .agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("own"), F.sum(F.col("n") * F.col("m") / 2).alias("chance"))
    own_pairs, chance_pairs = looked.first()
    scale = (own_pairs or 0) / (chance_pairs or 1)
    kinds = found.groupBy("kind").agg(F.count("*").alias("found")).join(chance, "kind", "left").select(
        "kind", (1 - F.least(F.lit(1.0), (F.coalesce("by_chance", F.lit(0)) + 0.5) * scale / F.col("found"))).alias("p_match"))
    return conform(found.join(F.broadcast(kinds), "kind").filter("p_match >= 0.5"), LINK_COLUMNS)  # some 24 kinds
