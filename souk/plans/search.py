"""Site search: how well it serves shoppers, and the keyword index behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.columns import conform, json_value
from souk.functions.text import nfc, norm_text, words
from souk.operators.carry import carry_last, order_key
from souk.plans.base import clean_events
from souk.plans.sql_common import CLEAN_EVENTS
from souk.session import use_utc
from souk.sources.tables import Tables

FOLLOWED_MICROS = 30 * 60 * 1_000_000
INDEX_COLUMNS = "word string, product_id bigint, tf bigint, df bigint, weight double"


def search_quality_report(site_events: DataFrame) -> DataFrame:
    """Per search phrase: searches, those without results, and those followed by a view or an added product.

    Events follow their device's last search if that was at most 30 minutes before.
    """
    events = clean_events(site_events).filter(F.col("event_type").isin("search", "product_view", "add_to_cart")) \
        .select("device_id", "event_id", "event_type", "props", order_key("event_time").alias("t"))
    search = F.when(F.col("event_type") == "search", F.struct(
        "event_id", "t", json_value("props", "$.q", "string").alias("q"),
        F.coalesce(json_value("props", "$.results", "bigint") == 0, F.lit(False)).alias("empty")))
    followed = carry_last(events.withColumn("search", search).drop("props"), "device_id", "t", ["event_id"],
                          F.col("search"), "last_search") \
        .filter(F.col("t") - F.col("last_search.t") <= FOLLOWED_MICROS)
    searches = followed.groupBy("last_search").agg(F.max(F.col("event_type") == "product_view").alias("viewed"),
                                                   F.max(F.col("event_type") == "add_to_cart").alias("added"))
    # Phrases are normalized after counting, once for each way they are written.
    written = searches.groupBy("last_search.q").agg(
        F.count("*").alias("searches"), F.count_if("last_search.empty").alias("no_results"),
        F.count_if("viewed").alias("viewed"), F.count_if("added").alias("added"))
    phrase = norm_text("q")
    out = (written.withColumn("phrase", phrase).withColumn("phrase", F.when(F.col("phrase") != "", F.col("phrase")))
                  .groupBy("phrase").agg(*[F.sum(c).alias(c) for c in ("searches", "no_results", "viewed", "added")])
                  .withColumn("view_rate", F.col("viewed") / F.col("searches")))
    return conform(out, "phrase string, searches bigint, no_results bigint, viewed bigint, added bigint, view_rate double")


def search_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return search_quality_report(Tables(spark, root).site_events)


SEARCH_QUALITY_REPORT_SQL = "WITH " + CLEAN_EVENTS + """,
s AS (SELECT *, CASE WHEN json_valid(props) THEN props END AS p,
             lead(event_time) OVER w AS next_time, lead(event_id) OVER w AS next_id
      FROM clean WHERE event_type = 'search' WINDOW w AS (PARTITION BY device_id ORDER BY event_time, event_id)),
f AS (SELECT s.event_id, any_value(CASE WHEN json_type(p, '$.q') = 'VARCHAR' THEN p ->> '$.q' END) AS q,
             coalesce(any_value(p ->> '$.results') = '0', false) AS empty,
             coalesce(bool_or(c.event_type = 'product_view'), false) AS viewed,
             coalesce(bool_or(c.event_type = 'add_to_cart'), false) AS added
      FROM s LEFT JOIN clean c ON c.device_id = s.device_id AND (c.event_time, c.event_id) > (s.event_time, s.event_id)
       AND (s.next_id IS NULL OR (c.event_time, c.event_id) < (s.next_time, s.next_id))
       AND c.event_time <= s.event_time + INTERVAL 30 MINUTE
      GROUP BY 1)
SELECT nullif(trim(regexp_replace(lower(nfc_normalize(q)), '\\s+', ' ', 'g')), '') AS phrase, count(*) AS searches,
       count(*) FILTER (WHERE empty) AS no_results, count(*) FILTER (WHERE viewed) AS viewed,
       count(*) FILTER (WHERE added) AS added, count(*) FILTER (WHERE viewed) / count(*) AS view_rate
FROM f GROUP BY 1
"""


def product_search_index(products: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """One row per word and product holding it in title, category or tags, with its BM25 weight.

    A product's words count with repeats; products without words count in the mean length.
    """
    tags = F.try_variant_get(F.try_parse_json("attrs"), "$.tags", "array<variant>")
    tags = F.transform(F.filter(tags, lambda t: F.schema_of_variant(t) == "STRING"),
                       lambda t: F.try_variant_get(t, "$", "string"))
    text = F.concat_ws("\n", "title", "category_path", tags)
    held = products.select("product_id", words(F.lower(nfc(text))).alias("words"))
    corpus = held.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("length"))
    tf = held.select("product_id", F.size("words").alias("length"), F.explode("words").alias("word")) \
             .groupBy("word", "product_id", "length").agg(F.count("*").alias("tf"))
    df = tf.groupBy("word").agg(F.count("*").alias("df"))
    n, mean = corpus.select("n").scalar(), corpus.select("length").scalar()
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * (k1 + 1) * F.col("tf") / (F.col("tf") + k1 * (1 - b + b * F.col("length") / mean))
    return conform(tf.join(df, "word").withColumn("weight", weight), INDEX_COLUMNS)


def word_group(word: str | F.Column, groups: int = 256) -> F.Column:
    """The folder of the stored index that holds a word."""
    return F.pmod(F.xxhash64(word), F.lit(groups)).cast("int")


def write_search_index(index: DataFrame, path: str) -> None:
    """Store the index in folders of words, sorted, so that reading one word skips the rest.

    Ranges of (group, word, product) make up the tasks, so a very common word is shared by several.
    """
    order = ["word_group", "word", "product_id"]
    index.withColumn("word_group", word_group("word")).repartitionByRange(*order).sortWithinPartitions(*order) \
         .write.mode("overwrite").partitionBy("word_group").parquet(path)


def products_with_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The stored index rows of one word (lower-case, composed), best first."""
    group = spark.range(1).select(word_group(F.lit(word))).first()[0]
    rows = spark.read.parquet(path).filter((F.col("word_group") == group) & (F.col("word") == word))
    return conform(rows, INDEX_COLUMNS).orderBy(F.desc("weight"), "product_id")


PRODUCT_SEARCH_INDEX_SQL = """
WITH a AS (SELECT product_id, title, category_path, CASE WHEN json_valid(attrs) THEN attrs END AS a FROM products),
g AS (SELECT product_id, concat_ws(chr(10), title, category_path,
             array_to_string(list_transform(list_filter(CAST(json_extract(a, '$.tags[*]') AS JSON[]),
                 lambda t: json_type(t) = 'VARCHAR'), lambda t: t ->> '$'), chr(10))) AS txt FROM a),
w AS (SELECT product_id, regexp_extract_all(lower(nfc_normalize(txt)), '[\\p{L}\\p{Nd}]+') AS ws FROM g),
c AS (SELECT count(*) AS n, avg(len(ws)) AS mean FROM w),
t AS (SELECT word, product_id, any_value(l) AS l, count(*) AS tf
      FROM (SELECT product_id, len(ws) AS l, unnest(ws) AS word FROM w) GROUP BY 1, 2),
d AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM t)
SELECT word, product_id, tf, df,
       ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * l / mean)) AS weight
FROM d, c
"""
