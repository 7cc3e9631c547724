"""Review text jobs: masking personal data, copies, near copies, terms and search.

Normalized body: NFC, lower-cased, white-space runs collapsed, trimmed.
Words: maximal runs of Unicode letters or digits of the normalized body.
"""

from __future__ import annotations

import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.columns import conform, norm_space
from souk.functions.text import EMAIL_PATTERN, PHONE_PATTERN, WORD_PATTERN, nfc, norm_text, words
from souk.operators.minhash import similar_pairs
from souk.operators.ranking import global_row_number
from souk.session import use_utc
from souk.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


# Markers that never occur in review text; they tag each match during masking.
_OPEN, _MID, _CLOSE = "\u0001", "\u0002", "\u0003"
_COMBINED = f"({EMAIL_PATTERN})|({PHONE_PATTERN})"


def mask_pii(text: F.Column) -> F.Column:
    """Replace emails by '[email]' and phones by '[phone]', scanning left to right.

    One alternation pass finds every match without overlap; each match is
    wrapped in markers telling which alternative matched, then the marked
    spans are rewritten. Text outside matches is untouched.
    """
    marked = F.regexp_replace(text, F.lit(_COMBINED), F.lit(f"{_OPEN}$1{_MID}$2{_CLOSE}"))
    emails = F.regexp_replace(marked, F.lit(f"{_OPEN}[^{_MID}]+{_MID}{_CLOSE}"), F.lit("[email]"))
    return F.regexp_replace(emails, F.lit(f"{_OPEN}{_MID}[^{_CLOSE}]+{_CLOSE}"), F.lit("[phone]"))


def count_pii(text: F.Column) -> tuple[F.Column, F.Column]:
    marked = F.regexp_replace(text, F.lit(_COMBINED), F.lit(f"{_OPEN}$1{_MID}$2{_CLOSE}"))
    n_email = F.regexp_count(marked, F.lit(f"{_OPEN}[^{_MID}]+{_MID}{_CLOSE}"))
    n_phone = F.regexp_count(marked, F.lit(f"{_OPEN}{_MID}[^{_CLOSE}]+{_CLOSE}"))
    return F.coalesce(n_email, F.lit(0)), F.coalesce(n_phone, F.lit(0))


def review_pii_redaction(reviews: DataFrame) -> DataFrame:
    be, bp = count_pii(F.col("body"))
    te, tp = count_pii(F.col("title"))
    out = reviews.select("review_id", mask_pii(F.col("body")).alias("body_redacted"),
                         mask_pii(F.col("title")).alias("title_redacted"),
                         (be + te).alias("n_emails"), (bp + tp).alias("n_phones"))
    return conform(out, "review_id bigint, body_redacted string, title_redacted string, "
                        "n_emails int, n_phones int")


def review_pii_redaction_job(spark: SparkSession, root: str) -> DataFrame:
    return review_pii_redaction(_tables(spark, root).reviews)


def reviews_clean(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews: NFC body with personal data masked; copies marked; no raw body."""
    clean = norm_space(mask_pii(nfc("body")))
    r = reviews.withColumn("body_clean", clean).withColumn("norm_key", F.lower("body_clean"))
    firsts = r.groupBy("norm_key").agg(F.min("review_id").alias("first_review_id"))
    out = (r.join(firsts, "norm_key")
            .withColumn("is_copy", F.col("first_review_id") != F.col("review_id"))
            .withColumn("n_words", F.when(F.col("body_clean") == "", 0)
                        .otherwise(F.size(F.split("body_clean", " ")))))
    return conform(out, "review_id bigint, product_id bigint, shopper_id bigint, "
                        "submitted_at timestamp, stars tinyint, lang string, body_clean string, "
                        "n_words int, first_review_id bigint, is_copy boolean")


def reviews_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews_clean(_tables(spark, root).reviews)


def review_exact_duplicates(reviews: DataFrame) -> DataFrame:
    r = reviews.withColumn("norm", norm_text("body"))
    groups = r.groupBy("norm").agg(
        F.count("*").alias("group_size"),
        F.min_by("review_id", F.struct("submitted_at", "review_id")).alias("keep_id"),
        F.countDistinct("product_id").alias("n_products")).filter(F.col("group_size") >= 2)
    out = r.select("review_id", "norm").join(groups, "norm")
    return conform(out, "review_id bigint, keep_id bigint, group_size int, n_products int")


def review_exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return review_exact_duplicates(_tables(spark, root).reviews)


def first_copies(reviews: DataFrame) -> DataFrame:
    """Reviews that are not exact copies of an earlier review (earliest per normalized body)."""
    r = reviews.withColumn("__norm", norm_text("body"))
    w = Window.partitionBy("__norm").orderBy("submitted_at", "review_id")
    return r.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn", "__norm")


def product_rating_summary(reviews: DataFrame, prior_mean: float = 3.0,
                           prior_weight: int = 5) -> DataFrame:
    r = first_copies(reviews)
    out = r.groupBy("product_id").agg(
        F.count("*").alias("n_reviews"), F.avg("stars").alias("avg_stars"),
        F.array(*[F.count(F.when(F.col("stars") == s, 1)) for s in range(1, 6)]).alias("stars_hist"),
        ((F.sum("stars") + prior_mean * prior_weight) / (F.count("*") + prior_weight)).alias("damped"),
        F.sum("helpful_votes").alias("helpful_total"))
    return conform(out, "product_id bigint, n_reviews bigint, avg_stars double, "
                        "stars_hist array<bigint>, damped double, helpful_total bigint")


def product_rating_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return product_rating_summary(_tables(spark, root).reviews)


def verified_reviews(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reviews whose author bought the product (a paid or shipped version) before reviewing."""
    bought = (purchases.filter(F.col("status").isin("paid", "shipped") & F.col("shopper_id").isNotNull())
                       .select("shopper_id", "placed_at", F.explode("lines").alias("l"))
                       .filter(F.col("l.quantity") > 0)
                       .select("shopper_id", F.col("l.product_id").alias("product_id"), "placed_at")
                       .groupBy("shopper_id", "product_id")
                       .agg(F.sort_array(F.collect_set("placed_at")).alias("times")))
    r = reviews.select("review_id", "shopper_id", "product_id", "submitted_at")
    m = r.join(bought, ["shopper_id", "product_id"], "left")
    first = F.get(F.filter("times", lambda t: t < F.col("submitted_at")), 0)
    out = m.withColumn("first_bought_at", first).withColumn(
        "verified", F.col("first_bought_at").isNotNull())
    return conform(out, "review_id bigint, shopper_id bigint, product_id bigint, verified boolean, "
                        "first_bought_at timestamp")


def verified_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return verified_reviews(t.reviews, t.purchases)


VERIFIED_REVIEWS_SQL = """
WITH b AS (SELECT shopper_id, l.product_id AS product_id, placed_at
           FROM (SELECT shopper_id, placed_at, unnest(lines) AS l FROM purchases
                 WHERE status IN ('paid', 'shipped') AND shopper_id IS NOT NULL)
           WHERE l.quantity > 0),
f AS (SELECT r.review_id, min(b.placed_at) AS first_bought_at
      FROM reviews r JOIN b ON b.shopper_id = r.shopper_id AND b.product_id = r.product_id
       AND b.placed_at < r.submitted_at GROUP BY 1)
SELECT r.review_id, r.shopper_id, r.product_id, f.first_bought_at IS NOT NULL AS verified, f.first_bought_at
FROM reviews r LEFT JOIN f USING (review_id)
"""


def review_words(reviews: DataFrame, keep_null_lang: bool = False) -> DataFrame:
    r = reviews if keep_null_lang else reviews.filter(F.col("lang").isNotNull())
    return r.withColumn("words", words(norm_text("body")))


def review_term_stats(reviews: DataFrame, top: int = 20) -> DataFrame:
    r = review_words(reviews)
    n_docs = r.groupBy("lang").agg(F.count("*").alias("N"))
    per_doc = (r.select("lang", "review_id", F.explode("words").alias("word"))
                .groupBy("lang", "review_id", "word").agg(F.count("*").alias("c")))
    terms = per_doc.groupBy("lang", "word").agg(F.sum("c").alias("tf"), F.count("*").alias("df"))
    scored = terms.join(F.broadcast(n_docs), "lang").withColumn(
        "score", F.col("tf") * F.log(F.col("N") / F.col("df")))
    w = Window.partitionBy("lang").orderBy(F.desc("score"), "word")
    out = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return conform(out, "lang string, rank int, word string, tf bigint, df bigint, score double")


def review_term_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return review_term_stats(_tables(spark, root).reviews)


def review_bigram_counts(reviews: DataFrame, top: int = 50) -> DataFrame:
    r = review_words(reviews)
    pairs = F.when(F.size("words") >= 2, F.transform(
        F.sequence(F.lit(0), F.size("words") - 2),
        lambda i: F.concat(F.get(F.col("words"), i), F.lit(" "), F.get(F.col("words"), i + 1))))
    per_doc = (r.select("lang", "review_id", F.explode(pairs).alias("bigram"))
                .groupBy("lang", "review_id", "bigram").agg(F.count("*").alias("c")))
    counts = per_doc.groupBy("lang", "bigram").agg(F.sum("c").alias("n"),
                                                   F.count("*").alias("n_reviews"))
    w = Window.partitionBy("lang").orderBy(F.desc("n"), "bigram")
    out = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return conform(out, "lang string, rank int, bigram string, n bigint, n_reviews bigint")


def review_bigram_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return review_bigram_counts(_tables(spark, root).reviews)


def query_words(query: str) -> list[str]:
    """A search query normalized and split into words exactly like review bodies."""
    text = " ".join(unicodedata.normalize("NFC", query).lower().split())
    return regex.findall(WORD_PATTERN, text)


def review_keyword_search(reviews: DataFrame, query: str) -> DataFrame:
    """Reviews holding every word of ``query``, ranked by total hits then review_id."""
    terms = sorted(set(query_words(query)))
    if not terms:
        raise ValueError("the query holds no words")
    r = reviews.select("review_id", "product_id", words(norm_text("body")).alias("w"))
    hits = F.size(F.filter("w", lambda x: x.isin(*terms)))
    r = r.filter(F.size(F.array_intersect("w", F.array(*[F.lit(t) for t in terms]))) == len(terms)) \
         .withColumn("hits", hits.cast("long"))
    ranked = global_row_number(r.select("review_id", "product_id", "hits"),
                               [F.desc("hits"), F.asc("review_id")], "rank")
    return conform(ranked, "review_id bigint, product_id bigint, hits bigint, rank int")


# Query used when the search job runs without one.
DEFAULT_SEARCH_QUERY = "Write me"


def review_keyword_search_job(spark: SparkSession, root: str) -> DataFrame:
    return review_keyword_search(_tables(spark, root).reviews, DEFAULT_SEARCH_QUERY)


def shingles(words_col: F.Column, k: int = 5) -> F.Column:
    """Distinct k-word shingles; a text with fewer than k words is one shingle of all its words."""
    n = F.size(words_col)
    grams = F.transform(F.sequence(F.lit(0), n - k),
                        lambda i: F.array_join(F.slice(words_col, i + 1, k), " "))
    return F.when(n >= k, F.array_distinct(grams)).otherwise(F.array(F.array_join(words_col, " ")))


def review_near_duplicates(reviews: DataFrame, threshold: float = 0.8) -> DataFrame:
    r = reviews.select(F.col("review_id").alias("id"), words(norm_text("body")).alias("w")) \
               .select("id", shingles(F.col("w")).alias("items"))
    pairs = similar_pairs(r, "id", "items", threshold)
    out = pairs.select(F.col("a").alias("review_a"), F.col("b").alias("review_b"), "similarity")
    return conform(out, "review_a bigint, review_b bigint, similarity double")


def review_near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return review_near_duplicates(_tables(spark, root).reviews)
