"""Judge URLs by stated rules, and all others by the reputation of their host.

A host's share of bad pages is estimated from labelled pages by empirical Bayes: the
suffix (``com``, ``co.uk``) is drawn towards the rate of all pages, the registered domain towards
its suffix, and the host towards its domain. Each level's pull is the strength of a
beta-binomial prior fitted to the spread of rates on that level, so hosts with few
labels follow their domain and hosts with many speak for themselves. A host is blocked
only if even the lower bound of its posterior is above the allowed share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.texts import read
from souk.session import shared_dir

#: (host, path, verdict): holds for the host, its subdomains and all paths that start so.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Country suffixes of two labels, such as co.uk or com.au: sites are registered below them.
COUNTRY_SUFFIX = r"(^|\.)(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), upper, upper.lower())


def path_of(url: str | Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def suffix_of(host: str) -> Column:
    """The last label of a host, or the last two where sites are registered below those."""
    return F.when(F.col(host).rlike(COUNTRY_SUFFIX), F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: str) -> Column:
    """The suffix of a host and the label before it, if there is one."""
    return F.when(F.col(host).rlike(COUNTRY_SUFFIX), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(children: DataFrame) -> DataFrame:
    """``children`` (n, bad and ``prior`` of each) with their posteriors, alpha and beta.

    The prior's strength follows from how much more the rates spread than chance allows.
    """
    p = F.col("prior")
    chance = F.greatest(p * (1 - p), F.lit(1e-6))
    spread = children.filter("n > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * p, 2) / F.col("n") / chance), F.count("*"),
        F.sum(F.col("n") - 1.0)).first()
    excess, groups, more = (x or 0.0 for x in spread)
    # Each group's squared deviation is 1 + (n - 1) * rho on average; strength is 1 / rho - 1.
    rho = min(max((excess - groups) / more, 1e-4), 0.5) if more else 0.5
    strength = 1 / rho - 1
    return children.withColumn("alpha", strength * p + F.col("bad")).withColumn(
        "beta", strength * (1 - p) + F.col("n") - F.col("bad"))


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """(host, labelled, bad_rate, lower) for every host of ``outcomes`` (host, bad).

    ``bad`` is 1, 0 or null for pages without a label. ``bad_rate`` is the posterior mean
    of the host's share of bad pages and ``lower`` its bound, ``z`` deviations below.
    """
    shared_dir(outcomes.sparkSession)
    counted = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).checkpoint()
    hosts = counted.withColumn("suffix", suffix_of("host")).withColumn("domain", registered_domain("host"))
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = (total[1] + 0.5) / (total[0] + 1) if total[0] else 0.5
    rate = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    found = _shrunk(hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).withColumn("prior", F.lit(overall)))
    found = _shrunk(hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
                         .join(found.select("suffix", rate.alias("prior")), "suffix"))
    found = _shrunk(hosts.join(found.select("domain", rate.alias("prior")), "domain"))
    deviation = F.sqrt(rate * (1 - rate) / (F.col("alpha") + F.col("beta") + 1))
    return found.select("host", F.col("n").alias("labelled"), rate.alias("bad_rate"), (rate - z * deviation).alias("lower"))


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                most_bad: float = 0.3) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate) for every row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, bad) labels some pages. The verdict is that of the longest rule
    that fits; without one a host is blocked if the lower bound of its share of bad pages
    is above ``most_bad``. A null url, or one without ``://``, has an empty host and path.
    A page labelled more than once is bad if any label says so.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    labels = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    known = host_reputation(parts.select("page_id", "host").join(labels, "page_id", "left").select("host", "bad"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("lower") > most_bad, "block").otherwise("allow")
    return parts.join(known, "host").withColumn("found", found).select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "bad_rate")


def judged_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page; pages of low quality or toxic content count as bad outcomes."""
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return judged_urls(read(spark, folder, "pages").select("page_id", "url"), labels)
