"""URL verdicts against a plain version, with hosts made up for the test."""

import re

from souk.llm.url_filter import RULES, host_reputation, judged_urls, registered_domain, suffix_of


def plain(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *max(fits, key=lambda r: len(r[0]), default=(None, None)))


def test_rules_and_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "https://EXAMPLE.com/en/1", "http://www.example.com/en/a?b=/es/", "http://a.www.example.com/en/",
            "http://x.net/es/1", "http://x.net/fr", "http://x.net/fr/#a", "http://net/es/", "http://notexample.com", "a\nb://h.org/x\ny?z",
            "http://badexample.com/en/", "http://a://b.com/", "ftp://x.org?u=http://y.com/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[4:6])], "page_id long, url string, host string")
    got = {r.page_id: r for r in judged_urls(pages, spark.createDataFrame([], "page_id long, bad int")).collect()}
    assert len(got) == len(urls) + 2
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict or "allow")


def test_hosts_with_few_labels_follow_their_domain(spark):
    rows = [("spam.bad.org", 1)] * 60 + [("other.bad.org", 1)] * 50 + [("new.bad.org", None)] + [("new.good.org", None)]
    rows += [(f"h{i}.good.org", 0) for i in range(40) for _ in range(10)] + [("h1.good.org", 1), ("one.good.org", 1)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["spam.bad.org"].lower > 0.8 and found["new.bad.org"].bad_rate > 0.5 > found["new.good.org"].bad_rate
    assert found["one.good.org"].lower < 0.3 and found["one.good.org"].bad_rate < found["other.bad.org"].bad_rate
    assert host_reputation(spark.createDataFrame([], "host string, bad int")).count() == 0


def test_sites_below_a_country_suffix_do_not_share_a_domain(spark):
    want = {"a.b.co.uk": ("b.co.uk", "co.uk"), "b.co.uk": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "x.shop.com.au": ("shop.com.au", "com.au"),
            "a.b.org": ("b.org", "org"), "b.org": ("b.org", "org"), "disco.uk": ("disco.uk", "uk"), "localhost": ("localhost", "localhost"), "": ("", "")}
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", registered_domain("host"), suffix_of("host")).collect()} == want
    rows = [("spam.co.uk", 1)] * 60 + [("fine.co.uk", 0)] * 60 + [("new.spam.co.uk", None), ("new.fine.co.uk", None)]
    found = {r.host: r.bad_rate for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["new.spam.co.uk"] > 0.5 > found["new.fine.co.uk"]
