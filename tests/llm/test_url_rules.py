"""URL parts and curated rules against plain Python; mined rules against
counting; verdicts on URLs that no curated rule covers."""

import itertools
import re

import pytest

from ledgerlake.llm import url_rules

URLS = [
    None, "", "example.net/en/", "http://", "https://A.Example.NET/en/x?q=1", "https://example.net/EN/", "https://example.net/en",
    "http://sub.example.com/de/a.html#top", "http://badexample.com/de/", "http://example.com/de?x", "https://x.org/fr/1", "https://org/fr/",
    "http://a.net", "http://a.net?u=http://b.org/fr/", "http://a.net#x://y", "ftp://É.ORG/fr/?a#b", "http://a.b.c.net:80/", "http://a\nb.net/\n?x",
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in url_rules.CURATED if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_parts_and_curated_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)) * 2, "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS verdict")
    rows = url_rules.judge_urls(pages, url_rules.CURATED).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        host, path, rule, verdict = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
    assert url_rules.judge_urls(pages.limit(0), url_rules.CURATED).count() == 0


def test_every_domain_folder_and_query_key_is_a_token(spark):
    urls = ["http://blog.Site.example.com/en/old/en/7.html?page=2&ref=x&page=3#top?no=1", "http://a.org/x", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [sorted(r[0]) for r in pages.select(url_rules.url_tokens(pages.url)).collect()] == [
        ["ending=html", "folder=en", "folder=old", "fragment", "host=blog.site.example.com", "host=com", "host=example.com", "host=site.example.com", "key=page", "key=ref"],
        ["host=a.org", "host=org"],
        [],
    ]


def test_a_site_inside_a_shared_domain_gets_its_own_rule(spark):
    """Addresses and verdicts made up for this test."""
    sites = {"good": "allow", "bad": "block"}
    rows = [(f"http://blog.{site}.example.com/en/{i}", verdict) for i in range(20) for site, verdict in sites.items()]
    index = url_rules.rule_index(url_rules.mine_rules(spark.createDataFrame(rows, "url string, verdict string"), 0.05, 0.8))
    pages = spark.createDataFrame([(f"http://www.{site}.example.com/fr/",) for site in sites], "url string").withColumn("index", index)
    assert [r[0] for r in pages.select(url_rules.mined_verdict(url_rules.url_tokens(pages.url), pages.index)).collect()] == ["allow", "block"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Addresses and verdicts made up for this test."""
    rows = [(f"http://{h}.{t}/{f}/{i}", "block" if f == "ads" or t == "bad.com" and i % 7 else "allow")
            for i, (h, t, f) in enumerate(itertools.product(["a", "b", "c"], ["good.org", "bad.com", "fair.com"], ["ads", "news", "blog"] * 4))]
    return spark.createDataFrame(rows + [(None, "block"), ("http://x.y/", None)], "url string, verdict string")


def test_mined_rules_equal_counting(spark, labelled):
    rows = labelled.where("url IS NOT NULL AND verdict IS NOT NULL").select(url_rules.url_tokens(labelled.url).alias("t"), "verdict").collect()
    counts = {}
    for r in rows:
        for n in range(1, len(r.t) + 1):
            for tokens in itertools.combinations(sorted(r.t), n):
                counts.setdefault(tokens, []).append(r.verdict)
    every = {(t, v): found.count(v) / len(found) for t, found in counts.items() for v in ("allow", "block")
             if found.count(v) / len(rows) >= 0.05 and found.count(v) / len(found) >= 0.8}
    expected = {k: c for k, c in every.items() if not any(v == k[1] and set(t) < set(k[0]) and other >= c for (t, v), other in every.items())}
    got = {(tuple(r.tokens), r.verdict): r.confidence for r in url_rules.mine_rules(labelled, 0.05, 0.8).collect()}
    assert got == pytest.approx(expected)


def test_mined_rules_judge_other_urls(spark, labelled):
    pages = spark.createDataFrame([(1, "http://q.good.org/ads/z"), (2, "http://q.good.org/news/z"), (3, "gopher")], "page_id long, url string")
    index = url_rules.rule_index(url_rules.mine_rules(labelled, 0.05, 0.8))
    indexed = pages.withColumn("index", index)
    found = indexed.select("page_id", url_rules.mined_verdict(url_rules.url_tokens(indexed.url), indexed.index).alias("v"))
    assert {r.page_id: r.v for r in found.collect()} == {1: "block", 2: "allow", 3: None}
