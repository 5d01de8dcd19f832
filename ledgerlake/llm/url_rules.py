"""Allowing and blocking URLs by given rules, and by rules mined from them.

A list of curated rules decides the URLs that they cover.  Those decisions are
labels: FP-growth finds combinations of URL tokens that come with one verdict,
and the confident ones decide the URLs that no curated rule covers.

Only tokens and combinations that reach the least support, a share of all URLs,
make rules, so their number doesn't grow with the number of URLs.  The rules
therefore fit in one index from token to rules, which every task reads.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
_LABEL = "verdict="


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


CURATED = [
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
]


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty if there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The host, with A-Z in lower case; empty for null or without ``://``."""
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty for null or without ``://``."""
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def covering_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that covers the URL, as struct<rule, verdict>, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    named = lambda r: F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
    nothing = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*[F.when(fits(r), named(r)) for r in longest_first], nothing)


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL: its host and each domain above it, every
    folder, the file ending, every query key, and whether it has a fragment."""
    host, path = host_of(url), path_of(url)
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    query = F.regexp_extract(after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    ending = F.array(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1))
    named = lambda kind, values: F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(kind + "="), v))
    folders = F.slice(parts, F.lit(1), F.size(parts) - 1)
    fragment = F.array_compact(F.array(F.when(F.instr(url, "#") > 0, F.lit("fragment"))))
    return F.array_distinct(F.concat(named("host", domains), named("folder", folders), named("ending", ending), named("key", keys), fragment))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) from ``labelled`` (url,
    verdict).  A rule is left out if one with fewer of its tokens is at least as
    confident.  Rows without a URL or verdict teach nothing; no rows, no rules."""
    baskets = labelled.where("url IS NOT NULL AND verdict IS NOT NULL").select(
        F.array_append(url_tokens(F.col("url")), F.concat(F.lit(_LABEL), "verdict")).alias("items")
    )
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = found.where(F.col("consequent")[0].startswith(_LABEL)).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
        "confidence",
        "support",
    )
    shorter = rules.select(  # Its first token is one of the longer rule's, too.
        F.col("tokens")[0].alias("token"), F.col("tokens").alias("fewer"), F.col("verdict").alias("same"), F.col("confidence").alias("as_sure")
    )
    longer = rules.withColumn("token", F.explode("tokens"))
    implied = (
        longer.join(shorter, "token")
        .where("same = verdict AND as_sure >= confidence AND size(fewer) < size(tokens) AND size(array_except(fewer, tokens)) = 0")
        .select("tokens", "verdict")
    )
    return rules.join(implied, ["tokens", "verdict"], "left_anti")


def rule_index(rules: DataFrame) -> Column:
    """One value for all rows: a map from token to the rules filed under it.
    Each rule is filed under its first token in order."""
    filed = rules.groupBy(F.col("tokens")[0].alias("token")).agg(
        F.collect_list(F.struct("confidence", "support", "verdict", "tokens")).alias("rules")
    )
    return filed.agg(F.map_from_entries(F.collect_list(F.struct("token", "rules"))).alias("index")).scalar()


def mined_verdict(tokens: Column, index: Column) -> Column:
    """The verdict of the surest rule whose tokens the URL has, or null."""
    candidates = F.flatten(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(index, t), F.expr(
        "CAST(array() AS array<struct<confidence: double, support: double, verdict: string, tokens: array<string>>>)"))))
    fitting = F.filter(candidates, lambda r: F.size(F.array_except(r["tokens"], tokens)) == 0)
    return F.array_max(fitting)["verdict"]


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", **mining) -> DataFrame:
    """(id, host, path, rule, verdict) of every row of ``pages``.

    ``rule`` is the curated rule that decides the URL, else null.  URLs without
    one get the verdict of the surest mined rule that fits, and ``allow`` if none
    does, as for a null URL.  Repeated rows and ids each get a row.
    """
    urls = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    covered = urls.withColumn("covering", covering_rule(host_of(F.col("url")), path_of(F.col("url")), rules))
    mined = mine_rules(covered.select("url", "covering.verdict"), **mining)
    covered = covered.withColumn("mined", rule_index(mined))
    verdict = F.coalesce("covering.verdict", mined_verdict(url_tokens(F.col("url")), F.col("mined")), F.lit(ALLOW))
    host, path = (F.coalesce(part(F.col("url")), F.lit("")) for part in (host_of, path_of))
    return covered.select(id_col, host.alias("host"), path.alias("path"), "covering.rule", verdict.alias("verdict"))


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL under the curated rules."""
    return judge_urls(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), CURATED)
