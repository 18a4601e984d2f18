"""URL filter that follows redirects and canonical links.

Rules decide the addresses they fit.  Addresses that redirect to each other, or
name each other as canonical, are aliases of one page; their connected components
carry a block to the aliases that no rule fits, unless a rule explicitly allows
some alias.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.components import connected_components
from subscope.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Query parameters that say where a visitor came from, not which page is meant.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: Rules of the page filter.
PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of name and verdict, or null."""
    chosen = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def plain_address(url: Column) -> Column:
    """The address without what never selects another page: the scheme, the
    fragment, tracking parameters and a closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(query, rf"(?i)(?:^|&){TRACKING}=[^&]*", "")
    return F.concat(
        host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links that ``pages(url, html)`` declare.

    Returns ``(source, target)``.  Targets come from ``link rel=canonical`` and
    ``meta http-equiv=refresh``; those that begin with ``/`` are on the page's own
    host, and other relative ones are left out.
    """
    html = F.when(F.col("html").rlike(r"(?i)canonical|http-equiv"), F.col("html"))
    link = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    link = F.coalesce(
        F.nullif(link, F.lit("")),
        F.regexp_extract(html, r"""(?is)<link\b[^>]*\bhref[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0),
    )
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    targets = F.array(
        F.regexp_extract(link, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    found = pages.select(F.col("url").alias("source"), F.explode(targets).alias("target"))
    own_host = F.concat(F.lit("https://"), host_of(F.col("source")), F.col("target"))
    return (
        found.where("source is not null and target <> ''")
        .withColumn("target", F.when(F.col("target").startswith("/"), own_host).otherwise(F.col("target")))
        .where(F.col("target").contains("://"))
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], scratch: Scratch) -> DataFrame:
    """Judge every url of ``pages(page_id, url)``.

    ``links(source, target)`` holds redirects and canonical links between full
    addresses; addresses that differ only in what ``plain_address`` drops are
    aliases anyway.  Returns ``(page_id, host, path, rule, verdict, inherited)``,
    one row per row of ``pages``.  The longest fitting rule decides; without one, a
    url is blocked if an alias is blocked by a rule and none is allowed by one, and
    allowed otherwise.  ``inherited`` is true for the urls that an alias blocked.

    A null url, or one without ``://``, has an empty host and path and no aliases,
    and is allowed.  Repeated urls are judged once.  Other columns are ignored.
    """

    def node(url: Column) -> Column:
        return F.xxhash64(plain_address(url))

    urls = pages.select("url").where(F.col("url").contains("://")).distinct()
    ends = links.select(F.explode(F.array("source", "target")).alias("url")).distinct()
    decided = (
        urls.union(ends)
        .select(node(F.col("url")).alias("node"), rule_for(host_of(F.col("url")), path_of(F.col("url")), rules).alias("rule"))
        .where("rule is not null")
        .groupBy("node")
        .agg(F.bool_or(F.col("rule.verdict") == "block").alias("block"), F.bool_or(F.col("rule.verdict") == "allow").alias("allow"))
    )
    edges = links.select(node(F.col("source")).alias("a"), node(F.col("target")).alias("b"))
    members = scratch.keep(connected_components(edges, scratch))
    grouped = decided.join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    blocked = (
        grouped.groupBy("component")
        .agg(F.bool_or("block").alias("block"), F.bool_or("allow").alias("allow"))
        .where("block and not allow")
        .select("component")
    )
    aliases = (
        blocked.join(members, "component", "left")
        .select(F.coalesce("node", "component").alias("node"))
        .union(blocked.select("component"))
        .distinct()
        .withColumn("blocked", F.lit(True))
    )
    parts = pages.select("page_id", "url").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.when(F.col("url").contains("://"), node(F.col("url"))).alias("node"),
    )
    judged = parts.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    inherited = F.col("found").isNull() & F.coalesce("blocked", F.lit(False))
    return judged.join(aliases, "node", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.when(inherited, "block").otherwise("allow")).alias("verdict"),
        inherited.alias("inherited"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's url is allowed or blocked."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return judge_urls(pages, page_links(pages), PAGE_RULES, Scratch(spark, "url-filter"))
