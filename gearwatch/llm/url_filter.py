"""Deciding which web pages may be used, by address rules and known aliases."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.components import connected_components
from gearwatch.session import materialize

# Where a page names another address as its own: a canonical link or an
# immediate redirect.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*['"]?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def full_address(page: str, target: str) -> str:
    """The address that ``target`` means on the page at ``page``. It stays as it is
    if it has a scheme, the page's address has none, or either is malformed."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target) or "://" not in page:
        return target
    try:
        joined = urljoin(page, target)
    except ValueError:
        return target
    scheme = page[:page.index(":")]
    if joined[:len(scheme)].lower() == scheme.lower():
        joined = scheme + joined[len(scheme):]  # as the page writes it
    return joined + target[-1] if target[-1:] in ("?", "#") and joined[-1] != target[-1] else joined


def page_links(pages: DataFrame) -> DataFrame:
    """Links (url, alias) from each of ``pages`` (url, html) to the address that
    its canonical link or redirect names, resolved against the page's own."""

    @F.pandas_udf("string")
    def resolved(urls: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([full_address(u, t) for u, t in zip(urls, targets)], dtype=object)

    target = F.explode(F.array(*(F.regexp_extract("html", p, 1) for p in (CANONICAL, REFRESH))))
    return (pages.where("url is not null and html is not null").select("url", target.alias("alias")).where("alias != ''")
            .select("url", resolved("url", F.replace("alias", F.lit("&amp;"), F.lit("&"))).alias("alias")))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], links: DataFrame) -> DataFrame:
    """Whether each of ``pages`` (any columns, url) may be used.

    ``rules`` are (host, path, "allow" or "block"). A rule fits its host and
    all subdomains if the address's path begins with the rule's; the longest
    one that fits decides. ``links`` (two columns of addresses) say which
    addresses lead to the same page. An address without a rule of its own is
    blocked if any address in its component is blocked by a rule, whatever else
    the component holds; an explicit allow always holds. The rest is allowed.

    Adds host, path, rule (host and path, or null) and verdict, replacing columns
    of these names. A null address fits no rule and is allowed. Equal rows are
    all kept. An address is judged once however many rows have it.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(list(rules), "rule_host string, rule_path string, action string")
    a, b = links.columns
    aliases = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    urls = pages.select("url").unionByName(aliases.select(F.col("a").alias("url"))).unionByName(
        aliases.select(F.col("b").alias("url"))).where("url is not null").distinct()
    named = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (named.select("url", "path", F.explode(suffixes).alias("rule_host")).join(table, "rule_host")
               .where(F.startswith("path", "rule_path")))
    rule = F.concat("rule_host", "rule_path")
    ruled = fitting.groupBy("url").agg(F.max(F.struct(F.length(rule), rule.alias("rule"), "action")).alias("best")).select(
        "url", "best.rule", "best.action")
    ruled = materialize(named.join(ruled, "url", "left"), "ruled-urls")
    component = connected_components(aliases)
    blocked = (ruled.where("action = 'block'").join(component, F.col("url") == F.col("node")).select("component").distinct()
               .join(component, "component").select(F.col("node").alias("url"), F.lit("block").alias("inherited")))
    judged = ruled.join(blocked, "url", "left").select(
        F.col("url").alias("_url"), "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"))
    own = pages.drop("host", "path", "rule", "verdict")
    return own.join(judged, own["url"] == judged["_url"], "left").select(
        *(own[c] for c in own.columns), F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
