"""Block and allow rules for URLs that also reach redirects and canonical aliases.

A rule names a host, which covers its subdomains, and the start of a path; the
longest fitting rule decides about a URL.  URLs joined by redirects or
canonical links are the same page under several names: a block on one name
reaches all names that no rule of their own mentions, unless a rule explicitly
allows one of them.  A URL's own rule always stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.components import components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, A-Z lower-cased; empty where there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def page_name(url: Column) -> Column:
    """The URL without its fragment, which servers never see, and with scheme and host lower-cased.

    A ``#`` before the first ``://`` begins no fragment, as the host comes after it.
    """
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.concat(F.translate(site, UPPER, LOWER),
                    F.substring_index(F.substring(url, F.length(site) + 1, F.length(url)), "#", 1))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of every canonical link and refresh redirect in the pages' HTML, ``&amp;`` read as ``&``.

    Relative targets are resolved against the page's host or folder.
    """
    canonical = F.regexp_extract(
        F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0),
        r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(
        F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0),
        r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = (pages.select("url", F.explode(F.array(canonical, refresh)).alias("_to"))
             .withColumn("_to", F.replace("_to", F.lit("&amp;"), F.lit("&")))
             .where("url IS NOT NULL AND _to <> ''"))
    scheme = F.regexp_extract("url", r"^[^:/?#]+:", 0)
    site = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*(?:/[^?#]*/|/)?", 0)
    target = (F.when(F.col("_to").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("_to"))
              .when(F.col("_to").startswith("//"), F.concat(scheme, "_to"))
              .when(F.col("_to").startswith("/"), F.concat(site, "_to"))
              .otherwise(F.concat(F.regexp_replace(folder, "([^/])$", "$1/"), "_to")))
    return found.select("url", target.alias("target"))


def own_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(name, rule, verdict) for each distinct name that some rule fits.

    Joins the host's suffixes with the rules' hosts, so the rule list may be
    long.  Of equally long rules for one place, an allowing one wins.
    """
    labels = F.split(host_of(F.col("name")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"),
                          F.concat("host", "path").alias("rule"), "verdict")
    return (urls.select("name", path_of(F.col("name")).alias("_at"), F.explode(suffixes).alias("_host"))
            .join(listed, "_host").where(F.col("_at").startswith(F.col("_path")))
            .groupBy("name").agg(F.max(F.struct(F.length("rule"), F.col("verdict") == "allow", "rule",
                                                "verdict")).alias("_best"))
            .select("name", "_best.rule", "_best.verdict"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """(name, rule, verdict) for every distinct ``name`` in ``urls``.

    ``links`` holds (url, target) pairs in either direction, ``rules`` host,
    path and verdict (allow or block).  Names that nothing blocks are allowed.
    """
    edges = links.select(page_name(F.col("url")).alias("a"), page_name(F.col("target")).alias("b"))
    aliases = components(edges)
    names = urls.select("name").where("name IS NOT NULL").distinct()
    ruled = own_rules(names.unionByName(aliases.select(F.col("node").alias("name"))).distinct(), rules)
    groups = (aliases.join(ruled, aliases.node == ruled.name)
              .groupBy("root").agg(F.min("verdict").alias("_spread")))       # allow sorts before block
    spread = aliases.join(groups, "root").select(F.col("node").alias("name"), "_spread")
    return (names.join(ruled, "name", "left").join(spread, "name", "left")
            .select("name", "rule", F.coalesce("verdict", "_spread", F.lit("allow")).alias("verdict")))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict for every page; a page without a URL is allowed."""
    named = pages.select("page_id", "url", page_name(F.col("url")).alias("name"))
    judged = judge_urls(named, page_links(pages), rules)
    return named.join(judged, "name", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
