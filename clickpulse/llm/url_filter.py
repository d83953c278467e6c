"""Blocking web pages by address rules, carried over to aliases of an address.

A rule names a host and a path prefix. Pages that redirect to each other or
name one another as canonical form a group of aliases; a page that no rule
covers takes the verdict that rules gave to its group, where one allowed
address clears the whole group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that only record where a visitor came from.
TRACKING = r"(?i)[?&](utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"
CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?is)\burl\s*=\s*['\"]?([^\"'\s>]+)"


def host(url: Column) -> Column:
    """Host of an address with A-Z lower-cased; empty for null or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for addresses that fetch the same page; null where there is no host.

    Scheme, fragment, tracking parameters and a final slash don't count.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)(\?[^#]*)", 1), TRACKING, "")
    return F.when(host(url) != "", F.concat(host(url), F.rtrim(path(url), F.lit("/")), F.regexp_replace(query, r"^[?&]*", "?"))).otherwise(None)


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links of the pages: addresses ``a`` and ``b``."""
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_URL, 1),
    )
    found = pages.where("html is not null").select("url", F.explode(targets).alias("to")).where("to != ''")
    root = F.concat(F.lit("http://"), host(F.col("url")))
    absolute = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), F.col("to")))
        .when(F.col("to").startswith("/"), F.concat(root, F.col("to")))
        .otherwise(F.concat(root, F.regexp_replace(path(F.col("url")), "[^/]*$", ""), F.col("to")))
    )
    return found.select(address(F.col("url")).alias("a"), address(absolute).alias("b")).where("a is not null and b is not null")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that covers each distinct ``url``: ``url``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule covers its host and
    all subdomains where the path starts with the rule's. Each url is looked up
    under every parent domain, so a long rule list is an ordinary equi-join.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ruled = rules.select(F.col("host").alias("domain"), F.col("path").alias("prefix"), "verdict").where("domain != ''")
    return (
        urls.select("url", "path", F.explode(parents).alias("domain"))
        .join(ruled, "domain")
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length(F.concat("domain", "prefix")).alias("n"), F.concat("domain", "prefix").alias("rule"), "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def judge_pages(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` are (host, path, "allow" or "block"). Returns ``page_id``,
    ``host``, ``path``, ``rule`` (the rule that decided, or null), ``verdict``
    and ``decided_by``: ``rule``, ``alias`` or ``default``. A null or hostless
    url has an empty host and path and gets the default; so does an empty or
    null html without aliases. Of rules equal in host and path, "block" wins.
    """
    rule_table = pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    named = F.col("url")
    urls = materialize(
        pages.select("url").where("url is not null").distinct().select("url", host(named).alias("host"), path(named).alias("path"), address(named).alias("address"))
    )
    ruled = urls.join(matching_rules(urls, rule_table), "url", "left")
    groups = connected_components(page_links(pages))
    judged = ruled.join(groups, F.col("address") == F.col("node"), "left").withColumn("alias_of", F.coalesce("component", "address"))
    by_group = judged.where("verdict is not null").groupBy("alias_of").agg(F.min("verdict").alias("inherited"))  # "allow" sorts first
    final = judged.join(by_group, "alias_of", "left").select("url", "host", "path", "rule", "verdict", "inherited")
    return pages.select("page_id", "url").join(final, "url", "left").select(
        "page_id",
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "rule",
        F.coalesce("verdict", "inherited", F.lit(default)).alias("verdict"),
        F.when(F.col("verdict").isNotNull(), "rule").when(F.col("inherited").isNotNull(), "alias").otherwise("default").alias("decided_by"),
    )
