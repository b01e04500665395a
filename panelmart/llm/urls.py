"""URL filtering with redirect equivalence.

Block and allow rules judge a page by host and path. Pages that redirect to each other or name the same canonical address are aliases:
connected components over those edges carry a decision to pages that no rule fits. An allowed alias outweighs blocked ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.graph import connected_components
from panelmart.sources.tables import read_table

#: (verdict, host, path): a rule fits its host and all subdomains where the path begins with the rule's.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?i)(^|&)(utm_[^=&]*|fbclid|gclid|ref|source)=[^&]*"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_CONTENT = r"(?is)<(article|main)\b[^>]*>(.*?)</\1>"
MIRROR_CHARS = 300


def host_of(url: F.Column) -> F.Column:
    """What follows the first :// up to the path, A-Z lower-cased; empty for null or without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: F.Column) -> F.Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def address_key(url: F.Column) -> F.Column:
    """A fingerprint that is equal for spellings of one address: scheme, www., mobile host, tracking parameters, fragment,
    closing slash and .html do not count. Null where the url has no host."""
    host = F.regexp_replace(host_of(url), r"^(www|m|mobile|amp)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(path_of(url), r"(/+|/index\.html?|\.html?)$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), _TRACKING, ""), "^&", "")
    return F.when(host != "", F.xxhash64(host, path, query))


def _absolute(url: F.Column, link: F.Column) -> F.Column:
    """`link` as seen from the page at `url`."""
    site = F.concat(F.lit("http://"), host_of(url))
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.rlike("^[^#?:]+"), F.concat(site, F.regexp_replace(path_of(url), "[^/]*$", ""), link))
    )


def alias_edges(pages: DataFrame, same_content: bool = False) -> DataFrame:
    """Edges (u, v) between address keys: each page (url, html) with its canonical link and its refresh target.

    With `same_content`, a page without a canonical link is also taken as a mirror of all that have the same main content, if that is
    long enough to tell: the content's own key stands for their common canonical address.
    """
    canonical = F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    links = pages.select("url", F.explode(F.array(canonical, refresh)).alias("link")).where("link != ''")
    named = links.select(address_key(F.col("url")).alias("u"), address_key(_absolute(F.col("url"), F.col("link"))).alias("v"))
    if not same_content:
        return named.dropna()
    content = F.regexp_extract("html", _CONTENT, 2)
    mirrors = pages.where((canonical == "") & (F.length(content) >= MIRROR_CHARS)).select(
        address_key(F.col("url")).alias("u"), F.xxhash64(F.lit("content"), content).alias("v")
    )
    return named.union(mirrors).dropna()


def judge_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, redirects: DataFrame | None = None, same_content: bool = False
) -> DataFrame:
    """Judge each row of `pages` (page_id, url, html): page_id, host, path, rule, verdict and via_alias.

    The longest fitting rule decides. Without one, the page is blocked if an alias is blocked by rule and none is allowed by rule, and allowed otherwise.
    `redirects` may add observed redirects (from_url, to_url), and `same_content` takes pages of equal content for aliases. Null and malformed urls have an empty host and path and no alias; repeated rows
    are judged alike.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_key(url).alias("node"))
    rule = verdict = F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, f"{host}{path}").otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    judged = judged.withColumns({"rule": rule, "ruled": verdict})
    edges = alias_edges(pages, same_content)
    if redirects is not None:
        more = redirects.select(address_key(F.col("from_url")).alias("u"), address_key(F.col("to_url")).alias("v"))
        edges = edges.union(more.dropna())
    judged = judged.join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    decided = judged.where("ruled is not null and component is not null").groupBy("component").agg(F.min("ruled").alias("alias_verdict"))  # allow before block
    joined = judged.join(decided, "component", "left")
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", "alias_verdict", F.lit("allow")).alias("verdict"),
        (F.col("ruled").isNull() & F.col("alias_verdict").isNotNull()).alias("via_alias"),
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
