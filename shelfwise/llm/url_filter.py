"""Allow and block rules for URLs, carried over redirects and canonical links.

A rule covers a host with all its subdomains, below a path prefix; the longest
rule that fits a URL decides.  URLs that no rule covers follow their aliases:
redirects, declared canonical links and the usual spellings of one address
connect URLs, and connected components are found by alternating star
contractions, whose rounds grow with the logarithm of the longest chain.  A
component with a blocked member is blocked, unless one of its members is
explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

#: Query parameters that say where a visitor came from and not which page is shown.
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"


def _lower(text: Column) -> Column:
    """``text`` with only A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def declared_links(pages: DataFrame) -> DataFrame:
    """url and target of the canonical links and the redirects that pages declare in ``html``."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag, base = F.col("tag"), F.regexp_extract("url", r"(?s)\A(.*?:)//[^/?#]*", 0)
    canonical = F.when(
        tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    )
    refresh = F.when(
        tag.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract(tag, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    )
    found = F.col("found")
    folder = F.concat(base, F.regexp_extract(url_path(F.col("url")), r"(?s)\A(.*)/", 1), F.lit("/"))
    target = (
        F.when(found.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), found)
        .when(found.startswith("//"), F.concat(F.regexp_extract("url", r"(?s)\A(.*?:)//", 1), found))
        .when(found.startswith("/"), F.concat(base, found))
        .otherwise(F.concat(folder, found))
    )
    rows = pages.filter("url is not null").select("url", F.explode(tags).alias("tag"))
    return rows.withColumn("found", F.coalesce(canonical, refresh)).filter("found != ''").select("url", target.alias("target"))


def spelling_links(urls: DataFrame) -> DataFrame:
    """url and target: the plain spelling of each address that has another.

    The plain one has https, no leading www. or m., no fragment, no tracking
    parameters, and no closing slash, .html or index page.
    """
    url = F.col("url")
    host = F.regexp_replace(url_host(url), r"\A(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/index)?(\.html?)?/*\z", "")
    asked = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    asked = F.regexp_replace(F.regexp_replace(asked, rf"(?<![^&]){TRACKING}&?", ""), r"&+\z", "")
    plain = F.concat(F.lit("https://"), host, path, F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise(""))
    rows = urls.filter(url_host(url) != "").select("url", plain.alias("target"))
    return rows.filter("url != target")


def url_number(url: Column) -> Column:
    """120 bits of a URL's digest, as a decimal so that minima stay in hash aggregates."""
    digest = F.md5(url)
    high, low = (F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(19,0)") for start in (1, 16))
    return (high * F.lit(1 << 60).cast("decimal(19,0)") + low).cast("decimal(38,0)")


def link_components(links: DataFrame) -> DataFrame:
    """id and component of every number in the pairs ``a``, ``b``: the smallest that it is linked to.

    Each round ties every larger neighbour of a node to its smallest one, then
    the node and its smaller neighbours.  Hubs shrink by half or more at each
    round and long chains fold, until every node hangs on its smallest.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lows, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = small.filter("a != b").distinct().checkpoint()
        last, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            ends = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(ends)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """url, rule and verdict of the URLs that a rule fits.  ``urls`` holds no URL twice."""
    labels = F.split(F.col("host"), r"\.")
    suffix = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    parts = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = rules.select(F.col("host").alias("suffix"), F.col("path").alias("below"), "verdict").distinct()
    fits = parts.select("url", "path", F.explode(suffix).alias("suffix")).join(broadcast_if_small(rules), "suffix")
    fits = fits.filter(F.col("path").startswith(F.col("below")))
    rule = F.concat("suffix", "below").alias("rule")
    # Of one rule that both allows and blocks, "allow" is the smaller word.
    best = F.min(F.struct((-F.length("suffix") - F.length("below")).alias("size"), (-F.length("suffix")).alias("host"), "verdict", rule))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(rows: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with host, path, rule and verdict, "allow" or "block", for their ``url``.

    ``rules`` has verdict, host and path; ``links`` has url and target, for
    redirects and canonical links.  ``rule`` is the host and path of the rule
    that decided, null where aliases or the default did.  A URL that is null or
    has no ``://`` has an empty host and path, and is allowed.  Columns of
    ``rows`` that have the names of new ones are replaced.
    """
    links = links.filter("url is not null and target is not null").select("url", "target").distinct().checkpoint()
    urls = rows.select("url").union(links.select("url")).union(links.select("target")).filter("url is not null").distinct()
    ruled = match_rules(urls, rules).checkpoint()
    components = link_components(links.select(url_number(F.col("url")).alias("a"), url_number(F.col("target")).alias("b")))
    members = components.join(ruled.select(url_number(F.col("url")).alias("id"), "verdict"), "id")
    blocked = members.groupBy("component").agg(F.min("verdict").alias("verdict")).filter(F.col("verdict") == BLOCK)
    aliases = components.join(blocked, "component").select("id", F.lit(True).alias("linked"))
    judged = urls.join(ruled, "url", "left").withColumn("id", url_number(F.col("url"))).join(aliases, "id", "left")
    verdict = F.coalesce("verdict", F.when(F.col("linked"), BLOCK))
    judged = judged.select("url", "rule", verdict.alias("verdict")).filter("verdict is not null")
    kept = rows.drop("host", "path", "rule", "verdict")
    return kept.join(judged, "url", "left").select(
        *kept.columns,
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
    )
