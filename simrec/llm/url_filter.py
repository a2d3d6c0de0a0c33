"""URL filters that hold for every address of a page.

Rules block or allow a host with all its subdomains and a path prefix; the
longest rule that fits an address decides.  An address without a rule takes the
decision of its aliases: addresses that redirect to each other, or that name
the same canonical address, form a component of a graph, and a block
anywhere in it holds for all of it, unless a rule allows a member explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import materialize

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
QUERY = r"(?s)^[^?#]*\?([^#]*)"
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"  # parameters that never change the page
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def canonical_address(url: Column) -> Column:
    """One spelling for the addresses that servers send to the same page.

    Scheme and fragment are dropped, as are a leading ``www.`` or ``m.``, the
    port, a trailing slash and a final ``.html`` or ``index.html``.  Parameters
    of the query are sorted, and those that only track visitors dropped.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^(www|m)\.(?=.*\.)", ""), r":\d*$", "")
    path = F.regexp_replace(path_of(url), r"(/index)?\.html?$|/+$", "")
    parameters = F.filter(F.split(F.regexp_extract(url, QUERY, 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.array_join(F.array_sort(parameters), "&")
    return F.concat(F.lit("http://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""

    def step(taken: Column, name: Column) -> Column:
        up = F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))
        return F.when(name == "..", up).when(name == ".", taken).otherwise(F.concat(taken, F.array(name)))

    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def resolved(link: Column, url: Column) -> Column:
    """The address that ``link`` means on the page ``url``; null for an empty link, a place in the page or another scheme than http."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.regexp_extract(link, r"(?s)^([^?#]*)", 1)
    rest = F.substr(link, F.length(path) + 1)
    folder = F.concat(F.regexp_extract(path_of(url), r"(?s)^(.*)/", 1), F.lit("/"))
    return (
        F.when((link == "") | link.startswith("#"), F.lit(None).cast("string"))
        .when(link.rlike(r"(?i)^https?://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None).cast("string"))
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, _without_dots(path), rest))
        .when(link.startswith("?"), F.concat(site, path_of(url), link))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), rest))
    )


def link_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) addresses joined by a canonical link, a refresh redirect or the same canonical spelling."""
    at = F.col(url)
    links = [resolved(F.regexp_extract(html, pattern, 1), at) for pattern in (CANONICAL_LINK, REFRESH)]
    targets = F.array(canonical_address(at), *links)
    edges = pages.where(at.contains("://")).select(at.alias("source"), F.explode(targets).alias("target"))
    linked = edges.where("target is not null")
    spelled = linked.select(F.col("target").alias("source"), canonical_address(F.col("target")).alias("target"))
    return linked.unionByName(spelled).where("source <> target").distinct()


def _with_rules(addresses: DataFrame, rules: DataFrame, url: str) -> DataFrame:
    """Add ``host``, ``path`` and ``fitting``, the longest fitting rule as struct(length, rule, action) or null."""
    parted = addresses.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    labels = F.split("name", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = parted.select(F.col("host").alias("name")).where("name <> ''").distinct().select("name", F.explode(suffixes).alias("suffix"))
    rule = F.concat("rule_host", "rule_path")
    listed = rules.select(
        F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "action"
    ).select("rule_host", F.struct("rule_path", F.length(rule).alias("length"), rule.alias("rule"), "action").alias("entry"))
    by_host = hosts.join(listed, hosts["suffix"] == listed["rule_host"]).groupBy("name").agg(F.collect_set("entry").alias("entries"))
    joined = parted.join(materialize(by_host), F.col("host") == F.col("name"), "left")
    fitting = F.filter("entries", lambda e: F.col("path").startswith(e["rule_path"]))
    best = F.array_max(F.transform(fitting, lambda e: F.struct(e["length"].alias("length"), e["rule"].alias("rule"), e["action"].alias("action"))))
    return joined.withColumn("fitting", best).drop("name", "entries")


def judge_urls(pages: DataFrame, rules: DataFrame, edges: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) for every page.

    ``rules`` has action (``block`` or ``allow``), host and path; ``edges`` has
    source and target addresses.  ``rule`` is the longest fitting rule, such as
    ``example.net/en/``, or null.  A page without one is blocked when a rule
    blocks any alias and none allows one, and allowed otherwise.  A null
    address, or one without ``://``, has an empty host and path and is allowed.
    If rules of one length contradict each other, block wins.
    """
    edges = materialize(edges.select("source", "target", F.xxhash64("source").alias("u"), F.xxhash64("target").alias("v")))
    components = materialize(connected_components(edges.select("u", "v")))
    ends = edges.select(F.explode(F.array("source", "target")).alias("address")).distinct()
    decided = _with_rules(ends, rules, "address").where("fitting is not null")
    decided = decided.select(F.xxhash64("address").alias("node"), F.col("fitting.action").alias("action"))
    spread = decided.join(components, "node").groupBy("component").agg(
        F.max((F.col("action") == "block").cast("int")).alias("blocks"), F.max((F.col("action") == "allow").cast("int")).alias("allows")
    )
    blocked = materialize(spread.where("blocks = 1 and allows = 0").select("component"))
    blocked_nodes = materialize(components.join(blocked, "component", "left_semi").select("node", F.lit(True).alias("by_alias")))
    judged = _with_rules(pages.select(F.col(key), F.col(url).alias("_url")), rules, "_url")
    judged = judged.join(blocked_nodes, F.xxhash64("_url") == F.col("node"), "left")
    verdict = F.coalesce("fitting.action", F.when(F.col("by_alias"), "block"), F.lit("allow"))
    return judged.select(key, "host", "path", F.col("fitting.rule").alias("rule"), verdict.alias("verdict"))
