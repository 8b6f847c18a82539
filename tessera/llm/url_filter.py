"""Allowing and blocking URLs by rules, and by what their aliases are judged.

A page may be known under several addresses: it redirects to another one, or names its canonical
address. Addresses that are linked in this way form a component, which is found on the cluster,
and pages that no rule covers take over the decision made for the others of their component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Action, host and path: a rule covers the host, its subdomains, and paths that begin so.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
QUERY = r"(?s)^[^?#]*(\?[^#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no scheme."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.regexp_extract(url, PARTS, 2)


def address(url: Column) -> Column:
    """Host, path and query string of a URL: what tells pages apart. An empty path is the root."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), QUERY, 1)
    return F.when(host == "", "").otherwise(F.concat(host, F.when(path == "", "/").otherwise(path), query))


def without_dots(path: Column) -> Column:
    """A path that begins with a slash, its `.` and `..` segments resolved."""
    parts = F.split(path, "/")
    last = F.element_at(parts, -1)
    up = lambda done, x: F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(
        x == ".", done).otherwise(F.concat(done, F.array(x)))
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), up)
    end = F.when(last.isin(".", "..") & (F.size(kept) > 0), "/").otherwise("")
    return F.concat(F.lit("/"), F.array_join(kept, "/"), end)


def page_links(pages: DataFrame) -> DataFrame:
    """Addresses a and b that a redirect or a canonical link declares to be one.

    Relative targets are resolved against the address of the page.
    """
    host, path = host_and_path(F.col("url"))
    targets = F.array(*(F.regexp_extract(F.coalesce("html", F.lit("")), x, 1) for x in (CANONICAL, REFRESH)))
    found = pages.select(address(F.col("url")).alias("a"), host.alias("host"), path.alias("path"),
                         F.explode(targets).alias("to")).withColumn("to", F.replace("to", F.lit("&amp;"), F.lit("&"))).where("a <> '' and to <> ''")
    to, ahead = F.regexp_extract("to", "(?s)^[^?#]*", 0), F.regexp_extract("to", QUERY, 1)
    folder = F.concat(F.regexp_extract("path", "(?s)^(.*)/", 1), F.lit("/"))
    there = F.when(to == "", F.col("path")).when(to.startswith("/"), without_dots(to)).otherwise(
        without_dots(F.concat(folder, to)))
    query = F.when((to == "") & (ahead == ""), F.regexp_extract("a", QUERY, 1)).otherwise(ahead)
    whole = F.when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to")).when(
        F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).when(
        ~F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(F.lit("http://"), "host", there, query))
    return found.select("a", address(whole).alias("b")).where("b <> '' and a <> b")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Per page page_id, host, path, rule and verdict.

    The longest rule that covers a page decides. Without one, an allowed alias makes the page
    allowed, else a blocked alias makes it blocked, else it is allowed. `links` has the pairs of
    equal addresses, a and b, with their query strings; their own rules count whether or not the table has such a page.
    """
    def decide(host: Column, path: Column) -> tuple[Column, Column]:
        rule = action = F.lit(None).cast("string")
        for what, end, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
            fits = ((host == end) | host.endswith("." + end)) & path.startswith(start)
            rule, action = F.when(fits, end + start).otherwise(rule), F.when(fits, what).otherwise(action)
        return rule, action

    host, path = host_and_path(F.col("url"))
    rule, action = decide(F.col("host"), F.col("path"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address")).select(
        "page_id", "host", "path", "address", rule.alias("rule"), action.alias("action"))
    aliases = connected_components(links)
    cut = F.concat(F.lit("http://"), "node")
    _, action = decide(*host_and_path(cut))
    ruled = aliases.select("component", action.alias("action")).groupBy("component").agg(
        F.min("action").alias("inherited")).where("inherited is not null")  # allow sorts before block
    inherited = aliases.join(ruled, "component").select(F.col("node").alias("address"), "inherited")
    return judged.join(inherited, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page, with the redirects and canonical links that the pages declare."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, page_links(pages))
