"""Allow and block rules for URLs, matched by one sorted sweep.

A rule names a host, which stands for its subdomains too, and the beginning of
a path. Written with its labels reversed (``net.example#/en/``), a rule is a
prefix of the keys of all URLs that it fits, so it covers an interval of the
sorted keys, and intervals nest or are disjoint. Keys of URLs and rules are
sorted together; a URL then looks at the last rule that began before it, which
carries the stack of rules around it, and takes the innermost one that still
covers the URL. Only DataFrame functions run.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinyard.llm.corpus import corpus_table, keep
from vinyard.sources.tables import StageStore

RULES = "host string, path string, verdict string"
#: Keys separate host and path by a character that no host holds.
HOST_END = "#"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Rules of ``judge_pages``.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lowered, with any port) and path of a URL; both are empty for
    null and for text without ``://``."""
    host = F.translate(F.regexp_extract(url, _URL, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def nested_rules(rules: DataFrame) -> DataFrame:
    """(key, stack): each rule's key with the rules around it and itself, innermost
    first. Of several rules for the same host and path, a block goes first."""
    rules = rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    around = rules.select("host", F.col("path").alias("inner"), F.explode(
        F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.left(F.col("path"), n))).alias("path"))
    key = F.concat(F.array_join(_labels("host"), "."), F.lit(HOST_END), F.col("path"))
    chain = around.join(rules, ["host", "path"]).select(
        "host", "inner", F.struct(key.alias("key"), F.concat("host", "path").alias("rule"), "verdict").alias("one"))
    return chain.groupBy("host", "inner").agg(F.sort_array(F.collect_list("one"), asc=False).alias("stack")).select(
        F.col("stack")[0]["key"].alias("key"), "stack")


def match_rules(urls: DataFrame, rules: DataFrame, store: StageStore) -> DataFrame:
    """(row, rule, verdict) for rows (row, host, path) that a rule (host, path,
    verdict) fits; the longest rule wins, of equally long ones that of the
    longer host.

    ``row`` must be unique. A hot host is no hot spot: equal keys are dealt to
    several ranges, and each range starts with the last rule of those before it.
    """
    depth = rules.agg(F.max(F.size(_labels("host")))).first()[0]
    if depth is None:
        return urls.select("row", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    # A rule for n labels meets the URL's last n labels and its path.
    labels = urls.select("row", "path", _labels("host").alias("labels"))
    ends = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(depth)))
    copies = labels.select("row", "path", F.explode(F.transform(
        ends, lambda n: F.array_join(F.slice("labels", 1, n), "."))).alias("host"))
    keys = copies.select(F.concat("host", F.lit(HOST_END), "path").alias("key"), "row")
    begins = nested_rules(rules)
    # Rules sort before the URLs of the same key.
    order = ["key", F.col("row").asc_nulls_first()]
    sorted_keys = keys.withColumn("stack", F.lit(None).cast(begins.schema["stack"].dataType)).unionByName(
        begins.withColumn("row", F.lit(None).cast("long"))).repartitionByRange(*order).sortWithinPartitions(*order)
    swept = keep(store, "sorted_keys", sorted_keys.withColumn("part", F.shiftright(F.monotonically_increasing_id(), 33)))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = swept.groupBy("part").agg(F.max_by("stack", F.when(F.col("row").isNull(), F.col("key"))).alias("stack"))
    carried = last.select("part", F.last("stack", True).over(before).alias("stack")).filter("stack IS NOT NULL")
    events = swept.unionByName(carried.select(F.lit("").alias("key"), F.lit(None).cast("long").alias("row"), "stack", "part"))
    sweep = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    active = events.select("row", "key", F.last("stack", True).over(sweep).alias("stack")).filter("row IS NOT NULL")
    innermost = F.get(F.filter("stack", lambda r: F.col("key").startswith(r["key"])), F.lit(0))
    fits = active.select("row", innermost.alias("r")).filter("r IS NOT NULL")
    longest = F.struct(F.length("r.rule"), F.instr("r.key", HOST_END), F.col("r.rule").alias("rule"), F.col("r.verdict").alias("verdict"))
    return fits.groupBy("row").agg(F.max(longest).alias("best")).select("row", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, store: StageStore, otherwise: str = "allow") -> DataFrame:
    """Pages (page_id, url) with host, path, the rule that decided and its
    verdict; without a rule, ``rule`` is null and the verdict ``otherwise``.

    Each row is judged by itself, so repeated rows and null ids stay as they
    are. An empty table gives an empty result; without rules all pass.
    """
    host, path = url_parts("url")
    urls = keep(store, "urls", pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path")))
    return urls.join(match_rules(urls, rules, store), "row", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def judge_pages(spark: SparkSession, sf_dir: str, rules: Sequence[tuple[str, str, str]] = PAGE_RULES) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(corpus_table(spark, sf_dir, "pages", "page_id", "url"), spark.createDataFrame(list(rules), RULES), StageStore(spark))


#: DuckDB SQL over the table ``pages``: every rule is tried on every URL.
JUDGED_PAGES_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
  ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
numbered AS (SELECT row_number() OVER () AS n, page_id, url, strpos(url, '://') AS mark FROM pages),
rests AS (SELECT n, page_id, CASE WHEN mark > 0 THEN substr(url, mark + 3) ELSE '' END AS rest FROM numbered),
urls AS (SELECT n, page_id, lower(regexp_extract(rest, '^[^/?#]*')) AS host,
                regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM rests)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""
