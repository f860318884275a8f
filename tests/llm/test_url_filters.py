"""URL rules against a direct trial of every rule on every URL."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows
from vinyard.llm.url_filters import JUDGED_PAGES_SQL, RULES, judge_pages, judge_urls
from vinyard.sources.tables import StageStore


def _expected(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_match_sql(spark, data_root, odd_dir, folder):
    tables = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    judged = judge_pages(spark, tables)
    assert judged.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert assert_same_rows(judged, tables, JUDGED_PAGES_SQL) > 0


def test_nested_rules_and_odd_urls(spark):
    rng = random.Random(3)
    hosts = ["a", "b.a", "c.b.a", "xa", "a.b", "A.B", "", "b..a", "a:80"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/x/yz", "/y", "/x/é", "/\n"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/x', '#/x'])}" for _ in range(400)]
    urls += [None, "", "a/x", "http://", "x://y://a/x", "http:///x"]
    rules = [("a", "/", "block"), ("a", "/x", "allow"), ("a", "/x/y", "block"), ("b.a", "", "allow"),
             ("c.b.a", "/x/y", "allow"), ("a.b", "/x/", "block"), ("b", "/x/y", "allow")]
    pages = spark.createDataFrame([(i // 2, u, "other") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages.repartition(7), spark.createDataFrame(rules, RULES), StageStore(spark)).collect()
    expected = [(i // 2, *_expected(u, rules)) for i, u in enumerate(urls)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_hot_host_is_split_over_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        pages = spark.range(3000).selectExpr("id AS page_id", "'http://s.hot.net/en/' AS url")
        store = StageStore(spark)
        rules = spark.createDataFrame([("hot.net", "/", "block"), ("zz.net", "/", "allow")], RULES)
        got = judge_urls(pages, rules, store)
        assert got.filter("rule = 'hot.net/' AND verdict = 'block'").count() == 3000
        parts = spark.read.parquet(store.path("sorted_keys")).groupBy("part").count().collect()
        assert len(parts) > 1 and max(p["count"] for p in parts) < 5000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], RULES)
    some = spark.createDataFrame([("a", "/", "block")], RULES)
    pages = spark.createDataFrame([(None, "http://a/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, none, StageStore(spark)).collect()] == [(None, "a", "/", None, "allow")]
    assert judge_urls(pages.limit(0), some, StageStore(spark)).collect() == []


def test_only_native_functions_run(spark, data_root):
    plan = judge_pages(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
