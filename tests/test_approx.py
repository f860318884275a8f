"""Approximate jobs stay within their allowed rank or relative error of the
exact answer; make similarity follows its worked examples."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import duckdb_rows
from vinyard.functions.similarity import similarity_score
from vinyard.plans import cleaning, registrations


def _rank_ok(values, v, target, slack):
    """Some position of ``v`` in the sorted values lies within ``slack`` of ``target``."""
    s = sorted(values)
    positions = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


def test_mileage_quantiles_rank_error(spark, sf001):
    _, regs = duckdb_rows(sf001, f"SELECT mvr_mileage FROM ({registrations.HARMONIZED_REGISTRATIONS_SQL}) "
                                 "WHERE mvr_mileage IS NOT NULL")
    values = [r[0] for r in regs]
    n = len(values)
    out = registrations.approx_mileage_quantiles(spark, sf001).collect()
    assert sorted(r["probability"] for r in out) == [0.001, 0.05, 0.5, 0.95, 0.999]
    for r in out:
        assert r["rows"] == n
        assert _rank_ok(values, r["value"], math.ceil(r["probability"] * n), 0.01 * n)


def test_approx_median_by_make_rank_error(spark, sf001):
    sql = cleaning.VERIFIED_SALES_BY_STATE_MAKE_SQL.replace("median(mvr_price) AS median_price", "list(mvr_price) AS prices")
    _, groups = duckdb_rows(sf001, sql)
    exact = {(g[0], g[1]): (g[2], g[3]) for g in groups}
    got = cleaning.approx_median_price_by_make(spark, sf001).collect()
    assert {(r["mvr_state"], r["make"]) for r in got} == set(exact)
    for r in got:
        sales, prices = exact[(r["mvr_state"], r["make"])]
        assert r["sales"] == sales
        assert _rank_ok(prices, r["approx_median_price"], math.ceil(sales / 2), 0.01 * sales + 1)


def test_similarity_examples():
    assert similarity_score("ford", "ford") == 100
    assert similarity_score("chevrolet", "chev") == 62
    assert similarity_score("ford", "honda") == 44
    assert similarity_score("bmw", "kia") == 0
