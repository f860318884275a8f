"""Dealer attribution and inventory against a plain-Python version of the
ordered rules, on the feed tables and on hand-made listings."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from vinyard.operators import dealers as D
from vinyard.plans import dealers

COLUMNS = ["vin", "dealer_id", "seller_name", "car_seller_name", "zip", "car_zip", "make", "dom",
           "price", "miles", "scraped_at", "state"]
SCHEMA = ("vin string, dealer_id string, seller_name string, car_seller_name string, zip string, car_zip string, "
          "make string, dom int, price int, miles int, scraped_at string, state string")


def _words(s):
    return " " + " ".join(re.split("[^a-z0-9]+", s.lower())).strip() + " "


def _holds_make(name, make):
    if name is None or make is None:
        return False
    cut = name.lower().split(" of ")[0]
    m = _words(make)
    return m.strip() != "" and m in _words(cut)


def _top(values):
    counts = Counter(v for v in values if v is not None)
    if not counts:
        return set()
    best = max(counts.values())
    return {v for v, n in counts.items() if n == best}


def python_attribution(rows):
    rows = [r for r in rows if r["vin"] is not None and r["dealer_id"] is not None]
    inventory = defaultdict(set)
    by_vin = defaultdict(list)
    for r in rows:
        inventory[r["dealer_id"]].add(r["vin"])
        by_vin[r["vin"]].append(r)
    out = {}
    for vin, vrows in by_vin.items():
        cands = sorted({r["dealer_id"] for r in vrows})
        if len(cands) == 1:
            out[vin] = (cands[0], 0)
            continue
        mine = {c: [r for r in vrows if r["dealer_id"] == c] for c in cands}
        top_names = _top(r["car_seller_name"] for r in vrows)
        top_zips = _top(r["car_zip"] for r in vrows)
        doms = {c: max((r["dom"] for r in mine[c] if r["dom"] is not None), default=None) for c in cands}
        known = sorted((d for d in doms.values() if d is not None), reverse=True)
        lows = {c: min((r["price"] for r in mine[c] if r["price"] is not None and r["miles"] is not None),
                       default=None) for c in cands}
        low = min((v for v in lows.values() if v is not None), default=None)
        inv = {c: len(inventory[c]) for c in cands}

        def dom_wins(c):
            if not known or doms[c] != known[0] or known.count(known[0]) > 1:
                return False
            runner = known[1] if len(known) > 1 else 0
            return known[0] > 1.1 * runner and known[0] >= 10

        rules = [
            lambda c: any(r["seller_name"] in top_names for r in mine[c]),
            dom_wins,
            lambda c: inv[c] == max(inv.values()),
            lambda c: any(_holds_make(r["seller_name"], r["make"]) for r in mine[c]),
            lambda c: low is not None and lows[c] == low,
            lambda c: any(r["zip"] in top_zips for r in mine[c]),
        ]
        for k, rule in enumerate(rules, start=1):
            winners = [c for c in cands if rule(c)]
            if len(winners) == 1:
                out[vin] = (winners[0], k)
                break
        else:
            first = min(cands, key=lambda c: (min(int(r["scraped_at"]) for r in mine[c]), c))
            out[vin] = (first, 7)
    return out


def _spark_attribution(df):
    return {r["vin"]: (r["dealer_id"], r["rule"]) for r in D.attribute_dealers(df).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attribution_matches_python(spark, data_root, odd_dir, folder):
    tables = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(tables, "listing_feed.parquet"), columns=COLUMNS).to_pylist()
    got = {r["vin"]: (r["dealer_id"], r["rule"]) for r in dealers.attribute_dealers(spark, tables).collect()}
    assert got == python_attribution(rows)


def _listing(vin, dealer, name, dom, **kw):
    base = dict(vin=vin, dealer_id=dealer, seller_name=name, car_seller_name=None, zip=None, car_zip=None,
                make="Ford", dom=dom, price=None, miles=None, scraped_at="1600000000", state="TX")
    base.update(kw)
    return tuple(base[c] for c in COLUMNS)


def test_documented_examples(spark):
    # Made-up dealers following the two worked examples of the rules.
    rows = [
        _listing("V1", "1", "Hendrick Kia of Buford", 5),
        _listing("V1", "2", "Hendrick Ford", 40),
        _listing("V1", "3", "Hendrick Automotive Group", 30),
        _listing("V1", "4", "Hendrick Ford of Norfolk", 45),
        _listing("V2", "5", "Hendrick of Norfolk", 42),
        _listing("V2", "6", "Hendrick of Buford", 40),
        _listing("V2", "7", "Hendrick Automotive Group", 40),
    ]
    # Stock on hand: 250, 260 and 650 other vehicles.
    for dealer, stock in (("5", 250), ("6", 260), ("7", 650)):
        rows += [_listing(f"S{dealer}-{i}", dealer, "x", 1) for i in range(stock)]
    got = _spark_attribution(spark.createDataFrame(rows, SCHEMA))
    assert got["V1"] == ("4", 2)
    assert got["V2"] == ("7", 3)


def test_make_word_rule_and_fallbacks(spark):
    rows = [
        # Rule 4: the make as a whole word before " of ".
        _listing("A", "1", "Rick Kia of Ford Lauderdale", 1),
        _listing("A", "2", "Rick Ford", 1),
        _listing("A", "3", "Rick Automotive Group", 1),
        # Rule 5: lowest price among rows with price and miles.
        _listing("B", "1", "One", 1, make="Kia", price=9000, miles=10),
        _listing("B", "2", "Two", 1, make="Kia", price=8000, miles=None),
        _listing("B", "3", "Three", 1, make="Kia", price=8500, miles=20),
        # Rule 7: everything ties; earliest scrape wins.
        _listing("C", "2", "Two", 1, make="Kia", scraped_at="1600000005"),
        _listing("C", "1", "One", 1, make="Kia", scraped_at="1600000009"),
    ]
    got = _spark_attribution(spark.createDataFrame(rows, SCHEMA))
    assert got["A"] == ("2", 4)
    assert got["B"] == ("3", 5)
    assert got["C"] == ("2", 7)


def test_inventory_matches_sql(spark, sf001):
    assert_same_rows(dealers.dealer_active_inventory(spark, sf001), sf001, dealers.DEALER_ACTIVE_INVENTORY_SQL)


def test_lot_name_and_lot_zip_rules(spark):
    rows = [
        # Rule 1: two rows name the lot "Lot Two"; dealer 2 is that seller.
        _listing("D", "1", "Lot One", 1, car_seller_name="Lot Two"),
        _listing("D", "2", "Lot Two", 1, car_seller_name="Lot Two"),
        _listing("D", "1", "Lot One", 1, car_seller_name="Lot One"),
        # Rule 1 undecided (names tie), rules 2-5 undecided; rule 6: only
        # dealer 4 sits at the ZIP named on most rows.
        _listing("E", "3", "Three", 1, make="Kia", car_seller_name="Three", zip="75001", car_zip="75002"),
        _listing("E", "4", "Four", 1, make="Kia", car_seller_name="Four", zip="75002", car_zip="75002"),
    ]
    got = _spark_attribution(spark.createDataFrame(rows, SCHEMA))
    assert got["D"] == ("2", 1)
    assert got["E"] == ("4", 6)
    assert got == python_attribution([dict(zip(COLUMNS, r)) for r in rows])
