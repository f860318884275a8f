"""Dealer inventory and attribution of multiply-listed vehicles to one dealer.

A vehicle (VIN) advertised by several dealers is attributed by ordered
rules; the first rule with exactly one winning candidate decides, otherwise
every candidate passes on to the next rule:

0. a single candidate;
1. the candidate whose seller name equals the lot name (``car_seller_name``)
   named by most of the VIN's rows;
2. the longest time on market (largest ``dom`` on the VIN) if it exceeds the
   runner-up by more than 10 % and reaches 10 days;
3. the largest active inventory (distinct VINs over the dealer's rows);
4. the only candidate whose name, cut before any " of ", holds the make as a
   whole word (case ignored);
5. the lowest price among rows listing both price and miles;
6. the only candidate whose ZIP equals the lot ZIP named by most rows;
7. the earliest scrape, then the smallest dealer id.

Everything is an aggregation: rows collapse to one row per (VIN, dealer)
with a map-side partial aggregate before any shuffle, so a dealer or VIN
with very many rows is reduced where its rows are read. The rules are then
window expressions over the few candidates of each VIN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinyard.functions import columns as C

# Rule 2: the longest listing must beat the runner-up by this factor and
# reach this many days.
DOM_LEAD = 1.1
DOM_MIN_DAYS = 10


def dealer_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that name both a VIN and a dealer."""
    return feed.where(F.col("vin").isNotNull() & F.col("dealer_id").isNotNull())


def active_inventory(feed: DataFrame) -> DataFrame:
    """Per dealer: distinct VINs, rows (repeats counted) and distinct states."""
    return feed.where(F.col("dealer_id").isNotNull()).groupBy("dealer_id").agg(
        F.count_distinct("vin").alias("active_vins"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state").alias("states"),
    )


def attribution_summary(attributed: DataFrame) -> DataFrame:
    """Per dealer: the vehicles attributed to it, and the rule that decided most
    of them (the smallest number of tied ones)."""
    counts = attributed.groupBy("dealer_id", "rule").agg(F.count(F.lit(1)).alias("n"))
    main = F.max(F.struct("n", -F.col("rule")))
    return counts.groupBy("dealer_id").agg(F.sum("n").alias("vehicles"), main.alias("m")).select(
        "dealer_id", "vehicles", (-F.col("m.col2")).alias("main_rule"), F.col("m.n").alias("main_rule_vehicles"))


def first_sales(vehicles: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add ``sale_date`` and ``sale_price`` to vehicles (vin, listed_day): the first
    registration in any state on or after that day, NULL for an unsold one. Of
    several on one day the lowest price counts.

    ``vin`` must be unique. The sales are found with the matching registrations
    alone, which are few for each vehicle."""
    sale = F.struct(F.col("mvr_purchase_date").alias("date"), F.col("mvr_price").isNull().alias("unpriced"), F.col("mvr_price").alias("price"))
    sold = vehicles.select("vin", "listed_day").join(registrations, "vin").where(
        F.col("mvr_purchase_date") >= F.col("listed_day")).groupBy("vin").agg(F.min(sale).alias("sale"))
    return vehicles.join(sold, "vin", "left").select(
        *vehicles.columns, F.col("sale.date").alias("sale_date"), F.col("sale.price").alias("sale_price"))


def sales_by_dealer(attributed: DataFrame, feed: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per dealer: its vehicles, how many were sold, and the median price and
    days from the first listing to the sale."""
    seconds = C.epoch_seconds("status_date")
    listed = feed.where(F.col("vin").isNotNull() & (seconds > 0)).groupBy("vin").agg(F.min(seconds).alias("listed_at"))
    day = F.date_from_unix_date(F.floor(F.col("listed_at") / 86400).cast("int"))
    vehicles = attributed.select("vin", "dealer_id").join(listed, "vin", "left").select("vin", "dealer_id", day.alias("listed_day"))
    return first_sales(vehicles, registrations).groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count("sale_date").alias("sold"), F.median("sale_price").alias("median_price"),
        F.median(F.datediff("sale_date", "listed_day")).alias("median_days"))


def _words(c: Column) -> Column:
    """Lower-cased text with every run of non-alphanumerics as one space,
    padded with spaces so whole words can be found with ``contains``."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " ")), F.lit(" "))


def name_holds_make(seller_name: Column, make: Column) -> Column:
    """True when the seller name, cut before any ' of ', contains the make as
    a whole word (or run of words), ignoring case."""
    cut = F.substring_index(F.lower(seller_name), " of ", 1)
    make_words = _words(make)
    return F.coalesce((make_words != F.lit("  ")) & _words(cut).contains(make_words), F.lit(False))


def _top_values(rows: DataFrame, col: str, out: str) -> DataFrame:
    """Per VIN, the non-NULL values of ``col`` named by the most rows (all
    tied values), as an array."""
    counts = rows.where(F.col(col).isNotNull()).groupBy("vin", col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("vin")
    top = counts.withColumn("_max", F.max("_n").over(w)).where(F.col("_n") == F.col("_max"))
    return top.groupBy("vin").agg(F.collect_set(col).alias(out))


def _sole(win: Column, w: Window) -> Column:
    """Number of winning candidates of the VIN."""
    return F.sum(F.when(win, 1).otherwise(0)).over(w)


def attribute_dealers(feed: DataFrame) -> DataFrame:
    """One row per VIN: the attributed dealer and the rule that decided."""
    rows = dealer_rows(feed).select(
        "vin", "dealer_id", "seller_name", "car_seller_name", "zip", "car_zip", "make", "dom",
        "price", "miles", C.epoch_seconds("scraped_at").alias("scraped"),
    )
    candidates = rows.groupBy("vin", "dealer_id").agg(
        F.collect_set("seller_name").alias("names"),
        F.collect_set("zip").alias("zips"),
        F.max("dom").alias("max_dom"),
        F.max(name_holds_make(F.col("seller_name"), F.col("make"))).alias("make_match"),
        F.min(F.when(F.col("price").isNotNull() & F.col("miles").isNotNull(), F.col("price"))).alias("low_price"),
        F.min("scraped").alias("first_scraped"),
    )
    inventory = rows.select("dealer_id", "vin").distinct().groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("inventory")
    )
    cand = (
        candidates
        .join(_top_values(rows, "car_seller_name", "top_names"), "vin", "left")
        .join(_top_values(rows, "car_zip", "top_zips"), "vin", "left")
        .join(inventory, "dealer_id", "left")
    )

    w = Window.partitionBy("vin")
    top_dom = F.max("max_dom").over(w)
    cand = cand.withColumn("_top_dom", top_dom)
    runner_up = F.max(F.when(F.col("max_dom") < F.col("_top_dom"), F.col("max_dom"))).over(w)
    n_top_dom = F.sum(F.when(F.col("max_dom") == F.col("_top_dom"), 1).otherwise(0)).over(w)
    dom_win = (
        (F.col("max_dom") == F.col("_top_dom")) & (n_top_dom == 1)
        & (F.col("_top_dom") > F.lit(DOM_LEAD) * F.coalesce(runner_up, F.lit(0)))
        & (F.col("_top_dom") >= DOM_MIN_DAYS)
    )
    wins = {
        1: F.coalesce(F.arrays_overlap("names", "top_names"), F.lit(False)),
        2: F.coalesce(dom_win, F.lit(False)),
        3: F.coalesce(F.col("inventory") == F.max("inventory").over(w), F.lit(False)),
        4: F.col("make_match"),
        5: F.coalesce(F.col("low_price") == F.min("low_price").over(w), F.lit(False)),
        6: F.coalesce(F.arrays_overlap("zips", "top_zips"), F.lit(False)),
    }
    for k, win in wins.items():
        cand = cand.withColumn(f"_w{k}", win)
    for k in wins:
        cand = cand.withColumn(f"_n{k}", _sole(F.col(f"_w{k}"), w))
    first = Window.partitionBy("vin").orderBy(F.col("first_scraped").asc_nulls_last(), F.col("dealer_id"))
    cand = cand.withColumn("_w7", F.row_number().over(first) == 1).withColumn("_cands", F.count(F.lit(1)).over(w))

    rule = F.when(F.col("_cands") == 1, 0)
    for k in wins:
        rule = rule.when(F.col(f"_n{k}") == 1, k)
    rule = rule.otherwise(7)
    decided = cand.withColumn("rule", rule)
    chosen = F.when(F.col("rule") == 0, True)
    for k in range(1, 8):
        chosen = chosen.when(F.col("rule") == k, F.col(f"_w{k}"))
    return decided.where(chosen).select("vin", "dealer_id", F.col("rule").cast("int"))
