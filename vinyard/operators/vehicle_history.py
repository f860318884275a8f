"""What the listings and title records of one vehicle say together: odometer
readings that fall, and how each registered sale came about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinyard.functions import columns as C
from vinyard.presets import MAX_PRICE, MIN_PRICE

#: An offer counts for a sale up to so many days before the purchase.
OFFER_DAYS = 365


def utc_day(seconds) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def dated(feed: DataFrame) -> DataFrame:
    """Feed rows with a VIN and a readable status time after the epoch, as ``second`` and its UTC ``day``."""
    seconds = C.epoch_seconds("status_date")
    return feed.where(F.col("vin").isNotNull() & (seconds > 0)).withColumn("second", seconds).withColumn("day", utc_day(F.col("second")))


def odometer_readings(feed: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct (vin, day, miles) of listings and title records. Readings in
    kilometres, undated ones and those that are missing or not above 0 are left out."""
    in_miles = F.col("miles_indicator").isNull() | (F.col("miles_indicator") != "KILOMETERS")
    listed = dated(feed.where(in_miles)).select("vin", "day", F.col("miles").cast("double").alias("miles"))
    titled = titles.select("vin", F.col("mvr_purchase_date").alias("day"), F.col("mvr_mileage").alias("miles"))
    read = (F.col("miles") > 0) & ~F.isnan("miles") & F.col("vin").isNotNull() & F.col("day").isNotNull()
    return listed.unionByName(titled).where(read).distinct()


def largest_falls(readings: DataFrame) -> DataFrame:
    """Per VIN whose odometer ever fell, the largest fall from an earlier day to a
    later one: of equal falls the one that ends first, then the one that starts last.

    Each day is reduced to its highest and lowest reading first, so a VIN that
    stands for many vehicles brings one row a day to the window, not all its rows.
    """
    days = readings.groupBy("vin", "day").agg(F.max("miles").alias("high"), F.min("miles").alias("low"), F.count("*").alias("n"))
    earlier = Window.partitionBy("vin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    found = days.withColumn("top", F.max(F.struct("high", "day")).over(earlier))
    fall = F.struct((F.col("top.high") - F.col("low")).alias("miles"), (-F.unix_date("day")).alias("sooner"),
                    F.col("top.day").alias("from_day"), F.col("top.high").alias("from_miles"),
                    F.col("day").alias("to_day"), F.col("low").alias("to_miles"))
    per_vin = found.groupBy("vin").agg(F.sum("n").alias("readings"), F.max(F.when(F.col("top.high") > F.col("low"), fall)).alias("fall"))
    return per_vin.where(F.col("fall").isNotNull()).select(
        "vin", "readings", F.col("fall.miles").alias("largest_fall"), "fall.from_day", "fall.from_miles", "fall.to_day", "fall.to_miles")


def daily_offers(feed: DataFrame) -> DataFrame:
    """Credible asking prices in US dollars, one row for each VIN, UTC day and
    dealer: first, last and lowest. Of several prices in one second the lowest counts."""
    dollars = F.col("currency_indicator").isNull() | (F.col("currency_indicator") != "CAD")
    rows = dated(feed.where(dollars & F.col("price").between(MIN_PRICE, MAX_PRICE)))
    return rows.groupBy("vin", "day", "dealer_id").agg(
        F.min(F.struct("second", "price")).alias("first"),
        F.max(F.struct("second", (-F.col("price")).alias("below"))).alias("last"), F.min("price").alias("lowest"))


def sale_outcomes(offers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each credible sale with an offer in the year up to it: first, lowest and last
    asking price, days on offer, dealers, and what the buyer paid less than last asked."""
    sales = registrations.where(F.col("mvr_purchase_date").isNotNull() & F.col("mvr_price").between(MIN_PRICE, MAX_PRICE)).select(
        "mvr_state", "vin", "mvr_purchase_date", "mvr_price")
    lead = F.datediff("mvr_purchase_date", "day")
    told = offers.join(sales, "vin").where(lead.between(0, OFFER_DAYS)).groupBy(*sales.columns).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("lowest").alias("lowest_ask"),
        F.max(lead).alias("days"), F.count_distinct("dealer_id").alias("dealers"))
    last = -F.col("last.below")
    return told.select(*sales.columns, F.col("first.price").alias("first_ask"), "lowest_ask", last.alias("last_ask"),
                       "days", "dealers", (last - F.col("mvr_price")).alias("discount"))
