"""Vehicle histories and market reports over listings, title records and past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinyard.operators import market as M
from vinyard.operators import registrations as R
from vinyard.operators import vehicle_history as H
from vinyard.plans.listings import EPOCH_SECONDS_SQL
from vinyard.plans.pipeline import SalesPipeline
from vinyard.plans.registrations import HARMONIZED_REGISTRATIONS_SQL, TITLE_RECORDS_SQL

USED_CAR_INDEX = "CUUR0000SETA02"


def odometer_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose odometer ever fell, with the largest fall: a sign of fraud that title brands miss."""
    p = SalesPipeline(spark, tables_dir)
    return H.largest_falls(H.odometer_readings(p.feed(), R.all_titles(*p.registration_sources())))


def sale_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each registered sale came about: asking prices, days on offer and the discount at the end."""
    p = SalesPipeline(spark, tables_dir)
    return H.sale_outcomes(H.daily_offers(p.feed()), p.registration_rows())


def market_supply_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock, arrivals, departures and sales per state, make and month, and how many months the stock lasts."""
    p = SalesPipeline(spark, tables_dir)
    return M.monthly_supply(M.listed_spans(p.feed()), p.registration_rows())


def like_for_like_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price level of like vehicles in past sales, beside the published used-car index."""
    p = SalesPipeline(spark, tables_dir)
    return M.beside_published(M.price_index(spark, p.table("sales_history")), p.econ(), USED_CAR_INDEX)


# Reference SQL (DuckDB, over the input tables as views) stating what the
# jobs above return; the test suite compares the jobs with it.

_DATED_FEED_SQL = f"""
SELECT *, DATE '1970-01-01' + CAST(second // 86400 AS INTEGER) AS day
FROM (SELECT *, {EPOCH_SECONDS_SQL} AS second FROM listing_feed) WHERE second BETWEEN 1 AND 253402300799
"""

ODOMETER_AUDIT_SQL = f"""
WITH readings AS (
  SELECT vin, day, CAST(miles AS DOUBLE) AS miles FROM ({_DATED_FEED_SQL})
  WHERE vin IS NOT NULL AND miles > 0 AND miles_indicator IS DISTINCT FROM 'KILOMETERS'
  UNION
  SELECT vin, mvr_purchase_date, mvr_mileage FROM ({TITLE_RECORDS_SQL})
  WHERE vin IS NOT NULL AND mvr_purchase_date IS NOT NULL AND mvr_mileage > 0),
falls AS (
  SELECT a.vin, a.miles - b.miles AS largest_fall, a.day AS from_day, a.miles AS from_miles, b.day AS to_day, b.miles AS to_miles
  FROM readings a JOIN readings b ON a.vin = b.vin AND a.day < b.day AND a.miles > b.miles)
SELECT vin, (SELECT count(*) FROM readings r WHERE r.vin = f.vin) AS readings, largest_fall, from_day, from_miles, to_day, to_miles
FROM falls f
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY largest_fall DESC, to_day, from_day DESC) = 1
"""

SALE_OUTCOMES_SQL = f"""
SELECT s.mvr_state, s.vin, s.mvr_purchase_date, s.mvr_price,
  first(o.price ORDER BY o.second, o.price) AS first_ask, min(o.price) AS lowest_ask,
  first(o.price ORDER BY o.second DESC, o.price) AS last_ask,
  CAST(s.mvr_purchase_date - min(o.day) AS INTEGER) AS days, count(DISTINCT o.dealer_id) AS dealers,
  first(o.price ORDER BY o.second DESC, o.price) - s.mvr_price AS discount
FROM ({HARMONIZED_REGISTRATIONS_SQL}) s JOIN ({_DATED_FEED_SQL}) o ON o.vin = s.vin
WHERE s.mvr_price BETWEEN 10 AND 100000 AND o.price BETWEEN 10 AND 100000 AND o.currency_indicator IS DISTINCT FROM 'CAD'
  AND s.mvr_purchase_date - o.day BETWEEN 0 AND 365
GROUP BY s.mvr_state, s.vin, s.mvr_purchase_date, s.mvr_price
"""

MARKET_SUPPLY_BY_MONTH_SQL = f"""
WITH spans AS (
  SELECT state, make, vin, min(day) AS first_day, max(day) AS last_day FROM ({_DATED_FEED_SQL})
  WHERE state IN ('TX', 'OH', 'TN') AND make IS NOT NULL AND vin IS NOT NULL AND year(day) BETWEEN 2017 AND 2023 GROUP BY ALL),
stays AS (
  SELECT state, make, CAST(unnest(generate_series(date_trunc('month', first_day), date_trunc('month', last_day), INTERVAL 1 MONTH)) AS DATE) AS month,
         first_day, last_day FROM spans),
stock AS (
  SELECT state, make, month, count(*) AS on_offer, count(*) FILTER (WHERE date_trunc('month', first_day) = month) AS arrived,
         count(*) FILTER (WHERE date_trunc('month', last_day) = month) AS departed FROM stays GROUP BY ALL),
sales AS (
  SELECT v.state, v.make, CAST(date_trunc('month', s.mvr_purchase_date) AS DATE) AS month, count(*) AS sold
  FROM spans v JOIN ({HARMONIZED_REGISTRATIONS_SQL}) s ON s.vin = v.vin AND s.mvr_state = v.state AND s.mvr_purchase_date >= v.first_day
  GROUP BY ALL)
SELECT state, make, month, coalesce(on_offer, 0) AS on_offer, coalesce(arrived, 0) AS arrived, coalesce(departed, 0) AS departed,
       coalesce(sold, 0) AS sold, coalesce(on_offer, 0) / nullif(sold, 0) AS months_supply
FROM stock FULL JOIN sales USING (state, make, month)
"""
