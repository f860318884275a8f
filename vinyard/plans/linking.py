"""Linking listings to registrations, and reports on the links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.functions import columns as C
from vinyard.operators import aggregates as A
from vinyard.operators.filters import day_gap
from vinyard.operators.joins import attach_text
from vinyard.plans.listings import CURRENT_LISTING_KEYS_SQL, CURRENT_LISTING_TEXT_SQL, CURRENT_LISTINGS_SQL
from vinyard.plans.pipeline import SalesPipeline
from vinyard.plans.registrations import HARMONIZED_REGISTRATIONS_SQL
from vinyard import presets as P


def link_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings joined to harmonized registrations on the exact VIN;
    every matching pair is a sale. Written as the linked sales table."""
    return SalesPipeline(spark, tables_dir).linked()


def sales_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked rows relative to listing rows and to registration rows."""
    p = SalesPipeline(spark, tables_dir)
    return A.match_rates(p.current_columns(), p.registration_rows(), p.linked_columns())


def link_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs producing more than one sale, with the listing and registration
    rows that multiply. Computed from per-VIN counts of each side, so the
    product is never materialized."""
    p = SalesPipeline(spark, tables_dir)
    listings = p.current_columns().groupBy("vin").agg(F.count(F.lit(1)).alias("listing_rows"))
    regs = p.registration_rows().groupBy("vin").agg(
        F.count(F.lit(1)).alias("registration_rows"),
        F.count_distinct("mvr_state").alias("registration_states"),
    )
    joined = listings.join(regs, "vin")
    return joined.select(
        "vin", "listing_rows", "registration_rows",
        (F.col("listing_rows") * F.col("registration_rows")).alias("linked_rows"),
        "registration_states",
    ).where(F.col("linked_rows") > 1)


def attach_listing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and option lists of linked sales, by (vin, status_date)."""
    p = SalesPipeline(spark, tables_dir)
    linked = p.linked()
    return attach_text(linked, p.current_text())


def source_agreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration state: linked rows and how many agree on model year,
    mileage (gap at most 26,000) and date (gap at most 365 days)."""
    linked = SalesPipeline(spark, tables_dir).linked_columns("year", "miles", "status_date")
    miles, reg_miles = F.col("miles"), F.col("mvr_mileage")
    mileage_bad = F.coalesce((F.abs(reg_miles - miles) > P.MAX_MILEAGE_GAP) & (miles != 0), F.lit(False))
    days = F.abs(day_gap(F.col("mvr_purchase_date"), C.epoch_seconds("status_date")))
    return linked.groupBy("mvr_state").agg(
        F.count(F.lit(1)).alias("linked_rows"),
        F.count_if(F.coalesce(F.col("year") == F.col("mvr_model_year"), F.lit(False))).alias("year_agree"),
        F.count_if(~mileage_bad).alias("mileage_agree"),
        F.count_if(F.coalesce(days <= P.MAX_DAY_GAP, F.lit(True))).alias("days_agree"),
    )


# Reference SQL (DuckDB, over the input tables as views) stating what the
# jobs above return; the test suite compares the jobs with it.

LINKED_SALES_KEYS_SQL = f"""
SELECT l.*, r.* EXCLUDE (vin)
FROM ({CURRENT_LISTING_KEYS_SQL}) l JOIN ({HARMONIZED_REGISTRATIONS_SQL}) r USING (vin)
"""

SALES_MATCH_RATES_SQL = f"""
WITH l AS (SELECT count(*) AS n FROM ({CURRENT_LISTING_KEYS_SQL})),
     r AS (SELECT count(*) AS n FROM ({HARMONIZED_REGISTRATIONS_SQL})),
     s AS (SELECT count(*) AS n FROM ({LINKED_SALES_KEYS_SQL}))
SELECT CAST(l.n AS BIGINT) AS listing_rows, CAST(r.n AS BIGINT) AS registration_rows,
       CAST(s.n AS BIGINT) AS linked_rows,
       CASE WHEN l.n > 0 THEN round_even(s.n / l.n, 2) END AS listing_match_rate,
       CASE WHEN r.n > 0 THEN round_even(s.n / r.n, 2) END AS registration_match_rate
FROM l, r, s
"""

LINK_MULTIPLICITY_SQL = f"""
WITH l AS (SELECT vin, count(*) AS listing_rows FROM ({CURRENT_LISTING_KEYS_SQL}) GROUP BY vin),
     r AS (SELECT vin, count(*) AS registration_rows, count(DISTINCT mvr_state) AS registration_states
           FROM ({HARMONIZED_REGISTRATIONS_SQL}) GROUP BY vin),
     s AS (SELECT vin, count(*) AS linked_rows FROM ({LINKED_SALES_KEYS_SQL}) GROUP BY vin)
SELECT vin, CAST(listing_rows AS BIGINT) AS listing_rows, CAST(registration_rows AS BIGINT) AS registration_rows,
       CAST(linked_rows AS BIGINT) AS linked_rows, CAST(registration_states AS BIGINT) AS registration_states
FROM s JOIN l USING (vin) JOIN r USING (vin) WHERE linked_rows > 1
"""

SOURCE_AGREEMENT_REPORT_SQL = f"""
SELECT mvr_state, CAST(count(*) AS BIGINT) AS linked_rows,
       CAST(count(*) FILTER (WHERE year = mvr_model_year) AS BIGINT) AS year_agree,
       CAST(count(*) FILTER (WHERE NOT coalesce(abs(mvr_mileage - miles) > 26000 AND miles <> 0, false)) AS BIGINT)
         AS mileage_agree,
       CAST(count(*) FILTER (WHERE coalesce(abs(floor((epoch(CAST(mvr_purchase_date AS TIMESTAMP))
             - TRY_CAST(status_date AS BIGINT)) / 86400.0)) <= 365, true)) AS BIGINT) AS days_agree
FROM ({LINKED_SALES_KEYS_SQL}) GROUP BY mvr_state
"""

LINK_SALES_SQL = f"""
SELECT l.*, r.* EXCLUDE (vin)
FROM ({CURRENT_LISTINGS_SQL}) l JOIN ({HARMONIZED_REGISTRATIONS_SQL}) r ON l.vin = r.vin
"""

ATTACH_LISTING_TEXT_SQL = f"""
SELECT t.vin, t.status_date, t.seller_comments, t.listed_options
FROM ({LINK_SALES_SQL}) s JOIN ({CURRENT_LISTING_TEXT_SQL}) t ON s.vin = t.vin AND s.status_date = t.status_date
"""
