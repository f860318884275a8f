"""Registration jobs: harmonizing the state layouts and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.operators import aggregates as A
from vinyard.operators import registrations as R
from vinyard.plans.pipeline import SalesPipeline

MILEAGE_PROBABILITIES = [0.001, 0.05, 0.5, 0.95, 0.999]


def harmonize_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TX, OH and TN title records in one layout, codes recoded, Ohio
    dealer-to-dealer transfers removed, one latest record per (state, VIN);
    written as the stacked registration table."""
    return SalesPipeline(spark, tables_dir).registrations()


def registration_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of source rows whose purchase date or model year cannot be
    parsed, before any filtering; written as a table."""
    p = SalesPipeline(spark, tables_dir)
    return p.stage("registration_quarantine", lambda: R.registration_parse_failures(*p.registration_sources()))


def registration_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonized registrations per state, odometer brand and salvage status."""
    return SalesPipeline(spark, tables_dir).registrations().groupBy(
        "mvr_state", "mvr_odometer_brand", "mvr_salvage"
    ).agg(F.count(F.lit(1)).alias("rows"))


def approx_mileage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based mileage quantiles of all harmonized registrations (rank
    error at most 1/10,000 of the rows), with the exact value count."""
    regs = SalesPipeline(spark, tables_dir).registrations()
    return A.approx_quantiles(regs.where(F.col("mvr_mileage").isNotNull()), "mvr_mileage", MILEAGE_PROBABILITIES)


# Reference SQL (DuckDB, over the input tables as views) stating what the
# jobs above return; the test suite compares the jobs with it.

def _sql_date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


def _sql_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({expr}) AS INTEGER) END"


def _stacked_sql(ohio_rows: str = "") -> str:
    return f"""
WITH tx AS (
  SELECT VIN AS vin,
         {_sql_date("regexp_replace(CAST(SALE_DATE AS VARCHAR), '^''|''$', '', 'g')")} AS mvr_purchase_date,
         TRY_CAST(SALES_PRICE AS DOUBLE) AS mvr_price, CAST(MAKE AS VARCHAR) AS mvr_make,
         TRY_CAST(ODOMETER_READING AS DOUBLE) AS mvr_mileage, {_sql_int("CAST(VEHYEAR AS VARCHAR)")} AS mvr_model_year,
         CASE CAST(ODOMETER_BRAND AS VARCHAR) WHEN 'A' THEN 'Actual' WHEN 'N' THEN 'Not Actual'
              WHEN 'X' THEN 'Exceeds Limits' ELSE 'Unknown' END AS mvr_odometer_brand,
         CASE WHEN CAST(RECONDITION_CD AS VARCHAR) IN ('1', '2', '3') THEN 'Yes' ELSE 'No' END AS mvr_salvage,
         'TX' AS mvr_state
  FROM tx_registrations),
oh AS (
  SELECT VIN AS vin, {_sql_date("CAST(PurchaseDate AS VARCHAR)")} AS mvr_purchase_date,
         TRY_CAST(PurchasePrice AS DOUBLE) AS mvr_price, CAST(Make AS VARCHAR) AS mvr_make,
         TRY_CAST(Mileage AS DOUBLE) AS mvr_mileage, {_sql_int("CAST(Year AS VARCHAR)")} AS mvr_model_year,
         CASE CAST(MileageBrand AS VARCHAR) WHEN 'ACTUAL' THEN 'Actual'
              WHEN 'NON-ACTUAL WARNING: ODOMETER DISCREPANCY' THEN 'Not Actual'
              WHEN 'EXCEEDS MECHANICAL LIMITS' THEN 'Exceeds Limits' ELSE 'Unknown' END AS mvr_odometer_brand,
         CASE WHEN CAST(TitleType AS VARCHAR) IN ('SALVAGE', 'SALVAGE REPLACEMENT', 'SALVAGE DUPLICATE')
              THEN 'Yes' ELSE 'No' END AS mvr_salvage,
         'OH' AS mvr_state
  FROM oh_registrations {ohio_rows}),
tn AS (
  SELECT vin, {_sql_date("CAST(purchase_date AS VARCHAR)")} AS mvr_purchase_date,
         TRY_CAST(price AS DOUBLE) AS mvr_price, CAST(make AS VARCHAR) AS mvr_make,
         TRY_CAST(mileage AS DOUBLE) AS mvr_mileage, {_sql_int("CAST(model_year AS VARCHAR)")} AS mvr_model_year,
         CASE CAST(odometer_type AS VARCHAR) WHEN '0' THEN 'Actual' WHEN '8' THEN 'Not Actual'
              WHEN '9' THEN 'Exceeds Limits' ELSE 'Unknown' END AS mvr_odometer_brand,
         'Unknown' AS mvr_salvage, 'TN' AS mvr_state
  FROM tn_registrations)
SELECT * FROM tx UNION ALL SELECT * FROM oh UNION ALL SELECT * FROM tn
"""


# Every title record; and the latest of each state and VIN without Ohio's dealer transfers.
TITLE_RECORDS_SQL = _stacked_sql()
HARMONIZED_REGISTRATIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY mvr_state, vin
    ORDER BY mvr_purchase_date DESC NULLS LAST, mvr_price DESC NULLS LAST, mvr_mileage DESC NULLS LAST,
             mvr_make ASC NULLS LAST, mvr_model_year ASC NULLS LAST, mvr_odometer_brand ASC NULLS LAST,
             mvr_salvage ASC NULLS LAST) AS rn
  FROM ({_stacked_sql("WHERE NOT coalesce(PrevOwnerType = 'DEALER' AND OwnerType = 'DEALER', false)")}))
SELECT vin, mvr_purchase_date, mvr_price, mvr_make, mvr_mileage, mvr_model_year, mvr_odometer_brand,
       mvr_salvage, mvr_state
FROM ranked WHERE rn = 1
"""

REGISTRATION_CODE_COUNTS_SQL = f"""
SELECT mvr_state, mvr_odometer_brand, mvr_salvage, CAST(count(*) AS BIGINT) AS rows
FROM ({HARMONIZED_REGISTRATIONS_SQL}) GROUP BY ALL
"""

REGISTRATION_PARSE_FAILURES_SQL = f"""
SELECT 'TX' AS mvr_state, VIN AS vin, 'purchase_date' AS "check", CAST(SALE_DATE AS VARCHAR) AS raw_value
FROM tx_registrations
WHERE SALE_DATE IS NOT NULL
  AND {_sql_date("regexp_replace(CAST(SALE_DATE AS VARCHAR), '^''|''$', '', 'g')")} IS NULL
UNION ALL
SELECT 'OH', VIN, 'purchase_date', CAST(PurchaseDate AS VARCHAR) FROM oh_registrations
WHERE PurchaseDate IS NOT NULL AND {_sql_date("CAST(PurchaseDate AS VARCHAR)")} IS NULL
UNION ALL
SELECT 'TN', vin, 'purchase_date', CAST(purchase_date AS VARCHAR) FROM tn_registrations
WHERE purchase_date IS NOT NULL AND {_sql_date("CAST(purchase_date AS VARCHAR)")} IS NULL
UNION ALL
SELECT 'TN', vin, 'model_year', CAST(model_year AS VARCHAR) FROM tn_registrations
WHERE model_year IS NOT NULL AND {_sql_int("CAST(model_year AS VARCHAR)")} IS NULL
"""
