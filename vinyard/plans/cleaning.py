"""Verification and cleaning of linked sales, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard.operators import aggregates as A
from vinyard.operators import cleaning as CL
from vinyard.plans.linking import LINKED_SALES_KEYS_SQL
from vinyard.plans.pipeline import SalesPipeline
from vinyard import presets as P

PRICE_PROBABILITIES = [0.001, 0.05, 0.95, 0.999]


def verify_sales_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked sales passing rules 1-10 (price, mileage, odometer, date, model
    year, make similarity, mileage and date gaps), with the make similarity."""
    return SalesPipeline(spark, tables_dir).verified()


def clean_sales(spark: SparkSession, tables_dir: str, min_group_rows: int = P.MIN_GROUP_ROWS) -> DataFrame:
    """Verified sales passing rules 11-21, in the 29-column layout; written."""
    return SalesPipeline(spark, tables_dir, min_group_rows=min_group_rows).clean()


def cleaning_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed and left at each of the 21 rules (step 0 is the input)."""
    return CL.funnel_report(SalesPipeline(spark, tables_dir).flagged())


def make_similarity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every distinct listing/registration make pair."""
    return CL.make_similarity_table(SalesPipeline(spark, tables_dir).linked_columns("make"))


def mileage_trim_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 5th and 95th percentile mileage of the rows reaching rule 16."""
    flagged = SalesPipeline(spark, tables_dir).flagged()
    reaching = flagged.where(F.col("failed_step").isNull() | (F.col("failed_step") > 15))
    return A.exact_quantiles(reaching, "mvr_mileage", list(P.MILEAGE_TRIM))


def price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact price quantiles of cleaned sales."""
    return A.exact_quantiles(SalesPipeline(spark, tables_dir).clean(), "mvr_price", PRICE_PROBABILITIES)


def trim_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per make / model / trim in cleaned sales, flagging groups the
    price cap pushed below the minimum group size."""
    clean = SalesPipeline(spark, tables_dir).clean()
    return clean.groupBy("make_model_trim_encode").agg(F.count(F.lit(1)).alias("rows")).select(
        "make_model_trim_encode", "rows", (F.col("rows") < P.MIN_GROUP_ROWS).alias("below_1000")
    ).orderBy(F.desc("rows"), "make_model_trim_encode")


def _plausible_sales(linked: DataFrame) -> DataFrame:
    """Sales with a price in range, a recent purchase date and agreeing model years."""
    return linked.where(
        F.col("mvr_price").between(P.MIN_PRICE, P.MAX_PRICE)
        & (F.col("mvr_purchase_date") >= F.lit(P.MIN_PURCHASE_DATE).cast("date"))
        & (F.col("year") == F.col("mvr_model_year"))
    )


def verified_sales_by_state_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and make: number of verified sales and their median price."""
    sales = _plausible_sales(SalesPipeline(spark, tables_dir).linked_columns("make", "year"))
    return sales.groupBy("mvr_state", "make").agg(
        F.count(F.lit(1)).alias("sales"), F.median("mvr_price").alias("median_price")
    )


def approx_median_price_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``verified_sales_by_state_make`` with a sketch median (rank error at
    most 1/10,000 of the group), for inputs too large for exact medians."""
    sales = _plausible_sales(SalesPipeline(spark, tables_dir).linked_columns("make", "year"))
    return sales.groupBy("mvr_state", "make").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("mvr_price", 0.5, 10000).alias("approx_median_price"),
    )


# Reference SQL (DuckDB, over the input tables as views) stating what the
# jobs above return; the test suite compares the jobs with it.

VERIFIED_SALES_BY_STATE_MAKE_SQL = f"""
SELECT mvr_state, make, CAST(count(*) AS BIGINT) AS sales, median(mvr_price) AS median_price
FROM ({LINKED_SALES_KEYS_SQL})
WHERE mvr_price BETWEEN 10 AND 100000 AND mvr_purchase_date >= DATE '2018-01-01' AND year = mvr_model_year
GROUP BY mvr_state, make
"""
