"""Dealer jobs over the raw listing feed: inventories and VIN attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinyard.operators import dealers as D
from vinyard.plans.pipeline import SalesPipeline


def dealer_active_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer: distinct VINs listed, listing rows and distinct states."""
    return D.active_inventory(SalesPipeline(spark, tables_dir).feed())


def attribute_dealers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dealer per listed VIN, with the number of the rule that decided."""
    return D.attribute_dealers(SalesPipeline(spark, tables_dir).feed())


def dealer_attribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer: vehicles attributed to it, and the rule that decided most of them."""
    return D.attribution_summary(attribute_dealers(spark, tables_dir))


def dealer_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sales credited to the dealer of each vehicle: number, median price and median days to sale."""
    p = SalesPipeline(spark, tables_dir)
    return D.sales_by_dealer(D.attribute_dealers(p.feed()), p.feed(), p.registration_rows())


# Reference SQL (DuckDB, over the input tables as views).
DEALER_ACTIVE_INVENTORY_SQL = """
SELECT dealer_id, count(DISTINCT vin) AS active_vins, count(*) AS rows, count(DISTINCT state) AS states
FROM listing_feed WHERE dealer_id IS NOT NULL GROUP BY dealer_id
"""
