"""Physical plans: partition pruning, lemmas without a shuffle, and no Python
evaluation in jobs that Spark expresses natively."""

from __future__ import annotations

from vinyard.operators import listings as L
from vinyard.plans import cleaning
from vinyard.plans.pipeline import SalesPipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_listings_prunes_partitions(spark, sf001):
    p = SalesPipeline(spark, sf001)
    plan = _plan(L.current_listings(p.partitioned()))
    assert "PartitionFilters: [" in plan and "status_date_year" in plan and "WindowGroupLimit" in plan


def test_sales_report_reads_only_its_columns(spark, sf001):
    plan = _plan(cleaning.verified_sales_by_state_make(spark, sf001))
    assert "listing_feed.parquet" in plan
    for column in ("seller_comments", "high_value_features", "options", "vinyard-"):
        assert column not in plan
