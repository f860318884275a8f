"""Exploratory reports over cleaned sales: distributions, correlations and
inspection samples. Each is a Spark aggregate; charts are left to callers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinyard import presets as P
from vinyard.operators import aggregates as A
from vinyard.operators.sampling import sample_rows
from vinyard.plans.pipeline import SalesPipeline


def price_histogram_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 equal-width price bins per state over the state's own range."""
    return A.histogram(SalesPipeline(spark, tables_dir).clean(), "mvr_price", 100, by=["mvr_state"])


def numeric_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of engine size, mileage and age."""
    return A.box_summary(SalesPipeline(spark, tables_dir).train_rows(), P.BOX_SUMMARY_COLUMNS)


def price_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features ranked by Pearson r with price, with the 0.2 screen."""
    derived = SalesPipeline(spark, tables_dir).derived()
    return A.target_correlations(derived, P.TARGET, P.CORRELATION_CANDIDATES, P.CORRELATION_SCREEN)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson r among price, engine, economic, mpg, mileage and age."""
    p = SalesPipeline(spark, tables_dir)
    return A.correlation_matrix(p.with_indices(p.derived()), P.CORRELATION_MATRIX_COLUMNS)


def sample_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly min(100, n) cleaned sales drawn with seed 42."""
    return sample_rows(SalesPipeline(spark, tables_dir).clean(), 100, seed=P.SPLIT_SEED)
