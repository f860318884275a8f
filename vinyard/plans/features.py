"""Feature jobs: derived columns, enrichment, splits and fitted encoders.

Fitted statistics are computed on the training split of the split sales
table (the cleaned sales with a ``split`` column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard import presets as P
from vinyard.functions import columns as C
from vinyard.operators import aggregates as A
from vinyard.operators import features as FE
from vinyard.plans.pipeline import SalesPipeline, simple_fills as fill_simple


def derived_sale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales with consolidated fuel type, purchase month and key,
    miles per month, blended mpg and five-character ZIP."""
    return SalesPipeline(spark, tables_dir).derived()


def zip_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density, income and home value for each distinct ZIP of cleaned sales."""
    p = SalesPipeline(spark, tables_dir)
    zips = p.clean().select("zip").distinct().withColumn("zip5", C.zip_prefix("zip"))
    return p.zip_measures(zips).select("zip", "zip5", *P.ZIP_FEATURES)


def lagged_economic_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous calendar month's four economic values per purchase month."""
    p = SalesPipeline(spark, tables_dir)
    keys = p.derived().select("purchase_key").where(F.col("purchase_key").isNotNull()).distinct()
    return p.with_indices(keys).select("purchase_key", *P.ECON_COLUMNS)


def monthly_gas_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly gas price per calendar month over the whole series span,
    empty months included."""
    gas = SalesPipeline(spark, tables_dir).econ().where(F.col("series_id") == "GASREGW")
    return A.resample_monthly(gas).select(
        "month", F.col("mean").alias("gas_price"), F.col("values").cast("long").alias("weeks")
    )


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per make / model / trim stratum and split (exact sizes per
    stratum); the split is stored as a column of the written sales table."""
    return SalesPipeline(spark, tables_dir).split_sales().groupBy("make_model_trim_encode", "split").agg(
        F.count(F.lit(1)).alias("rows")
    )


def target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed mean-price encoding of the make/model and make/model/trim keys."""
    train = SalesPipeline(spark, tables_dir).train_rows()
    return FE.fit_target_encoder(train, P.TARGET_ENCODED_KEYS).stats


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature tag of cleaned sales with the rows carrying it."""
    return A.tag_vocabulary(SalesPipeline(spark, tables_dir).clean())


def tag_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 indicators of each sale's optional tags over the training
    vocabulary, with a missing-list flag."""
    p = SalesPipeline(spark, tables_dir)
    model = FE.fit_tag_indicators(p.train_rows(), "hvf_optional")
    out = model.indicators(p.split_sales(), "indicators")
    return out.select("hvf_optional", "indicators", C.null_flag("hvf_optional").alias("hvf_opt_missing"))


def tag_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings of the nine principal components of the optional-tag matrix."""
    model = FE.fit_tag_pca(SalesPipeline(spark, tables_dir).train_rows(), FE.tag_list("hvf_optional"))
    if model is None:
        return spark.createDataFrame([], "component int, tag string, loading double")
    return model.loading_table(spark)


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained and cumulative variance ratio per component, for the
    optional-tag and all-tag matrices."""
    train = SalesPipeline(spark, tables_dir).train_rows()
    opt = FE.fit_tag_pca(train, FE.tag_list("hvf_optional"))
    both = FE.fit_tag_pca(train, C.union_tags("hvf_standard", "hvf_optional"))
    return FE.explained_variance_table(spark, "optional", opt).unionByName(
        FE.explained_variance_table(spark, "all", both)
    )


def group_mode_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make / model / trim, the fill value of eight categorical columns."""
    train = SalesPipeline(spark, tables_dir).train_rows()
    model = FE.fit_group_mode(train, F.col("make_model_trim_encode"), "make_model_trim_encode", P.MODE_FILL_COLUMNS)
    return model.long()


def median_cascade_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training medians of cylinders, engine size, mpg and doors by trim key,
    then engine size, cylinders and body type; each level is fitted after the
    earlier levels' fills. One row per (level, group value, column)."""
    train = SalesPipeline(spark, tables_dir).train_rows()
    return FE.fit_median_cascade(train, P.MEDIAN_FILL_LEVELS, P.MEDIAN_FILL_COLUMNS).long()


def global_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training medians of the three ZIP measures."""
    p = SalesPipeline(spark, tables_dir)
    return FE.fit_global_median(p.zip_measures(p.train_rows()), P.ZIP_FEATURES).long()


def build_model_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready train, validate and test sales: enriched, split, target
    encoded, with tag components; written partitioned by split."""
    return SalesPipeline(spark, tables_dir).model_ready()


def impute_model_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready splits with missing features filled from training
    statistics; written partitioned by split."""
    return SalesPipeline(spark, tables_dir).imputed()


def simple_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales without NULL ZIPs, certified NULL as 0, body subtype
    NULL as 'None'."""
    return fill_simple(SalesPipeline(spark, tables_dir).clean())


def sales_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction of NULLs in every cleaned-sales column."""
    return A.missing_profile(SalesPipeline(spark, tables_dir).clean(), only_missing=False)


def imputed_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction of NULLs in every column of the imputed model splits, per
    split: the check that filling left no gaps in the model features."""
    imputed = SalesPipeline(spark, tables_dir).imputed()
    parts = [
        A.missing_profile(imputed.where(F.col("split") == name).drop("split"), only_missing=False)
        .select(F.lit(name).alias("split"), "*")
        for name in ("train", "validate", "test")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB, over the input tables as views): monthly means of
# the weekly gas price over every month of the series span.
MONTHLY_GAS_PRICE_SQL = """
WITH gas AS (SELECT obs_date, value FROM econ_series WHERE series_id = 'GASREGW'),
span AS (SELECT date_trunc('month', min(obs_date)) AS lo, date_trunc('month', max(obs_date)) AS hi FROM gas),
months AS (
    SELECT CAST(m AS DATE) AS month FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS t(m)
    WHERE span.lo IS NOT NULL
)
SELECT months.month, avg(gas.value) AS gas_price, CAST(count(gas.value) AS BIGINT) AS weeks
FROM months LEFT JOIN gas ON CAST(date_trunc('month', gas.obs_date) AS DATE) = months.month
GROUP BY months.month
"""
