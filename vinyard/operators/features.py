"""Feature operators: derived sale columns, enrichment and fitted encoders.

Fitted operators follow the fit / transform pattern: ``fit`` reads only the
fitting rows (the training split) and returns a model holding small
statistics tables; ``transform`` applies them to any rows with joins, so held
-out labels never influence a fit and the fact rows never leave Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.common import _py2java
from pyspark.ml.feature import PCA, CountVectorizerModel, PCAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinyard import presets as P
from vinyard.functions import columns as C
from vinyard.operators.components import coded_lists, covariance_product, leading_components

#: Most distinct tags whose covariance is kept as one square matrix.
SQUARE_TAGS = 2_000


def _empty_tags() -> Column:
    return F.array().cast("array<string>")


# -- derived columns -------------------------------------------------------

def derive_sale_features(clean: DataFrame) -> DataFrame:
    """Consolidated fuel type, purchase month and key, miles per month of
    age, blended mpg and the five-character ZIP."""
    month, key = C.calendar_parts("mvr_purchase_date")
    out = clean.withColumn("fuel_type", C.consolidate("fuel_type", P.FUEL_CONSOLIDATION))
    return out.select(
        *clean.columns,
        month.alias("mvr_purchase_month"),
        key.alias("purchase_key"),
        C.rate_per_period("mvr_mileage", "age_months").alias("miles_per_month"),
        C.weighted_blend(["city_mpg", "highway_mpg"], [0.55, 0.45]).alias("mpg"),
        C.zip_prefix("zip").alias("zip5"),
    )


def missing_list_flags(df: DataFrame) -> DataFrame:
    return df.withColumn("hvf_std_missing", C.null_flag("hvf_standard")).withColumn(
        "hvf_opt_missing", C.null_flag("hvf_optional")
    )


# -- economic series ---------------------------------------------------------

def monthly_series(series: DataFrame, names: dict[str, str] = P.ECON_SERIES) -> DataFrame:
    """One row per calendar month, one column per series: the mean of the
    non-NULL observations dated in that month (a single value for monthly
    series, the weekly average for the gas price)."""
    obs = series.where(F.col("series_id").isin(list(names)) & F.col("value").isNotNull())
    wide = obs.groupBy(F.trunc("obs_date", "month").alias("month")).pivot("series_id", list(names)).agg(F.avg("value"))
    return wide.select("month", *[F.col(sid).alias(col) for sid, col in names.items()])


def lagged_indices(keys: DataFrame, series: DataFrame, key_col: str = "purchase_key", lag_months: int = 1) -> DataFrame:
    """For each ``yyyy-MM`` key, the series values of the month ``lag_months``
    before it; a month without observations gives NULL (nothing is carried
    forward). The monthly table is bounded (series x months) and broadcast."""
    monthly = monthly_series(series).withColumn("_key", F.date_format(F.add_months("month", lag_months), "yyyy-MM"))
    monthly = F.broadcast(monthly.drop("month"))
    return keys.join(monthly, keys[key_col] == monthly["_key"], "left").drop("_key")


# -- target encoding ---------------------------------------------------------

@dataclass
class TargetEncoderModel:
    stats: DataFrame  # column_name, value, rows, mean_price, encoded
    prior: Column | float | None

    def transform(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        out = df
        for name in columns:
            table = self.stats.where(F.col("column_name") == name).select(
                F.col("value").alias(f"_v_{name}"), F.col("encoded").alias(f"_e_{name}")
            )
            out = out.join(table, out[name] == table[f"_v_{name}"], "left")
            out = out.withColumn(name, F.coalesce(F.col(f"_e_{name}"), F.lit(self.prior).cast("double"))).drop(
                f"_v_{name}", f"_e_{name}"
            )
        return out


def fit_target_encoder(
    train: DataFrame, columns: Sequence[str], target: str = P.TARGET,
    k: float = P.TARGET_ENCODING_K, f: float = P.TARGET_ENCODING_F,
) -> TargetEncoderModel:
    """Smoothed mean-target encoding: weight ``1 / (1 + exp(-(n - k) / f))``
    blends each value's mean with the overall mean; unseen values get the
    overall mean."""
    prior_row = train.agg(F.avg(target).alias("prior")).first()
    prior = prior_row["prior"] if prior_row else None
    tables = []
    for name in columns:
        stats = train.groupBy(F.col(name).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"), F.avg(target).alias("mean_price")
        ).where(F.col("value").isNotNull())
        w = 1.0 / (1.0 + F.exp(-(F.col("rows") - F.lit(float(k))) / F.lit(float(f))))
        tables.append(stats.select(
            F.lit(name).alias("column_name"), F.col("value").cast("string").alias("value"), "rows", "mean_price",
            (w * F.col("mean_price") + (1 - w) * F.lit(prior).cast("double")).alias("encoded"),
        ))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return TargetEncoderModel(out, prior)


# -- categorical and numeric fills --------------------------------------------

@dataclass
class GroupModeModel:
    stats: DataFrame  # group key + one fill column per filled column (wide)
    group: str
    columns: list[str]
    unknown: str = "Unknown"

    def long(self) -> DataFrame:
        stack = ", ".join(f"'{c}', `_fill_{c}`" for c in self.columns)
        return self.stats.selectExpr(self.group, f"stack({len(self.columns)}, {stack}) as (column_name, fill_value)")

    def transform(self, df: DataFrame, group_col: Column | None = None) -> DataFrame:
        key = group_col if group_col is not None else F.col(self.group)
        out = df.withColumn("_group", key)
        stats = self.stats.withColumnRenamed(self.group, "_group")
        out = out.join(stats, "_group", "left")
        for c in self.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.lit(self.unknown)))
        return out.drop("_group", *[f"_fill_{c}" for c in self.columns])


def fit_group_mode(train: DataFrame, group: Column, group_name: str, columns: Sequence[str],
                   unknown: str = "Unknown") -> GroupModeModel:
    """Most frequent non-NULL value per group and column (ties: the smallest
    value); ``unknown`` when a group has none. ``mode`` merges partial
    per-value counters, so a very large group costs no more than a small one."""
    stats = train.groupBy(group.alias(group_name)).agg(
        *[F.coalesce(F.mode(c, True), F.lit(unknown)).alias(f"_fill_{c}") for c in columns]
    ).where(F.col(group_name).isNotNull())
    return GroupModeModel(stats, group_name, list(columns), unknown)


@dataclass
class MedianCascadeModel:
    levels: list[tuple[str, DataFrame]]  # (level column, medians by level value)
    columns: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for level, stats in self.levels:
            out = _fill_from(out, level, stats, self.columns)
        return out

    def long(self) -> DataFrame:
        parts = []
        for i, (level, stats) in enumerate(self.levels):
            stack = ", ".join(f"'{c}', `_med_{c}`" for c in self.columns)
            parts.append(stats.selectExpr(
                f"{i} as level", f"'{level}' as group_column", f"CAST(`{level}` AS STRING) as group_value",
                f"stack({len(self.columns)}, {stack}) as (column_name, median)",
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _fill_from(df: DataFrame, level: str, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    s = stats.withColumnRenamed(level, "_lvl")
    out = df.join(s, df[level] == s["_lvl"], "left").drop("_lvl")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")))
    return out.drop(*[f"_med_{c}" for c in columns])


def fit_median_cascade(train: DataFrame, levels: Sequence[str], columns: Sequence[str]) -> MedianCascadeModel:
    """Medians of ``columns`` by each level in turn; each level is fitted on
    training rows already filled by the earlier levels. Only NULLs are
    filled, and a NULL level value skips that level. Filled columns become
    doubles, as a median may lie between two values. Each level's medians are
    checkpointed, so that the next level reads them and does not fit them again."""
    fitted: list[tuple[str, DataFrame]] = []
    current = train
    for level in levels:
        stats = current.groupBy(level).agg(*[F.median(c).alias(f"_med_{c}") for c in columns]).where(
            F.col(level).isNotNull()
        ).checkpoint()
        fitted.append((level, stats))
        current = _fill_from(current, level, stats, columns)
    return MedianCascadeModel(fitted, list(columns))


@dataclass
class GlobalMedianModel:
    medians: DataFrame  # one row, one column per filled column

    def long(self) -> DataFrame:
        cols = self.medians.columns
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        return self.medians.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, median)")

    def values(self) -> dict:
        """The fitted medians (one number per column)."""
        row = self.medians.first()
        return row.asDict() if row else {c: None for c in self.medians.columns}

    def transform(self, df: DataFrame) -> DataFrame:
        values = self.values()
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in values.items()})


def fit_global_median(train: DataFrame, columns: Sequence[str]) -> GlobalMedianModel:
    """Exact medians (mean of the two middle values) of the non-NULL values."""
    return GlobalMedianModel(train.agg(*[F.median(c).alias(c) for c in columns]))


# -- feature tags --------------------------------------------------------------

def tag_list(c) -> Column:
    """A list of tags; a missing list is empty, and a missing tag is none."""
    return F.filter(F.coalesce(F.col(c) if isinstance(c, str) else c, _empty_tags()), lambda t: t.isNotNull())


@dataclass
class TagIndicatorModel:
    vocabulary: list[str]
    input_col: str

    def vectorizer(self, input_col: str, output_col: str) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self.vocabulary, inputCol=input_col, outputCol=output_col, binary=True
        )

    def indicators(self, df: DataFrame, output_col: str = "indicators") -> DataFrame:
        """0/1 list over the vocabulary (sorted), repeats counted once."""
        vocab = F.array(*[F.lit(t) for t in self.vocabulary]) if self.vocabulary else _empty_tags()
        tags = tag_list(self.input_col)
        return df.withColumn(output_col, F.transform(vocab, lambda t: F.array_contains(tags, t).cast("int")))


def fit_tag_indicators(train: DataFrame, col: str) -> TagIndicatorModel:
    """Vocabulary: the distinct tags of the fitting rows in string order. The
    vocabulary is bounded by the number of distinct tags, not by rows."""
    vocab = [r["tag"] for r in train.select(F.explode(tag_list(col)).alias("tag")).distinct().orderBy("tag").collect()]
    return TagIndicatorModel(vocab, col)


@dataclass
class TagPCAModel:
    vocabulary: list[str]
    loadings: list[list[float]]  # component -> loading per vocabulary tag
    projection: PCAModel
    signs: list[float]  # turns each projected component to its loadings' direction
    offsets: list[float]  # projected column means, one per component
    explained: list[float]
    tag_expr: Column

    def loading_table(self, spark) -> DataFrame:
        rows = [(k, t, float(v)) for k, comp in enumerate(self.loadings) for t, v in zip(self.vocabulary, comp)]
        return spark.createDataFrame(rows, "component int, tag string, loading double")

    def transform(self, df: DataFrame, prefix: str, components: int = P.PCA_COMPONENTS) -> DataFrame:
        """Scores ``(x - means) . loadings``; rows without tags score 0 and
        components beyond those fitted are 0."""
        tagged = df.withColumn("_tags", tag_list(self.tag_expr))
        projected = self.projection.transform(_tag_vectors(tagged, self.vocabulary)).withColumn("_p", vector_to_array("_p"))

        def score(k: int) -> Column:
            if k >= len(self.loadings):
                return F.lit(0.0)
            return F.when(F.size("_tags") > 0, F.col("_p")[k] * self.signs[k] - self.offsets[k]).otherwise(0.0)

        return projected.withColumns({f"{prefix}{k}": score(k) for k in range(components)}).drop("_tags", "_x", "_p")


def _tag_vectors(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Sparse 0/1 vectors ``_x`` of the tag lists ``_tags``."""
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_tags", outputCol="_x", binary=True).transform(df)


def fit_tag_pca(train: DataFrame, tag_expr: Column, k: int = P.PCA_COMPONENTS, square_tags: int = SQUARE_TAGS) -> TagPCAModel | None:
    """Centred PCA of the 0/1 tag matrix of the fitting rows that have tags.

    Spark ML accumulates the covariance of up to ``square_tags`` tags as a
    square matrix; with more tags the components are found from products with
    it. Each component's largest-magnitude loading is made positive so results
    are reproducible.
    """
    rows = train.select(F.array_distinct(tag_list(tag_expr)).alias("_tags")).where(F.size("_tags") > 0)
    n = rows.count()
    if n < 2:
        return None
    counted = sorted(rows.select(F.explode("_tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("rows")).collect())
    vocab = [r["tag"] for r in counted]
    means = np.array([r["rows"] for r in counted]) / n
    n_comp = min(k, len(vocab))
    if len(vocab) <= square_tags:
        model = PCA(k=n_comp, inputCol="_x", outputCol="_p").fit(_tag_vectors(rows, vocab))
    else:
        model = _many_tag_pca(rows, vocab, means, n, n_comp)
    found = model.pc.toArray()  # vocab x components
    signs = np.where(found[np.abs(found).argmax(axis=0), np.arange(n_comp)] < 0, -1.0, 1.0)
    loadings = (found * signs).T
    return TagPCAModel(vocab, loadings.tolist(), model, signs.tolist(), (loadings @ means).tolist(),
                       model.explainedVariance.toArray().tolist(), tag_expr)


def _many_tag_pca(rows: DataFrame, vocab: list[str], means: np.ndarray, n: int, k: int) -> PCAModel:
    """The same projection as Spark ML fits, found without a tags x tags matrix."""
    lists = coded_lists(rows, vocab).persist()
    values, vectors = leading_components(covariance_product(lists, means, n), len(vocab), k)
    lists.unpersist()
    total = (means * (1 - means)).sum() * n / (n - 1)
    shares = values / total if total else np.zeros(k)
    model = PCAModel._create_from_java_class(
        "org.apache.spark.ml.feature.PCAModel", f"tag_components_{uuid.uuid4().hex[:12]}",
        _py2java(rows.sparkSession.sparkContext, DenseMatrix(len(vocab), k, vectors.ravel(order="F"))),
        _py2java(rows.sparkSession.sparkContext, DenseVector(shares)))
    return model._set(k=k, inputCol="_x", outputCol="_p")


def explained_variance_table(spark, matrix: str, model: TagPCAModel | None) -> DataFrame:
    rows = []
    total = 0.0
    for i, ratio in enumerate(model.explained if model else []):
        total = min(1.0, total + ratio)
        rows.append((matrix, i, float(ratio), float(total)))
    return spark.createDataFrame(rows, "matrix string, component int, explained_variance_ratio double, cumulative_ratio double")
