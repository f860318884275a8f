"""Price models on Spark MLlib: a linear baseline on Box-Cox price, squared
-error boosted trees, pinball-loss boosting for price quantiles, grid search
and feature importance. Training and scoring run on executors; only model
parameters and small aggregates reach the driver.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinyard import presets as P
from vinyard.operators.boxcox import box_cox, inverse_box_cox
from vinyard.operators.quantile_boosting import boost_quantiles
from vinyard.sources.tables import read_json, write_json


#: Most rows of one task where a fit passes over them again and again.
FIT_ROWS = 250_000


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal the rows out evenly, over every core at least, and keep them.

    Boosting passes over its rows several times a tree. The sales of a split may
    lie in one file, which one core would read while the others wait. The caller
    drops the rows with ``unpersist``."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // FIT_ROWS))
    return df.repartition(tasks).persist()


# -- linear baseline -----------------------------------------------------------

@dataclass
class LinearPriceModel:
    pipeline: PipelineModel
    lam: float
    features: list[str]

    def predict(self, df: DataFrame, out: str = "predicted") -> DataFrame:
        scored = self.pipeline.transform(df)
        return scored.withColumn(out, inverse_box_cox(F.col("_z_pred"), self.lam)).drop("_x", "_z_pred")

    def coefficients(self) -> dict[str, float]:
        lr = self.pipeline.stages[-1]
        return {"intercept": lr.intercept, **dict(zip(self.features, lr.coefficients.toArray().tolist()))}

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(os.path.join(path, "pipeline"))
        write_json(_session(), os.path.join(path, "meta"), {"lam": self.lam, "features": self.features})

    @classmethod
    def load(cls, path: str) -> LinearPriceModel:
        meta = read_json(_session(), os.path.join(path, "meta"))
        return cls(PipelineModel.load(os.path.join(path, "pipeline")), meta["lam"], meta["features"])


def fit_linear(train: DataFrame, features: Sequence[str], target: str, lam: float) -> LinearPriceModel:
    """Ordinary least squares (normal equations) of the Box-Cox target."""
    data = train.withColumn("_z", box_cox(F.col(target), lam))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep"),
        LinearRegression(featuresCol="_x", labelCol="_z", predictionCol="_z_pred", solver="normal",
                         regParam=0.0, fitIntercept=True, standardization=False),
    ])
    return LinearPriceModel(pipe.fit(data), lam, list(features))


# -- boosted trees -----------------------------------------------------------

def _indexers(categorical: Sequence[str]) -> list[StringIndexer]:
    return [
        StringIndexer(inputCol=f"_c_{c}", outputCol=f"_i_{c}", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in categorical
    ]


def categorical_text(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """String copies of the categorical columns, as the indexers expect."""
    return df.withColumns({f"_c_{c}": F.col(c).cast("string") for c in categorical})


def max_categories(train: DataFrame, categorical: Sequence[str]) -> int:
    if not categorical:
        return 2
    row = train.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    return max(int(row[c] or 0) for c in categorical) + 2


@dataclass
class BoostedPriceModel:
    pipeline: PipelineModel
    numeric: list[str]
    categorical: list[str]

    def predict(self, df: DataFrame, out: str = "predicted") -> DataFrame:
        scored = self.pipeline.transform(categorical_text(df, self.categorical))
        drop = ["_x", *[f"_c_{c}" for c in self.categorical], *[f"_i_{c}" for c in self.categorical]]
        return scored.withColumnRenamed("_pred", out).drop(*drop)

    @property
    def gbt(self):
        return self.pipeline.stages[-1]

    def feature_names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(os.path.join(path, "pipeline"))
        write_json(_session(), os.path.join(path, "meta"), {"numeric": self.numeric, "categorical": self.categorical})

    @classmethod
    def load(cls, path: str) -> BoostedPriceModel:
        meta = read_json(_session(), os.path.join(path, "meta"))
        return cls(PipelineModel.load(os.path.join(path, "pipeline")), meta["numeric"], meta["categorical"])


def fit_feature_prep(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> PipelineModel:
    """Indexers for the categorical columns and the assembler of ``_x``,
    fitted on the training rows (unseen categories get their own index)."""
    pipe = Pipeline(stages=[
        *_indexers(categorical),
        VectorAssembler(inputCols=[*numeric, *[f"_i_{c}" for c in categorical]], outputCol="_x", handleInvalid="keep"),
    ])
    return pipe.fit(categorical_text(train, categorical))


def bagging_to_subsampling(bagging: float) -> float:
    """Row subsampling rate standing in for a bagging aggressiveness: 0 means
    every row in every tree, larger values sample fewer rows."""
    return 1.0 / (1.0 + float(bagging) / 2.0)


def fit_boosted(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    target: str,
    validate: DataFrame | None = None,
    max_iter: int = 100,
    depth: int = 6,
    learning_rate: float = 0.1,
    subsampling: float = 1.0,
    seed: int = P.SPLIT_SEED,
    bins: int | None = None,
) -> BoostedPriceModel:
    """Squared-error gradient-boosted trees; with ``validate`` the rows of
    that split monitor the fit and stop it when they stop improving."""
    prep = fit_feature_prep(train, numeric, categorical)
    data = train.withColumn("_is_val", F.lit(False))
    if validate is not None:
        data = data.unionByName(validate.withColumn("_is_val", F.lit(True)))
    data = spread_rows(prep.transform(categorical_text(data, categorical)).select("_x", target, "_is_val"))
    bins = bins or max(32, max_categories(train, categorical))
    params = dict(
        featuresCol="_x", labelCol=target, predictionCol="_pred", maxIter=max_iter, maxDepth=depth,
        stepSize=learning_rate, subsamplingRate=subsampling, seed=seed, maxBins=bins, lossType="squared",
    )
    if validate is not None:
        # Stop only when a round no longer improves, not when it improves slowly.
        params.update(validationIndicatorCol="_is_val", validationTol=0.0)
    gbt = GBTRegressor(**params).fit(data)
    data.unpersist()
    return BoostedPriceModel(PipelineModel([*prep.stages, gbt]), list(numeric), list(categorical))


def feature_importance(model: BoostedPriceModel, k: int = 15) -> list[tuple[int, str, float]]:
    """Top ``k`` features by importance, scaled to sum to 100 over all
    features; ties broken by name."""
    values = model.gbt.featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    ranked = sorted(zip(model.feature_names(), values), key=lambda x: (-x[1], x[0]))
    return [(i + 1, name, 100.0 * v / total) for i, (name, v) in enumerate(ranked[:k])]


# -- pinball-loss boosting ---------------------------------------------------------

@dataclass
class QuantileBoostModel:
    """Friedman's gradient boosting for the alpha-quantile: each tree is fitted
    to the pinball-loss gradient and each leaf is then set to the
    alpha-quantile of the residuals of its rows.

    A tree is a list of nodes, root first: a leaf is its value, another node is
    [feature, threshold or list of left categories, left node, right node]."""

    alpha: float
    base: float
    learning_rate: float
    trees: list[list]

    def predict(self, df: DataFrame, out: str) -> DataFrame:
        """Add the prediction for a frame holding the feature vector ``_x``."""
        return predict_quantiles(df, {out: self})

    def save(self, path: str) -> None:
        write_json(_session(), path, self.__dict__)

    @classmethod
    def load(cls, path: str) -> QuantileBoostModel:
        return cls(**read_json(_session(), path))


def _tree_values(nodes: list, x: np.ndarray) -> np.ndarray:
    """The leaf value that each row of ``x`` reaches."""
    out = np.empty(len(x))
    waiting = [(0, np.arange(len(x)))]
    while waiting:
        at, rows = waiting.pop()
        node = nodes[at]
        if not isinstance(node, list):
            out[rows] = node
            continue
        feature, rule, left, right = node
        values = x[rows, feature]
        goes_left = np.isin(values, rule) if isinstance(rule, list) else values <= rule
        waiting += [(left, rows[goes_left]), (right, rows[~goes_left])]
    return out


def predict_quantiles(df: DataFrame, models: dict[str, QuantileBoostModel]) -> DataFrame:
    """Add one column for each model to a frame holding ``_x``, walking the trees of
    all models over Arrow batches in one pass."""
    names = list(models)
    parts = [(m.base, m.learning_rate, m.trees) for m in models.values()]

    @F.pandas_udf(", ".join(f"`{n}` double" for n in names))
    def score(vectors: pd.Series) -> pd.DataFrame:
        x = np.array(vectors.tolist(), dtype=float).reshape(len(vectors), -1)
        return pd.DataFrame({name: base + rate * sum((_tree_values(t, x) for t in trees), np.zeros(len(x)))
                             for name, (base, rate, trees) in zip(names, parts)})

    return df.withColumn("_q", score(vector_to_array("_x"))).select("*", *[F.col(f"_q.{n}").alias(n) for n in names]).drop("_q")


def fit_quantile_boosts(
    data: DataFrame, target: str, alphas: Sequence[float], rounds: int = 50, depth: int = 4,
    learning_rate: float = 0.1, checkpoint_every: int = 10, bins: int = 32,
) -> list[QuantileBoostModel]:
    """Boost ``rounds`` trees for each quantile on a prepared frame holding ``_x``
    and the target.

    The trees of all quantiles grow together, level by level, so the number of
    Spark jobs doesn't depend on how many there are. The starting values and leaf
    quantiles come from mergeable sketches, so neither the whole target nor a
    leaf holding most rows is gathered in one task. The predictions so far are
    kept with the rows and checkpointed every ``checkpoint_every`` rounds.
    """
    fitted = boost_quantiles(data, target, alphas, rounds, depth, learning_rate, bins, checkpoint_every)
    return [QuantileBoostModel(alpha, base, learning_rate, trees) for alpha, (base, trees) in zip(alphas, fitted)]


def fit_quantile_boost(data: DataFrame, target: str, alpha: float, **settings) -> QuantileBoostModel:
    """The model of one quantile, with the settings of ``fit_quantile_boosts``."""
    return fit_quantile_boosts(data, target, [alpha], **settings)[0]


# -- grid search ---------------------------------------------------------------

def parameter_grid(learning_rates=P.GRID_LEARNING_RATES, iterations=P.GRID_ITERATIONS,
                   depths=P.GRID_DEPTHS, bagging=P.GRID_BAGGING) -> list[tuple[float, int, int, float]]:
    return list(itertools.product(learning_rates, iterations, depths, bagging))


def grid_search(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], target: str,
    grid: Sequence[tuple[float, int, int, float]], folds: int = P.GRID_FOLDS, seed: int = P.SPLIT_SEED,
    parallelism: int = 4,
) -> list[tuple[float, int, int, float, float | None]]:
    """Mean RMSE over ``folds`` folds for every (learning rate, iterations,
    depth, bagging) setting.

    Settings that differ only in the number of iterations share one fit:
    boosting is sequential, so the model with fewer trees is a prefix of the
    longest one, and its held-out error is read from the per-iteration error
    curve instead of refitting. Up to ``parallelism`` fits are submitted at
    once, as Spark ML's cross-validator does, so the small jobs of several
    fits share the executors.
    """
    fold_col = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in train.columns]), F.lit(folds))
    data = categorical_text(train.withColumn("_fold", fold_col), categorical)
    bins = max(32, max_categories(train, categorical))
    by_tree: dict[tuple[float, int, float], list[int]] = {}
    for lr, it, depth, bag in grid:
        by_tree.setdefault((lr, depth, bag), []).append(it)

    def fold_errors(task: tuple[tuple[float, int, float], int]) -> list[tuple[tuple, float]]:
        (lr, depth, bag), k = task
        its = by_tree[(lr, depth, bag)]
        fit_rows = data.where(F.col("_fold") != k)
        held = data.where(F.col("_fold") == k)
        model = fit_boosted(fit_rows.drop("_fold"), numeric, categorical, target, None, max(its), depth, lr,
                            bagging_to_subsampling(bag), seed, bins)
        prepared = PipelineModel(model.pipeline.stages[:-1]).transform(held)
        if prepared.isEmpty():
            return []
        curve = model.gbt.evaluateEachIteration(prepared, "squared")
        return [((lr, it, depth, bag), curve[min(it, len(curve)) - 1] ** 0.5) for it in its]

    tasks = [(setting, k) for setting in by_tree for k in range(folds)]
    errors: dict[tuple[float, int, int, float], list[float]] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for result in pool.map(fold_errors, tasks):
            for key, rmse in result:
                errors.setdefault(key, []).append(rmse)
    out = []
    for lr, it, depth, bag in grid:
        vals = errors.get((lr, it, depth, bag), [])
        out.append((lr, it, depth, bag, sum(vals) / len(vals) if vals else None))
    return out


# -- persistence ---------------------------------------------------------------------

def _session():
    """The active session; threads that fit models concurrently have none of
    their own and use the application's session."""
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
