"""Model jobs: Box-Cox, linear baseline, boosted trees, quantile models, grid
search, ablations, scoring and the analysis reports.

Models are fitted on the training split of the imputed model-ready sales and
saved under the pipeline's stage folder; scoring jobs load the saved models.
With no training rows (for instance when no make / model / trim group is
large enough to survive cleaning) every job returns an empty result of its
declared schema.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard import presets as P
from vinyard.operators import evaluation as EV
from vinyard.operators import models as M
from vinyard.operators.boxcox import box_cox, fit_box_cox, inverse_box_cox
from vinyard.operators.sale_features import SaleFeatures, fill_medians, numeric_medians
from vinyard.operators.sampling import exact_sample
from vinyard.plans.pipeline import SalesPipeline, with_zip

log = logging.getLogger("vinyard")

SCORE_SCHEMA = ("split string, actual double, linear double, boosted double, q30 double, q40 double, "
                "q50 double, q60 double, q70 double")
METRIC_SCHEMA = ", ".join(f"{m} double" for m in EV.METRICS)
QUANTILE_COLUMNS = {0.3: "q30", 0.4: "q40", 0.5: "q50", 0.6: "q60", 0.7: "q70"}


@dataclass
class ModelSettings:
    """Sizes of the fits. The grid defaults to the full 108-setting search."""

    boosted_iterations: int = 100
    boosted_depth: int = 6
    boosted_learning_rate: float = 0.1
    quantile_rounds: int = 60
    quantile_depth: int = 4
    quantile_learning_rate: float = 0.15
    grid: list = field(default_factory=M.parameter_grid)
    folds: int = P.GRID_FOLDS


class PriceModels:
    """Fits, saves and loads the price models of one pipeline.

    The statistics that turn sales into features are saved with the models.
    With ``saved``, the folder that an earlier run wrote, other sales are scored
    by both, and nothing is fitted.
    """

    def __init__(self, pipeline: SalesPipeline, settings: ModelSettings | None = None, saved: str | None = None):
        self.p = pipeline
        self.spark = pipeline.spark
        self.settings = settings or ModelSettings()
        self.saved = saved
        self.numeric_features = sorted(set(P.LINEAR_FEATURES) | set(P.BOOSTED_NUMERIC))
        self._frames: dict[str, DataFrame] | None = None
        self._cache: dict[str, object] = {}

    @property
    def folder(self) -> str:
        """Where the models and feature statistics are saved."""
        return self.saved or self.p.store.path("models")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    # -- data ---------------------------------------------------------------
    def frames(self) -> dict[str, DataFrame]:
        if self._frames is None:
            if self.saved:
                rows = self.features().transform(with_zip(self.p.enriched(self.p.split_sales())))
            else:
                rows = fill_medians(self.p.imputed(), self.features().medians)
            self._frames = {s: rows.where(F.col("split") == s) for s in ("train", "validate", "test")}
        return self._frames

    def features(self) -> SaleFeatures:
        """The fitted feature statistics: loaded, or those of the pipeline, saved."""
        if "features" not in self._cache:
            if self.saved:
                found = SaleFeatures.load(self.spark, self.path("features"))
            else:
                train = self.p.imputed().where(F.col("split") == "train")
                found = SaleFeatures(self.p.encodings(), self.p.fills(), numeric_medians(train, self.numeric_features))
                found.save(self.spark, self.path("features"))
            self._cache["features"] = found
        return self._cache["features"]

    def has_training_rows(self) -> bool:
        """Whether the training split has a positive price. Checked on the
        cleaned sales first, so an empty cleaning result skips building the
        feature tables."""
        if "has_rows" not in self._cache:
            self._cache["has_rows"] = (
                not self.p.clean().isEmpty()
                and not self.frames()["train"].where(F.col(P.TARGET) > 0).isEmpty()
            )
        return self._cache["has_rows"]

    # -- fits ---------------------------------------------------------------
    def box_cox(self):
        if "box_cox" not in self._cache:
            self._cache["box_cox"] = fit_box_cox(self.frames()["train"], P.TARGET)
        return self._cache["box_cox"]

    def linear(self) -> M.LinearPriceModel:
        if "linear" not in self._cache:
            train = self.frames()["train"].where(F.col(P.TARGET) > 0)
            model = M.fit_linear(train, P.LINEAR_FEATURES, P.TARGET, self.box_cox().lam)
            model.save(self.path("linear"))
            self._cache["linear"] = model
        return self._cache["linear"]

    def boosted(self) -> M.BoostedPriceModel:
        if "boosted" not in self._cache:
            s, f = self.settings, self.frames()
            model = M.fit_boosted(f["train"], P.BOOSTED_NUMERIC, P.BOOSTED_CATEGORICAL, P.TARGET,
                                  f["validate"], s.boosted_iterations, s.boosted_depth, s.boosted_learning_rate)
            model.save(self.path("boosted"))
            self._cache["boosted"] = model
        return self._cache["boosted"]

    def fit_boosted_variant(self, numeric: list[str] | None) -> M.BoostedPriceModel:
        """The boosted model on the given numeric features (all when None);
        only the full model is cached and saved."""
        if numeric is None:
            return self.boosted()
        s, f = self.settings, self.frames()
        return M.fit_boosted(f["train"], numeric, P.BOOSTED_CATEGORICAL, P.TARGET, f["validate"],
                             s.boosted_iterations, s.boosted_depth, s.boosted_learning_rate)

    def quantile_models(self) -> tuple:
        if "quantiles" not in self._cache:
            s, train = self.settings, self.frames()["train"]
            prep = M.fit_feature_prep(train, P.BOOSTED_NUMERIC, P.BOOSTED_CATEGORICAL)
            prep.write().overwrite().save(self.path("quantile_features"))
            data = M.spread_rows(prep.transform(M.categorical_text(train, P.BOOSTED_CATEGORICAL)).select("_x", P.TARGET))
            bins = max(32, M.max_categories(train, P.BOOSTED_CATEGORICAL))

            models = M.fit_quantile_boosts(data, P.TARGET, list(QUANTILE_COLUMNS), s.quantile_rounds, s.quantile_depth,
                                           s.quantile_learning_rate, bins=bins)
            fitted = dict(zip(QUANTILE_COLUMNS.values(), models))
            for name, model in fitted.items():
                model.save(self.path(name))
            data.unpersist()
            self._cache["quantiles"] = (prep, fitted)
        return self._cache["quantiles"]

    def train_all(self) -> None:
        """Fit and save every model that scoring needs. The fits are independent;
        submitted together, their many small jobs share the executors."""
        self.frames()
        with ThreadPoolExecutor(max_workers=3) as pool:
            for fitted in [pool.submit(fit) for fit in (self.linear, self.boosted, self.quantile_models)]:
                fitted.result()

    # -- scoring --------------------------------------------------------------
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add every prediction of the saved models to rows with all features."""
        out = M.LinearPriceModel.load(self.path("linear")).predict(rows, "_linear")
        out = M.BoostedPriceModel.load(self.path("boosted")).predict(out, "boosted")
        out = PipelineModel.load(self.path("quantile_features")).transform(M.categorical_text(out, P.BOOSTED_CATEGORICAL))
        out = M.predict_quantiles(out, {name: M.QuantileBoostModel.load(self.path(name)) for name in QUANTILE_COLUMNS.values()})
        return out.withColumns({"linear": F.when(F.col("_linear") > P.LINEAR_MIN_PREDICTION, F.col("_linear")),
                                "boosted": F.col("boosted").cast("double")})

    def score(self, split: str = "validate") -> DataFrame:
        """Load the saved models and add every prediction to a split."""
        if not self.saved:
            if not self.has_training_rows():
                return self.spark.createDataFrame([], SCORE_SCHEMA)
            self.train_all()
        return self.predict(self.frames()[split]).select(
            F.lit(split).alias("split"), F.col(P.TARGET).cast("double").alias("actual"),
            "linear", "boosted", *QUANTILE_COLUMNS.values())

    def scored(self, split: str) -> DataFrame:
        key = f"scored:{split}"
        if key not in self._cache:
            df = self.score(split)
            self._cache[key] = self.p.store.save(f"scored_{split}", df)
        return self._cache[key]


def _models(spark: SparkSession, tables_dir: str, settings: ModelSettings | None = None,
            saved: str | None = None) -> PriceModels:
    return PriceModels(SalesPipeline(spark, tables_dir), settings, saved)


# -- Box-Cox ------------------------------------------------------------------

def box_cox_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox exponent of training sale prices."""
    fit = fit_box_cox(SalesPipeline(spark, tables_dir).train_rows(), P.TARGET)
    rows = [(float(fit.lam), fit.log_likelihood, int(fit.rows)) if fit.rows else (None, None, 0)]
    return spark.createDataFrame(rows, "lambda double, log_likelihood double, rows bigint")


def box_cox_transform(spark: SparkSession, tables_dir: str, lam: float | None = None) -> DataFrame:
    """Box-Cox price of each cleaned sale with a positive price, and its inverse."""
    p = SalesPipeline(spark, tables_dir)
    if lam is None:
        lam = fit_box_cox(p.train_rows(), P.TARGET).lam
    rows = p.clean().where(F.col(P.TARGET) > 0).select(F.col(P.TARGET).cast("double").alias("mvr_price"))
    if lam != lam:  # no fitting rows: NaN exponent
        return rows.select("mvr_price", F.lit(None).cast("double").alias("boxcox_price"),
                           F.lit(None).cast("double").alias("restored_price")).where(F.lit(False))
    z = box_cox(F.col("mvr_price"), lam)
    return rows.select("mvr_price", z.alias("boxcox_price"), inverse_box_cox(z, lam).alias("restored_price"))


# -- models ---------------------------------------------------------------------

def linear_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split predictions of the linear baseline above 0.1 after
    inverting the Box-Cox transform; the number omitted is logged."""
    m = _models(spark, tables_dir)
    if not m.has_training_rows():
        return spark.createDataFrame([], "actual double, predicted double")
    scored = m.linear().predict(m.frames()["test"], "predicted").select(
        F.col(P.TARGET).cast("double").alias("actual"), "predicted"
    )
    kept = scored.where(F.col("predicted") > P.LINEAR_MIN_PREDICTION)
    omitted = scored.where(~F.coalesce(F.col("predicted") > P.LINEAR_MIN_PREDICTION, F.lit(False))).count()
    log.info("linear model: %d test rows omitted (prediction at or below %s)", omitted, P.LINEAR_MIN_PREDICTION)
    return kept


def boosted_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation-split predictions of the boosted price model (saved)."""
    m = _models(spark, tables_dir)
    if not m.has_training_rows():
        return spark.createDataFrame([], "actual double, predicted double")
    return m.boosted().predict(m.frames()["validate"], "predicted").select(
        F.col(P.TARGET).cast("double").alias("actual"), F.col("predicted").cast("double")
    )


def quantile_price_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation-split predictions of the five pinball-loss models; the
    number of rows whose quantiles cross is logged."""
    m = _models(spark, tables_dir)
    if not m.has_training_rows():
        return spark.createDataFrame([], "actual double, q30 double, q40 double, q50 double, q60 double, q70 double")
    prep, fitted = m.quantile_models()
    out = M.predict_quantiles(prep.transform(M.categorical_text(m.frames()["validate"], P.BOOSTED_CATEGORICAL)), fitted)
    out = out.select(F.col(P.TARGET).cast("double").alias("actual"), *QUANTILE_COLUMNS.values())
    names = list(QUANTILE_COLUMNS.values())
    crossing = None
    for a, b in zip(names, names[1:]):
        term = F.col(a) > F.col(b)
        crossing = term if crossing is None else crossing | term
    log.info("quantile models: %d validation rows with crossing quantiles", out.where(crossing).count())
    return out


GRID_SCHEMA = "learning_rate double, iterations int, depth int, bagging double, cv_rmse double, best boolean"


def grid_search_results(m: PriceModels) -> DataFrame:
    """Cross-validated RMSE of every boosted-tree setting of ``m.settings``;
    the best setting is refitted on the training split and saved, and the
    results are written."""
    if not m.has_training_rows():
        return m.spark.createDataFrame([], GRID_SCHEMA)
    results = M.grid_search(m.frames()["train"], P.BOOSTED_NUMERIC, P.BOOSTED_CATEGORICAL, P.TARGET,
                            m.settings.grid, m.settings.folds)
    scored = [r for r in results if r[4] is not None]
    best = min(scored, key=lambda r: (r[4], r[:4])) if scored else None
    rows = [(float(r[0]), int(r[1]), int(r[2]), float(r[3]), r[4], r == best) for r in results]
    table = m.spark.createDataFrame(rows, GRID_SCHEMA)
    if best is not None:
        lr, it, depth, bag, _ = best
        refit = M.fit_boosted(m.frames()["train"], P.BOOSTED_NUMERIC, P.BOOSTED_CATEGORICAL, P.TARGET, None,
                              it, depth, lr, M.bagging_to_subsampling(bag))
        refit.save(m.path("grid_best"))
    return m.p.store.save("grid_search_results", table)


def price_model_grid_search(spark: SparkSession, tables_dir: str, settings: ModelSettings | None = None) -> DataFrame:
    """Cross-validated RMSE of every boosted-tree setting; the best setting
    is refitted on the training split and saved with the results."""
    return grid_search_results(_models(spark, tables_dir, settings))


def ablation_metrics(m: PriceModels) -> DataFrame:
    """Validation metrics of the boosted model with all features and of its
    refits without target encoding, external data or tag features."""
    if not m.has_training_rows():
        return m.spark.createDataFrame([], f"variant string, {METRIC_SCHEMA}")
    variants = {variant: [c for c in P.BOOSTED_NUMERIC if c not in removed] if removed else None
                for variant, removed in P.ABLATIONS.items()}
    # Independent refits, submitted together so they share the executors.
    with ThreadPoolExecutor(max_workers=len(variants)) as pool:
        models = dict(zip(variants, pool.map(m.fit_boosted_variant, variants.values())))
    parts = []
    for variant, model in models.items():
        pred = model.predict(m.frames()["validate"], "predicted").select(
            F.col(P.TARGET).cast("double").alias("actual"), "predicted"
        )
        parts.append(EV.regression_metrics(pred).select(F.lit(variant).alias("variant"), *EV.METRICS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feature_ablation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation metrics of the boosted model with all features and without
    target encoding, external data or tag features."""
    return ablation_metrics(_models(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most important features of the boosted model (shares of 100)."""
    m = _models(spark, tables_dir)
    schema = "rank int, feature string, importance double"
    if not m.has_training_rows():
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(M.feature_importance(m.boosted(), 15), schema)


def score_price_models(spark: SparkSession, tables_dir: str, split: str = "validate", saved: str | None = None) -> DataFrame:
    """Predictions of the point and quantile models on a split; written. The
    models come from the folder ``saved``, or are trained and saved first; the
    same holds for the reports below."""
    return _models(spark, tables_dir, saved=saved).scored(split)


def train_price_models(spark: SparkSession, tables_dir: str, settings: ModelSettings | None = None) -> DataFrame:
    """Whole modelling job: Box-Cox fit, linear baseline, boosted model, grid
    search, ablations and quantile models, each saved. Returns one row per
    saved model with its location."""
    m = _models(spark, tables_dir, settings)
    schema = "model string, path string, detail string"
    if not m.has_training_rows():
        return spark.createDataFrame([], schema)
    m.train_all()
    rows = [
        ("box_cox", "", f"lambda={m.box_cox().lam:.6f}"),
        ("linear", m.path("linear"), ""),
        ("boosted", m.path("boosted"), ""),
        *[(name, m.path(name), f"alpha={alpha}") for alpha, name in QUANTILE_COLUMNS.items()],
    ]
    grid = grid_search_results(m)
    rows.append(("grid_search", m.path("grid_best"), f"settings={grid.count()}"))
    ablations = ablation_metrics(m)
    rows.append(("ablations", "", f"variants={ablations.count()}"))
    return spark.createDataFrame(rows, schema)


# -- analysis -------------------------------------------------------------------

def regression_report(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """Nine error metrics of the boosted model on the validation split."""
    scored = _models(spark, tables_dir, saved=saved).scored("validate")
    return EV.regression_metrics(scored.select("actual", F.col("boosted").alias("predicted")))


def quantile_spread(spark: SparkSession, tables_dir: str, price: float = 15000.0, width: float = 0.2,
                    saved: str | None = None) -> DataFrame:
    """Validation sales whose median prediction lies just above ``price``,
    with their 30th-70th percentile spread; count and range are logged."""
    spread = EV.quantile_spread(_models(spark, tables_dir, saved=saved).scored("validate"), price, width)
    summary = EV.spread_summary(spread).first()
    log.info("quantile spread: %d rows, spread range %s", summary["rows"], summary["spread_range"])
    return spread


def underbid_report(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """Per quantile model: how often and by how much actual prices exceed it."""
    return EV.underbid_report(_models(spark, tables_dir, saved=saved).scored("validate"), "actual", QUANTILE_COLUMNS)


def sample_predictions(spark: SparkSession, tables_dir: str, fraction: float = 0.001, split: str = "validate",
                       saved: str | None = None) -> DataFrame:
    """Exactly floor(n * fraction) (actual, boosted prediction) pairs of a split."""
    scored = _models(spark, tables_dir, saved=saved).scored(split)
    pairs = scored.select("actual", F.col("boosted").alias("predicted"))
    return exact_sample(pairs, fraction, seed=P.SPLIT_SEED)


def model_reports(m: PriceModels) -> dict[str, DataFrame]:
    """Metrics of the linear and boosted models on validation and test, and
    the spread, underbid and prediction-sample reports of the validation
    split, each written."""
    parts = []
    for split in ("validate", "test"):
        scored = m.scored(split)
        for model in ("linear", "boosted"):
            metrics = EV.regression_metrics(scored.select("actual", F.col(model).alias("predicted")), with_rows=True)
            parts.append(metrics.select(F.lit(model).alias("model"), F.lit(split).alias("split"), "rows", *EV.METRICS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    validate = m.scored("validate")
    pairs = validate.select("actual", F.col("boosted").alias("predicted"))
    store = m.p.store
    return {
        "model_metrics": store.save("model_metrics", out),
        "quantile_spread": store.save("quantile_spread", EV.quantile_spread(validate)),
        "underbid_report": store.save("underbid_report", EV.underbid_report(validate, "actual", QUANTILE_COLUMNS)),
        "prediction_sample": store.save("prediction_sample", exact_sample(pairs, 0.001, seed=P.SPLIT_SEED)),
    }


def price_model_reports(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """Metrics of the linear and boosted models on validation and test; the
    spread and underbid reports and a prediction sample are written too."""
    return model_reports(_models(spark, tables_dir, saved=saved))["model_metrics"]
