"""Everything that is fitted to turn sales into model features, in one bundle
that can be saved and applied to vehicles which no fit has seen.

Each vehicle is transformed by its own values and the stored statistics alone,
so its features are the same whichever others are transformed with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import PCAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard import presets as P
from vinyard.functions import columns as C
from vinyard.operators import features as FE
from vinyard.sources.tables import read_json, write_json, write_table


def _optional_tags() -> Column:
    return FE.tag_list("hvf_optional")


def _all_tags() -> Column:
    return C.union_tags("hvf_standard", "hvf_optional")


@dataclass
class SaleEncodings:
    """Mean-price encodings of the category keys and the tag components."""

    encoder: FE.TargetEncoderModel
    optional: FE.TagPCAModel | None
    both: FE.TagPCAModel | None

    def transform(self, enriched: DataFrame) -> DataFrame:
        out = self.encoder.transform(enriched, P.TARGET_ENCODED_KEYS)
        for model, prefix in ((self.optional, "hvf_opt_comp_"), (self.both, "hvf_all_comp_")):
            if model is None:
                out = out.withColumns({f"{prefix}{k}": F.lit(0.0) for k in range(P.PCA_COMPONENTS)})
            else:
                out = model.transform(out, prefix)
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.encoder.stats, f"{path}/encoder")
        tags = {}
        for name, model in (("optional", self.optional), ("both", self.both)):
            if model is not None:
                model.projection.write().overwrite().save(f"{path}/{name}")
                tags[name] = {k: getattr(model, k) for k in ("vocabulary", "loadings", "signs", "offsets", "explained")}
        write_json(spark, f"{path}/values", {"prior": self.encoder.prior, "tags": tags})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SaleEncodings:
        values = read_json(spark, f"{path}/values")

        def tags(name: str, tag_expr: Column) -> FE.TagPCAModel | None:
            if name not in values["tags"]:
                return None
            return FE.TagPCAModel(projection=PCAModel.load(f"{path}/{name}"), tag_expr=tag_expr, **values["tags"][name])

        encoder = FE.TargetEncoderModel(spark.read.parquet(f"{path}/encoder"), values["prior"])
        return cls(encoder, tags("optional", _optional_tags()), tags("both", _all_tags()))


def fit_encodings(train: DataFrame) -> SaleEncodings:
    """Fit the encodings on enriched training sales. The statistics are
    checkpointed, so that no later use reads the sales again."""
    train = train.select(*P.TARGET_ENCODED_KEYS, P.TARGET, "hvf_optional", "hvf_standard").persist()
    encoder = FE.fit_target_encoder(train, P.TARGET_ENCODED_KEYS)
    encoder.stats = encoder.stats.checkpoint()
    found = SaleEncodings(encoder, FE.fit_tag_pca(train, _optional_tags()), FE.fit_tag_pca(train, _all_tags()))
    train.unpersist()
    return found


def constant_fills(df: DataFrame) -> DataFrame:
    """Certified NULL becomes 0 and body subtype NULL the text 'None'."""
    return df.withColumn("is_certified", C.fill_constant("is_certified", 0)).withColumn(
        "body_subtype", C.fill_constant("body_subtype", "None"))


@dataclass
class SaleFills:
    """Values for missing features: the trim's modes, then medians."""

    modes: FE.GroupModeModel
    cascade: FE.MedianCascadeModel
    medians: dict[str, float | None]

    def transform(self, encoded: DataFrame) -> DataFrame:
        key = C.composite_key("make", "model", "trim")
        out = self.cascade.transform(self.modes.transform(constant_fills(encoded), key).withColumn("_mmt", key)).drop("_mmt")
        return fill_medians(out, self.medians)

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.modes.stats, f"{path}/modes")
        for k, (_, stats) in enumerate(self.cascade.levels):
            write_table(stats, f"{path}/medians_{k}")
        write_json(spark, f"{path}/values", {
            "group": self.modes.group, "modes": self.modes.columns, "levels": [name for name, _ in self.cascade.levels],
            "filled": self.cascade.columns, "medians": self.medians})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SaleFills:
        v = read_json(spark, f"{path}/values")
        levels = [(name, spark.read.parquet(f"{path}/medians_{k}")) for k, name in enumerate(v["levels"])]
        return cls(FE.GroupModeModel(spark.read.parquet(f"{path}/modes"), v["group"], v["modes"]),
                   FE.MedianCascadeModel(levels, v["filled"]), v["medians"])


def fit_fills(train: DataFrame) -> SaleFills:
    """Fit the fills on encoded training sales, each on what the earlier ones left."""
    key = C.composite_key("make", "model", "trim")
    train = constant_fills(train)
    modes = FE.fit_group_mode(train, key, "make_model_trim", P.MODE_FILL_COLUMNS)
    modes.stats = modes.stats.checkpoint()
    train = modes.transform(train, key).withColumn("_mmt", key)
    cascade = FE.fit_median_cascade(train, ["_mmt", *P.MEDIAN_FILL_LEVELS[1:]], P.MEDIAN_FILL_COLUMNS)
    return SaleFills(modes, cascade, FE.fit_global_median(train, P.ZIP_FEATURES).values())


def numeric_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Medians for the numeric features that are still missing after all fills; 0 without any value."""
    found = FE.fit_global_median(train.select(*[F.col(c).cast("double").alias(c) for c in columns]), columns).values()
    return {c: 0.0 if v is None else v for c, v in found.items()}


def fill_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Put the given values, as doubles, where a column is NULL."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) for c, v in medians.items()})


@dataclass
class SaleFeatures:
    """From enriched sales to rows that every price model can score."""

    encodings: SaleEncodings
    fills: SaleFills
    medians: dict[str, float]

    def complete(self, encoded: DataFrame) -> DataFrame:
        return fill_medians(self.fills.transform(encoded), self.medians)

    def transform(self, enriched: DataFrame) -> DataFrame:
        return self.complete(self.encodings.transform(enriched))

    def save(self, spark: SparkSession, path: str) -> None:
        self.encodings.save(spark, f"{path}/encodings")
        self.fills.save(spark, f"{path}/fills")
        write_json(spark, f"{path}/medians", self.medians)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SaleFeatures:
        return cls(SaleEncodings.load(spark, f"{path}/encodings"), SaleFills.load(spark, f"{path}/fills"),
                   read_json(spark, f"{path}/medians"))
