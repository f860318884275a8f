"""The stage pipeline from raw tables to model-ready sales.

``SalesPipeline`` builds each stage at most once and writes the stages that
later steps reread (or that a job must deliver) to its ``StageStore``. Every
query in ``vinyard.plans`` is a small function that asks a pipeline for the
stages it needs, so a query runs end to end from the raw tables and its work
grows with them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinyard import presets as P
from vinyard.functions import columns as C
from vinyard.operators import cleaning, listings, registrations
from vinyard.operators import features as FE
from vinyard.operators.joins import enrich_by_zip, link_sales
from vinyard.operators.sale_features import SaleEncodings, SaleFills, constant_fills, fit_encodings, fit_fills
from vinyard.operators.sampling import stratified_split
from vinyard.session import table_path
from vinyard.sources.feed import read_listing_feed
from vinyard.sources.tables import StageStore

log = logging.getLogger("vinyard")

REGISTRATION_SOURCES = {
    "tx_registrations": ["VIN", "SALE_DATE", "SALES_PRICE", "MAKE", "ODOMETER_READING", "VEHYEAR",
                         "ODOMETER_BRAND", "RECONDITION_CD"],
    "oh_registrations": ["VIN", "PurchaseDate", "PurchasePrice", "Make", "Mileage", "Year",
                         "MileageBrand", "TitleType", "PrevOwnerType", "OwnerType"],
    "tn_registrations": ["vin", "purchase_date", "price", "make", "mileage", "model_year", "odometer_type"],
}


class SalesPipeline:
    """Stages over one folder of input tables.

    Args:
        spark: the session.
        tables_dir: folder holding ``listing_feed.parquet``, the three
            registration tables, ``zip_dim``, ``econ_series`` and ``lexicon``.
        store: where stages are written; a fresh folder under the session's
            checkpoint directory by default.
        min_group_rows: cleaning rule 20, the smallest make/model/trim group kept.
        seed: seed of every pseudo-random choice (splits, samples).
        feed_path: the listing feed, where it is not ``listing_feed.parquet`` in
            ``tables_dir``: Parquet or CSV (also gzipped), or a glob of such files.
        sales: cleaned sales to start from (the columns of the cleaned sales
            table; its two composed keys are added), in place of linking and
            cleaning listings and registrations.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        store: StageStore | None = None,
        min_group_rows: int = P.MIN_GROUP_ROWS,
        seed: int = P.SPLIT_SEED,
        feed_path: str | None = None,
        sales: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store or StageStore(spark)
        self.min_group_rows = min_group_rows
        self.seed = seed
        self.feed_path = feed_path or table_path(tables_dir, "listing_feed")
        self.sales = sales
        self._stages: dict[str, DataFrame] = {}
        self._fitted: dict[str, object] = {}

    # -- helpers ---------------------------------------------------------
    def stage(self, name: str, build: Callable[[], DataFrame], save: bool = True,
              partition_by: list[str] | None = None) -> DataFrame:
        if name not in self._stages:
            df = build()
            if save:
                df = self.store.save(name, df, partition_by)
            self._stages[name] = df
        return self._stages[name]

    def written_stages(self) -> dict[str, DataFrame]:
        """The stages this pipeline has written so far, by name."""
        return {name: df for name, df in self._stages.items() if not name.startswith("_")}

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(table_path(self.tables_dir, name))
        return df.select(*columns) if columns else df

    # -- listings --------------------------------------------------------
    def feed(self) -> DataFrame:
        return read_listing_feed(self.spark, self.feed_path)

    def ingested(self) -> DataFrame:
        def build():
            return listings.ingest_listings(self.feed())
        return self.stage("ingested_listings", build)

    def ingest_report(self) -> DataFrame:
        return listings.ingest_report(self.feed(), self.ingested())

    def partitioned(self) -> DataFrame:
        def build():
            # Reuse the written ingest table when this pipeline made it;
            # otherwise parse the feed directly, which reads only the columns
            # kept here and skips writing the full ingest table.
            source = self._stages.get("ingested_listings")
            if source is None:
                source = listings.ingest_listings(self.feed())
            return listings.partition_columns(source).withColumn(listings.STATE_TEXT, F.col("state"))
        return self.stage("partitioned_listings", build, partition_by=["state", "status_date_year"])

    def _current_rows(self) -> DataFrame:
        def build():
            rows = listings.current_listings(self.partitioned().drop(listings.STATE_TEXT))
            return rows.persist(StorageLevel.MEMORY_AND_DISK)
        return self.stage("_current_rows", build, save=False)

    def current(self) -> DataFrame:
        return self.stage("current_listings", lambda: listings.structured_listings(self._current_rows()))

    def current_text(self) -> DataFrame:
        return self.stage("current_listing_text", lambda: listings.text_listings(self._current_rows()))

    def current_columns(self, *columns: str) -> DataFrame:
        """VIN and a few columns of the current listings, for reports: without a
        written stage, they come from the feed's own columns and write nothing."""
        rows = self._stages.get("current_listings")
        if rows is None:
            rows = listings.current_listings(listings.partition_columns(listings.ingest_listings(self.feed())))
        return rows.select("vin", *columns)

    # -- registrations ---------------------------------------------------
    def registration_sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return tuple(self.table(name, cols) for name, cols in REGISTRATION_SOURCES.items())

    def registration_rows(self) -> DataFrame:
        """Harmonized registrations for reports; written only if a stage was."""
        if "registrations" in self._stages:
            return self._stages["registrations"]
        return registrations.harmonize_registrations(*self.registration_sources())

    def registrations(self) -> DataFrame:
        return self.stage("registrations", self.registration_rows)

    # -- linking and cleaning --------------------------------------------
    def linked(self) -> DataFrame:
        return self.stage("linked_sales", lambda: link_sales(self.current(), self.registrations()))

    def linked_columns(self, *columns: str) -> DataFrame:
        """Linked sales with a few listing columns, for reports; writes nothing."""
        if "linked_sales" in self._stages:
            return self._stages["linked_sales"]
        return link_sales(self.current_columns(*columns), self.registration_rows())

    def make_similarity(self) -> DataFrame:
        return self.stage("make_similarity", lambda: cleaning.make_similarity_table(self.linked()))

    def flagged(self) -> DataFrame:
        def build():
            return cleaning.flag_cleaning_steps(self.linked(), self.make_similarity(), self.min_group_rows)
        return self.stage("flagged_sales", build)

    def verified(self) -> DataFrame:
        return cleaning.verified_rows(self.flagged(), self.linked().columns)

    def clean(self) -> DataFrame:
        if self.sales is not None:
            return with_sale_keys(self.sales)

        def build():
            return cleaning.clean_columns(self.flagged().where(F.col("failed_step").isNull()))
        return self.stage("clean_sales", build)

    # -- features --------------------------------------------------------
    def derived(self) -> DataFrame:
        return FE.derive_sale_features(self.clean())

    def split_sales(self) -> DataFrame:
        """Derived sales with a ``split`` column (train / validate / test)."""
        def build():
            return stratified_split(self.derived(), "make_model_trim_encode", seed=self.seed)
        return self.stage("split_sales", build)

    def train_rows(self) -> DataFrame:
        return self.split_sales().where(F.col("split") == "train")

    def zip_measures(self, df: DataFrame) -> DataFrame:
        return enrich_by_zip(df, self.table("zip_dim", ["zip", *P.ZIP_FEATURES]), zip_col="zip5")

    def econ(self) -> DataFrame:
        return self.table("econ_series", ["series_id", "obs_date", "value"])

    def with_indices(self, df: DataFrame) -> DataFrame:
        return FE.lagged_indices(df, self.econ())

    def enriched(self, derived: DataFrame) -> DataFrame:
        """Derived sales with ZIP measures, lagged economic data and missing-list flags."""
        return FE.missing_list_flags(self.with_indices(self.zip_measures(derived)))

    def encodings(self) -> SaleEncodings:
        if "encodings" not in self._fitted:
            self._fitted["encodings"] = fit_encodings(self.enriched(self.train_rows()))
        return self._fitted["encodings"]

    def fills(self) -> SaleFills:
        if "fills" not in self._fitted:
            self._fitted["fills"] = fit_fills(with_zip(self.model_ready()).where(F.col("split") == "train"))
        return self._fitted["fills"]

    def model_ready(self) -> DataFrame:
        """Splits enriched with ZIP and lagged economic data, category keys
        target-encoded and feature tags reduced to principal components, all
        fitted on the training split; written partitioned by split."""
        return self.stage("model_ready_sales", lambda: self.encodings().transform(self.enriched(self.split_sales())),
                          partition_by=["split"])

    def imputed(self) -> DataFrame:
        """Model-ready splits with missing values filled from training
        statistics; written partitioned by split."""
        return self.stage("imputed_sales", lambda: self.fills().transform(with_zip(self.model_ready())), partition_by=["split"])

    def release(self) -> None:
        """Drop cached intermediate rows (written stages stay on disk)."""
        for df in self._stages.values():
            if df.storageLevel.useMemory or df.storageLevel.useDisk:
                df.unpersist()


def with_sale_keys(sales: DataFrame) -> DataFrame:
    return sales.withColumns({
        "make_model_encode": C.composite_key("make", "model"), "make_model_trim_encode": C.composite_key("make", "model", "trim")})


def with_zip(df: DataFrame) -> DataFrame:
    """Sales without a ZIP take no part in fitting or validation."""
    return df.where(F.col("zip").isNotNull())


def simple_fills(df: DataFrame) -> DataFrame:
    """Drop sales without a ZIP; certified NULL becomes 0 and body subtype
    NULL the text 'None'."""
    return constant_fills(with_zip(df))
