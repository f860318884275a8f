"""Harmonizing the three state title-registration layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinyard.functions import columns as C
from vinyard.operators.dedupe import latest_per_key
from vinyard.operators.filters import reject
from vinyard.presets import (
    OH_ODOMETER, OH_SALVAGE, REGISTRATION_COLUMNS, TN_ODOMETER, TX_ODOMETER, TX_SALVAGE,
)


def _s(c: str):
    return F.col(c).cast("string")


def harmonize_tx(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("VIN").alias("vin"),
        C.parse_date(_s("SALE_DATE"), quoted=True).alias("mvr_purchase_date"),
        F.col("SALES_PRICE").try_cast("double").alias("mvr_price"),
        _s("MAKE").alias("mvr_make"),
        F.col("ODOMETER_READING").try_cast("double").alias("mvr_mileage"),
        C.parse_int(_s("VEHYEAR")).alias("mvr_model_year"),
        C.recode(_s("ODOMETER_BRAND"), TX_ODOMETER, "Unknown").alias("mvr_odometer_brand"),
        C.recode(_s("RECONDITION_CD"), TX_SALVAGE, "No").alias("mvr_salvage"),
        F.lit("TX").alias("mvr_state"),
    )


def reject_dealer_transfers(df: DataFrame, prev: str = "PrevOwnerType", owner: str = "OwnerType") -> DataFrame:
    """Drop dealer-to-dealer transfers (both owners DEALER); NULL is kept."""
    return reject(df, (F.col(prev) == "DEALER") & (F.col(owner) == "DEALER"))


def oh_titles(df: DataFrame) -> DataFrame:
    """Ohio title records in the common layout, dealer transfers included."""
    return df.select(
        F.col("VIN").alias("vin"),
        C.parse_date(_s("PurchaseDate")).alias("mvr_purchase_date"),
        F.col("PurchasePrice").try_cast("double").alias("mvr_price"),
        _s("Make").alias("mvr_make"),
        F.col("Mileage").try_cast("double").alias("mvr_mileage"),
        C.parse_int(_s("Year")).alias("mvr_model_year"),
        C.recode(_s("MileageBrand"), OH_ODOMETER, "Unknown").alias("mvr_odometer_brand"),
        C.recode(_s("TitleType"), OH_SALVAGE, "No").alias("mvr_salvage"),
        F.lit("OH").alias("mvr_state"),
    )


def harmonize_oh(df: DataFrame) -> DataFrame:
    return oh_titles(reject_dealer_transfers(df))


def harmonize_tn(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vin").alias("vin"),
        C.parse_date(_s("purchase_date")).alias("mvr_purchase_date"),
        F.col("price").try_cast("double").alias("mvr_price"),
        _s("make").alias("mvr_make"),
        F.col("mileage").try_cast("double").alias("mvr_mileage"),
        C.parse_int(_s("model_year")).alias("mvr_model_year"),
        C.recode(_s("odometer_type"), TN_ODOMETER, "Unknown").alias("mvr_odometer_brand"),
        F.lit("Unknown").alias("mvr_salvage"),
        F.lit("TN").alias("mvr_state"),
    )


def stack_sources(dfs: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; missing columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def latest_registration(stacked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One registration per (state, VIN): the latest date, dated rows first;
    ties go to the highest price, then mileage, then the smallest remaining
    columns, NULLs last."""
    order = [
        F.col("mvr_purchase_date").desc_nulls_last(),
        F.col("mvr_price").desc_nulls_last(),
        F.col("mvr_mileage").desc_nulls_last(),
        F.col("mvr_make").asc_nulls_last(),
        F.col("mvr_model_year").asc_nulls_last(),
        F.col("mvr_odometer_brand").asc_nulls_last(),
        F.col("mvr_salvage").asc_nulls_last(),
    ]
    return latest_per_key(stacked, ["mvr_state", "vin"], order).select(*REGISTRATION_COLUMNS, *extra)


def harmonize_registrations(tx: DataFrame, oh: DataFrame, tn: DataFrame) -> DataFrame:
    return latest_registration(stack_sources([harmonize_tx(tx), harmonize_oh(oh), harmonize_tn(tn)]))


def all_titles(tx: DataFrame, oh: DataFrame, tn: DataFrame) -> DataFrame:
    """Every title record of the three states in one layout, superseded ones and dealer transfers included."""
    return stack_sources([harmonize_tx(tx), oh_titles(oh), harmonize_tn(tn)])


def registration_parse_failures(tx: DataFrame, oh: DataFrame, tn: DataFrame) -> DataFrame:
    """One row per (source row, failed check) for purchase dates and TN
    model years, before any filtering."""

    def date_failures(df, state, vin, col, quoted=False):
        raw = _s(col)
        return df.where(raw.isNotNull() & C.parse_date(raw, quoted).isNull()).select(
            F.lit(state).alias("mvr_state"), F.col(vin).alias("vin"),
            F.lit("purchase_date").alias("check"), raw.alias("raw_value"),
        )

    year = _s("model_year")
    tn_years = tn.where(year.isNotNull() & C.parse_int(year).isNull()).select(
        F.lit("TN").alias("mvr_state"), F.col("vin"), F.lit("model_year").alias("check"), year.alias("raw_value")
    )
    return stack_sources([
        date_failures(tx, "TX", "VIN", "SALE_DATE", quoted=True),
        date_failures(oh, "OH", "VIN", "PurchaseDate"),
        date_failures(tn, "TN", "vin", "purchase_date"),
        tn_years,
    ])
