"""Listing-feed operators: ingest parsing, partition pruning and the
current-listings dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinyard.functions import columns as C
from vinyard.operators.dedupe import latest_with_ties
from vinyard.presets import INGEST_DROPPED, LISTING_STATES, LISTING_YEARS, PARTITION_COLUMNS


def ingest_listings(feed: DataFrame) -> DataFrame:
    """One typed row per feed row: contact data, the dealer id and the raw list
    columns are dropped; photo count, main-photo flag, the merged option list
    and the parsed high-value features are added."""
    kept = [c for c in feed.columns if c not in INGEST_DROPPED]
    return feed.select(
        *kept,
        C.count_delimited("photo_links").alias("photo_links_count"),
        C.null_flag("photo_url", present=True).alias("photo_main"),
        C.merge_delimited("options", "features").alias("listed_options"),
        C.parse_feature_json("high_value_features").alias("hvf_options"),
    )


def feed_parse_failures(feed: DataFrame) -> DataFrame:
    """One row per (feed row, failed check): status time, feature JSON and
    engine size. Failed fields are read as missing by the ingest."""
    status = F.col("status_date")
    status_ok = C.epoch_seconds(status).isNotNull() & (C.epoch_seconds(status) != 0)
    hvf = F.col("high_value_features")
    engine = F.col("engine_size")
    checks = F.array(
        F.when(~F.coalesce(status_ok, F.lit(False)), F.struct(F.lit("status_date").alias("check"), status.alias("raw_value"))),
        F.when(hvf.isNotNull() & ~C.json_object_list_ok(hvf), F.struct(F.lit("high_value_features").alias("check"), hvf.alias("raw_value"))),
        F.when(engine.isNotNull() & C.parse_decimal(engine).isNull(), F.struct(F.lit("engine_size").alias("check"), engine.alias("raw_value"))),
    )
    return (
        feed.select("id", "vin", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("_f"))
        .select("id", "vin", F.col("_f.check").alias("check"), F.col("_f.raw_value").alias("raw_value"))
    )


def ingest_report(feed: DataFrame, ingested: DataFrame) -> DataFrame:
    """Row and column counts before and after ingest, one row each."""
    before = feed.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("feed").alias("table"), "rows", F.lit(len(feed.columns)).alias("columns"))
    after = ingested.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("ingested").alias("table"), "rows", F.lit(len(ingested.columns)).alias("columns"))
    return before.unionByName(after)


def asking_prices(feed: DataFrame) -> DataFrame:
    """(vin, dealer_id, second, price): the lowest price that a dealer asked for a
    vehicle in each second with a readable status time after 1970."""
    second = C.epoch_seconds("status_date")
    rows = feed.select("vin", "dealer_id", second.alias("second"), "price").dropna().where(F.col("second") > 0)
    return rows.groupBy("vin", "dealer_id", "second").agg(F.min("price").alias("price"))


def price_periods(prices: DataFrame) -> DataFrame:
    """Runs of equal asking prices of each vehicle and dealer, in time order, and
    the change from one run to the next."""
    time = Window.partitionBy("vin", "dealer_id").orderBy("second")
    before = prices.withColumn("before", F.lag("price").over(time))
    starts = F.when(F.col("before").isNull() | (F.col("before") != F.col("price")), 1).otherwise(0)
    numbered = before.withColumn("period", F.sum(starts).over(time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    # Inside a period, only its first row has another price before it.
    return numbered.groupBy("vin", "dealer_id", "period", "price").agg(
        F.min("second").alias("from_time"), F.max("second").alias("to_time"),
        F.first(F.when(F.col("before") != F.col("price"), F.col("price").cast("long") - F.col("before")), ignorenulls=True).alias("change"),
    )


#: The state as delivered, kept in the partitioned table's files: a folder name
#: cannot hold an empty string.
STATE_TEXT = "state_text"


def original_states(partitioned: DataFrame) -> DataFrame:
    """The partitioned listings with the states as delivered."""
    columns = [c for c in partitioned.columns if c != STATE_TEXT]
    return partitioned.withColumn("state", F.col(STATE_TEXT)).select(*columns)


def partition_columns(ingested: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 38 modelling columns plus the UTC status year (unreadable status
    times count as epoch 0, i.e. 1970), and any ``extra`` columns."""
    return ingested.select(*PARTITION_COLUMNS, C.epoch_year("status_date").alias("status_date_year"), *extra)


def current_candidates(
    partitioned: DataFrame, states=tuple(LISTING_STATES), years=tuple(LISTING_YEARS)
) -> DataFrame:
    """Rows that may be current: the given states and years, a VIN and a
    readable, non-zero status time. The state and year filters are on
    partition columns and prune directories."""
    rows = partitioned.where(F.col("state").isin(list(states)) & F.col("status_date_year").isin(list(years)))
    seconds = C.epoch_seconds("status_date")
    return rows.where(F.col("vin").isNotNull() & seconds.isNotNull() & (seconds != 0))


def latest_listings(rows: DataFrame) -> DataFrame:
    """Every row at the latest numeric status time of its (state, VIN), ties
    and repeats kept."""
    return latest_with_ties(rows, ["state", "vin"], C.epoch_seconds("status_date"))


def current_listings(
    partitioned: DataFrame, states=tuple(LISTING_STATES), years=tuple(LISTING_YEARS)
) -> DataFrame:
    """Every row at the latest numeric status time of its (state, VIN), ties
    and repeats kept, for the given states and years."""
    return latest_listings(current_candidates(partitioned, states, years))


def structured_listings(current: DataFrame) -> DataFrame:
    """Structured half: text columns dropped, feature lists unnested and
    emptied to NULL."""
    std, opt = C.unnest_features("hvf_options")
    keep = [c for c in current.columns if c not in ("seller_comments", "listed_options", "hvf_options")]
    return current.select(*keep, C.empty_to_null(std).alias("hvf_standard"), C.empty_to_null(opt).alias("hvf_optional"))


def text_listings(current: DataFrame) -> DataFrame:
    """Text half: comments and option lists keyed by (vin, status_date)."""
    return current.select("vin", "status_date", "seller_comments", C.empty_to_null("listed_options").alias("listed_options"))
