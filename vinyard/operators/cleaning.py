"""The ordered cleaning rules that turn linked sales into verified and then
cleaned sales, and the funnel report over them.

Every linked row gets ``failed_step``: the number of the first rule that
drops it, or NULL when it survives all 21. Verified sales are the rows that
pass rules 1-10, cleaned sales those that pass all of them. Steps 16 and 20
use statistics of the rows that reach them, so they are evaluated in three
waves: rules 1-15, then the mileage bounds and rules 16-19, then the group
sizes and rules 20-21.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinyard.functions import columns as C
from vinyard.functions.similarity import score_distinct_pairs
from vinyard.operators.filters import day_gap, first_failing_rule, mileage_gap_too_large
from vinyard import presets as P

GROUP_KEY = ["make", "model", "trim"]


def make_keys(df: DataFrame) -> DataFrame:
    """Canonical lower-case makes of both sides, with the alias tables."""
    return df.withColumn("make_key", C.canonicalize("make", P.MAKE_ALIASES_BOTH)).withColumn(
        "mvr_make_key", C.canonicalize("mvr_make", P.MAKE_ALIASES_BOTH, P.MAKE_ALIASES_REGISTRATION)
    )


def make_similarity_table(linked: DataFrame, threshold: int = P.MIN_MAKE_SIMILARITY) -> DataFrame:
    """Similarity of every distinct (make, mvr_make) pair of linked sales."""
    pairs = make_keys(linked.select("make", "mvr_make").where(F.col("make").isNotNull() & F.col("mvr_make").isNotNull()).distinct())
    scored = score_distinct_pairs(pairs.select("make_key", "mvr_make_key").distinct(), "make_key", "mvr_make_key")
    return pairs.join(scored, ["make_key", "mvr_make_key"], "left").select(
        "make", "mvr_make", "make_key", "mvr_make_key",
        F.col("similarity").cast("int").alias("similarity"),
        (F.col("similarity") >= threshold).alias("passes"),
    )


def _f(cond: Column) -> Column:
    """A drop condition where NULL means "not dropped"."""
    return F.coalesce(cond, F.lit(False))


def verification_rules(min_similarity: int = P.MIN_MAKE_SIMILARITY) -> list[tuple[int, Column]]:
    """Rules 1-10: agreement between a listing and its registration."""
    price, miles, reg_miles = F.col("mvr_price"), F.col("miles"), F.col("mvr_mileage")
    date = F.col("mvr_purchase_date")
    status_seconds = C.epoch_seconds("status_date")
    return [
        (1, price.isNull()),
        (2, _f(price < P.MIN_PRICE)),
        (3, reg_miles.isNull() | _f(reg_miles == 0)),
        (4, ~_f(F.col("mvr_odometer_brand") == "Actual")),
        (5, date.isNull()),
        (6, _f(date < F.lit(P.MIN_PURCHASE_DATE).cast("date"))),
        (7, ~_f(F.col("year") == F.col("mvr_model_year"))),
        (8, F.col("make").isNull() | F.col("mvr_make").isNull() | ~_f(F.col("make_similarity") >= min_similarity)),
        (9, mileage_gap_too_large(miles, reg_miles, P.MAX_MILEAGE_GAP)),
        (10, _f(F.abs(day_gap(date, status_seconds)) > P.MAX_DAY_GAP)),
    ]


def listing_rules() -> list[tuple[int, Column]]:
    """Rules 11-15: body type, vehicle age and units."""
    age = F.col("age_months")
    return [
        (11, _f(F.col("body_type").isin(P.COMMERCIAL_BODY_TYPES))),
        (12, _f(age >= P.MAX_AGE_MONTHS)),
        (13, _f(age < 1)),
        (14, _f(F.col("currency_indicator") == "CAD")),
        (15, _f(F.col("miles_indicator") == "KILOMETERS")),
    ]


def completeness_rules(lo: Column, hi: Column) -> list[tuple[int, Column]]:
    """Rules 16-19, given the mileage bounds of the rows that reach rule 16."""
    m = F.col("mvr_mileage")
    return [
        (16, _f((m < lo) | (m > hi))),
        (17, ~_f(F.col("drivetrain").isin(P.DRIVETRAINS))),
        (18, _f(F.col("mvr_salvage") == "Yes")),
        (19, F.col("make").isNull() | F.col("model").isNull() | F.col("trim").isNull()),
    ]


def mileage_bounds(rows: DataFrame, trim: tuple[float, float] = P.MILEAGE_TRIM) -> tuple[float | None, float | None]:
    """Exact interpolated mileage percentiles of ``rows`` (two numbers)."""
    lo_p, hi_p = trim
    row = rows.agg(F.expr(f"percentile(mvr_mileage, array({lo_p}, {hi_p}))").alias("b")).first()
    b = row["b"] if row else None
    return (b[0], b[1]) if b else (None, None)


def flag_cleaning_steps(
    linked: DataFrame,
    similarity: DataFrame,
    min_group_rows: int = P.MIN_GROUP_ROWS,
    mileage_trim: tuple[float, float] = P.MILEAGE_TRIM,
) -> DataFrame:
    """Linked sales with ``make_similarity``, ``age_months`` and ``failed_step``."""
    sim = similarity.select("make", "mvr_make", F.col("similarity").alias("make_similarity"))
    df = linked.join(sim, ["make", "mvr_make"], "left").select(*linked.columns, "make_similarity")
    df = df.withColumn("age_months", C.age_in_months("mvr_purchase_date", "mvr_model_year"))
    df = df.withColumn("_wave1", first_failing_rule(verification_rules() + listing_rules()))

    lo_p, hi_p = mileage_trim
    lo, hi = mileage_bounds(df.where(F.col("_wave1").isNull()), mileage_trim)
    wave2 = first_failing_rule(completeness_rules(F.lit(lo), F.lit(hi)))
    df = df.withColumn("_wave2", F.coalesce(F.col("_wave1"), wave2))

    sizes = df.where(F.col("_wave2").isNull()).groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("_group_rows"))
    df = df.join(sizes, GROUP_KEY, "left")
    wave3 = first_failing_rule([
        (20, F.coalesce(F.col("_group_rows"), F.lit(0)) < min_group_rows),
        (21, _f(F.col("mvr_price") > P.MAX_PRICE)),
    ])
    out = df.withColumn("failed_step", F.coalesce(F.col("_wave2"), wave3))
    return out.select(*linked.columns, "make_similarity", "age_months", "failed_step")


def verified_rows(flagged: DataFrame, linked_columns: list[str]) -> DataFrame:
    """Rows passing rules 1-10, with the link columns and the make similarity."""
    return flagged.where(F.col("failed_step").isNull() | (F.col("failed_step") > 10)).select(
        *linked_columns, "make_similarity"
    )


def clean_columns(df: DataFrame) -> DataFrame:
    """The 29-column cleaned sales layout."""
    derived = {
        "engine_size": C.parse_decimal("engine_size"),
        "make_model_encode": C.composite_key("make", "model"),
        "make_model_trim_encode": C.composite_key("make", "model", "trim"),
    }
    return df.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in P.CLEAN_SALES_COLUMNS])


def funnel_report(flagged: DataFrame, steps: int = 21) -> DataFrame:
    """Rows removed and left at each step, step 0 being the input."""
    spark = flagged.sparkSession
    counts = flagged.groupBy(F.coalesce(F.col("failed_step"), F.lit(-1)).alias("step")).agg(
        F.count(F.lit(1)).alias("removed")
    )
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("step"), F.lit(0).cast("long").alias("removed"))
    # At most steps + 2 rows from here on (step -1 holds the rows that pass).
    per_step = grid.unionByName(counts.select(F.col("step").cast("int"), F.col("removed").cast("long")))
    per_step = per_step.groupBy("step").agg(F.sum("removed").alias("removed"))
    per_step = per_step.withColumn("total", F.sum("removed").over(Window.partitionBy()))
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return per_step.where(F.col("step") >= 0).select(
        "step", "removed", (F.col("total") - F.sum("removed").over(running)).alias("remaining")
    ).orderBy("step")
