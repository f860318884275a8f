"""Aggregations and profiles. Every report is a DataFrame computed by Spark;
only one-row results of an aggregate ever become driver values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_even(c: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places, ties to even on the scaled value."""
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def match_rates(listing_rows: DataFrame, registration_rows: DataFrame, linked_rows: DataFrame) -> DataFrame:
    """Linked rows relative to each side, to two places; can exceed 1."""
    sides = (
        listing_rows.select(F.lit(0).alias("_side"))
        .unionByName(registration_rows.select(F.lit(1).alias("_side")))
        .unionByName(linked_rows.select(F.lit(2).alias("_side")))
    )
    out = sides.agg(*[
        F.count_if(F.col("_side") == i).alias(name)
        for i, name in enumerate(["listing_rows", "registration_rows", "linked_rows"])
    ])
    return out.select(
        "listing_rows", "registration_rows", "linked_rows",
        round_half_even(F.try_divide(F.col("linked_rows").cast("double"), F.col("listing_rows")), 2).alias("listing_match_rate"),
        round_half_even(F.try_divide(F.col("linked_rows").cast("double"), F.col("registration_rows")), 2).alias("registration_match_rate"),
    )


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (position p * (n - 1)), one row per
    probability, with the number of non-NULL values used.

    ``percentile`` keeps one counter per distinct value and merges partial
    buffers, so repeated values cost nothing extra on large inputs.
    """
    probs = [float(p) for p in probs]
    arr = "array(" + ", ".join(repr(p) for p in probs) + ")"
    agg = df.agg(
        F.expr(f"percentile(CAST(`{col}` AS DOUBLE), {arr})").alias("_q"),
        F.count(col).alias("rows"),
    )
    return agg.select(
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "probability"), "_q", "rows"
    ).select(
        "probability",
        F.when(F.col("rows") > 0, F.get(F.col("_q"), F.col("_i"))).alias("value"),
        "rows",
    )


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch: the value returned has a rank
    within ``n / accuracy`` of the exact one. One row per probability."""
    probs = [float(p) for p in probs]
    agg = df.agg(
        F.percentile_approx(F.col(col).cast("double"), F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
        F.count(col).alias("rows"),
    )
    return agg.select(
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "probability"), "_q", "rows"
    ).select("probability", F.get(F.col("_q"), F.col("_i")).alias("value"), "rows")


def missing_profile(df: DataFrame, only_missing: bool = True, percent_decimals: int | None = 1) -> DataFrame:
    """NULL count per column in one pass, in long form.

    ``only_missing`` keeps columns with at least one NULL and reports a
    rounded percentage; otherwise every column gets an unrounded fraction.
    """
    cols = df.columns
    n = F.count(F.lit(1)).alias("_n")
    wide = df.agg(n, *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', `_m{i}`" for i, c in enumerate(cols))
    long = wide.selectExpr("_n", f"stack({len(cols)}, {stack}) as (column_name, missing)")
    if only_missing:
        pct = F.try_divide(F.col("missing") * F.lit(100.0), F.col("_n"))
        if percent_decimals is not None:
            pct = round_half_even(pct, percent_decimals)
        return (
            long.where(F.col("missing") > 0)
            .select("column_name", "missing", pct.alias("percent_missing"))
            .orderBy(F.desc("missing"), "column_name")
        )
    return long.select(
        "column_name", "missing", F.try_divide(F.col("missing").cast("double"), F.col("_n")).alias("fraction")
    ).orderBy(F.desc_nulls_last("fraction"), "column_name")


def resample_monthly(series: DataFrame, date_col: str = "obs_date", value_col: str = "value") -> DataFrame:
    """Mean of the non-NULL values per calendar month, from the first to the
    last month present; a month with no value is NULL."""
    monthly = series.groupBy(F.trunc(date_col, "month").alias("month")).agg(
        F.avg(value_col).alias("mean"), F.count(value_col).alias("values")
    )
    span = series.agg(
        F.min(F.trunc(date_col, "month")).alias("lo"), F.max(F.trunc(date_col, "month")).alias("hi")
    )
    months = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return (
        months.join(monthly, "month", "left")
        .select("month", "mean", F.coalesce("values", F.lit(0)).alias("values"))
    )


def histogram(df: DataFrame, col: str, bins: int = 100, by: Sequence[str] | None = None) -> DataFrame:
    """Equal-width bin counts over each group's own [min, max]; the maximum
    falls in the last bin, and a constant group puts every row in bin 1."""
    groups = list(by or [])
    data = df.where(F.col(col).isNotNull())
    if not groups:
        data = data.withColumn("_all", F.lit(0))
    keys = groups or ["_all"]
    # One range row per group: as many rows as groups, joined on the group key.
    ranges = data.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    joined = data.join(ranges, keys, "inner")
    by = groups
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    bin_ = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(col) - F.col("_lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    counted = joined.groupBy(*by, bin_.alias("bin"), "_lo", "_hi").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        *by, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
        "rows",
    )


def box_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (furthest values inside the fences) and
    outlier counts per column, over non-NULL values."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, v)").where(F.col("v").isNotNull())
    quart = long.groupBy("column_name").agg(
        F.expr("percentile(v, array(0.25, 0.5, 0.75))").alias("_q"), F.count("v").alias("values")
    ).select(
        "column_name", "values",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select(
        "column_name",
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"),
    )
    # Values outside the fences are exactly those outside the whiskers.
    whiskers = long.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers"),
    )
    found = quart.join(whiskers, "column_name")
    # A column without values has a row too.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
        F.coalesce("outliers", F.lit(0)).alias("outliers"), F.coalesce("values", F.lit(0)).alias("values"),
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL when either side is
    constant there or fewer than two rows remain (``corr`` would raise)."""
    sxy = F.regr_sxy(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def pair_count(a: Column, b: Column) -> Column:
    return F.regr_count(b, a)


def target_correlations(df: DataFrame, target: str, cols: Sequence[str], min_abs: float = 0.2) -> DataFrame:
    """Pearson r of each column with the target in one pass, ranked."""
    aggs = []
    for i, c in enumerate(cols):
        a, t = F.col(c).cast("double"), F.col(target).cast("double")
        aggs += [pearson(a, t).alias(f"_r{i}"), pair_count(a, t).alias(f"_p{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `_r{i}`, `_p{i}`" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, r, pairs)")
    return long.select(
        "column_name", "r", F.col("pairs").cast("long").alias("pairs"),
        F.coalesce(F.abs("r") > F.lit(min_abs), F.lit(False)).alias("passes_screen"),
    ).orderBy(F.desc_nulls_last("r"), "column_name")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r below the diagonal, in long form, one pass."""
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i)]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [pearson(ca, cb).alias(f"_r{k}"), pair_count(ca, cb).alias(f"_p{k}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', `_r{k}`, `_p{k}`" for k, (a, b) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (column_a, column_b, r, pairs)").select(
        "column_a", "column_b", "r", F.col("pairs").cast("long").alias("pairs")
    )


def tag_vocabulary(df: DataFrame, standard: str = "hvf_standard", optional: str = "hvf_optional") -> DataFrame:
    """Each tag with the rows carrying it, overall and per list; a repeat
    within a row counts once."""
    empty = F.array().cast("array<string>")
    std = F.array_distinct(F.coalesce(F.col(standard), empty))
    opt = F.array_distinct(F.coalesce(F.col(optional), empty))
    tagged = df.select(
        F.explode(F.array_union(std, opt)).alias("tag"),
        std.alias("_s"), opt.alias("_o"),
    ).where(F.col("tag").isNotNull())
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.array_contains("_s", F.col("tag"))).alias("standard_rows"),
        F.count_if(F.array_contains("_o", F.col("tag"))).alias("optional_rows"),
    )
