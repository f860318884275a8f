"""Sorting, exact-size sampling and stratified splitting.

Pseudo-random choices come from a seeded hash of the row, so a rerun (or a
recomputed task after an executor loss) picks the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinyard.functions.columns import seeded_hash
from vinyard.operators.joins import null_safe_join

# Rows one task ranks at most when positions inside a group are needed.
ROWS_PER_TASK = 2_000_000


def _row_hash(df: DataFrame, seed: int, cols: Sequence[str] | None = None) -> Column:
    return seeded_hash(seed, *(cols or df.columns))


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, for a small fixed
    ``n``: each task keeps its ``n`` smallest hashes and these are merged."""
    return df.withColumn("_h", _row_hash(df, seed)).orderBy("_h").limit(n).drop("_h")


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    seed: int = 42,
    rows_per_task: int = ROWS_PER_TASK,
    hash_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``_rank`` (1..n, a seeded pseudo-random order inside each group)
    and ``_group_rows`` (n) without ever sorting a whole group in one task.

    Each group is cut into ``ceil(n / rows_per_task)`` slices by ranges of the
    hash, so a row's rank does not depend on how many slices there are. Slice
    sizes come from a partial aggregate; a running sum over that small table
    gives each slice its offset, and rows are numbered inside their slice.
    A group holding a third of all rows is therefore ranked by many tasks.
    """
    groups = list(groups)
    work = df.withColumn("_h", _row_hash(df, seed, hash_cols))
    if not groups:
        work = work.withColumn("_g", F.lit(0))
        groups = ["_g"]
    sizes = work.groupBy(*groups).agg(F.count(F.lit(1)).alias("_group_rows")).withColumn(
        "_salts", F.greatest(F.lit(1), F.ceil(F.col("_group_rows") / F.lit(rows_per_task))).cast("long")
    )
    work = null_safe_join(work, sizes, groups)
    work = work.withColumn("_salt", F.least(
        F.floor((F.col("_h").cast("double") / 2.0**64 + 0.5) * F.col("_salts")), F.col("_salts") - 1))
    slices = work.groupBy(*groups, "_salt").agg(F.count(F.lit(1)).alias("_slice_rows"))
    before = Window.partitionBy(*groups).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_slice_rows").over(before), F.lit(0))).drop("_slice_rows")
    work = null_safe_join(work, slices, groups + ["_salt"])
    inside = Window.partitionBy(*groups, "_salt").orderBy("_h")
    ranked = work.withColumn("_rank", F.col("_offset") + F.row_number().over(inside))
    drop = ["_h", "_salts", "_salt", "_offset"] + (["_g"] if "_g" in groups else [])
    return ranked.drop(*drop)


def exact_sample(df: DataFrame, fraction: float, seed: int = 42, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Exactly ``floor(n * fraction)`` distinct rows, chosen by seeded hash.

    Ranks are assigned by slices (``rank_within_groups``), so a large sample
    is never gathered into one task."""
    ranked = rank_within_groups(df, [], seed, rows_per_task)
    k = F.floor(F.col("_group_rows") * F.lit(float(fraction)))
    return ranked.where(F.col("_rank") <= k).drop("_rank", "_group_rows")


def split_sizes(n: Column, holdout=(3, 10), test=(33, 100)) -> tuple[Column, Column]:
    """Held-out and test counts of a stratum of ``n`` rows, by ceiling
    division in integer arithmetic."""
    held = F.floor((n * holdout[0] + (holdout[1] - 1)) / holdout[1]).cast("long")
    tst = F.floor((held * test[0] + (test[1] - 1)) / test[1]).cast("long")
    return held, tst


def stratified_split(
    df: DataFrame,
    stratum: str,
    holdout=(3, 10),
    test=(33, 100),
    seed: int = 42,
    out: str = "split",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Assign every row to train, validate or test with exact sizes in each
    stratum: held = ceil(holdout * n), test = ceil(test * held)."""
    ranked = rank_within_groups(df, [stratum], seed, rows_per_task)
    held, tst = split_sizes(F.col("_group_rows"), holdout, test)
    split = (
        F.when(F.col("_rank") <= tst, F.lit("test"))
        .when(F.col("_rank") <= held, F.lit("validate"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn(out, split).drop("_rank", "_group_rows")
