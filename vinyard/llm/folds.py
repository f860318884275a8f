"""Learning and held-out rows, and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """crc32 of the key written as text, modulo ``folds`` (null key: 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def sample_by_group(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each group, or all of a smaller one, drawn by the
    hash of ``key``. The groups (labels) are few and listed on the driver."""
    counts = {r[group]: r["n"] for r in rows.groupBy(group).agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1e6
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(group) == F.lit(value), min(1.0, most / n)).otherwise(share)
    return rows.filter(draw < share)
