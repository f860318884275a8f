"""Keeping the latest rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_with_ties(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """All rows whose ``order`` equals the maximum of their key; ties and
    exact repeats are kept. Rows with a NULL key part or order are dropped.

    ``rank() == 1`` lets Spark plan a partial group limit before the shuffle,
    so a key with very many rows is cut down to its tied latest rows on the
    map side instead of being shipped whole to one task.
    """
    ranked = df.where(order.isNotNull())
    for k in keys:
        ranked = ranked.where(F.col(k).isNotNull())
    window = Window.partitionBy(*keys).orderBy(order.desc())
    return ranked.withColumn("_rank", F.rank().over(window)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first by ``order`` (give full tie-breaks
    for a deterministic choice). As with ``latest_with_ties`` the filter on
    ``row_number() == 1`` is applied partially before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")
