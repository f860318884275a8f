"""Joins: sales linking, text attachment and lookups against bounded tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps one copy of the keys."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key column")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def link_sales(listings: DataFrame, registrations: DataFrame, key: str = "vin") -> DataFrame:
    """Inner equi-join on VIN: every listing row meets every registration of
    that VIN (any state). The registration side has at most one row per state
    and VIN; a VIN with many listing rows is split across tasks by AQE's
    skew-join handling."""
    reg_cols = [c for c in registrations.columns if c != key]
    return listings.join(registrations, on=key, how="inner").select(
        *listings.columns, *reg_cols
    )


def attach_text(sales: DataFrame, text: DataFrame, keys: Sequence[str] = ("vin", "status_date")) -> DataFrame:
    """Join the keys of linked sales to text rows; repeated keys multiply."""
    keys = list(keys)
    return sales.select(*keys).join(text, on=keys, how="inner").select(*text.columns)


def enrich_by_zip(df: DataFrame, zip_dim: DataFrame, zip_col: str = "zip5", dim_key: str = "zip") -> DataFrame:
    """Left-join ZIP measures; an unknown ZIP gives NULL measures. Adaptive
    execution broadcasts the ZIP table when it is small at run time."""
    dim = zip_dim.withColumnRenamed(dim_key, "_dim_zip")
    out = df.join(dim, df[zip_col] == dim["_dim_zip"], "left").drop("_dim_zip")
    return out
