"""Row filters with explicit handling of missing operands.

``reject(cond)`` drops rows where ``cond`` is true and keeps rows where it is
NULL; ``keep(cond)`` keeps rows only where ``cond`` is true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reject(df: DataFrame, cond: Column) -> DataFrame:
    return df.where(~F.coalesce(cond, F.lit(False)))


def keep(df: DataFrame, cond: Column) -> DataFrame:
    return df.where(F.coalesce(cond, F.lit(False)))


def in_range(c: Column, lo=None, hi=None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def mileage_gap_too_large(miles: Column, reference: Column, max_diff: float) -> Column:
    """True when the gap exceeds ``max_diff`` and the listing miles are known
    and nonzero; NULL operands never count as a failure."""
    return F.coalesce(
        (F.abs(reference - miles) > F.lit(max_diff)) & (miles != 0), F.lit(False)
    )


def day_gap(purchase_date: Column, status_seconds: Column) -> Column:
    """Signed gap in whole days (floored) from listing to purchase."""
    purchase_seconds = F.unix_date(purchase_date).cast("long") * 86400  # midnight UTC
    return F.floor((purchase_seconds - status_seconds) / F.lit(86400))


def first_failing_rule(rules: Sequence[tuple[int, Column]]) -> Column:
    """Number of the first rule whose drop condition is true, else NULL.

    Each condition must already resolve missing operands to true or false.
    """
    expr = None
    for number, dropped in rules:
        expr = (F.when if expr is None else expr.when)(dropped, F.lit(number))
    return expr
