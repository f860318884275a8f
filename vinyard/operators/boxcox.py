"""Box-Cox transform and its maximum-likelihood exponent."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def box_cox(y: Column, lam: float) -> Column:
    """``(y^lam - 1) / lam``, or ``ln y`` at lam = 0 (NULL for y <= 0)."""
    ly = F.log(y)
    if abs(lam) < 1e-12:
        return ly
    return F.expm1(F.lit(float(lam)) * ly) / F.lit(float(lam))


def inverse_box_cox(z: Column, lam: float) -> Column:
    """``(1 + lam z)^(1 / lam)``, or ``exp z`` at lam = 0; NULL where undefined."""
    if abs(lam) < 1e-12:
        return F.exp(z)
    return F.exp(F.log1p(F.lit(float(lam)) * z) / F.lit(float(lam)))


@dataclass
class BoxCoxFit:
    lam: float
    log_likelihood: float | None
    rows: int


def _grid_scan(logs: DataFrame, lams: list[float]) -> tuple[int, float, list[float | None]]:
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("ly").alias("s")]
    for i, lam in enumerate(lams):
        z = F.col("ly") if abs(lam) < 1e-12 else F.expm1(F.lit(lam) * F.col("ly")) / F.lit(lam)
        aggs.append(F.var_pop(z).alias(f"v{i}"))
    row = logs.agg(*aggs).first()
    n, s = row["n"], row["s"]
    values = []
    for i, lam in enumerate(lams):
        v = row[f"v{i}"]
        values.append(None if not v or v <= 0 or not math.isfinite(v) else (lam - 1) * s - n / 2 * math.log(v))
    return n, s, values


def fit_box_cox(df: DataFrame, col: str, lo: float = -3.0, hi: float = 3.0, points: int = 41,
                tol: float = 1e-6) -> BoxCoxFit:
    """Maximize ``(lam - 1) * sum(ln y) - (n / 2) * ln var_pop(z_lam)``.

    Each pass evaluates a grid of exponents in one Spark aggregate over the
    positive values and narrows the grid around the best one; a best value
    on the edge widens the search instead. Only one row per pass reaches
    the driver.
    """
    logs = df.where(F.col(col) > 0).select(F.log(F.col(col).cast("double")).alias("ly"))
    n = 0
    best_lam, best_val = 1.0, None
    width = hi - lo
    for _ in range(40):
        step = (hi - lo) / (points - 1)
        lams = [lo + i * step for i in range(points)]
        n, _, values = _grid_scan(logs, lams)
        if n == 0:
            return BoxCoxFit(float("nan"), None, 0)
        scored = [(v, lam) for v, lam in zip(values, lams) if v is not None]
        if not scored:
            return BoxCoxFit(float("nan"), None, n)
        best_val, best_lam = max(scored)
        if best_lam in (lams[0], lams[-1]) and width < 100:
            lo, hi = best_lam - width, best_lam + width
            width *= 2
            continue
        if step < tol:
            break
        lo, hi = best_lam - step, best_lam + step
    return BoxCoxFit(best_lam, best_val, n)
