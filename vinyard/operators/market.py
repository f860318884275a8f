"""The market month by month: vehicles on offer, and prices of like vehicles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinyard.functions import columns as C
from vinyard.operators.vehicle_history import dated
from vinyard.presets import LISTING_STATES, LISTING_YEARS

MODEL = ["make", "model", "trim"]


def listed_spans(feed: DataFrame) -> DataFrame:
    """First and last day on which each (state, make, VIN) was listed."""
    named = feed.where(F.col("state").isin(LISTING_STATES) & F.col("make").isNotNull())
    rows = dated(named).where(F.year("day").between(LISTING_YEARS[0], LISTING_YEARS[-1]))
    return rows.groupBy("state", "make", "vin").agg(F.min("day").alias("first"), F.max("day").alias("last"))


def monthly_supply(spans: DataFrame, registrations: DataFrame) -> DataFrame:
    """Vehicles on offer, arrived, departed and sold per state, make and month.

    A vehicle is on offer from the month of its first listing to that of its
    last. Arrivals and departures are counted by month, and the stock is their
    running balance, so vehicles are never repeated for each month they stay.
    """
    sales = registrations.select(F.col("mvr_state").alias("state"), "vin", F.col("mvr_purchase_date").alias("bought"))
    kinds = {"arrived": F.col("first"), "departed": F.col("last"), "sold": F.when(F.col("bought") >= F.col("first"), F.col("bought"))}
    events = F.array(*[
        F.struct(F.trunc(day, "month").alias("month"), *[F.lit(int(k == kind)).alias(k) for k in kinds]) for kind, day in kinds.items()])
    counts = spans.join(sales, ["state", "vin"], "left").select("state", "make", F.inline(events)).where(
        F.col("month").isNotNull()).groupBy("state", "make", "month").agg(*[F.sum(k).alias(k) for k in kinds])

    time = Window.partitionBy("state", "make").orderBy("month")
    so_far = time.rowsBetween(Window.unboundedPreceding, 0)
    stock = counts.select("*", (F.sum("arrived").over(so_far) - F.sum("departed").over(so_far)).alias("left"), F.lead("month").over(time).alias("next"))
    # Months without an event repeat the stock left by the one before.
    quiet = F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month"))
    months = stock.withColumn("at", F.explode(F.when(F.col("left") > 0, quiet).otherwise(F.array("month"))))
    here = {k: F.when(F.col("at") == F.col("month"), F.col(k)).otherwise(0) for k in kinds}
    return months.select(
        "state", "make", F.col("at").alias("month"), (F.col("left") + here["departed"]).alias("on_offer"),
        *[value.alias(k) for k, value in here.items()],
    ).withColumn("months_supply", F.try_divide(F.col("on_offer").cast("double"), F.col("sold")))


def _model_cells(sales: DataFrame) -> DataFrame:
    """Sums over the sales of each model, month and state; then one row a model.
    Measures are centred and scaled, which keeps the fit's equations well-posed."""
    rows = sales.select(*MODEL, "mvr_state", "purchase_key", F.col("age_months").cast("double").alias("a"),
                        F.col("mvr_mileage").cast("double").alias("m"), F.log("mvr_price").alias("y"))
    mid = rows.agg(*[f(c).alias(f"{c}_{n}") for c in "amy" for n, f in (("mean", F.mean), ("spread", F.stddev_pop))]).first()
    rows = rows.withColumns({c: (F.col(c) - F.lit(mid[f"{c}_mean"])) / F.lit((mid[f"{c}_spread"] or 1.0) if c != "y" else 1.0) for c in "amy"})
    sums = [F.sum(c).alias(c) for c in "amy"] + [F.sum(F.col(c) * F.col(d)).alias(c + d) for c, d in ("aa", "am", "ay", "mm", "my")]
    cells = rows.groupBy(*MODEL, "purchase_key", "mvr_state").agg(F.count("*").alias("n"), *sums)
    return cells.groupBy(*MODEL).agg(F.collect_list(F.struct(*[c for c in cells.columns if c not in MODEL])).alias("cells"))


def _normal_equations(models: DataFrame, months: list[str], states: list[str]) -> np.ndarray:
    """Cross products of month and state marks, age, mileage and log price after
    each model's own mean is taken off, which stands for a constant per model."""
    at_month, at_state = {k: i for i, k in enumerate(months)}, {k: len(months) + i for i, k in enumerate(states)}
    marks = len(months) + len(states)
    size = marks + 3

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for cells in batch["cells"]:
                cell = pd.DataFrame(list(cells))
                n, sums = cell["n"].to_numpy(float), cell[["a", "m", "y"]].to_numpy(float)
                month, state = cell["purchase_key"].map(at_month).to_numpy(), cell["mvr_state"].map(at_state).to_numpy()
                own = np.zeros((size, size))
                for i, j in ((month, month), (state, state), (month, state), (state, month)):
                    np.add.at(own, (i, j), n)
                for i in (month, state):
                    np.add.at(own[:, marks:], i, sums)
                own[marks:, :marks] = own[:marks, marks:].T
                aa, am, ay, mm, my = cell[["aa", "am", "ay", "mm", "my"]].sum()
                own[marks:, marks:] = [[aa, am, ay], [am, mm, my], [ay, my, 0]]
                sold = np.concatenate([np.bincount(month, n, size)[:marks] + np.bincount(state, n, size)[:marks], sums.sum(0)])
                total += own - np.outer(sold, sold) / n.sum()
        row, column = np.nonzero(total)
        yield pd.DataFrame({"i": row, "j": column, "value": total[row, column]})

    found = models.select("cells").mapInPandas(add_up, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    out = np.zeros((size, size))
    for i, j, value in found.collect():  # (months + states + 3) squared at most
        out[i, j] = value
    return out


def month_effects(products: np.ndarray, months: int) -> list[float | None]:
    """Each month's constant less the first month's, from the cross products;
    None where the sales do not determine it."""
    left, right = products[:-1, :-1], products[:-1, -1]
    inverse = np.linalg.pinv(left, rcond=1e-11, hermitian=True)
    effects = inverse @ right
    contrasts = np.eye(months, len(left)) - np.eye(1, len(left))
    known = np.abs(contrasts @ inverse @ left - contrasts).max(1) < 1e-5
    return [float(effects[k] - effects[0]) if known[k] else None for k in range(months)]


def price_index(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """Price level of like vehicles by month of purchase, the first month being 100.

    One least-squares fit of the log price on constants for each make / model /
    trim, state and month, and slopes for age and mileage. Spark sums up the
    normal equations; only those, a few values for each pair of months, reach
    the driver. Sales without a price above 0, or with a NULL among these
    columns, take no part. ``price_index`` is NULL for a month that no chain of
    sales of the same models ties to the first.
    """
    keyed = sales.where(F.col("mvr_price") > 0).withColumn("purchase_key", C.calendar_parts("mvr_purchase_date")[1]).dropna(
        subset=[*MODEL, "mvr_state", "purchase_key", "age_months", "mvr_mileage"])
    counted = keyed.groupBy("purchase_key", "mvr_state").agg(F.count("*").alias("n")).collect()
    months, states = sorted({r["purchase_key"] for r in counted}), sorted({r["mvr_state"] for r in counted})
    rows = []
    if months:
        effects = month_effects(_normal_equations(_model_cells(keyed), months, states), len(months))
        rows = [(k, sum(r["n"] for r in counted if r["purchase_key"] == k), None if e is None else float(100 * np.exp(e)))
                for k, e in zip(months, effects)]
    return spark.createDataFrame(rows, "purchase_key string, sales long, price_index double")


def beside_published(index: DataFrame, econ: DataFrame, series: str) -> DataFrame:
    """Add ``published_index``: a published series by month, as a percentage of its value in the first month."""
    levels = econ.where(F.col("series_id") == series).groupBy(C.calendar_parts("obs_date")[1].alias("purchase_key")).agg(F.mean("value").alias("level"))
    first = F.first("level").over(Window.orderBy("purchase_key").rowsBetween(Window.unboundedPreceding, 0))
    return index.join(levels, "purchase_key", "left").select(*index.columns, F.try_divide(100 * F.col("level"), first).alias("published_index"))
