"""Gradient boosting of regression trees for several quantiles at a time.

The pinball-loss gradient of a row takes one of two values: one for a price below
the prediction so far, another for the rest. So the best splits of the trees of
all quantiles follow from counts of rows by node and feature bin, which one pass
over the rows takes for a whole level. Counts are exact sums: how the rows are
dealt out to tasks changes no split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Residuals by which a task describes those of one leaf; a quantile's rank is off by a thousandth at most.
SUMMARY = 1000

#: Rows of a task: feature bins (features x rows), target, predictions (quantiles x rows).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def feature_bins(data: DataFrame, bins: int) -> tuple[list[np.ndarray | None], int]:
    """The upper bounds of each feature's bins, None for a categorical one (its
    bins are the categories), and the most bins of a feature. The last bin lies
    above every number and holds the missing ones."""
    about = data.schema["_x"].metadata["ml_attr"]
    categories = {a["idx"]: len(a.get("vals", ())) or a.get("num_vals", 0) for a in about["attrs"].get("nominal", [])}
    numeric = [i for i in range(about["num_attrs"]) if i not in categories]
    values = data.select(vector_to_array("_x").alias("x")).select(*[F.col("x")[i].alias(f"x{i}") for i in numeric])
    found = values.approxQuantile(values.columns, [k / bins for k in range(1, bins + 1)], 0.001) if numeric else []
    bounds = dict(zip(numeric, (np.unique(q) for q in found)))
    return [bounds.get(i) for i in range(about["num_attrs"])], max([bins + 1, *categories.values()])


def binned_rows(data: DataFrame, target: str, bounds: list[np.ndarray | None], width: int, start: Sequence[float]):
    """The rows as an RDD of blocks."""
    kind = np.uint8 if width <= 256 else np.int32

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T
                codes = np.stack([v if b is None else np.searchsorted(b, v) for b, v in zip(bounds, x)]).astype(kind)
                yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "y": [batch["y"].to_numpy().tobytes()]})

    def block(row) -> Block:
        y = np.frombuffer(row["y"])
        return np.frombuffer(row["codes"], dtype=kind).reshape(-1, len(y)), y, np.repeat(np.array(start)[:, None], len(y), axis=1)

    rows = data.select(vector_to_array("_x").alias("x"), F.col(target).cast("double").alias("y")).where("y is not null")
    return rows.mapInArrow(bin_rows, "codes binary, y binary").rdd.map(block)


def reached(tree: list, codes: np.ndarray) -> np.ndarray:
    """The node of a growing tree where each row ends. A node is None, or
    (feature, the bins that go left, left node, right node)."""
    at = np.zeros(codes.shape[1], dtype=np.int32)
    for i, node in enumerate(tree):
        if node is not None:
            feature, goes_left, left, right = node
            rows = np.flatnonzero(at == i)
            at[rows] = np.where(goes_left[codes[feature, rows]], left, right)
    return at


def count_rows(blocks: Iterator[Block], trees: list[list], opened: list[list[int]], width: int) -> Iterator[np.ndarray]:
    """Rows by quantile, open node, feature, bin and whether the target is below the prediction."""
    nodes, total = max(map(len, opened)), 0
    for codes, y, predicted in blocks:
        counts = np.zeros((len(trees), len(codes), nodes, width, 2), dtype=np.int64)
        for k, tree in enumerate(trees):
            place = np.full(len(tree), -1)
            place[opened[k]] = np.arange(len(opened[k]))
            place = place[reached(tree, codes)]
            rows = np.flatnonzero(place >= 0)
            key = place[rows] * (2 * width) + (y[rows] < predicted[k, rows])
            for j, code in enumerate(codes):
                counts[k, j] = np.bincount(key + 2 * code[rows].astype(np.int64), minlength=nodes * width * 2).reshape(nodes, width, 2)
        total = total + counts
    if not isinstance(total, int):
        yield total


def best_split(counts: np.ndarray, alpha: float, bounds: list[np.ndarray | None]) -> tuple[int, np.ndarray] | None:
    """The feature, and its bins that go left, that reduce the variance of the
    gradient most, from counts by feature, bin and side; None if no split does."""
    rows = counts.sum(axis=2)
    gradient = alpha * rows - counts[:, :, 1]
    # Categories are put in the order of their mean gradient, which holds the best division.
    mean = np.divide(gradient, rows, out=np.full(rows.shape, np.inf), where=rows > 0)
    natural = np.arange(rows.shape[1])
    order = np.stack([natural if b is not None else np.argsort(m, kind="stable") for b, m in zip(bounds, mean)])
    left, left_sum = (np.cumsum(np.take_along_axis(v, order, axis=1), axis=1) for v in (rows, gradient))
    n, total = left[0, -1], left_sum[0, -1]
    parted = (left > 0) & (left < n)
    gain = np.where(parted, left_sum**2 / np.maximum(left, 1) + (total - left_sum)**2 / np.maximum(n - left, 1), 0) - total**2 / max(n, 1)
    feature, last = np.unravel_index(np.argmax(gain), gain.shape)
    if not parted[feature, last] or gain[feature, last] <= 1e-9 * n:
        return None
    goes_left = np.zeros(rows.shape[1], dtype=bool)
    goes_left[order[feature, :last + 1]] = True
    return int(feature), goes_left


def summarize_residuals(blocks: Iterator[Block], trees: list[list]) -> Iterator[tuple[tuple[int, int], np.ndarray, float]]:
    """(quantile, leaf), some residuals evenly spaced by rank, and the rows that each stands for."""
    found = [([reached(tree, codes) for tree in trees], y - predicted) for codes, y, predicted in blocks]
    for k in range(len(trees) if found else 0):
        leaf, residual = np.concatenate([f[0][k] for f in found]), np.concatenate([f[1][k] for f in found])
        for at in np.unique(leaf):
            own = np.sort(residual[leaf == at])
            kept = min(len(own), SUMMARY)
            yield (k, int(at)), own[((np.arange(kept) + 0.5) * len(own) / kept).astype(int)], len(own) / kept


def weighted_quantile(parts: list[tuple[np.ndarray, float]], alpha: float) -> float:
    values = np.concatenate([v for v, _ in parts])
    order = np.argsort(values)
    rank = np.cumsum(np.concatenate([np.full(len(v), w) for v, w in parts])[order])
    return float(values[order][min(np.searchsorted(rank, alpha * rank[-1] * (1 - 1e-12)), len(values) - 1)])


def boost_quantiles(data: DataFrame, target: str, alphas: Sequence[float], rounds: int, depth: int, learning_rate: float,
                    bins: int, checkpoint_every: int) -> list[tuple[float, list[list]]]:
    """The starting value and the trees of each quantile's model, for rows holding
    ``_x`` and the target. A tree is a list of nodes, root first: a leaf is its
    value, another node is [feature, threshold or list of left categories, left
    node, right node]."""
    start = data.agg(F.percentile_approx(F.col(target).cast("double"), F.array(*map(F.lit, alphas)), F.lit(10000))).first()[0]
    if start is None:
        return [(0.0, []) for _ in alphas]
    bounds, width = feature_bins(data, bins)
    state = binned_rows(data, target, bounds, width, start).persist()
    # Sums of many tasks are added up by tasks before the last ones meet.
    steps = 1 if state.getNumPartitions() <= 64 else 2
    models, before = [(float(s), []) for s in start], None
    for done in range(1, rounds + 1):
        trees, opened = [[None] for _ in alphas], [[0] for _ in alphas]
        for _ in range(depth):
            if not any(opened):
                break
            counts = state.mapPartitions(lambda b, t=trees, o=opened: count_rows(b, t, o, width)).treeReduce(np.add, steps)
            if before is not None:  # the new predictions are kept by now
                before.unpersist()
                before = None
            for k, tree in enumerate(trees):
                split = [(at, best_split(counts[k, :, i], alphas[k], bounds)) for i, at in enumerate(opened[k])]
                opened[k] = []
                for at, found in split:
                    if found:
                        tree[at] = (*found, len(tree), len(tree) + 1)
                        opened[k] += [len(tree), len(tree) + 1]
                        tree += [None, None]
        parts: dict[tuple[int, int], list] = {}
        for leaf, values, weight in state.mapPartitions(lambda b, t=trees: summarize_residuals(b, t)).collect():
            parts.setdefault(leaf, []).append((values, weight))
        steps_up = [np.zeros(len(tree)) for tree in trees]
        for (k, at), found in parts.items():
            steps_up[k][at] = weighted_quantile(found, alphas[k])
        for k, tree in enumerate(trees):
            models[k][1].append([float(steps_up[k][i]) if node is None else [
                node[0], np.flatnonzero(node[1]).tolist() if bounds[node[0]] is None else float(bounds[node[0]][node[1].sum() - 1]),
                node[2], node[3]] for i, node in enumerate(tree)])

        def raised(block: Block, trees=trees, values=steps_up) -> Block:
            codes, y, predicted = block
            return codes, y, predicted + learning_rate * np.stack([v[reached(t, codes)] for t, v in zip(trees, values)])

        if done < rounds:
            before, state = state, state.map(raised).persist()
            if checkpoint_every and done % checkpoint_every == 0:
                state.checkpoint()
    state.unpersist()
    return models
