"""Principal components of tag lists with too many distinct tags for a square matrix.

The covariance C of the 0/1 tag matrix is never built. Spark multiplies it with a
narrow block of vectors in one pass over the tag lists, and a block Lanczos
iteration finds the leading components from a few such products. The driver holds
matrices of one row for each tag and some dozens of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors multiplied together, beyond the components asked for.
EXTRA_VECTORS = 4
#: Blocks kept before the iteration starts again from its best vectors.
KEPT_BLOCKS = 8
MOST_PASSES = 80
#: Error of a component, relative to the largest eigenvalue, at which it counts as found.
TOLERANCE = 1e-8
#: Tag lists whose vectors a task adds up at a time.
BATCH_LISTS = 2_000


def coded_lists(tag_lists: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Distinct lists of ``_tags`` as places in the vocabulary, with their number of rows."""
    values = pa.array(vocabulary, pa.string())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = batch["_tags"]
            places = pc.index_in(tags.flatten(), value_set=values)
            ends = np.cumsum(np.append(0, pc.list_value_length(tags).to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), places), batch["rows"]], names=["places", "rows"])

    distinct = tag_lists.groupBy(F.array_sort("_tags").alias("_tags")).agg(F.count("*").alias("rows"))
    return distinct.mapInArrow(code, "places array<int>, rows long")


def covariance_product(lists: DataFrame, means: np.ndarray, rows: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of the coded lists with a block of vectors."""

    def multiply(block: np.ndarray) -> np.ndarray:
        width = block.shape[1]
        shared = lists.sparkSession.sparkContext.broadcast(block)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors = shared.value
            total = np.zeros_like(vectors)
            for batch in batches:
                for start in range(0, batch.num_rows, BATCH_LISTS):
                    part = batch.slice(start, BATCH_LISTS)
                    places = part["places"].flatten().to_numpy()
                    sizes = pc.list_value_length(part["places"]).to_numpy()
                    sums = np.add.reduceat(vectors[places], np.cumsum(sizes) - sizes) * part["rows"].to_numpy()[:, None]
                    spread = np.repeat(sums, sizes, axis=0)
                    used, at = np.unique(places, return_inverse=True)
                    for k in range(width):
                        total[used, k] += np.bincount(at, spread[:, k], len(used))
            used = np.flatnonzero(total.any(axis=1))
            for start in range(0, len(used), 10_000):
                tags = used[start:start + 10_000]
                yield pa.RecordBatch.from_arrays([pa.array(tags), *map(pa.array, total[tags].T.copy())], names=["tag", *names])

        names = [f"v{k}" for k in range(width)]
        parts = lists.mapInArrow(add_up, ", ".join(["tag long", *[f"{n} double" for n in names]]))
        found = parts.groupBy("tag").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        shared.destroy()
        product = np.zeros_like(block)
        product[found["tag"].to_numpy(dtype=np.int64)] = found[names].to_numpy()
        return (product - rows * np.outer(means, means @ block)) / (rows - 1)

    return multiply


def _new_directions(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the known orthonormal columns."""
    size = np.linalg.norm(block)
    for _ in range(2):  # the second time removes what rounding left
        block = block - known @ (known.T @ block)
    left, strength, _ = np.linalg.svd(block, full_matrices=False)
    return left[:, strength > 1e-10 * size]


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their vectors (as columns) of a symmetric
    matrix that is only known by its products with blocks of vectors."""
    width = min(size, k + EXTRA_VECTORS)
    basis = images = np.zeros((size, 0))
    block = _new_directions(np.random.default_rng(seed).normal(size=(size, width)), basis)
    for _ in range(MOST_PASSES):
        image = multiply(block)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = basis @ turn[:, :k]
        error = np.linalg.norm(images @ turn[:, :k] - vectors * values[:k], axis=0).max()
        block = _new_directions(image, basis)
        if error <= TOLERANCE * values[0] or not block.shape[1]:
            break
        if basis.shape[1] >= KEPT_BLOCKS * width:
            basis, images = basis @ turn[:, :width], images @ turn[:, :width]
    return values[:k], vectors
