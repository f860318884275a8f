"""Make-name similarity: an LCS ratio scored on distinct pairs only."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings."""
    if len(a) < len(b):
        a, b = b, a
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ch == other else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def similarity_score(a: str | None, b: str | None) -> int | None:
    """``rint(200 * LCS / (len a + len b))``; equal strings score 100."""
    if a is None or b is None:
        return None
    if a == b:
        return 100
    return int(round(200.0 * lcs_length(a, b) / (len(a) + len(b))))


@pandas_udf(T.IntegerType())
def _similarity_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity_score(x, y) for x, y in zip(a, b)], dtype="Int32")


def similarity(a, b) -> Column:
    """Arrow-batched similarity of two string columns (0-100)."""
    return _similarity_udf(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def score_distinct_pairs(df: DataFrame, a: str, b: str, out: str = "similarity") -> DataFrame:
    """Similarity of each distinct non-NULL ``(a, b)`` pair.

    Sales repeat a handful of make spellings millions of times; scoring the
    distinct pairs once and joining the scores back keeps Python off the
    row path.
    """
    pairs = df.select(a, b).where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct()
    return pairs.withColumn(out, similarity(a, b))


# Ship this module's functions with the UDF itself, so Python workers can run
# it without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
