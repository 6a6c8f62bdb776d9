"""Fixed-width vectors kept in one array column.

Vectors stay in ``array<double>`` columns so that rows stay narrow and
whole-stage code generation stays on. Element-wise means are one aggregate
with one ``avg`` per dimension, which Spark computes partially before the
shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: str | Column, b: str | Column) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: str | Column, b: str | Column) -> Column:
    """Cosine of two vectors; null when either has zero length."""
    den = norm(a) * norm(b)
    return F.when(den > 0, dot(a, b) / den)


def scale(a: str | Column, factor: Column) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    return F.transform(a, lambda x: x * factor)


def unit(a: str | Column) -> Column:
    """``a`` divided by its Euclidean norm (unchanged when the norm is 0)."""
    a = F.col(a) if isinstance(a, str) else a
    n = norm(a)
    return F.when(n > 0, F.transform(a, lambda x: x / n)).otherwise(a)


def vector_avg_aggs(col: str, dim: int, weight: str | None = None) -> list[Column]:
    """Aggregates that give the element-wise (weighted) mean of ``col``."""
    if weight is None:
        return [F.avg(F.col(col)[i]).alias(f"_v{i}") for i in range(dim)]
    w = F.col(weight)
    return [(F.sum(F.col(col)[i] * w) / F.sum(w)).alias(f"_v{i}") for i in range(dim)]


def vector_sum_aggs(col: str, dim: int) -> list[Column]:
    return [F.sum(F.col(col)[i]).alias(f"_v{i}") for i in range(dim)]


def collect_vector(df: DataFrame, dim: int, name: str) -> DataFrame:
    """Fold the ``_v0.._v{dim-1}`` columns of an aggregate back into one array."""
    parts = [F.col(f"_v{i}").cast("double") for i in range(dim)]
    return df.withColumn(name, F.array(*parts)).drop(*[f"_v{i}" for i in range(dim)])


def stretches(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Positions ``first[i]`` to ``first[i] + n[i] - 1`` of every i, one stretch after the other."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
