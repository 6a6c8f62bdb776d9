"""Top-k per group and rank helpers.

Top-k is ``row_number() <= k`` over a window partitioned by the group key.
Spark inserts a partial ``WindowGroupLimit`` below the shuffle, so each task
keeps only its local top k per group before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_order(score: ColumnOrName, places: int = 9) -> Column:
    """Descending order on a score rounded to ``places`` decimals.

    Summation order differs between engines and partitionings; rounding first
    keeps ties stable so that the tie-breaking id decides them.
    """
    return F.round(_col(score), places).desc_nulls_last()


def top_k(
    df: DataFrame,
    group: Sequence[str] | str,
    order: Sequence[Column],
    k: int,
    rank_col: str | None = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; number them 1..k."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_k_global(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` (bounded by ``k`` rows) with ranks 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its local top k and only those reach the final merge.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))
