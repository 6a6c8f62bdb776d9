"""Join helpers for small, size-bounded sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    The right side is broadcast; it is a global aggregate, so it has exactly
    one row and the join costs one hash probe per row of ``df``.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def attach_bounded(df: DataFrame, bounded: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with every row of ``bounded``.

    Only for a right side whose row count is fixed by a parameter (a global
    top-k list of k rows): the result grows linearly with ``df``, and the
    small side is broadcast.
    """
    return attach_row(df, bounded)
