"""Exact-size, seeded, partitioning-independent random selection.

Each row gets ``h = xxhash64(seed, key...)``; ordering rows by ``(h, key)`` is
a random permutation fixed by the seed and the keys alone, so the choice does
not depend on partitioning or row order.

Taking the first ``quota`` rows of each stratum in that order must not funnel
a whole stratum through one task. The top ``bits`` bits of ``h`` cut each
stratum into up to ``2**bits`` buckets in hash order. One aggregate counts
rows per bucket (a table bounded by ``strata x 2**bits`` rows); running sums
over that small table show which buckets fall wholly inside the quota and
which single bucket straddles it. Only the rows of the straddling bucket are
ranked, so the largest window holds about ``n / 2**bits`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def choose_exact(
    df: DataFrame,
    keys: Sequence[str],
    quota: DataFrame | int,
    strata: Sequence[str] = (),
    seed: int = 42,
    bits: int = 12,
    flag: str = "chosen",
) -> DataFrame:
    """Flag exactly ``min(quota, n)`` rows per stratum, uniformly at random.

    ``quota`` is an integer (no strata) or a DataFrame of ``strata`` columns
    plus ``quota``; a stratum missing from it gets none. ``keys`` must
    identify rows. Returns ``df`` with a boolean ``flag`` column.
    """
    strata = list(strata)
    keys = list(keys)
    hashed = df.withColumn("_h", seeded_hash(seed, *keys)).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bits)
    )
    hist = hashed.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"))
    if isinstance(quota, int):
        hist = hist.withColumn("quota", F.lit(int(quota)).cast("long"))
    else:
        hist = hist.join(F.broadcast(quota.select(*strata, F.col("quota").cast("long"))), strata, "left")
    # The histogram has at most strata x 2**bits rows.
    w = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_n").over(w))
    q = F.coalesce(F.col("quota"), F.lit(0))
    plan = hist.select(
        *strata,
        "_b",
        F.when(F.col("_cum") <= q, F.lit(-1))
        .when(F.col("_cum") - F.col("_n") < q, q - (F.col("_cum") - F.col("_n")))
        .otherwise(F.lit(0))
        .alias("_need"),
    )
    marked = hashed.join(F.broadcast(plan), [*strata, "_b"], "inner")
    whole = marked.where(F.col("_need") <= 0).withColumn(flag, F.col("_need") == -1)
    edge = marked.where(F.col("_need") > 0)
    rw = Window.partitionBy(*strata, "_b").orderBy("_h", *keys)
    edge = edge.withColumn(flag, F.row_number().over(rw) <= F.col("_need"))
    return whole.unionByName(edge).drop("_h", "_b", "_need")
