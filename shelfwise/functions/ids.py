"""Dense zero-based ids in ascending key order, without a global sort task.

The distinct keys are range-partitioned, and the partition number becomes a
materialised bucket column (the frame is checkpointed so that every later
read sees the same buckets). Bucket sizes form a table with one row per
partition; their running sums give each bucket's offset, and a row number
within the bucket completes the index. The largest window holds one range
partition, not the whole key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.workspace import cut_lineage


def dense_index(
    df: DataFrame,
    key: str,
    index_col: str = "index",
    offset: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """One row per distinct non-null ``key`` with ``index_col`` in 0..n-1 (+ offset)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    bucketed = cut_lineage(
        keys.repartitionByRange(n_parts, key).withColumn("_bucket", F.spark_partition_id())
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition.
    cw = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_bucket", (F.sum("_n").over(cw) - F.col("_n")).alias("_offset"))
    rw = Window.partitionBy("_bucket").orderBy(key)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(index_col, (F.col("_offset") + F.row_number().over(rw) - 1 + F.lit(offset)).cast("long"))
        .select(key, index_col)
    )


def numbered_keys(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the strings of ``key`` replaced by numbers in the same order.

    Long string keys make up most of what a shuffle moves. The rows are sorted by
    ``key`` once, and a key's number is the position of its first row, so numbers
    ascend with the keys but have gaps. That first row holds the string itself in
    ``<key>_name``. Missing keys stay missing. The result must be stored before
    it is read more than once.
    """
    ordered = df.repartitionByRange(key).sortWithinPartitions(key).withColumn("_row", F.monotonically_increasing_id())
    # The range partitions already hold whole keys in order, so this window moves nothing.
    ordered = ordered.withColumn("_first", F.min("_row").over(Window.partitionBy(key)))
    return ordered.select(
        F.when(F.col(key).isNotNull(), F.col("_first")).alias(key),
        *(c for c in df.columns if c != key),
        F.when(F.col("_row") == F.col("_first"), F.col(key)).alias(f"{key}_name"),
    )


def with_numbers(df: DataFrame, numbered: DataFrame, key: str) -> DataFrame:
    """``df`` with the strings of ``key`` replaced by their numbers in ``numbered``, a stored
    ``numbered_keys``. Strings that it lacks become missing."""
    names = numbered.where(F.col(f"{key}_name").isNotNull()).select(F.col(key).alias("_number"), f"{key}_name")
    found = df.withColumnRenamed(key, f"{key}_name").join(names, f"{key}_name", "left")
    return found.select(*(F.col("_number").alias(key) if c == key else c for c in df.columns))


def named_keys(df: DataFrame, numbered: DataFrame, key: str) -> DataFrame:
    """``df`` with the numbers of ``key`` turned back into the strings of ``numbered``, a stored ``numbered_keys``."""
    names = numbered.where(F.col(f"{key}_name").isNotNull()).select(key, f"{key}_name")
    found = df.join(names, key, "left")
    return found.select(*(F.col(f"{key}_name").alias(key) if c == key else c for c in df.columns))
