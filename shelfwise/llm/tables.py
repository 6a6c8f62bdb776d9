"""Tables and shared-folder helpers that the text operators have in common."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.workspace import checkpoint_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the session's shared folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    and nothing before them runs twice. Each call takes a new folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def buckets(spark: SparkSession) -> int:
    """Hash buckets for packed rows: as many as the session's shuffle partitions,
    which are chosen so that a partition fits a task's memory."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_bucket(df: DataFrame) -> DataFrame:
    """Bring the packed rows of each bucket into one partition."""
    return df.repartition(buckets(df.sparkSession), F.col("bucket"))
