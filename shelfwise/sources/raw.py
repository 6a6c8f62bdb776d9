"""Typed loading of the raw purchase log and dimensions.

Raw files are scanned with declared schemas (Parquet, or CSV with a header
and ``t_dat`` as ``yyyy-MM-dd``), validated, and written once as typed stage
tables that every later job can read. A rerun reuses the finished stage
tables instead of loading again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.stages import materialize, null_counts, source_version
from shelfwise.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

PURCHASE_LOG_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw CSV export with the table's declared schema; malformed rows fail the scan."""
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def typed_purchase_log(purchases: DataFrame) -> DataFrame:
    """Every purchase row with the five log columns, values unchanged."""
    return purchases.select(
        F.col("t_dat").cast("date"),
        F.col("customer_id").cast("string"),
        F.col("article_id").cast("long"),
        F.col("price").cast("float"),
        F.col("sales_channel_id").cast("tinyint"),
    )


def raw_load_typed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load, validate and stage the three inputs; return the typed purchase log.

    Null counts per column and table are logged. Stage tables are keyed by
    the source folder and its files' versions, so a restart reads the finished
    copies and a new load is staged anew.
    """
    tables = {name: read_table(spark, data_dir, name) for name in ("purchases", "customers", "articles")}
    counts = None
    for name, df in tables.items():
        part = null_counts(df, name)
        counts = part if counts is None else counts.unionByName(part)
    log.info("null counts: %s", [tuple(r) for r in counts.where("nulls > 0").collect()])
    params = {"source": data_dir, "version": source_version(spark, *(table_path(data_dir, name) for name in tables))}
    staged = {
        "purchases": materialize(lambda: typed_purchase_log(tables["purchases"]), spark, "typed_purchases", params, root),
        "customers": materialize(tables["customers"], spark, "typed_customers", params, root),
        "articles": materialize(tables["articles"], spark, "typed_articles", params, root),
    }
    return staged["purchases"]


def run_raw_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_load_typed(spark, data_dir)
