"""Structured Streaming over nightly purchase loads.

Loads arrive as Parquet files in a landing folder. ``purchase_stream``
reads them with the declared schema, file by file in arrival order.

* ``ingest_purchases`` appends every row to a table partitioned by
  ``t_dat``. The file sink and the checkpoint together make the write
  exactly-once: a restart resumes after the last committed batch, and
  readers of the table see only committed files. No watermark is set, so
  late rows (loaded days after their ``t_dat``) land in their own past
  partition and are never dropped.
* ``stream_item_popularity`` keeps recent article popularity current. Each
  micro-batch is reduced to ``(article_id, t_dat, customer_id, n)`` and
  stored as an idempotent per-batch stage table (a replayed batch reuses
  its finished copy); the popularity snapshot is then recomputed from the
  stored aggregates, with the window's date filter pushed into the scans
  (rows are sorted by day within each file, so row groups prune well).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.functions.horizon import horizon
from shelfwise.functions.workspace import run_folder
from shelfwise.functions.joins import attach_row
from shelfwise.operators.candidates import time_decay
from shelfwise.sources.stages import materialize
from shelfwise.sources.tables import PURCHASES_SCHEMA, read_table

log = logging.getLogger(__name__)

PURCHASE_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id", "loaded_at"]
FILES_PER_BATCH = 1000  #: of a replayed load


def purchase_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder (or file pattern) as a stream with the declared schema."""
    return (
        spark.readStream.schema(PURCHASES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def ingest_purchases(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Append all available loads to ``target`` (partitioned by ``t_dat``) and
    return the committed table."""
    query = (
        purchase_stream(spark, landing, files_per_trigger)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy("t_dat")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of an ingested table, columns in log order."""
    df = spark.read.parquet(target)
    return df.select(
        F.col("t_dat").cast("date"),
        "customer_id",
        F.col("article_id").cast("long"),
        F.col("price").cast("float"),
        F.col("sales_channel_id").cast("tinyint"),
        F.col("loaded_at").cast("timestamp"),
    )


def popularity_from_counts(counts: DataFrame, days: int = 14, rate: float = 0.1, val_weeks: int = 1) -> DataFrame:
    """Item popularity from ``(article_id, t_dat, customer_id, n)`` aggregates.

    Equal to ``item_popularity`` over the rows the aggregates summarise:
    decayed sums weight each aggregate by its row count, and distinct
    buyers count distinct customers across all aggregates.
    """
    h = horizon(counts, val_weeks)
    recent = counts.where(h.since(days))
    agg = recent.groupBy("article_id").agg(
        F.sum(F.col("n") * time_decay(h.age_days(), rate)).alias("weighted_purchases"),
        F.countDistinct("customer_id").alias("unique_buyers"),
    )
    agg = agg.withColumn("_raw", F.lit(0.7) * F.col("weighted_purchases") + F.lit(0.3) * F.col("unique_buyers"))
    best = agg.agg(F.max("_raw").alias("_max"))
    return attach_row(agg, best).select(
        "article_id",
        "weighted_purchases",
        F.col("unique_buyers").cast("long"),
        F.try_divide(F.col("_raw"), F.col("_max")).alias("popularity_score"),
    )


def _finished_batches(spark: SparkSession, root: str) -> list[str]:
    """One finished attempt per batch stage folder under ``root``, in batch order."""
    try:
        markers = spark.read.format("binaryFile").load(f"{root}/*/done-*").select("path").collect()
    except AnalysisException:
        return []
    chosen: dict[str, str] = {}
    for path in sorted(r.path for r in markers):
        marker_dir = path.rstrip("/").rsplit("/", 1)[0]
        batch_dir, marker = marker_dir.rsplit("/", 1)
        chosen.setdefault(batch_dir, f"{batch_dir}/attempt-{marker.removeprefix('done-')}")
    return [chosen[b] for b in sorted(chosen)]


def stream_item_popularity(spark: SparkSession, landing: str, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over all available loads; return the latest snapshot."""
    agg_root = f"{work}/aggregates"
    snap_root = f"{work}/snapshots"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("article_id", "t_dat", "customer_id").agg(F.count(F.lit(1)).alias("n"))
        materialize(counts.sortWithinPartitions("t_dat"), spark, f"batch-{batch_id:08d}", root=agg_root)
        done = _finished_batches(spark, agg_root)
        if done:
            stored = spark.read.parquet(*done)
            materialize(popularity_from_counts(stored), spark, f"batch-{batch_id:08d}", root=snap_root)

    query = (
        purchase_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snapshots = _finished_batches(spark, snap_root)
    if not snapshots:
        raise RuntimeError(f"no popularity snapshot under {snap_root}: the landing folder had no rows")
    return spark.read.parquet(snapshots[-1])


# --------------------------------------------------------------------------
# Jobs over a data folder


def replay_loads(purchases: DataFrame, landing: str, unit: str = "quarter") -> Iterator[str]:
    """Land a finished purchase log again, one ``unit`` of ``loaded_at`` at a time.

    Each step writes the next loads below ``landing`` and yields a pattern for all
    that has landed, so a stream that runs between the steps sees the loads in the
    order in which they came. Rows without ``loaded_at`` land first.
    """
    period = F.date_trunc(unit, "loaded_at")
    periods = [r.period for r in purchases.select(period.alias("period")).distinct().orderBy("period").collect()]
    for n, start in enumerate(periods or [None]):
        rows = purchases.where(period.eqNullSafe(F.lit(start)))
        if start is not None:  # a plain range, which the scan can use to skip row groups
            rows = rows.where(F.col("loaded_at") >= F.lit(start))
        rows.write.parquet(f"{landing}/load-{n:05d}")
        yield f"{landing}/*"


def run_purchase_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchase log, load after load, into a table partitioned by day."""
    folder = run_folder(spark, "purchase_stream_ingest")
    for landed in replay_loads(read_table(spark, data_dir, "purchases"), f"{folder}/landing"):
        table = ingest_purchases(spark, landed, f"{folder}/table", f"{folder}/checkpoint", FILES_PER_BATCH)
    return table


def run_streaming_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article popularity, brought up to date after each load of the purchase log."""
    folder = run_folder(spark, "streaming_item_popularity")
    for landed in replay_loads(read_table(spark, data_dir, "purchases"), f"{folder}/landing"):
        popularity = stream_item_popularity(spark, landed, folder, FILES_PER_BATCH)
    return popularity
