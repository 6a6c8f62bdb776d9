"""Streaming jobs: exactly-once ingest across restarts and live popularity.

The landing folder is a copy of the purchase log cut into three loads in
``loaded_at`` order; the second run of each job sees the third load only.
"""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions.horizon import horizon
from shelfwise.operators.candidates import item_popularity
from shelfwise.sources.tables import read_table
from shelfwise.streaming import ingest


@pytest.fixture(scope="module")
def loads(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    # A test-only global window: the copy is small.
    ordered = purchases.withColumn("_load", F.ntile(3).over(Window.orderBy("loaded_at")))
    return purchases, ordered


def _write_loads(ordered, folder: str, which: list[int]) -> None:
    for n in which:
        ordered.where(F.col("_load") == n).drop("_load").coalesce(1).write.parquet(f"{folder}/load-{n}")


def test_ingest_resumes_exactly_once(spark, loads):
    purchases, ordered = loads
    work = tempfile.mkdtemp(prefix="shelfwise-ingest-")
    landing = f"{work}/landing"
    _write_loads(ordered, landing, [1, 2])
    first = ingest.ingest_purchases(spark, f"{landing}/*", f"{work}/table", f"{work}/checkpoint")
    n_first = first.count()
    _write_loads(ordered, landing, [3])
    final = ingest.ingest_purchases(spark, f"{landing}/*", f"{work}/table", f"{work}/checkpoint")
    assert n_first < final.count() == purchases.count()
    cols = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id", "loaded_at"]
    got = final.groupBy(*cols).count().collect()
    want = purchases.groupBy(*cols).count().collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_streaming_popularity_equals_batch(spark, loads):
    purchases, ordered = loads
    work = tempfile.mkdtemp(prefix="shelfwise-popularity-")
    landing = f"{work}/landing"
    _write_loads(ordered, landing, [1, 2])
    ingest.stream_item_popularity(spark, f"{landing}/*", f"{work}/state")
    _write_loads(ordered, landing, [3])
    live = {r.article_id: r for r in ingest.stream_item_popularity(spark, f"{landing}/*", f"{work}/state").collect()}
    h = horizon(purchases)
    batch = {r.article_id: r for r in item_popularity(purchases.where(h.is_train()), h).collect()}
    assert set(live) == set(batch)
    for a, r in batch.items():
        assert live[a].unique_buyers == r.unique_buyers
        assert math.isclose(live[a].weighted_purchases, r.weighted_purchases, rel_tol=1e-9)
        assert math.isclose(live[a].popularity_score, r.popularity_score, rel_tol=1e-9)


def test_replayed_loads_stream_in_order(spark, sf001):
    """Each step adds later loads only, and in the end every row has landed once."""
    purchases = read_table(spark, sf001, "purchases")
    work = tempfile.mkdtemp(prefix="shelfwise-replay-")
    latest, sizes = None, []
    for n, landed in enumerate(ingest.replay_loads(purchases, f"{work}/landing", "year")):
        load = spark.read.parquet(f"{work}/landing/load-{n:05d}").agg(F.min("loaded_at"), F.max("loaded_at")).first()
        assert latest is None or load[0] > latest
        latest = load[1]
        sizes.append(spark.read.parquet(landed).count())
    assert len(sizes) >= 3 and sizes == sorted(sizes) and sizes[-1] == purchases.count()
