"""Customers as numbers, and sums of vectors over a purchase log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.ids import named_keys, numbered_keys
from shelfwise.functions.workspace import cut_lineage
from shelfwise.operators import text


def test_numbers_follow_the_order_of_keys(spark):
    rows = [(f"c{i % 97:02d}", i) for i in range(1000)] + [(None, 7), (None, 8)]
    log = spark.createDataFrame(rows, "customer_id string, x long").repartition(5)
    numbered = cut_lineage(numbered_keys(log, "customer_id"))
    pairs = {(r.customer_id, r.x) for r in numbered.collect()}
    keys = sorted({k for k, _ in pairs if k is not None})
    name = dict(zip(keys, sorted({k for k, _ in rows if k is not None}), strict=True)) | {None: None}
    assert {(name[k], x) for k, x in pairs} == set(rows) and numbered.count() == len(rows)
    assert sorted(map(tuple, named_keys(numbered.select("x", "customer_id"), numbered, "customer_id").collect()), key=str) == sorted(((x, k) for k, x in rows), key=str)


@pytest.mark.parametrize("cells", [{}, {"block_items": 2, "users_per_group": 1}])
def test_profiles_are_means_of_known_elements(spark, cells):
    log = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), ("b", 9), (None, 2), ("c", 9), ("d", None), ("e", 4)], "customer_id string, article_id long")
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [4.0, None]), (3, [0.5, 0.5]), (3, [1.5, 0.5]), (None, [9.0, 9.0]), (4, [None, None])], "article_id long, vector array<double>")
    got = {r.customer_id: (r.profile, r.n_rows) for r in text.user_profiles(log, vectors, 2, **cells).collect()}
    assert got == {"a": ([2.0, 0.0], 3), "b": ([1.0, 0.5], 2), None: ([4.0, None], 1), "e": ([None, None], 1)}


def test_vectors_do_not_travel_with_purchases(spark):
    log = spark.range(100).select(F.col("id").cast("string").alias("customer_id"), (F.col("id") % 9).alias("article_id"))
    vectors = spark.range(9).select(F.col("id").alias("article_id"), F.array(F.lit(1.0), F.lit(0.0)).alias("vector"))
    assert "Join" not in text.user_profiles(log, vectors, 2)._jdf.queryExecution().optimizedPlan().toString()
