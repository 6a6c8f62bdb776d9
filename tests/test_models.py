"""Models that learn from masked sequences, and models that are saved and loaded."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import rankers

EXAMPLES = "customer_id string, epoch int, input_ids array<long>, labels array<long>"


def _scores(model, rows):
    return sorted((r.customer_id, r.article_id, r.pred_score) for r in model.score(rows, "m").collect())


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([("a", k, float(k % 7), float(k % 3)) for k in range(40)], "customer_id string, article_id long, x double, y double")


def test_boosting_stops_when_patience_ends(spark, rows):
    """Made-up labels that two features explain, with every ninth one wrong."""
    flip = F.when(F.col("article_id") % 9 == 0, 1).otherwise(0)
    many = spark.range(2000).select(F.col("id").cast("string").alias("customer_id"), F.col("id").alias("article_id"), (F.col("id") % 13).cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    many = many.withColumn("label", ((F.col("x") + F.col("y") > 9).cast("int").bitwiseXOR(flip)).cast("int")).withColumn("is_val", F.col("article_id") % 5 == 0)
    data = rankers.RerankerData(None, ["x", "y"], many, many, many, many)
    preset = rankers.GBTPreset("quick", 2, 0.5, 1.0, 1.0, 1)
    model = rankers.fit_gbt(data, preset, patience=10)
    longer = rankers.fit_gbt(data, preset, rounds=len(model) + 10)
    losses = longer.losses(many.where("is_val"))
    assert len(model) > 1 and losses.argmin() + 1 == len(model) and losses[-1] < losses[0]


def test_loaded_towers_score_alike(spark, rows, tmp_path):
    towers = {"user": ["y"], "item": ["x"]}
    unit = {t: np.ones(1) for t in towers}
    model = rankers.TowerModel(rankers.init_towers({"user": 1, "item": 1}), towers, unit, unit)
    model.save(spark, f"{tmp_path}/model")
    assert _scores(rankers.TowerModel.load(spark, f"{tmp_path}/model"), rows) == _scores(model, rows)


def test_lambda_gradients_by_hand(spark):
    """Two articles with equal scores, the wrong one first: half the pair's NDCG change."""
    import pandas as pd

    group = pd.DataFrame({"customer_id": ["a", "a"], "article_id": [1, 2], "score": [0.0, 0.0], "label": [0, 1]})
    found = rankers._lambda_kernel("lambdarank", 0)(group)
    change = 1 - 1 / np.log2(3)
    assert np.allclose(found["g"], [change / 2, -change / 2]) and np.allclose(found["h"], [change / 4] * 2)


def test_reranker_splits_follow_the_hash_order(spark):
    import hashlib

    from shelfwise.operators.training import reranker_splits

    users = [(f"c{i}", k, "validation" if i % 3 else "training_only") for i in range(101) for k in range(i % 2 + 1)]
    labeled = spark.createDataFrame(users, "customer_id string, article_id long, user_type string")
    got = {r.customer_id: r.split for r in reranker_splits(labeled).collect()}
    want = {}
    for kind, tests in (("validation", 3), ("training_only", 0)):
        order = sorted({c for c, _, t in users if t == kind}, key=lambda c: hashlib.sha256(f"42:{c}".encode()).hexdigest())
        a = -(-tests * len(order) // 10)
        b = a + -(-3 * (len(order) - a) // 20)
        want |= {c: "test" if k < a else "early_stopping" if k < b else "train" for k, c in enumerate(order)}
    assert got == want
    assert reranker_splits(labeled.limit(0)).collect() == []
