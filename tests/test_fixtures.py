"""Small hand-built inputs with hand-derived answers.

Three customers buy four articles around 2020-09-10, the latest training
day; each also buys article 99 in the validation days, so all three are
validation buyers. The metric fixture ranks three customers' lists at k = 3.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfwise.functions.horizon import Horizon
from shelfwise.operators import candidates, metrics, similarity

D = dt.date


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        ("u1", D(2020, 9, 10), 1),
        ("u1", D(2020, 9, 10), 1),
        ("u1", D(2020, 9, 10), 2),
        ("u1", D(2020, 9, 5), 3),
        ("u2", D(2020, 9, 10), 1),
        ("u2", D(2020, 9, 10), 2),
        ("u2", D(2020, 8, 31), 4),
        ("u3", D(2020, 9, 5), 1),
        ("u1", D(2020, 9, 18), 99),
        ("u2", D(2020, 9, 18), 99),
        ("u3", D(2020, 9, 18), 99),
    ]
    return spark.createDataFrame(rows, "customer_id string, t_dat date, article_id long")


H = Horizon(max_date=D(2020, 9, 18), train_end=D(2020, 9, 10), as_of=D(2020, 9, 10))


def _map(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def _train(purchases):
    return purchases.where(H.is_train())


def test_repurchase(purchases):
    got = _map(candidates.repurchase_candidates(_train(purchases), H), ["customer_id", "article_id"], "repurchase_score")
    want = {("u1", 1): 1, ("u1", 2): 1, ("u1", 3): 0.778801, ("u2", 1): 1, ("u2", 2): 1, ("u2", 4): 0.606531, ("u3", 1): 0.778801}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-6)


def test_popularity(purchases):
    got = _map(candidates.item_popularity(_train(purchases), H), ["article_id"], "popularity_score")
    want = {(1,): 1.0, (2,): 0.584015, (3,): 0.211580, (4,): 0.162799}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-6)


def test_copurchase_counts_and_candidates(purchases):
    train = _train(purchases)
    counts = _map(candidates.copurchase_counts(train), ["article_id", "other_article_id"], "count")
    assert counts == {(1, 2): 3, (2, 1): 3, (1, 1): 2}
    cands = candidates.copurchase_candidates(candidates.recent_items(train), candidates.item_neighbors(candidates.copurchase_counts(train)))
    assert _map(cands, ["customer_id", "article_id"], "copurchase_score") == {("u3", 2): 1.0}


def test_user_neighbors_and_knn(purchases):
    nbrs = similarity.user_neighbors(purchases, H)
    got = _map(nbrs, ["customer_id", "neighbor_id"], "similarity")
    want = {("u1", "u2"): 2 / 3, ("u2", "u1"): 2 / 3, ("u1", "u3"): 1 / math.sqrt(3), ("u3", "u1"): 1 / math.sqrt(3),
            ("u2", "u3"): 1 / math.sqrt(3), ("u3", "u2"): 1 / math.sqrt(3)}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)
    knn = _map(similarity.userknn_candidates(nbrs, _train(purchases)).where("customer_id = 'u3'"), ["article_id"], "userknn_score")
    assert knn.keys() == {(2,), (3,), (4,)}
    assert math.isclose(knn[(2,)], 1.154701, abs_tol=1e-6)
    assert math.isclose(knn[(3,)], 0.577350, abs_tol=1e-6)
    assert math.isclose(knn[(4,)], 0.577350, abs_tol=1e-6)


def test_metric_definitions(spark):
    scores = spark.createDataFrame(
        [("m", "a", 1, 3.0), ("m", "a", 2, 2.0), ("m", "a", 3, 1.0),
         ("m", "b", 1, 3.0), ("m", "b", 2, 2.0), ("m", "b", 3, 1.0),
         ("m", "c", 1, 2.0), ("m", "c", 2, 1.0)],
        "model string, customer_id string, article_id long, pred_score double",
    )
    truth = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 8), ("a", 9), ("b", 7), ("c", 2)], "customer_id string, article_id long"
    )
    maps = _map(metrics.map_at_k(scores, truth, k=3), ["variant"], "map")
    want = {"standard": 0.351852, "capped_hit_users": 0.527778, "per_hit": 0.444444,
            "truth_hit_users": 0.458333, "per_hit_hit_users": 0.666667}
    for variant, v in want.items():
        assert math.isclose(maps[(variant,)], v, abs_tol=1e-6), variant
    assert math.isclose(metrics.precision_at_k(scores, truth, k=3).first()["precision"], 0.388889, abs_tol=1e-6)
    assert math.isclose(metrics.recall_at_k(scores, truth, k=3).first()["recall"], 0.5, abs_tol=1e-6)
    assert math.isclose(metrics.ndcg_at_k(scores, truth, k=3).first()["ndcg"], 0.444949, abs_tol=1e-6)


def test_empty_validation_period(spark):
    scores = spark.createDataFrame([("m", "a", 1, 1.0)], "model string, customer_id string, article_id long, pred_score double")
    truth = spark.createDataFrame([], "customer_id string, article_id long")
    maps = metrics.map_at_k(scores, truth).collect()
    assert all(r["map"] == 0.0 and r["n_users"] == 0 for r in maps)
