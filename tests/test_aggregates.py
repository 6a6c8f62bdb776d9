"""Aggregates that keep shuffles and memory small, and their results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.horizon import horizon
from shelfwise.operators import candidates, features, profile


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _log(spark):
    rows = [("a", dt.date(2024, 1, 1), 1), ("a", dt.date(2024, 1, 2), 1), ("a", dt.date(2024, 1, 3), 2), ("b", dt.date(2024, 1, 3), None), (None, dt.date(2024, 1, 3), 2), ("b", dt.date(2024, 1, 20), 2)]
    return spark.createDataFrame(rows, "customer_id string, t_dat date, article_id long").withColumn("price", F.lit(0.5).cast("float"))


def test_buyers_are_counted_in_growing_sketches(spark):
    found = profile.approx_distinct_buyers(_log(spark))
    got = {(r.article_id, r.week_start.day): (r.approx_buyers, r.n_rows) for r in found.collect()}
    assert got == {(1, 1): (1, 2), (2, 1): (1, 2), (None, 1): (1, 1), (2, 15): (1, 1)}
    assert "hll_sketch" in _plan(found)


def test_user_features_read_each_purchase_once(spark):
    log = _log(spark)
    h = horizon(log)
    articles = spark.createDataFrame([(1, 7), (2, 7)], "article_id long, product_type_no int")
    people = spark.createDataFrame([("a", 1.0, None, 30.0)], "customer_id string, fn float, active float, age float")
    found = features.user_features(log.where(h.is_train()), articles, people, h)
    assert {r.customer_id: (r.n_purchases, r.n_unique_articles, r.n_unique_categories) for r in found.collect()} == {"a": (3, 2, 1), "b": (1, 0, 0), None: (1, 1, 1)}
    assert "Expand" not in _plan(found)


def test_contribution_shuffles_one_list_per_customer(spark):
    scores = [*candidates.STRATEGY_SCORES, "text_similarity_score"]
    pool = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "customer_id string, article_id long").select("*", *(F.lit(float(n == "category_score")).alias(n) for n in scores))
    truth = spark.createDataFrame([("a", 2), ("b", 5), ("c", 1)], "customer_id string, article_id long")
    found = candidates.strategy_contribution(pool, truth)
    assert {r.strategy: (r.n_pairs, r.hits, r.only_hits) for r in found.collect() if r.n_pairs} == {"category": (3, 1, 1)}
    assert "collect_list" in _plan(found)


def test_pair_features_are_built_before_customers_are_named(spark, sf0001):
    for build in (features.run_copurchase_features, features.run_rank_features):
        plan = _plan(build(spark, sf0001))
        assert plan.index("customer_id_name") < plan.index("Window")


def test_feature_groups_read_stored_candidates(spark, sf0001, monkeypatch):
    from shelfwise.operators import assembly

    seen = []
    monkeypatch.setattr(assembly, "assemble_features", lambda ctx, pairs, cands, **_: seen.append(cands) or assembly.FeatureTable(pairs))
    assembly.run_feature_assembly(spark, sf0001)
    assert "Aggregate" not in _plan(seen[0]) and seen[0].count() > 0
