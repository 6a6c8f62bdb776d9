"""The merged candidates of six strategies, and what each strategy adds."""

from __future__ import annotations

import pytest

from shelfwise.operators import candidates, text

ROW = "customer_id string, article_id long, " + ", ".join(f"{c} double" for c in candidates.STRATEGY_SCORES) + ", n_strategies int"


def test_text_candidates_join_the_others(spark):
    merged = spark.createDataFrame([("a", 1, 0.5, 0.0, 0.0, 0.0, 1.0, 2), ("a", 2, 0.0, 0.0, 0.0, 0.0, 0.0, 0)], ROW)
    near = spark.createDataFrame([("a", 1, 0.9), ("b", 3, -0.1)], "customer_id string, article_id long, text_similarity_score double")
    got = {(r.customer_id, r.article_id): r for r in candidates.add_text_candidates(merged, near).collect()}
    assert {k: (r.text_similarity_score, r.n_strategies) for k, r in got.items()} == {("a", 1): (0.9, 3), ("a", 2): (0.0, 0), ("b", 3): (-0.1, 0)}
    assert got["a", 1].repurchase_score == 0.5 and None not in got["b", 3]


def test_contribution_equals_counting_pairs(spark, sf0001):
    names = [*candidates.STRATEGY_SCORES, "text_similarity_score"]
    found = {r.strategy: r for r in candidates.run_strategy_contribution(spark, sf0001).collect()}
    pool = {(r.customer_id, r.article_id): r for r in candidates.run_six_strategy_candidates(spark, sf0001).collect()}
    both = {(r.customer_id, r.article_id) for f in (candidates.run_merged_candidates, text.run_text_candidates) for r in f(spark, sf0001).collect()}
    assert set(pool) == both
    from shelfwise.plans.context import JobContext

    truth = {tuple(r) for r in JobContext(spark, sf0001).validation.select("customer_id", "article_id").collect()}
    assert list(sorted(found)) == ["category", "copurchase", "popularity", "repurchase", "text", "userknn"]
    for n in names:
        r = found[n.split("_")[0]]
        mine = {k for k, row in pool.items() if row[n] > 0}
        others = {k for k, row in pool.items() if any(row[m] > 0 for m in names if m != n)}
        assert (r.n_pairs, r.hits, r.only_hits) == (len(mine), len(mine & truth), len((mine - others) & truth))
        assert (r.recall, r.precision) == (pytest.approx(len(mine & truth) / len(truth)), pytest.approx(len(mine & truth) / len(mine)))


def test_strategies_without_proposals_have_a_row(spark):
    empty = spark.createDataFrame([], ROW.replace(", n_strategies int", ", text_similarity_score double, n_strategies int"))
    truth = spark.createDataFrame([], "customer_id string, article_id long")
    rows = candidates.strategy_contribution(empty, truth).collect()
    assert len(rows) == 6 and {tuple(r[1:]) for r in rows} == {(0, 0, 0, 0.0, 0.0)}


def test_fitted_text_features(spark, sf0001):
    from shelfwise.plans.context import JobContext

    rows = text.run_fitted_text_features(spark, sf0001).collect()
    assert len(rows) == JobContext(spark, sf0001).model_scores.select("customer_id", "article_id").distinct().count()
    assert len(rows[0]) == 19 and all(-1 <= r.user_item_text_similarity <= 1 and r.semantic_range >= 0 for r in rows)
    documents = {r.article_id: r.document for r in text.run_text_corpus(spark, sf0001).collect()}
    alike: dict = {}
    for r in rows:
        if r.article_id in documents:
            alike.setdefault((r.customer_id, documents[r.article_id]), set()).add(r.user_item_text_similarity)
    assert all(len(s) == 1 for s in alike.values()) and len({min(s) for s in alike.values()}) > 50


def test_variety_of_zero_and_repeated_vectors(spark):
    train = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 3), ("c", 3), ("d", 1), ("d", 3), ("e", 1)], "customer_id string, article_id long")
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.6, 0.8]), (3, [0.0, 0.0])], "article_id long, vector array<double>")
    got = {r.customer_id: (round(r.semantic_diversity, 9), round(r.semantic_range, 9)) for r in text.semantic_diversity(train, vectors, 2).collect()}
    assert got == {"a": (0, 0), "b": (0.4, 0), "c": (1, 0), "d": (1, 0), "e": (0, 0)}


def test_each_strategy_travels_as_one_list(spark):
    found = {n: spark.createDataFrame([("a", i, 0.5), ("a", 9, i - 1.0), (None, i, 0.1)], f"customer_id string, article_id long, {n} double") for i, n in enumerate(candidates.STRATEGY_SCORES)}
    merged = candidates.merge_candidates(found)
    got = {(r.customer_id, r.article_id): tuple(r)[2:] for r in merged.collect()}
    assert got["a", 9] == (-1.0, 0.0, 1.0, 2.0, 3.0, 3) and got["a", 2] == (0.0, 0.0, 0.5, 0.0, 0.0, 1) and len(got) == 11
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list") == len(found)


def test_candidates_are_merged_with_customers_as_numbers(spark, sf0001):
    from shelfwise.plans.context import JobContext

    ctx = JobContext(spark, sf0001)
    assert dict(candidates.numbered_candidates(ctx).dtypes)["customer_id"] == "bigint"
    assert dict(candidates.behavioural_candidates(ctx).dtypes)["customer_id"] == "string"
