"""The hidden-item ranks and the rolling backtest against direct computations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.horizon import horizon
from shelfwise.operators.metrics import distinct_truth, map_at_k_lists
from shelfwise.plans import backtest
from shelfwise.plans.context import JobContext
from shelfwise.plans.recommend import top12_recommendations


def test_each_fold_equals_the_job_at_that_date(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        purchases = JobContext(spark, folder).purchases
        got = {r.fold: r for r in backtest.run_rolling_backtest(spark, folder).collect()}
        last = horizon(purchases).max_date
        assert sorted(got) == [0, 1, 2, 3, 4]
        for fold in (0, 3):
            end = last - dt.timedelta(days=7 * fold)
            seen = purchases.where(F.col("t_dat") <= end)
            # The fold ends on its own date even if nobody bought anything that day.
            h = horizon(seen.unionByName(purchases.limit(1).withColumn("t_dat", F.lit(end))))
            train, truth = seen.where(h.is_train()), distinct_truth(seen.where(h.is_validation()))
            lists = top12_recommendations(train, h).cache()
            score = map_at_k_lists(lists, truth).first()
            hits = lists.join(truth, ["customer_id", "article_id"]).groupBy("customer_id").count()
            share = truth.groupBy("customer_id").agg(F.count("*").alias("n")).join(hits, "customer_id", "left").agg(F.avg(F.coalesce(F.col("count") / F.col("n"), F.lit(0.0)))).first()[0]
            r = got[fold]
            assert (r.train_end, r.n_customers, r.n_truth_customers) == (h.train_end, lists.select("customer_id").distinct().count(), score.n_users)
            assert (r.map_at_12, r.recall_at_12) == (pytest.approx(score.map), pytest.approx(share))


def test_later_rows_never_change_a_fold(spark, sf0001):
    purchases = JobContext(spark, sf0001).purchases
    h = horizon(purchases)
    keep = (F.col("t_dat") <= h.max_date - dt.timedelta(days=14)) | (F.col("t_dat") == h.max_date)
    full, cut = (backtest.rolling_backtest(p, h).where("fold >= 2").orderBy("fold").collect() for p in (purchases, purchases.where(keep)))
    assert str(full) == str(cut)


def test_a_short_log_has_empty_folds(spark):
    day = dt.date(2026, 3, 1)
    rows = spark.createDataFrame([(day, "a", 1), (day - dt.timedelta(days=10), "a", 1)], "t_dat date, customer_id string, article_id long")
    got = backtest.rolling_backtest(rows, horizon(rows)).orderBy("fold").collect()
    assert [(r.n_customers, r.n_truth_customers, r.map_at_12) for r in got] == [(1, 1, 1.0), (0, 1, 0.0), (0, 0, 0.0), (0, 0, 0.0), (0, 0, 0.0)]
