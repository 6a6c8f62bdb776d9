"""Replay the twelve-article recommendations at several past dates.

One aggregate over the purchase log finds, for each customer and article, the last
purchase that each date's training may see and whether a purchase followed in the
days after it. All dates then share the joins and top-k steps, with the fold as a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.horizon import Horizon
from shelfwise.functions.ranking import score_order, top_k
from shelfwise.functions.workspace import cut_lineage
from shelfwise.operators.candidates import time_decay
from shelfwise.plans.context import JobContext

USER = ["fold", "customer_id"]
PAIR = [*USER, "article_id"]


def _seen_pairs(purchases: DataFrame, ends: list[dt.date], days: int) -> DataFrame:
    """For each fold and pair: the last training purchase, and whether one followed
    in the ``days`` up to the fold's end."""
    t = F.col("t_dat")
    bounds = [(F.lit(end - dt.timedelta(days=days)), F.lit(end)) for end in ends]
    aggs = [F.max(F.when(t <= a, t)).alias(f"last{f}") for f, (a, _) in enumerate(bounds)]
    aggs += [F.coalesce(F.max((t > a) & (t <= b)), F.lit(False)).alias(f"after{f}") for f, (a, b) in enumerate(bounds)]
    folds = [F.struct(F.lit(f).alias("fold"), F.col(f"last{f}").alias("last"), F.col(f"after{f}").alias("bought")) for f in range(len(ends))]
    pairs = purchases.groupBy("customer_id", "article_id").agg(*aggs)
    return pairs.select("customer_id", "article_id", F.inline(F.array(*folds))).where("last IS NOT NULL OR bought")


def _popular(purchases: DataFrame, as_of: dict[int, dt.date], k: int, days: int = 14) -> DataFrame:
    """Each fold's k most popular recent articles with their score by rank."""
    folds = F.array(*(F.struct(F.lit(f).alias("fold"), F.lit(day).alias("as_of")) for f, day in as_of.items()))
    age = F.datediff("as_of", "t_dat")
    recent = purchases.where(F.col("t_dat") >= min(as_of.values()) - dt.timedelta(days=days)).select("*", F.inline(folds)).where(age.between(0, days))
    raw = F.lit(0.7) * F.sum(time_decay(age, 0.1)) + F.lit(0.3) * F.countDistinct("customer_id")
    sold = recent.groupBy("fold", "article_id").agg(raw.alias("raw"))
    best = sold.groupBy("fold").agg(F.max("raw").alias("best"))
    scored = sold.join(F.broadcast(best), "fold").select("fold", "article_id", (F.col("raw") / F.col("best")).alias("p"))  # one row a fold
    top = top_k(scored, "fold", [score_order("p"), F.col("article_id")], k)
    return top.select("fold", "article_id", (F.col("p") * (F.lit(1.0) - F.lit(0.01) * (F.col("rank") - 1))).alias("s"))


def rolling_backtest(purchases: DataFrame, h: Horizon, folds: int = 5, step: int = 7, k: int = 12, recall: int = 25) -> DataFrame:
    """Accuracy of the recommendations at ``folds`` dates, ``step`` days apart.

    Fold f ends f steps before the latest day, trains on what the recommendations would
    have seen then, and is judged by the purchases between. Returns one row per fold:
    train_end, customers with a list and with later purchases, MAP and recall at k.
    """
    days = (h.max_date - h.train_end).days
    ends = [h.max_date - dt.timedelta(days=step * f) for f in range(folds)]
    pairs = cut_lineage(_seen_pairs(purchases.where(F.col("t_dat") <= h.max_date), ends, days))
    trained = pairs.where("last IS NOT NULL")
    as_of = {r.fold: r.day for r in trained.groupBy("fold").agg(F.max("last").alias("day")).collect()}  # one row a fold
    truth = pairs.where("bought").select(*PAIR, F.lit(1).alias("hit"))
    if as_of:
        day = F.element_at(F.create_map(*(F.lit(x) for item in as_of.items() for x in item)), F.col("fold"))
        own = top_k(trained, USER, [F.col("last").desc(), F.col("article_id")], recall)
        own = own.select(*PAIR, time_decay(F.datediff(day, "last"), 0.05).alias("s"))
        popular = trained.select(*USER).distinct().join(F.broadcast(_popular(purchases, as_of, recall)), "fold").select(*PAIR, "s")  # recall rows a fold
        scores = own.union(popular).groupBy(*PAIR).agg(F.sum("s").alias("score"))
        lists = top_k(scores, USER, [score_order("score"), F.col("article_id")], k)
    else:
        lists = trained.select(*PAIR, F.lit(0.0).alias("score"), F.lit(0).alias("rank"))

    so_far = Window.partitionBy(*USER).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    marked = lists.join(truth, PAIR, "left").withColumn("hits", F.sum("hit").over(so_far))
    found = marked.groupBy(*USER).agg(F.count("hit").alias("hits"), F.sum(F.when(F.col("hit") == 1, F.col("hits") / F.col("rank"))).alias("gain"))
    sizes = truth.groupBy(*USER).agg(F.count("*").alias("wanted"))
    users = sizes.join(found.withColumn("listed", F.lit(1)), USER, "full")
    judged = lambda value: F.coalesce(F.avg(F.when(F.col("wanted").isNotNull(), F.coalesce(value, F.lit(0.0)))), F.lit(0.0))
    by_fold = users.groupBy("fold").agg(
        F.count("listed").alias("n_customers"),
        F.count("wanted").alias("n_truth_customers"),
        judged(F.col("gain") / F.least("wanted", F.lit(k))).alias("map_at_12"),
        judged(F.col("hits") / F.col("wanted")).alias("recall_at_12"),
    )
    plan = purchases.sparkSession.createDataFrame([(f, end - dt.timedelta(days=days)) for f, end in enumerate(ends)], "fold int, train_end date")
    return plan.join(by_fold, "fold", "left").fillna(0)


def run_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five weekly dates back from the latest purchase."""
    ctx = JobContext(spark, data_dir)
    return rolling_backtest(ctx.purchases, ctx.horizon)
