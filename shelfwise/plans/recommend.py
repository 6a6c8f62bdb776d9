"""The minimum end-to-end recommendation job.

Twelve articles per customer from two signals: how recently the customer
bought an article (repurchase recall) and what sold best in the last two
training weeks (popularity recall). The two scores are added per pair and
each customer's twelve best pairs are kept. The job also writes the list as
a submission file and reports MAP@12 against the validation period.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.horizon import Horizon
from shelfwise.functions.ranking import score_order, top_k
from shelfwise.operators.candidates import item_popularity, popularity_candidates, repurchase_candidates
from shelfwise.plans.context import JobContext

log = logging.getLogger(__name__)


def top12_recommendations(train: DataFrame, h: Horizon, k: int = 12) -> DataFrame:
    """Each training customer's k best articles by repurchase + popularity score.

    Both strategies are already one row per pair, so the sum is a union and a
    single aggregate on the pair; the pair aggregate and the per-customer
    window share the shuffle on ``customer_id``.
    """
    rep = repurchase_candidates(train, h).select("customer_id", "article_id", F.col("repurchase_score").alias("s"))
    pop = popularity_candidates(train, item_popularity(train, h)).select(
        "customer_id", "article_id", F.col("popularity_score").alias("s")
    )
    summed = (
        rep.unionByName(pop)
        .repartition("customer_id")
        .groupBy("customer_id", "article_id")
        .agg(F.sum("s").alias("score"))
    )
    ranked = top_k(summed, "customer_id", [score_order("score"), F.col("article_id")], k)
    return ranked.select("customer_id", "article_id", F.col("rank").cast("int"), "score")


def run_top12_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lists, write the submission file and log MAP@12."""
    from shelfwise.operators.metrics import distinct_truth, map_at_k_lists, submission_strings
    from shelfwise.sources.stages import write_csv_report, write_stage

    ctx = JobContext(spark, data_dir)
    recs = write_stage(top12_recommendations(ctx.train, ctx.horizon), spark, "top12_recommendations")
    folder = write_csv_report(submission_strings(recs), spark, "top12_submission", one_file=False)
    score = map_at_k_lists(recs, distinct_truth(ctx.validation), k=12).first()
    log.info("submission written to %s; MAP@12 = %s", folder, score["map"] if score else None)
    return recs


def top12_for_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation lists alone, without writing files."""
    ctx = JobContext(spark, data_dir)
    return top12_recommendations(ctx.train, ctx.horizon)


TOP12_RECOMMENDATIONS_SQL = """
WITH horizon AS (SELECT max(t_dat) - 8 AS train_end FROM purchases),
train AS (SELECT p.* FROM purchases p, horizon h WHERE p.t_dat <= h.train_end),
anchor AS (SELECT max(t_dat) AS as_of FROM train),
last AS (SELECT customer_id, article_id, max(t_dat) AS last FROM train GROUP BY 1, 2),
rep AS (SELECT customer_id, article_id, s FROM (
  SELECT l.customer_id, l.article_id, exp(-0.05 * (a.as_of - l.last)) AS s,
         row_number() OVER (PARTITION BY l.customer_id ORDER BY l.last DESC, l.article_id) AS rn
  FROM last l, anchor a) WHERE rn <= 25),
agg AS (SELECT t.article_id, 0.7 * sum(exp(-0.1 * (a.as_of - t.t_dat))) + 0.3 * count(DISTINCT t.customer_id) AS r
        FROM train t, anchor a WHERE a.as_of - t.t_dat <= 14 GROUP BY 1),
top AS (SELECT article_id, r / (SELECT max(r) FROM agg) AS p,
               row_number() OVER (ORDER BY r DESC, article_id) AS rn FROM agg QUALIFY rn <= 25),
users AS (SELECT DISTINCT customer_id FROM train),
pop AS (SELECT u.customer_id, t.article_id, t.p * (1 - 0.01 * (t.rn - 1)) AS s FROM users u, top t),
total AS (SELECT customer_id, article_id, sum(s) AS score FROM (SELECT * FROM rep UNION ALL SELECT * FROM pop) GROUP BY 1, 2)
SELECT customer_id, article_id, CAST(rank AS INTEGER) AS rank, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, article_id) AS rank FROM total)
WHERE rank <= 12
"""
