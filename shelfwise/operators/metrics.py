"""Ranking lists and ranking metrics.

Lists are long tables ``(model, customer_id, article_id, rank)`` with at
most k rows per model and customer. Every metric is one join of the lists to
the truth, a short running-sum window inside each (model, customer) list and
two levels of aggregation; nothing is collected per user on the driver.

Truth is the set of distinct articles a customer bought in the validation
period. The evaluated users of a metric are either the truth customers or
the customers with a list, as each metric states.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import attach_bounded
from shelfwise.functions.ranking import score_order, top_k
from shelfwise.plans.context import JobContext
from shelfwise.sources.stages import write_stage

log = logging.getLogger(__name__)

MAP_VARIANTS = ["standard", "capped_hit_users", "per_hit", "truth_hit_users", "per_hit_hit_users"]
LEADERBOARD_KS = [1, 3, 5, 10, 12]


def valid_scores(model_scores: DataFrame) -> DataFrame:
    """Scores that are neither null nor NaN; exported copies count once.

    Rows are dealt by customer, so that ranking them per customer needs no other shuffle.
    """
    return (
        model_scores.where(F.col("pred_score").isNotNull() & ~F.isnan("pred_score"))
        .select("model", "customer_id", "article_id", "pred_score")
        .repartition("customer_id")
        .dropDuplicates(["model", "customer_id", "article_id"])
    )


def top_k_lists(scores: DataFrame, k: int = 12) -> DataFrame:
    """Each model's first k articles per customer by score (rounded to 9
    places, descending), then ``article_id``."""
    ranked = top_k(scores, ["model", "customer_id"], [score_order("pred_score"), F.col("article_id")], k)
    return ranked.select("model", "customer_id", "article_id", F.col("rank").cast("int"))


def distinct_truth(validation: DataFrame) -> DataFrame:
    """``(customer_id, article_id)``: distinct validation purchases."""
    return validation.select("customer_id", "article_id").distinct()


def _list_stats(lists: DataFrame, truth: DataFrame, group: list[str]) -> DataFrame:
    """Per list: length, hits, the AP numerator S and the DCG."""
    hit = lists.join(truth.withColumn("_hit", F.lit(1)), ["customer_id", "article_id"], "left").withColumn(
        "_hit", F.coalesce(F.col("_hit"), F.lit(0))
    )
    w = Window.partitionBy(*group, "customer_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    hit = hit.withColumn("_cum", F.sum("_hit").over(w))
    return hit.groupBy(*group, "customer_id").agg(
        F.count(F.lit(1)).alias("list_len"),
        F.sum("_hit").alias("hits"),
        F.sum(F.when(F.col("_hit") == 1, F.col("_cum") / F.col("rank")).otherwise(0.0)).alias("S"),
        F.sum(F.when(F.col("_hit") == 1, F.lit(1.0) / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias("dcg"),
    )


def _truth_users(truth: DataFrame, groups: DataFrame) -> DataFrame:
    """Every truth customer with its truth size, for every group row (model, k)."""
    sizes = truth.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_true"))
    return attach_bounded(sizes, groups)


def _ideal_dcg(m) -> F.Column:
    return F.when(
        m > 0,
        F.aggregate(F.sequence(F.lit(1), m), F.lit(0.0), lambda acc, r: acc + F.lit(1.0) / F.log2(r + 1)),
    ).otherwise(F.lit(0.0))


def per_user_metrics(lists: DataFrame, truth: DataFrame, group: list[str], groups: DataFrame, k) -> DataFrame:
    """Truth customers x groups with hits, S, n_true, list length and the AP / recall / NDCG terms."""
    return _user_terms(_list_stats(lists, truth, group), truth, group, groups, k)


def _user_terms(stats: DataFrame, truth: DataFrame, group: list[str], groups: DataFrame, k) -> DataFrame:
    users = _truth_users(truth, groups).join(stats, [*group, "customer_id"], "left")
    users = users.fillna({"list_len": 0, "hits": 0, "S": 0.0, "dcg": 0.0})
    kk = k if not isinstance(k, int) else F.lit(k)
    m = F.least(F.col("n_true"), F.col("list_len"))
    return users.select(
        *group,
        "customer_id",
        "n_true",
        "list_len",
        "hits",
        "S",
        (F.col("S") / F.least(F.col("n_true"), kk)).alias("ap_capped"),
        F.when(F.col("hits") > 0, F.col("S") / F.col("hits")).otherwise(0.0).alias("ap_per_hit"),
        (F.col("S") / F.col("n_true")).alias("ap_truth"),
        (F.col("hits") / F.col("n_true")).alias("recall"),
        F.when(_ideal_dcg(m) > 0, F.col("dcg") / _ideal_dcg(m)).otherwise(0.0).alias("ndcg"),
    )


def map_variants(per_user: DataFrame, group: list[str]) -> DataFrame:
    """The five MAP definitions, one row per group and variant."""
    hit = F.col("hits") > 0

    def mean_over(value, cond):
        return F.coalesce(F.avg(F.when(cond, value)), F.lit(0.0))

    agg = per_user.groupBy(*group).agg(
        mean_over(F.col("ap_capped"), F.lit(True)).alias("standard"),
        F.count(F.lit(1)).alias("n_standard"),
        mean_over(F.col("ap_capped"), hit).alias("capped_hit_users"),
        F.count_if(hit).alias("n_capped_hit_users"),
        mean_over(F.col("ap_per_hit"), F.lit(True)).alias("per_hit"),
        F.count(F.lit(1)).alias("n_per_hit"),
        mean_over(F.col("ap_truth"), hit).alias("truth_hit_users"),
        F.count_if(hit).alias("n_truth_hit_users"),
        mean_over(F.col("ap_per_hit"), hit).alias("per_hit_hit_users"),
        F.count_if(hit).alias("n_per_hit_hit_users"),
    )
    stack = ", ".join(f"'{v}', `{v}`, `n_{v}`" for v in MAP_VARIANTS)
    return agg.selectExpr(*group, f"stack({len(MAP_VARIANTS)}, {stack}) AS (variant, map, n_users)").select(
        *group, "variant", F.col("map").cast("double"), F.col("n_users").cast("long")
    )


def model_names(scores: DataFrame) -> DataFrame:
    """Distinct model names (a handful of rows)."""
    return scores.select("model").distinct()


def map_at_k(scores: DataFrame, truth: DataFrame, k: int = 12) -> DataFrame:
    """MAP@k of each model in the five definitions."""
    lists = top_k_lists(scores, k)
    per_user = per_user_metrics(lists, truth, ["model"], model_names(scores), k)
    return map_variants(per_user, ["model"])


def map_at_k_lists(lists: DataFrame, truth: DataFrame, k: int = 12, variant: str = "standard") -> DataFrame:
    """MAP@k of one ranked list table without a model column (one row)."""
    tagged = lists.withColumn("model", F.lit("list"))
    per_user = per_user_metrics(tagged, truth, ["model"], tagged.select("model").limit(1), k)
    return map_variants(per_user, ["model"]).where(F.col("variant") == variant).select("map", "n_users")


def precision_at_k(scores: DataFrame, truth: DataFrame, k: int = 12) -> DataFrame:
    """Hits over list length, averaged over every customer with a list."""
    stats = _list_stats(top_k_lists(scores, k), truth, ["model"])
    return stats.groupBy("model").agg(
        F.avg(F.col("hits") / F.col("list_len")).alias("precision"), F.count(F.lit(1)).cast("long").alias("n_users")
    )


def recall_at_k(scores: DataFrame, truth: DataFrame, k: int = 12) -> DataFrame:
    per_user = per_user_metrics(top_k_lists(scores, k), truth, ["model"], model_names(scores), k)
    return per_user.groupBy("model").agg(
        F.avg("recall").alias("recall"), F.count(F.lit(1)).cast("long").alias("n_users")
    )


def ndcg_at_k(scores: DataFrame, truth: DataFrame, k: int = 12) -> DataFrame:
    per_user = per_user_metrics(top_k_lists(scores, k), truth, ["model"], model_names(scores), k)
    return per_user.groupBy("model").agg(F.avg("ndcg").alias("ndcg"), F.count(F.lit(1)).cast("long").alias("n_users"))


def leaderboard(scores: DataFrame, truth: DataFrame, ks: tuple[int, ...] = tuple(LEADERBOARD_KS)) -> DataFrame:
    """MAP (standard), precision, recall and NDCG for every model and k.

    Lists are ranked once to the largest k; each k keeps its prefix. The
    position orders models by MAP at the largest k.
    """
    kmax = max(ks)
    spark = scores.sparkSession
    lists = top_k_lists(scores, kmax)
    k_df = spark.createDataFrame([(int(k),) for k in ks], "k int")
    lists_k = attach_bounded(lists, k_df).where(F.col("rank") <= F.col("k"))
    groups = attach_bounded(model_names(scores), k_df)
    # Two averages read the lists' hits.
    stats = write_stage(_list_stats(lists_k, truth, ["model", "k"]), spark, "list_stats")
    per_user = _user_terms(stats, truth, ["model", "k"], groups, F.col("k"))
    truth_side = per_user.groupBy("model", "k").agg(
        F.coalesce(F.avg("ap_capped"), F.lit(0.0)).alias("map"),
        F.avg("recall").alias("recall"),
        F.avg("ndcg").alias("ndcg"),
    )
    prec = stats.groupBy("model", "k").agg(F.avg(F.col("hits") / F.col("list_len")).alias("precision"))
    board = groups.join(truth_side, ["model", "k"], "left").join(prec, ["model", "k"], "left")
    board = board.fillna({"map": 0.0, "recall": 0.0, "ndcg": 0.0, "precision": 0.0})
    # One row per model and k: a handful of rows.
    at_max = board.where(F.col("k") == kmax).select(
        "model", F.row_number().over(Window.orderBy(F.round("map", 12).desc(), F.col("model"))).alias("position")
    )
    return board.join(at_max, "model").select(
        "model",
        F.col("k").cast("int"),
        F.col("map").cast("double"),
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("ndcg").cast("double"),
        F.col("position").cast("int"),
    )


def leaderboard_gain(board: DataFrame, k: int = 12) -> DataFrame:
    """Best and worst MAP@k and the gain of the best over the worst (one row)."""
    at = board.where(F.col("k") == k)
    return at.agg(
        F.max("map").alias("best_map"),
        F.min("map").alias("worst_map"),
        (F.max("map") - F.min("map")).alias("gain"),
        F.try_divide(F.max("map") - F.min("map"), F.min("map")).alias("gain_ratio"),
    )


PROBABILITY_MODELS = ["gbt_standard", "gbt_deep", "two_tower"]


def _clamped_log(x) -> F.Column:
    return F.when(x > 0, F.greatest(F.log(x), F.lit(-100.0))).otherwise(F.lit(-100.0))


def weighted_log_loss(scores: DataFrame, truth: DataFrame, models: list[str] = PROBABILITY_MODELS) -> DataFrame:
    """Class-weighted cross-entropy per probability model.

    ``pos_weight = 0.9 * neg / pos`` (``0.9 * 1.5`` without positives); each
    log is floored at -100.
    """
    rows = scores.where(F.col("model").isin(models)).join(
        truth.withColumn("y", F.lit(1)), ["customer_id", "article_id"], "left"
    ).withColumn("y", F.coalesce(F.col("y"), F.lit(0)))
    p = F.col("pred_score")
    rows = rows.withColumn(
        "_ce", -(F.col("y") * _clamped_log(p) + (1 - F.col("y")) * _clamped_log(F.lit(1.0) - p))
    )
    per = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("y").alias("pos"),
        F.sum(F.col("_ce") * F.col("y")).alias("_pos_ce"),
        F.sum(F.col("_ce") * (1 - F.col("y"))).alias("_neg_ce"),
    )
    neg = F.col("n_rows") - F.col("pos")
    pos_weight = F.when(F.col("pos") > 0, F.lit(0.9) * neg / F.col("pos")).otherwise(F.lit(0.9 * 1.5))
    return per.select(
        "model",
        F.col("n_rows").cast("long"),
        pos_weight.alias("pos_weight"),
        ((pos_weight * F.col("_pos_ce") + F.col("_neg_ce")) / F.col("n_rows")).alias("loss"),
    )


def candidate_recall(candidates: DataFrame, truth: DataFrame, ks: tuple[int, ...] = (12, 50, 100)) -> DataFrame:
    """Recall of the pool's first k candidates per customer (by ``n_strategies``)."""
    spark = candidates.sparkSession
    ranked = top_k(candidates, "customer_id", [F.col("n_strategies").desc(), F.col("article_id")], max(ks))
    k_df = spark.createDataFrame([(int(k),) for k in ks], "k int")
    hits = (
        attach_bounded(ranked.select("customer_id", "article_id", "rank"), k_df)
        .where(F.col("rank") <= F.col("k"))
        .join(truth, ["customer_id", "article_id"])
        .groupBy("k", "customer_id")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    users = _truth_users(truth, k_df).join(hits, ["k", "customer_id"], "left")
    return users.groupBy("k").agg(
        F.avg(F.coalesce(F.col("hits"), F.lit(0)) / F.col("n_true")).alias("recall"),
        F.count(F.lit(1)).cast("long").alias("n_customers"),
    ).select(F.col("k").cast("int"), "recall", "n_customers")


def candidate_coverage(pool: DataFrame, truth: DataFrame) -> DataFrame:
    """Share of each truth customer's articles present in the pool (one row)."""
    pairs = pool.select("customer_id", "article_id").distinct().withColumn("_in", F.lit(1))
    per = (
        truth.join(pairs, ["customer_id", "article_id"], "left")
        .groupBy("customer_id")
        .agg((F.count("_in") / F.count(F.lit(1))).alias("coverage"))
    )
    return per.agg(
        F.count(F.lit(1)).cast("long").alias("n_customers"),
        F.avg("coverage").alias("mean_coverage"),
        F.count_if(F.col("coverage") == 1).cast("long").alias("full_customers"),
        F.count_if(F.col("coverage") < 0.5).cast("long").alias("under_half_customers"),
    ).withColumn("low_coverage", F.col("mean_coverage") < 0.8)


def submission_strings(lists: DataFrame) -> DataFrame:
    """``customer_id, prediction``: the article ids in rank order, space-separated."""
    return lists.groupBy("customer_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "article_id"))), lambda s: s["article_id"].cast("string")
            ),
            " ",
        ).alias("prediction")
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def _scores_and_truth(spark, data_dir):
    ctx = JobContext(spark, data_dir)
    return ctx, valid_scores(ctx.model_scores), distinct_truth(ctx.validation)


def run_top_k_lists(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return top_k_lists(valid_scores(ctx.model_scores))


def run_map_at_k(spark, data_dir: str) -> DataFrame:
    _, scores, truth = _scores_and_truth(spark, data_dir)
    return map_at_k(scores, truth)


def run_precision_at_k(spark, data_dir: str) -> DataFrame:
    _, scores, truth = _scores_and_truth(spark, data_dir)
    return precision_at_k(scores, truth)


def run_recall_at_k(spark, data_dir: str) -> DataFrame:
    _, scores, truth = _scores_and_truth(spark, data_dir)
    return recall_at_k(scores, truth)


def run_ndcg_at_k(spark, data_dir: str) -> DataFrame:
    _, scores, truth = _scores_and_truth(spark, data_dir)
    return ndcg_at_k(scores, truth)


def run_leaderboard(spark, data_dir: str) -> DataFrame:
    """Leaderboard, written as a CSV report, with the best-over-worst gain logged."""
    from shelfwise.sources.stages import write_csv_report

    _, scores, truth = _scores_and_truth(spark, data_dir)
    board = write_stage(leaderboard(scores, truth), spark, "leaderboard")
    write_csv_report(board.orderBy("position", "k"), spark, "leaderboard_report")
    gain = leaderboard_gain(board).first()
    log.info("MAP@12 gain of best over worst model: %s", gain.asDict() if gain else None)
    return board


def run_weighted_log_loss(spark, data_dir: str) -> DataFrame:
    _, scores, truth = _scores_and_truth(spark, data_dir)
    return weighted_log_loss(scores, truth)


def run_candidate_recall(spark, data_dir: str) -> DataFrame:
    from shelfwise.operators.candidates import behavioural_candidates

    ctx = JobContext(spark, data_dir)
    return candidate_recall(behavioural_candidates(ctx), distinct_truth(ctx.validation))


def run_candidate_coverage(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return candidate_coverage(ctx.model_scores, distinct_truth(ctx.validation))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

_LISTS_CTE = """
WITH valid AS (SELECT DISTINCT model, customer_id, article_id, pred_score FROM model_scores
               WHERE pred_score IS NOT NULL AND NOT isnan(pred_score)),
lists AS (SELECT * FROM (
  SELECT model, customer_id, article_id,
         row_number() OVER (PARTITION BY model, customer_id ORDER BY round(pred_score, 9) DESC, article_id) AS rank
  FROM valid) WHERE rank <= 12),
truth AS (SELECT DISTINCT customer_id, article_id FROM purchases
          WHERE t_dat > (SELECT max(t_dat) - 8 FROM purchases)),
ntrue AS (SELECT customer_id, count(*) AS n_true FROM truth GROUP BY 1),
models AS (SELECT DISTINCT model FROM model_scores),
hits AS (SELECT l.*, (t.article_id IS NOT NULL)::INT AS hit FROM lists l
         LEFT JOIN truth t USING (customer_id, article_id)),
cum AS (SELECT *, sum(hit) OVER (PARTITION BY model, customer_id ORDER BY rank) AS c FROM hits),
stats AS (SELECT model, customer_id, count(*) AS list_len, sum(hit) AS hits,
                 sum(CASE WHEN hit = 1 THEN c / rank ELSE 0 END) AS s,
                 sum(CASE WHEN hit = 1 THEN 1 / log2(rank + 1) ELSE 0 END) AS dcg
          FROM cum GROUP BY 1, 2),
users AS (SELECT m.model, n.customer_id, n.n_true, coalesce(s.list_len, 0) AS list_len,
                 coalesce(s.hits, 0) AS hits, coalesce(s.s, 0) AS s, coalesce(s.dcg, 0) AS dcg
          FROM models m CROSS JOIN ntrue n LEFT JOIN stats s ON s.model = m.model AND s.customer_id = n.customer_id)
"""

TOP_K_LISTS_SQL = _LISTS_CTE + """
SELECT model, customer_id, article_id, CAST(rank AS INTEGER) AS rank FROM lists
"""

MAP_AT_K_SQL = _LISTS_CTE + """
SELECT model, 'standard' AS variant, avg(s / least(n_true, 12)) AS map, count(*) AS n_users FROM users GROUP BY 1
UNION ALL
SELECT m.model, 'capped_hit_users', coalesce(avg(s / least(n_true, 12)), 0), count(u.model)
FROM models m LEFT JOIN users u ON u.model = m.model AND u.hits > 0 GROUP BY 1
UNION ALL
SELECT model, 'per_hit', avg(CASE WHEN hits > 0 THEN s / hits ELSE 0 END), count(*) FROM users GROUP BY 1
UNION ALL
SELECT m.model, 'truth_hit_users', coalesce(avg(s / n_true), 0), count(u.model)
FROM models m LEFT JOIN users u ON u.model = m.model AND u.hits > 0 GROUP BY 1
UNION ALL
SELECT m.model, 'per_hit_hit_users', coalesce(avg(s / hits), 0), count(u.model)
FROM models m LEFT JOIN users u ON u.model = m.model AND u.hits > 0 GROUP BY 1
"""

PRECISION_AT_K_SQL = _LISTS_CTE + """
SELECT model, avg(hits / list_len) AS precision, count(*) AS n_users FROM stats GROUP BY 1
"""

RECALL_AT_K_SQL = _LISTS_CTE + """
SELECT model, avg(hits / n_true) AS recall, count(*) AS n_users FROM users GROUP BY 1
"""

NDCG_AT_K_SQL = _LISTS_CTE + """,
ideal AS (SELECT *, (SELECT coalesce(sum(1 / log2(r + 1)), 0) FROM range(1, least(n_true, list_len) + 1) t(r)) AS idcg
          FROM users)
SELECT model, avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END) AS ndcg, count(*) AS n_users FROM ideal GROUP BY 1
"""

WEIGHTED_LOG_LOSS_SQL = """
WITH valid AS (SELECT DISTINCT model, customer_id, article_id, pred_score FROM model_scores
               WHERE pred_score IS NOT NULL AND NOT isnan(pred_score)
                 AND model IN ('gbt_standard', 'gbt_deep', 'two_tower')),
truth AS (SELECT DISTINCT customer_id, article_id FROM purchases
          WHERE t_dat > (SELECT max(t_dat) - 8 FROM purchases)),
r AS (SELECT v.model, (t.article_id IS NOT NULL)::INT AS y,
             -((t.article_id IS NOT NULL)::INT * (CASE WHEN pred_score > 0 THEN greatest(ln(pred_score), -100) ELSE -100 END)
               + (1 - (t.article_id IS NOT NULL)::INT) * (CASE WHEN 1 - pred_score > 0 THEN greatest(ln(1 - pred_score), -100) ELSE -100 END)) AS ce
      FROM valid v LEFT JOIN truth t USING (customer_id, article_id)),
m AS (SELECT model, count(*) AS n_rows, sum(y) AS pos, sum(ce * y) AS pce, sum(ce * (1 - y)) AS nce FROM r GROUP BY 1),
w AS (SELECT *, CASE WHEN pos > 0 THEN 0.9 * (n_rows - pos) / pos ELSE 0.9 * 1.5 END AS pos_weight FROM m)
SELECT model, n_rows, pos_weight, (pos_weight * pce + nce) / n_rows AS loss FROM w
"""

CANDIDATE_COVERAGE_SQL = """
WITH pool AS (SELECT DISTINCT customer_id, article_id FROM model_scores),
truth AS (SELECT DISTINCT customer_id, article_id FROM purchases
          WHERE t_dat > (SELECT max(t_dat) - 8 FROM purchases)),
per AS (SELECT t.customer_id, count(p.article_id) / count(*) AS coverage
        FROM truth t LEFT JOIN pool p USING (customer_id, article_id) GROUP BY 1)
SELECT count(*) AS n_customers, avg(coverage) AS mean_coverage,
       count(*) FILTER (WHERE coverage = 1) AS full_customers,
       count(*) FILTER (WHERE coverage < 0.5) AS under_half_customers,
       avg(coverage) < 0.8 AS low_coverage
FROM per
"""


def _merged() -> str:
    from shelfwise.operators.candidates import MERGED_CANDIDATES_SQL

    return MERGED_CANDIDATES_SQL


CANDIDATE_RECALL_SQL = """
WITH m AS (""" + _merged() + """),
r AS (SELECT customer_id, article_id,
             row_number() OVER (PARTITION BY customer_id ORDER BY n_strategies DESC, article_id) AS rn FROM m),
truth AS (SELECT DISTINCT customer_id, article_id FROM purchases
          WHERE t_dat > (SELECT max(t_dat) - 8 FROM purchases)),
n AS (SELECT customer_id, count(*) AS n_true FROM truth GROUP BY 1),
ks AS (SELECT * FROM (VALUES (12), (50), (100)) v(k)),
h AS (SELECT ks.k, t.customer_id, count(*) AS hits FROM ks, truth t
      JOIN r ON r.customer_id = t.customer_id AND r.article_id = t.article_id WHERE r.rn <= ks.k GROUP BY 1, 2)
SELECT CAST(ks.k AS INTEGER) AS k, avg(coalesce(h.hits, 0) / n.n_true) AS recall, count(*) AS n_customers
FROM ks, n LEFT JOIN h ON h.k = ks.k AND h.customer_id = n.customer_id GROUP BY 1
"""
