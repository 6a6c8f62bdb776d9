"""Reranker features: per customer, per article and per candidate pair.

User and item features are one grouped aggregate each over training rows.
Pair features join small per-customer or per-article tables onto the
candidate pairs; per-customer windows (ranks, maxima) are computed over the
customer's whole candidate list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.horizon import Horizon
from shelfwise.functions.joins import attach_row
from shelfwise.operators.candidates import STRATEGY_SCORES, item_popularity
from shelfwise.plans.context import JobContext

ITEM_CODE_COLUMNS = [
    "product_type_no",
    "graphical_appearance_no",
    "colour_group_code",
    "perceived_colour_value_id",
    "department_no",
    "index_group_no",
    "section_no",
    "garment_group_no",
]


def _trend(age) -> F.Column:
    new = F.count_if(age <= 15)
    old = F.count_if((age > 15) & (age <= 30))
    return ((new - old) / (old + 1)).cast("double")


def user_features(train: DataFrame, articles: DataFrame, customers: DataFrame, h: Horizon) -> DataFrame:
    """Eighteen features per training customer (volume, prices, recency,
    last-week activity, diversity, trend, age and flags)."""
    age = h.age_days()
    price = F.col("price").cast("double")
    typed = train.join(articles.select("article_id", "product_type_no"), "article_id", "left")
    g = typed.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_purchases"),
        F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("std_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.datediff(F.lit(h.as_of), F.min("t_dat")).cast("int").alias("days_since_first_purchase"),
        F.datediff(F.lit(h.as_of), F.max("t_dat")).cast("int").alias("days_since_last_purchase"),
        F.count_if(age <= 7).cast("long").alias("n_purchases_last_week"),
        F.coalesce(F.avg(F.when(age <= 7, price)), F.lit(0.0)).alias("avg_price_last_week"),
        F.size(F.collect_set("article_id")).cast("long").alias("n_unique_articles"),
        F.size(F.collect_set("product_type_no")).cast("long").alias("n_unique_categories"),
        _trend(age).alias("purchase_trend"),
    )
    g = g.withColumn("purchase_frequency", F.col("n_purchases") / (F.col("days_since_first_purchase") + 1))
    g = g.withColumn("is_active_last_week", (F.col("n_purchases_last_week") > 0).cast("int"))
    g = g.withColumn("exploration_rate", F.col("n_unique_articles") / F.col("n_purchases"))
    demo = customers.select(
        "customer_id",
        F.col("age").cast("double").alias("_age"),
        F.col("fn").cast("double").alias("_fn"),
        F.col("active").cast("double").alias("_active"),
    )
    g = g.join(demo, "customer_id", "left")
    median_age = g.agg(F.median("_age").alias("_median_age"))
    g = attach_row(g, median_age)
    return g.select(
        "customer_id",
        "n_purchases",
        "avg_price",
        "std_price",
        "min_price",
        "max_price",
        "days_since_first_purchase",
        "days_since_last_purchase",
        "purchase_frequency",
        "n_purchases_last_week",
        "avg_price_last_week",
        "is_active_last_week",
        "n_unique_articles",
        "n_unique_categories",
        "exploration_rate",
        F.coalesce(F.col("_age"), F.col("_median_age")).alias("age"),
        F.coalesce(F.col("_fn"), F.lit(0.0)).alias("fn"),
        F.coalesce(F.col("_active"), F.lit(0.0)).alias("active"),
        "purchase_trend",
    )


def item_features(train: DataFrame, articles: DataFrame, h: Horizon, popularity: DataFrame | None = None) -> DataFrame:
    """Sales features per article with a training row, catalog codes and
    recent popularity (0 when the article did not sell recently)."""
    age = h.age_days()
    price = F.col("price").cast("double")
    g = train.groupBy("article_id").agg(
        F.countDistinct("customer_id").cast("long").alias("n_unique_buyers"),
        F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("std_price"),
        F.count(F.lit(1)).cast("long").alias("total_sales"),
        F.datediff(F.lit(h.as_of), F.min("t_dat")).cast("int").alias("days_since_first_sale"),
        F.datediff(F.lit(h.as_of), F.max("t_dat")).cast("int").alias("days_since_last_sale"),
        F.count_if(age <= 7).cast("long").alias("sales_last_week"),
        F.countDistinct(F.when(age <= 7, F.col("customer_id"))).cast("long").alias("buyers_last_week"),
        _trend(age).alias("sales_trend"),
    )
    g = g.withColumn("sales_frequency", F.col("total_sales") / (F.col("days_since_first_sale") + 1))
    pop = popularity if popularity is not None else item_popularity(train, h)
    g = g.join(articles.select("article_id", *ITEM_CODE_COLUMNS), "article_id", "left").join(
        pop.select("article_id", "popularity_score"), "article_id", "left"
    )
    return g.select(
        "article_id",
        "n_unique_buyers",
        "avg_price",
        "std_price",
        "total_sales",
        "days_since_first_sale",
        "days_since_last_sale",
        "sales_frequency",
        "sales_last_week",
        "buyers_last_week",
        "sales_trend",
        *[F.col(c).cast("int") for c in ITEM_CODE_COLUMNS],
        F.coalesce(F.col("popularity_score"), F.lit(0.0)).alias("popularity_score"),
    )


def purchase_history(train: DataFrame) -> DataFrame:
    """Distinct articles (ascending) and all purchases newest first per customer."""
    days = F.datediff(F.col("t_dat"), F.lit("1970-01-01"))
    g = train.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("article_id")).alias("distinct_articles"),
        F.array_sort(F.collect_list(F.struct((-days).alias("k"), F.col("article_id")))).alias("_h"),
    )
    return g.select("customer_id", "distinct_articles", F.transform("_h", lambda s: s["article_id"]).alias("history"))


def candidate_pairs(model_scores: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, article_id)`` of a score export."""
    return model_scores.select("customer_id", "article_id").distinct()


def repeat_features(pairs: DataFrame, train: DataFrame, h: Horizon, cap: int = 365) -> DataFrame:
    """Whether, how far back in the history and how many days ago the
    customer last bought the candidate article (``cap`` when never)."""
    last = train.groupBy("customer_id", "article_id").agg(F.max("t_dat").alias("_last"))
    per_day = train.groupBy("customer_id", "t_dat").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy("customer_id").orderBy(F.col("t_dat").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        "customer_id", F.col("t_dat").alias("_last"), F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later")
    )
    pos = last.join(per_day, ["customer_id", "_last"])
    out = pairs.join(pos, ["customer_id", "article_id"], "left")
    bought = F.col("_last").isNotNull()
    return out.select(
        "customer_id",
        "article_id",
        bought.cast("int").alias("has_purchased_item"),
        F.when(bought, F.least(F.col("_later"), F.lit(cap))).otherwise(cap).cast("int").alias("item_purchase_position"),
        F.when(bought, F.least(F.datediff(F.lit(h.as_of), F.col("_last")), F.lit(cap)))
        .otherwise(cap)
        .cast("int")
        .alias("days_since_item_purchase"),
    )


def category_match(pairs: DataFrame, train: DataFrame, articles: DataFrame) -> DataFrame:
    """1 when the candidate's product type is the customer's most bought one."""
    from shelfwise.operators.candidates import user_top_categories

    top = user_top_categories(train, articles, n=1).select("customer_id", F.col("product_type_no").alias("_top"))
    types = articles.select("article_id", "product_type_no")
    out = pairs.join(types, "article_id", "left").join(top, "customer_id", "left")
    match = F.coalesce((F.col("product_type_no") == F.col("_top")).cast("int"), F.lit(0))
    return out.select("customer_id", "article_id", match.alias("category_match"))


def price_affinity(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Candidate's average price against the customer's usual price."""
    priced = train.where(F.col("price").isNotNull()).withColumn("_p", F.col("price").cast("double"))
    items = priced.groupBy("article_id").agg(F.avg("_p").alias("_item_avg"))
    users = priced.groupBy("customer_id").agg(F.avg("_p").alias("_user_avg"), F.stddev_samp("_p").alias("_user_std"))
    out = pairs.join(items, "article_id", "left").join(users, "customer_id", "left")
    ratio = (F.col("_item_avg") - F.col("_user_avg")) / (F.col("_user_std") + 0.01)
    return out.select(
        "customer_id",
        "article_id",
        F.coalesce(ratio, F.lit(0.0)).alias("price_vs_user_avg"),
        F.coalesce((F.col("_item_avg") < F.col("_user_avg")).cast("int"), F.lit(0)).alias("is_cheaper_than_usual"),
    )


def copurchase_features(candidates: DataFrame) -> DataFrame:
    best = F.max("copurchase_score").over(Window.partitionBy("customer_id"))
    return candidates.select(
        "customer_id",
        "article_id",
        (F.col("copurchase_score") / (best + 0.001)).alias("copurchase_score_normalized"),
        (F.col("copurchase_score") > 0).cast("int").alias("has_copurchase_signal"),
    )


def rank_features(candidates: DataFrame, scores: list[str] = STRATEGY_SCORES) -> DataFrame:
    """Dense rank (descending) of every strategy score within the customer.

    Scores are compared after rounding to nine places, so sums that are
    equal up to floating-point order share a rank.
    """
    cols = [
        F.dense_rank().over(Window.partitionBy("customer_id").orderBy(F.round(s, 9).desc())).cast("int").alias(f"{s}_rank")
        for s in scores
    ]
    overall = F.dense_rank().over(Window.partitionBy("customer_id").orderBy(F.col("n_strategies").desc()))
    return candidates.select("customer_id", "article_id", *cols, overall.cast("int").alias("overall_rank"))


# --------------------------------------------------------------------------
# Jobs over a data folder


def run_user_features(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return user_features(ctx.train, ctx.articles, ctx.customers, ctx.horizon)


def run_item_features(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return item_features(ctx.train, ctx.articles, ctx.horizon)


def run_purchase_history(spark, data_dir: str) -> DataFrame:
    return purchase_history(JobContext(spark, data_dir).train)


def run_repeat_features(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return repeat_features(candidate_pairs(ctx.model_scores), ctx.train, ctx.horizon)


def run_category_match(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return category_match(candidate_pairs(ctx.model_scores), ctx.train, ctx.articles)


def run_price_affinity(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return price_affinity(candidate_pairs(ctx.model_scores), ctx.train)


def run_copurchase_features(spark, data_dir: str) -> DataFrame:
    from shelfwise.operators.candidates import numbered_candidates

    ctx = JobContext(spark, data_dir)
    return ctx.named_customers(copurchase_features(numbered_candidates(ctx)))


def run_rank_features(spark, data_dir: str) -> DataFrame:
    from shelfwise.operators.candidates import numbered_candidates

    ctx = JobContext(spark, data_dir)
    return ctx.named_customers(rank_features(numbered_candidates(ctx)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

_TRAIN = """
WITH horizon AS (SELECT max(t_dat) - 8 AS train_end FROM purchases),
train AS (SELECT p.* FROM purchases p, horizon h WHERE p.t_dat <= h.train_end),
anchor AS (SELECT max(t_dat) AS as_of FROM train),
pairs AS (SELECT DISTINCT customer_id, article_id FROM model_scores)
"""

USER_FEATURES_SQL = _TRAIN + """,
t AS (SELECT t.*, a.product_type_no, n.as_of - t.t_dat AS age_d FROM train t
      LEFT JOIN articles a USING (article_id), anchor n),
g AS (SELECT customer_id, count(*) AS n_purchases, avg(price::DOUBLE) AS avg_price, stddev_samp(price::DOUBLE) AS std_price,
             min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price,
             CAST(min(age_d) AS INTEGER) AS days_since_last_purchase, CAST(max(age_d) AS INTEGER) AS days_since_first_purchase,
             count(*) FILTER (WHERE age_d <= 7) AS n_purchases_last_week,
             coalesce(avg(price::DOUBLE) FILTER (WHERE age_d <= 7), 0) AS avg_price_last_week,
             count(DISTINCT article_id) AS n_unique_articles, count(DISTINCT product_type_no) AS n_unique_categories,
             (count(*) FILTER (WHERE age_d <= 15) - count(*) FILTER (WHERE age_d > 15 AND age_d <= 30))
               / (count(*) FILTER (WHERE age_d > 15 AND age_d <= 30) + 1) AS purchase_trend
      FROM t GROUP BY 1),
j AS (SELECT g.*, c.age::DOUBLE AS a, c.fn::DOUBLE AS f, c.active::DOUBLE AS ac FROM g LEFT JOIN customers c USING (customer_id))
SELECT customer_id, n_purchases, avg_price, std_price, min_price, max_price, days_since_first_purchase,
       days_since_last_purchase, n_purchases / (days_since_first_purchase + 1) AS purchase_frequency,
       n_purchases_last_week, avg_price_last_week, CAST(n_purchases_last_week > 0 AS INTEGER) AS is_active_last_week,
       n_unique_articles, n_unique_categories, n_unique_articles / n_purchases AS exploration_rate,
       coalesce(a, (SELECT median(a) FROM j)) AS age, coalesce(f, 0) AS fn, coalesce(ac, 0) AS active, purchase_trend
FROM j
"""

ITEM_FEATURES_SQL = _TRAIN + """,
t AS (SELECT t.*, n.as_of - t.t_dat AS age_d FROM train t, anchor n),
g AS (SELECT article_id, count(DISTINCT customer_id) AS n_unique_buyers, avg(price::DOUBLE) AS avg_price,
             stddev_samp(price::DOUBLE) AS std_price, count(*) AS total_sales,
             CAST(max(age_d) AS INTEGER) AS days_since_first_sale, CAST(min(age_d) AS INTEGER) AS days_since_last_sale,
             count(*) FILTER (WHERE age_d <= 7) AS sales_last_week,
             count(DISTINCT customer_id) FILTER (WHERE age_d <= 7) AS buyers_last_week,
             (count(*) FILTER (WHERE age_d <= 15) - count(*) FILTER (WHERE age_d > 15 AND age_d <= 30))
               / (count(*) FILTER (WHERE age_d > 15 AND age_d <= 30) + 1) AS sales_trend,
             0.7 * sum(exp(-0.1 * age_d)) FILTER (WHERE age_d <= 14)
               + 0.3 * count(DISTINCT customer_id) FILTER (WHERE age_d <= 14) AS raw
      FROM t GROUP BY 1)
SELECT g.article_id, n_unique_buyers, avg_price, std_price, total_sales, days_since_first_sale, days_since_last_sale,
       total_sales / (days_since_first_sale + 1) AS sales_frequency, sales_last_week, buyers_last_week, sales_trend,
       a.product_type_no, a.graphical_appearance_no, a.colour_group_code, a.perceived_colour_value_id, a.department_no,
       a.index_group_no, a.section_no, a.garment_group_no,
       coalesce(raw / (SELECT max(raw) FROM g), 0) AS popularity_score
FROM g LEFT JOIN articles a USING (article_id)
"""

PURCHASE_HISTORY_SQL = _TRAIN + """
SELECT customer_id, list_sort(list(DISTINCT article_id)) AS distinct_articles,
       list(article_id ORDER BY t_dat DESC, article_id) AS history
FROM train GROUP BY 1
"""

REPEAT_FEATURES_SQL = _TRAIN + """,
last AS (SELECT customer_id, article_id, max(t_dat) AS l FROM train GROUP BY 1, 2),
pos AS (SELECT l.customer_id, l.article_id, l.l,
               (SELECT count(*) FROM train t WHERE t.customer_id = l.customer_id AND t.t_dat > l.l) AS later
        FROM last l)
SELECT p.customer_id, p.article_id, CAST(pos.l IS NOT NULL AS INTEGER) AS has_purchased_item,
       CAST(CASE WHEN pos.l IS NULL THEN 365 ELSE least(pos.later, 365) END AS INTEGER) AS item_purchase_position,
       CAST(CASE WHEN pos.l IS NULL THEN 365 ELSE least(n.as_of - pos.l, 365) END AS INTEGER) AS days_since_item_purchase
FROM pairs p LEFT JOIN pos USING (customer_id, article_id), anchor n
"""

CATEGORY_MATCH_SQL = _TRAIN + """,
c AS (SELECT t.customer_id, a.product_type_no, count(*) AS n FROM train t JOIN articles a USING (article_id) GROUP BY 1, 2),
top AS (SELECT customer_id, product_type_no AS top FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_type_no) AS rn FROM c) WHERE rn = 1)
SELECT p.customer_id, p.article_id, CAST(coalesce(a.product_type_no = top.top, false) AS INTEGER) AS category_match
FROM pairs p LEFT JOIN articles a USING (article_id) LEFT JOIN top USING (customer_id)
"""

PRICE_AFFINITY_SQL = _TRAIN + """,
pr AS (SELECT customer_id, article_id, price::DOUBLE AS p FROM train WHERE price IS NOT NULL),
i AS (SELECT article_id, avg(p) AS ia FROM pr GROUP BY 1),
u AS (SELECT customer_id, avg(p) AS ua, stddev_samp(p) AS us FROM pr GROUP BY 1)
SELECT p.customer_id, p.article_id, coalesce((ia - ua) / (us + 0.01), 0) AS price_vs_user_avg,
       CAST(coalesce(ia < ua, false) AS INTEGER) AS is_cheaper_than_usual
FROM pairs p LEFT JOIN i USING (article_id) LEFT JOIN u USING (customer_id)
"""


def _merged() -> str:
    from shelfwise.operators.candidates import MERGED_CANDIDATES_SQL

    return MERGED_CANDIDATES_SQL


COPURCHASE_FEATURES_SQL = """
WITH m AS (""" + _merged() + """)
SELECT customer_id, article_id,
       copurchase_score / (max(copurchase_score) OVER (PARTITION BY customer_id) + 0.001) AS copurchase_score_normalized,
       CAST(copurchase_score > 0 AS INTEGER) AS has_copurchase_signal
FROM m
"""

RANK_FEATURES_SQL = """
WITH m AS (""" + _merged() + """)
SELECT customer_id, article_id,
""" + ",\n".join(
    f"CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY round({c}, 9) DESC) AS INTEGER) AS {c}_rank"
    for c in ["repurchase_score", "popularity_score", "copurchase_score", "userknn_score", "category_score"]
) + """,
CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY n_strategies DESC) AS INTEGER) AS overall_rank
FROM m
"""
