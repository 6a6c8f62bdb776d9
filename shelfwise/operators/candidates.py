"""Candidate generation: behavioural recall strategies and their merge.

Each strategy maps training purchases (rows on or before the horizon's
``train_end``) to ``(customer_id, article_id, <strategy>_score, rank)``, at
most k rows per customer. All of them are group-bys and joins on the pair,
the customer or the article, followed by a per-customer top-k window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.horizon import Horizon
from shelfwise.functions.joins import attach_bounded, attach_row
from shelfwise.functions.ranking import score_order, top_k, top_k_global
from shelfwise.functions.workspace import cut_lineage
from shelfwise.plans.context import JobContext

STRATEGY_SCORES = [
    "repurchase_score",
    "popularity_score",
    "copurchase_score",
    "userknn_score",
    "category_score",
]


def time_decay(days, rate: float):
    """``exp(-rate * days)``."""
    return F.exp(F.lit(-float(rate)) * days)


# --------------------------------------------------------------------------
# Repurchase


def repurchase_candidates(train: DataFrame, h: Horizon, k: int = 25, rate: float = 0.05) -> DataFrame:
    """A customer's own past articles, scored by the recency of the last purchase.

    Only recency counts: ``exp(-rate * days since the last purchase)``. The k
    most recent articles per customer are kept (ties by ``article_id``).
    """
    last = train.groupBy("customer_id", "article_id").agg(F.max("t_dat").alias("last"))
    ranked = top_k(last, "customer_id", [F.col("last").desc(), F.col("article_id")], k)
    return ranked.select(
        "customer_id",
        "article_id",
        time_decay(F.datediff(F.lit(h.as_of), F.col("last")), rate).alias("repurchase_score"),
        F.col("rank").cast("int"),
    )


# --------------------------------------------------------------------------
# Popularity


def item_popularity(train: DataFrame, h: Horizon, days: int = 14, rate: float = 0.1) -> DataFrame:
    """Recent popularity of each article sold in the last ``days`` training days.

    ``0.7 * sum(exp(-rate * age)) + 0.3 * distinct buyers``, divided by the
    largest such value so the best article scores 1.
    """
    recent = train.where(h.since(days))
    agg = recent.groupBy("article_id").agg(
        F.sum(time_decay(h.age_days(), rate)).alias("weighted_purchases"),
        F.countDistinct("customer_id").alias("unique_buyers"),
    )
    raw = F.lit(0.7) * F.col("weighted_purchases") + F.lit(0.3) * F.col("unique_buyers")
    agg = agg.withColumn("_raw", raw)
    best = agg.agg(F.max("_raw").alias("_max"))
    return attach_row(agg, best).select(
        "article_id",
        "weighted_purchases",
        F.col("unique_buyers").cast("long"),
        F.try_divide(F.col("_raw"), F.col("_max")).alias("popularity_score"),
    )


def popularity_top_list(popularity: DataFrame, k: int = 25) -> DataFrame:
    """The k most popular articles (ties by ``article_id``), ranks 1..k."""
    return top_k_global(
        popularity.select("article_id", "popularity_score"),
        [F.round("popularity_score", 9).desc(), F.col("article_id")],
        k,
    )


def popularity_candidates(train: DataFrame, popularity: DataFrame, k: int = 25) -> DataFrame:
    """Every training customer gets the global top-k list, bought items included.

    The score decays by 1% per rank: ``popularity_score * (1 - 0.01 * (rank - 1))``.
    """
    users = train.select("customer_id").distinct()
    top = popularity_top_list(popularity, k)
    return attach_bounded(users, top).select(
        "customer_id",
        "article_id",
        F.col("rank").cast("int"),
        (F.col("popularity_score") * (F.lit(1.0) - F.lit(0.01) * (F.col("rank") - 1))).alias(
            "popularity_score"
        ),
    )


# --------------------------------------------------------------------------
# Co-purchase


def basket_multiplicities(train: DataFrame) -> DataFrame:
    """Units of each article per basket (one customer on one day)."""
    return train.groupBy("customer_id", "t_dat", "article_id").agg(F.count(F.lit(1)).alias("m"))


def copurchase_counts(train: DataFrame) -> DataFrame:
    """Ordered pair counts within baskets.

    With multiplicities m per basket: ``sum(m_a * m_b)`` for a != b and
    ``sum(m_a * (m_a - 1))`` for an article with itself. Multiplicities are
    aggregated first, so the self-join on the basket key sees each distinct
    article of a basket once.
    """
    m = basket_multiplicities(train)
    a = m.select("customer_id", "t_dat", F.col("article_id"), F.col("m").alias("m_a"))
    b = m.select("customer_id", "t_dat", F.col("article_id").alias("other_article_id"), F.col("m").alias("m_b"))
    pairs = a.join(b, ["customer_id", "t_dat"])
    w = F.when(
        F.col("article_id") == F.col("other_article_id"), F.col("m_a") * (F.col("m_a") - 1)
    ).otherwise(F.col("m_a") * F.col("m_b"))
    return (
        pairs.groupBy("article_id", "other_article_id")
        .agg(F.sum(w).alias("count"))
        .where(F.col("count") > 0)
        .select("article_id", "other_article_id", F.col("count").cast("long"))
    )


def item_neighbors(counts: DataFrame, min_support: int = 3, k: int = 30) -> DataFrame:
    """Each article's k most co-purchased partners with ``count >= min_support``.

    ``score = count / the article's highest kept count``; a self-pair competes
    like any other partner.
    """
    kept = counts.where(F.col("count") >= min_support)
    ranked = top_k(kept, "article_id", [F.col("count").desc(), F.col("other_article_id")], k)
    best = F.max("count").over(Window.partitionBy("article_id"))
    return ranked.select(
        "article_id",
        "other_article_id",
        "count",
        F.col("rank").cast("int"),
        (F.col("count") / best).alias("score"),
    )


def recent_items(train: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's n most recently bought distinct articles."""
    last = train.groupBy("customer_id", "article_id").agg(F.max("t_dat").alias("last_date"))
    ranked = top_k(last, "customer_id", [F.col("last_date").desc(), F.col("article_id")], n)
    return ranked.select("customer_id", "article_id", "last_date", F.col("rank").cast("int"))


def copurchase_candidates(recent: DataFrame, neighbors: DataFrame, k: int = 15) -> DataFrame:
    """Sum neighbour scores over a customer's recent articles.

    The recent articles themselves are excluded; older purchases are not.
    The neighbour table holds at most 30 rows per article, so each article's
    neighbours travel to its buyers as one list, and all rows of a customer are
    summed where these lists arrive.
    """
    lists = neighbors.groupBy("article_id").agg(F.collect_list(F.struct(F.col("other_article_id").alias("article_id"), "score")).alias("_near"))
    own = F.array(F.struct("article_id", F.lit(None).cast("double").alias("score")))
    seeds = recent.select("customer_id", "article_id").join(lists, "article_id", "left")
    near = seeds.select("customer_id", F.when(F.col("_near").isNull(), own).otherwise(F.concat("_near", own)).alias("_near"))
    rows = near.repartition("customer_id").select("customer_id", F.inline("_near"))
    summed = rows.groupBy("customer_id", "article_id").agg(F.sum("score").alias("copurchase_score"), F.count_if(F.col("score").isNull()).alias("_own"))
    fresh = summed.where(F.col("_own") == 0)
    ranked = top_k(fresh, "customer_id", [score_order("copurchase_score"), F.col("article_id")], k)
    return ranked.select("customer_id", "article_id", "copurchase_score", F.col("rank").cast("int"))


# --------------------------------------------------------------------------
# Category


def user_top_categories(train: DataFrame, articles: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's n most bought ``product_type_no`` (ties by the code)."""
    typed = train.join(articles.select("article_id", "product_type_no"), "article_id")
    counts = typed.groupBy("customer_id", "product_type_no").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_k(counts, "customer_id", [F.col("n_rows").desc(), F.col("product_type_no")], n)
    return ranked.select("customer_id", "product_type_no", "n_rows", F.col("rank").cast("int"))


def category_top_items(train: DataFrame, articles: DataFrame, h: Horizon, days: int = 14, n: int = 10) -> DataFrame:
    """Best sellers of the last ``days`` training days within each product type."""
    recent = train.where(h.since(days)).join(articles.select("article_id", "product_type_no"), "article_id")
    counts = recent.groupBy("product_type_no", "article_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_k(counts, "product_type_no", [F.col("n_rows").desc(), F.col("article_id")], n)
    return ranked.select("product_type_no", "article_id", "n_rows", F.col("rank").cast("int"))


def category_candidates(user_categories: DataFrame, category_items: DataFrame, train: DataFrame) -> DataFrame:
    """Best sellers of a customer's top types, scored ``1 / rank`` in the type list.

    The rank is taken before bought articles are removed, so a customer can
    get fewer than 10 per type.
    """
    items = category_items.select(
        "product_type_no", "article_id", (F.lit(1.0) / F.col("rank")).alias("category_score")
    )
    proposed = user_categories.select("customer_id", "product_type_no").join(items, "product_type_no")
    bought = train.select("customer_id", "article_id").distinct()
    return proposed.join(bought, ["customer_id", "article_id"], "left_anti").select(
        "customer_id", "article_id", F.col("product_type_no").cast("int"), "category_score"
    )


# --------------------------------------------------------------------------
# Merge


def merge_candidates(strategies: dict[str, DataFrame]) -> DataFrame:
    """One row per pair proposed by any strategy, with every strategy's score.

    ``strategies`` maps a score column to a frame holding it. Each strategy's
    articles travel to their customer as one list, in one shuffle, and are
    merged where the lists arrive. Missing scores are 0; ``n_strategies`` counts
    scores above 0.
    """
    names = list(strategies)
    parts = []
    for i, (name, frame) in enumerate(strategies.items()):
        found = F.collect_list(F.struct("article_id", F.col(name).cast("double").alias("_score")))
        parts.append(frame.groupBy("customer_id").agg(found.alias("_found")).withColumn("_strategy", F.lit(i)))
    lists = reduce(DataFrame.unionByName, parts).repartition("customer_id")
    rows = lists.select("customer_id", "_strategy", F.inline("_found"))
    best = lambda i: F.max(F.when(F.col("_strategy") == i, F.col("_score")))
    merged = rows.groupBy("customer_id", "article_id").agg(
        *[F.coalesce(best(i), F.lit(0.0)).alias(n) for i, n in enumerate(names)]
    )
    n_pos = sum((F.col(n) > 0).cast("int") for n in names)
    return merged.withColumn("n_strategies", n_pos.cast("int"))


def add_text_candidates(behavioural: DataFrame, text: DataFrame) -> DataFrame:
    """Merge ``text`` (pairs with text_similarity_score) into merged candidates.

    Every pair of either side stays; missing scores are 0, and ``n_strategies``
    counts all six scores above 0.
    """
    names = [*STRATEGY_SCORES, "text_similarity_score"]

    def lists(df: DataFrame) -> DataFrame:
        scores = (F.col(n) if n in own else F.lit(None).cast("double").alias(n) for own in [df.columns] for n in names)
        return df.groupBy("customer_id").agg(F.collect_list(F.struct("article_id", *scores)).alias("_found"))

    # One list per customer and side travels, not one row per pair.
    both = lists(behavioural.select("customer_id", "article_id", *STRATEGY_SCORES)).unionByName(lists(text))
    rows = both.repartition("customer_id").select("customer_id", F.inline("_found"))
    merged = rows.groupBy("customer_id", "article_id").agg(*[F.coalesce(F.max(n), F.lit(0.0)).alias(n) for n in names])
    return merged.withColumn("n_strategies", sum((F.col(n) > 0).cast("int") for n in names))


def strategy_contribution(candidates: DataFrame, truth: DataFrame) -> DataFrame:
    """What each strategy of the merged candidates finds, and what only it finds.

    ``truth`` has the distinct pairs bought later. The strategies that propose a pair
    are one bit each, so a single aggregate over the bit masks, at most 64 of them,
    answers for all. Without a strategy the pool would lose exactly its ``only_hits``.
    """
    names = [*STRATEGY_SCORES, "text_similarity_score"]
    mask = sum(F.when(F.col(n) > 0, 1 << i).otherwise(0) for i, n in enumerate(names))
    # Candidates meet the truth as one list of articles and masks per customer.
    found = candidates.groupBy("customer_id").agg(F.collect_list(F.struct("article_id", mask.alias("_mask"))).alias("_found"))
    later = truth.groupBy("customer_id").agg(F.collect_list("article_id").alias("_later"))
    pairs = found.join(later, "customer_id", "left").select("_later", F.inline("_found"))
    hit = F.array_contains("_later", F.col("article_id"))
    masks = pairs.groupBy("_mask").agg(F.count(F.lit(1)).alias("_pairs"), F.count_if(hit).alias("_hits"))
    bits = F.explode(F.array(*(F.struct(F.lit(n.removesuffix("_score").removesuffix("_similarity")).alias("strategy"), F.lit(1 << i).alias("bit")) for i, n in enumerate(names))))
    strategies = candidates.sparkSession.range(1).select(bits.alias("s")).select("s.*")
    own = F.col("_mask").bitwiseAND(F.col("bit")) != 0
    total = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("long")
    counts = attach_bounded(masks, strategies).groupBy("strategy").agg(
        total("_pairs", own).alias("n_pairs"), total("_hits", own).alias("hits"), total("_hits", F.col("_mask") == F.col("bit")).alias("only_hits")
    )
    out = attach_row(strategies.select("strategy").join(counts, "strategy", "left").fillna(0), truth.agg(F.count(F.lit(1)).alias("_truth")))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return out.select("strategy", "n_pairs", "hits", "only_hits", share("hits", "_truth").alias("recall"), share("hits", "n_pairs").alias("precision"))


def agreement_counts(candidates: DataFrame) -> DataFrame:
    """Candidates of each customer by number of agreeing strategies: ``(customer_id, n_strategies, n)``."""
    return candidates.groupBy("customer_id", "n_strategies").agg(F.count(F.lit(1)).alias("n"))


def candidate_stats(counts: DataFrame) -> DataFrame:
    """Pairs and customers by number of agreeing strategies, from ``agreement_counts``."""
    by_n = counts.groupBy("n_strategies").agg(F.sum("n").alias("n_pairs"), F.count("customer_id").alias("n_customers"))
    total = counts.agg(F.sum("n").alias("_total"))
    return attach_row(by_n, total).select(
        F.col("n_strategies").cast("int"),
        F.col("n_pairs").cast("long"),
        (F.col("n_pairs") / F.col("_total")).alias("share"),
        F.col("n_customers").cast("long"),
    )


def candidates_per_customer(counts: DataFrame) -> DataFrame:
    """Mean, median, minimum and maximum candidates per customer (one row), from ``agreement_counts``."""
    per = counts.groupBy("customer_id").agg(F.sum("n").alias("n"))
    return per.agg(
        F.avg("n").alias("mean"),
        F.median("n").alias("median"),
        F.min("n").alias("min"),
        F.max("n").alias("max"),
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def run_repurchase_candidates(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return repurchase_candidates(ctx.train, ctx.horizon)


def run_item_popularity(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return item_popularity(ctx.train, ctx.horizon)


def run_popularity_candidates(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return popularity_candidates(ctx.train, item_popularity(ctx.train, ctx.horizon))


def run_copurchase_counts(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return copurchase_counts(ctx.train)


def run_item_neighbors(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return item_neighbors(copurchase_counts(ctx.train))


def run_recent_items(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return recent_items(ctx.train)


def run_copurchase_candidates(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return copurchase_candidates(recent_items(ctx.train), item_neighbors(copurchase_counts(ctx.train)))


def run_user_top_categories(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return user_top_categories(ctx.train, ctx.articles)


def run_category_top_items(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return category_top_items(ctx.train, ctx.articles, ctx.horizon)


def run_category_candidates(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return category_candidates(
        user_top_categories(ctx.train, ctx.articles),
        category_top_items(ctx.train, ctx.articles, ctx.horizon),
        ctx.train,
    )


def numbered_candidates(ctx: JobContext) -> DataFrame:
    """``behavioural_candidates`` with the customers of ``numbered_purchases``."""
    from shelfwise.operators.similarity import user_neighbors, userknn_candidates

    purchases, h = ctx.numbered_purchases.drop("customer_id_name"), ctx.horizon
    train = purchases.where(h.is_train())
    return merge_candidates(
        {
            "repurchase_score": repurchase_candidates(train, h),
            "popularity_score": popularity_candidates(train, item_popularity(train, h)),
            "copurchase_score": copurchase_candidates(recent_items(train), item_neighbors(copurchase_counts(train))),
            "userknn_score": userknn_candidates(user_neighbors(purchases, h), train),
            "category_score": category_candidates(
                user_top_categories(train, ctx.articles), category_top_items(train, ctx.articles, h), train
            ),
        }
    )


def behavioural_candidates(ctx: JobContext) -> DataFrame:
    """The five behavioural strategies with default parameters, merged."""
    return ctx.named_customers(numbered_candidates(ctx))


def six_strategy_candidates(ctx: JobContext) -> DataFrame:
    """The behavioural strategies and text similarity, merged."""
    from shelfwise.operators.text import numbered_code_vector_candidates

    return ctx.named_customers(add_text_candidates(numbered_candidates(ctx), numbered_code_vector_candidates(ctx)))


def run_six_strategy_candidates(spark, data_dir: str) -> DataFrame:
    """Merge all six strategies and write the merged table as a stage table."""
    from shelfwise.sources.stages import write_stage

    return write_stage(six_strategy_candidates(JobContext(spark, data_dir)), spark, "six_strategy_candidates")


def run_strategy_contribution(spark, data_dir: str) -> DataFrame:
    """What each strategy adds to the purchases that the candidates cover."""
    ctx = JobContext(spark, data_dir)
    truth = ctx.validation.select("customer_id", "article_id").distinct()
    return strategy_contribution(run_six_strategy_candidates(spark, data_dir), truth)


def run_merged_candidates(spark, data_dir: str) -> DataFrame:
    """Merge the five strategies and write the merged table as a stage table."""
    from shelfwise.sources.stages import write_stage

    ctx = JobContext(spark, data_dir)
    return write_stage(behavioural_candidates(ctx), spark, "merged_candidates")


def run_candidate_stats(spark, data_dir: str) -> DataFrame:
    import logging

    ctx = JobContext(spark, data_dir)
    counts = cut_lineage(agreement_counts(behavioural_candidates(ctx)))
    row = candidates_per_customer(counts).first()
    logging.getLogger(__name__).info("candidates per customer: %s", row.asDict() if row else {})
    return candidate_stats(counts)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), over views named after the tables

TRAINING_CTE = """
WITH horizon AS (SELECT max(t_dat) - 8 AS train_end FROM purchases),
train AS (SELECT p.* FROM purchases p, horizon h WHERE p.t_dat <= h.train_end),
anchor AS (SELECT max(t_dat) AS as_of FROM train)
"""

REPURCHASE_CANDIDATES_SQL = TRAINING_CTE + """,
last AS (SELECT customer_id, article_id, max(t_dat) AS last FROM train GROUP BY 1, 2),
ranked AS (
  SELECT l.customer_id, l.article_id, exp(-0.05 * (a.as_of - l.last)) AS repurchase_score,
         row_number() OVER (PARTITION BY l.customer_id ORDER BY l.last DESC, l.article_id) AS rank
  FROM last l, anchor a)
SELECT customer_id, article_id, repurchase_score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 25
"""

ITEM_POPULARITY_SQL = TRAINING_CTE + """,
agg AS (
  SELECT t.article_id, sum(exp(-0.1 * (a.as_of - t.t_dat))) AS weighted_purchases,
         count(DISTINCT t.customer_id) AS unique_buyers
  FROM train t, anchor a WHERE a.as_of - t.t_dat <= 14 GROUP BY 1),
raw AS (SELECT *, 0.7 * weighted_purchases + 0.3 * unique_buyers AS r FROM agg)
SELECT article_id, weighted_purchases, unique_buyers, r / (SELECT max(r) FROM raw) AS popularity_score FROM raw
"""

POPULARITY_CANDIDATES_SQL = """
WITH pop AS (""" + ITEM_POPULARITY_SQL + """),
top AS (SELECT article_id, popularity_score,
               row_number() OVER (ORDER BY popularity_score DESC, article_id) AS rank
        FROM pop QUALIFY rank <= 25),
users AS (SELECT DISTINCT customer_id FROM purchases WHERE t_dat <= (SELECT max(t_dat) - 8 FROM purchases))
SELECT u.customer_id, t.article_id, CAST(t.rank AS INTEGER) AS rank,
       t.popularity_score * (1 - 0.01 * (t.rank - 1)) AS popularity_score
FROM users u, top t
"""

COPURCHASE_COUNTS_SQL = TRAINING_CTE + """,
m AS (SELECT customer_id, t_dat, article_id, count(*) AS m FROM train GROUP BY 1, 2, 3)
SELECT a.article_id, b.article_id AS other_article_id,
       CAST(sum(CASE WHEN a.article_id = b.article_id THEN a.m * (a.m - 1) ELSE a.m * b.m END) AS BIGINT) AS count
FROM m a JOIN m b USING (customer_id, t_dat)
GROUP BY 1, 2 HAVING count > 0
"""

ITEM_NEIGHBORS_SQL = """
WITH c AS (""" + COPURCHASE_COUNTS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY count DESC, other_article_id) AS rank
      FROM c WHERE count >= 3)
SELECT article_id, other_article_id, count, CAST(rank AS INTEGER) AS rank,
       count / max(count) OVER (PARTITION BY article_id) AS score
FROM r WHERE rank <= 30
"""

RECENT_ITEMS_SQL = TRAINING_CTE + """,
last AS (SELECT customer_id, article_id, max(t_dat) AS last_date FROM train GROUP BY 1, 2)
SELECT customer_id, article_id, last_date, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_date DESC, article_id) AS rank FROM last)
WHERE rank <= 10
"""

COPURCHASE_CANDIDATES_SQL = """
WITH nb AS (""" + ITEM_NEIGHBORS_SQL + """),
recent AS (""" + RECENT_ITEMS_SQL + """),
s AS (SELECT r.customer_id, nb.other_article_id AS article_id, sum(nb.score) AS copurchase_score
      FROM recent r JOIN nb ON nb.article_id = r.article_id GROUP BY 1, 2),
f AS (SELECT * FROM s WHERE NOT EXISTS (
        SELECT 1 FROM recent r WHERE r.customer_id = s.customer_id AND r.article_id = s.article_id))
SELECT customer_id, article_id, copurchase_score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(copurchase_score, 9) DESC, article_id) AS rank
  FROM f) WHERE rank <= 15
"""

USER_TOP_CATEGORIES_SQL = TRAINING_CTE + """,
c AS (SELECT t.customer_id, a.product_type_no, count(*) AS n_rows
      FROM train t JOIN articles a USING (article_id) GROUP BY 1, 2)
SELECT customer_id, product_type_no, n_rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n_rows DESC, product_type_no) AS rank FROM c)
WHERE rank <= 3
"""

CATEGORY_TOP_ITEMS_SQL = TRAINING_CTE + """,
c AS (SELECT a.product_type_no, t.article_id, count(*) AS n_rows
      FROM train t JOIN articles a USING (article_id), anchor s
      WHERE s.as_of - t.t_dat <= 14 GROUP BY 1, 2)
SELECT product_type_no, article_id, n_rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY product_type_no ORDER BY n_rows DESC, article_id) AS rank FROM c)
WHERE rank <= 10
"""

CATEGORY_CANDIDATES_SQL = """
WITH ut AS (""" + USER_TOP_CATEGORIES_SQL + """),
ct AS (""" + CATEGORY_TOP_ITEMS_SQL + """),
bought AS (SELECT DISTINCT customer_id, article_id FROM purchases
           WHERE t_dat <= (SELECT max(t_dat) - 8 FROM purchases))
SELECT ut.customer_id, ct.article_id, ct.product_type_no, 1.0 / ct.rank AS category_score
FROM ut JOIN ct USING (product_type_no)
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = ut.customer_id AND b.article_id = ct.article_id)
"""

MERGED_CANDIDATES_SQL = """
WITH rep AS (""" + REPURCHASE_CANDIDATES_SQL + """),
pop AS (""" + POPULARITY_CANDIDATES_SQL + """),
cop AS (""" + COPURCHASE_CANDIDATES_SQL + """),
knn AS (__USERKNN__),
cat AS (""" + CATEGORY_CANDIDATES_SQL + """),
u AS (SELECT customer_id, article_id, repurchase_score AS r, NULL::DOUBLE AS p, NULL::DOUBLE AS c, NULL::DOUBLE AS k,
             NULL::DOUBLE AS g FROM rep
      UNION ALL SELECT customer_id, article_id, NULL, popularity_score, NULL, NULL, NULL FROM pop
      UNION ALL SELECT customer_id, article_id, NULL, NULL, copurchase_score, NULL, NULL FROM cop
      UNION ALL SELECT customer_id, article_id, NULL, NULL, NULL, userknn_score, NULL FROM knn
      UNION ALL SELECT customer_id, article_id, NULL, NULL, NULL, NULL, category_score FROM cat),
m AS (SELECT customer_id, article_id, coalesce(max(r), 0) AS repurchase_score, coalesce(max(p), 0) AS popularity_score,
             coalesce(max(c), 0) AS copurchase_score, coalesce(max(k), 0) AS userknn_score,
             coalesce(max(g), 0) AS category_score FROM u GROUP BY 1, 2)
SELECT *, CAST((repurchase_score > 0)::INT + (popularity_score > 0)::INT + (copurchase_score > 0)::INT
               + (userknn_score > 0)::INT + (category_score > 0)::INT AS INTEGER) AS n_strategies
FROM m
"""


def _merged_sql() -> str:
    from shelfwise.operators.similarity import USERKNN_CANDIDATES_SQL

    return MERGED_CANDIDATES_SQL.replace("__USERKNN__", USERKNN_CANDIDATES_SQL)


MERGED_CANDIDATES_SQL = _merged_sql()

CANDIDATE_STATS_SQL = """
WITH m AS (""" + MERGED_CANDIDATES_SQL + """)
SELECT n_strategies, count(*) AS n_pairs, count(*) / (SELECT count(*) FROM m) AS share,
       count(DISTINCT customer_id) AS n_customers
FROM m GROUP BY 1
"""
