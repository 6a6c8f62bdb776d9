"""Training sets for rerankers: labels, label profiles, splits, sampling,
imputation, ordinal codes, scaling, class weights and query groups.

Random choices (row splits, negative sampling, user hold-out) use the
seeded-hash selection of ``shelfwise.functions.sampling``: exact sizes,
reproducible from the seed, and independent of partitioning.
"""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.horizon import Horizon
from shelfwise.functions.ids import dense_index
from shelfwise.functions.joins import attach_row
from shelfwise.functions.ranking import top_k_global
from shelfwise.functions.sampling import choose_exact
from shelfwise.operators.features import candidate_pairs, category_match, price_affinity, repeat_features
from shelfwise.plans.context import JobContext

log = logging.getLogger(__name__)


def label_candidates(pairs: DataFrame, purchases: DataFrame, h: Horizon) -> DataFrame:
    """Past and future purchase flags and the customer type of each pair.

    ``label`` is the future (validation) purchase; ``label_mixed`` uses the
    past purchase for customers without validation rows. Purchases are first
    reduced to distinct pairs, so repeat purchases never multiply rows.
    """
    bought = purchases.groupBy("customer_id", "article_id").agg(
        F.bool_or(h.is_train()).alias("_tr"), F.bool_or(h.is_validation()).alias("_va")
    )
    val_users = purchases.where(h.is_validation()).select("customer_id").distinct().withColumn("_vu", F.lit(True))
    out = pairs.join(bought, ["customer_id", "article_id"], "left").join(val_users, "customer_id", "left")
    tr = F.coalesce(F.col("_tr"), F.lit(False)).cast("int")
    va = F.coalesce(F.col("_va"), F.lit(False)).cast("int")
    is_val = F.coalesce(F.col("_vu"), F.lit(False))
    return out.select(
        "customer_id",
        "article_id",
        tr.alias("train_label"),
        va.alias("val_label"),
        F.when(is_val, F.lit("validation")).otherwise(F.lit("training_only")).alias("user_type"),
        va.alias("label"),
        F.when(is_val, va).otherwise(tr).alias("label_mixed"),
    )


def label_distribution(labeled: DataFrame) -> DataFrame:
    """Counts and shares of each label, per customer type and overall."""
    spark = labeled.sparkSession
    counts = labeled.groupBy("user_type", "label").agg(F.count(F.lit(1)).alias("n"))
    everything = labeled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn("user_type", F.lit("all"))
    grid = spark.createDataFrame(
        [(t, lbl) for t in ("validation", "training_only", "all") for lbl in (0, 1)], "user_type string, label int"
    )
    table = grid.join(counts.unionByName(everything), ["user_type", "label"], "left").fillna({"n": 0})
    total = F.sum("n").over(Window.partitionBy("user_type"))
    return table.select(
        "user_type",
        F.col("label").cast("int"),
        F.col("n").cast("long"),
        F.when(total > 0, F.col("n") / total).otherwise(0.0).alias("share"),
    )


def user_label_stats(labeled: DataFrame) -> DataFrame:
    g = labeled.groupBy("customer_id").agg(
        F.countDistinct("article_id").alias("n_candidates"), F.count_if(F.col("label") == 1).alias("n_positives")
    )
    return g.select(
        "customer_id",
        F.col("n_candidates").cast("long"),
        F.col("n_positives").cast("long"),
        (F.col("n_positives") / F.col("n_candidates")).alias("positive_ratio"),
    )


def user_label_summary(stats: DataFrame) -> DataFrame:
    """Quartiles of candidates and positives per customer, and customers
    without any positive (one row)."""
    return stats.agg(
        F.percentile("n_candidates", [0.25, 0.5, 0.75]).alias("candidate_quartiles"),
        F.percentile("n_positives", [0.25, 0.5, 0.75]).alias("positive_quartiles"),
        F.count_if(F.col("n_positives") == 0).alias("customers_without_positive"),
    )


def item_label_stats(labeled: DataFrame, n: int = 20) -> DataFrame:
    g = labeled.groupBy("article_id").agg(
        F.countDistinct("customer_id").alias("unique_users"), F.count_if(F.col("label") == 1).alias("positive_labels")
    )
    g = g.select(
        "article_id",
        F.col("unique_users").cast("long"),
        F.col("positive_labels").cast("long"),
        (F.col("positive_labels") / F.col("unique_users")).alias("positive_ratio"),
    )
    return top_k_global(g, [F.col("positive_labels").desc(), F.col("article_id")], n).select(
        "article_id", "unique_users", "positive_labels", "positive_ratio", F.col("rank").cast("int")
    )


PAIR_FEATURES = [
    "has_purchased_item",
    "item_purchase_position",
    "days_since_item_purchase",
    "category_match",
    "price_vs_user_avg",
    "is_cheaper_than_usual",
]


def feature_profile(table: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Range, mean, sample variance and absolute label correlation per feature.

    One wide aggregate computes every statistic; ``stack`` turns it into one
    row per feature. The correlation is null when the feature or the label is
    constant.
    """
    y = F.col(label).cast("double")
    aggs = [F.stddev_pop(y).alias("_ysd")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [
            F.min(x).alias(f"{f}__min"),
            F.max(x).alias(f"{f}__max"),
            F.avg(x).alias(f"{f}__mean"),
            F.var_samp(x).alias(f"{f}__var"),
            F.stddev_pop(x).alias(f"{f}__sd"),
            F.corr(x, y).alias(f"{f}__corr"),
        ]
    row = table.agg(*aggs)
    stack = ", ".join(
        f"'{f}', `{f}__min`, `{f}__max`, `{f}__mean`, `{f}__var`, `{f}__sd`, `{f}__corr`" for f in features
    )
    long = row.selectExpr("_ysd", f"stack({len(features)}, {stack}) AS (feature, mn, mx, mean, variance, sd, corr)")
    return long.select(
        "feature",
        F.col("mn").alias("min_value"),
        F.col("mx").alias("max_value"),
        (F.col("mx") - F.col("mn")).alias("value_range"),
        "mean",
        "variance",
        F.when((F.col("sd") > 0) & (F.col("_ysd") > 0), F.abs(F.col("corr"))).alias("abs_corr"),
    )


def compare_splits(labeled: DataFrame) -> DataFrame:
    g = labeled.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.countDistinct("article_id").alias("n_articles"),
        F.count_if(F.col("label") == 1).alias("_pos"),
    )
    return g.select(
        "user_type",
        F.col("n_rows").cast("long"),
        F.col("n_customers").cast("long"),
        F.col("n_articles").cast("long"),
        (F.col("_pos") / F.col("n_rows")).alias("positive_ratio"),
        (F.col("n_rows") / F.col("n_customers")).alias("candidates_per_customer"),
        (F.col("_pos") / F.col("n_customers")).alias("positives_per_customer"),
    )


def _ceil_share(n, share: float):
    return F.ceil(F.lit(float(share)) * n)


def stratified_row_split(labeled: DataFrame, val_size: float = 0.15, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(val_size * n)`` rows of each label go to 'val'."""
    quota = labeled.groupBy("label").agg(_ceil_share(F.count(F.lit(1)), val_size).cast("long").alias("quota"))
    chosen = choose_exact(labeled, ["customer_id", "article_id"], quota, strata=["label"], seed=seed)
    return chosen.select(
        "customer_id",
        "article_id",
        F.col("label").cast("int"),
        F.when(F.col("chosen"), F.lit("val")).otherwise(F.lit("train")).alias("split"),
    )


def downsample_negatives(labeled: DataFrame, positive_ratio: float = 0.30, seed: int = 42) -> DataFrame:
    """All positives plus ``min(floor(pos * (1 - r) / r), neg)`` random negatives."""
    r = Fraction(str(positive_ratio))  # exact, so that the quota isn't one short
    per, of = r.numerator, r.denominator - r.numerator
    counts = labeled.agg(F.count_if(F.col("label") == 1).alias("_pos"))
    quota = counts.select(F.lit(0).alias("label"), F.expr(f"_pos * {of} div {per}").cast("long").alias("quota"))
    neg = choose_exact(labeled.where(F.col("label") == 0), ["customer_id", "article_id"], quota, strata=["label"], seed=seed)
    kept = labeled.where(F.col("label") == 1).select("customer_id", "article_id", "label").unionByName(
        neg.where("chosen").select("customer_id", "article_id", "label")
    )
    return kept.select("customer_id", "article_id", F.col("label").cast("int"))


def user_holdout(labeled: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(test_size * n)`` validation customers move to 'test'."""
    users = labeled.where(F.col("user_type") == "validation").select("customer_id").distinct().withColumn("_s", F.lit(1))
    quota = users.groupBy("_s").agg(_ceil_share(F.count(F.lit(1)), test_size).cast("long").alias("quota"))
    chosen = choose_exact(users, ["customer_id"], quota, strata=["_s"], seed=seed)
    return chosen.select(
        "customer_id", F.when(F.col("chosen"), F.lit("test")).otherwise(F.lit("validation")).alias("split")
    )


def reranker_splits(labeled: DataFrame, seed: int = 42) -> DataFrame:
    """``(customer_id, split)``: who tests rerankers, who stops them early, who trains.

    Customers are ordered by the SHA-256 of ``seed:customer_id``, so a customer's place
    depends on the ids alone. Of the validation customers the first 3 in 10 test; of
    those left, and of all other customers, the first 3 in 20 serve early stopping.
    Shares are rounded up.
    """
    users = labeled.select("customer_id", "user_type").distinct()
    users = users.withColumn("_place", F.sha2(F.concat(F.lit(f"{seed}:"), "customer_id").cast("binary"), 256))
    parts = []
    for kind, test in (("validation", 3), ("training_only", 0)):
        mine = users.where(F.col("user_type") == kind)
        n = mine.count()
        tests = -(-test * n // 10)
        stops = -(-3 * (n - tests) // 20)
        place = dense_index(mine, "_place", "_rank")
        split = F.when(F.col("_rank") < tests, "test").when(F.col("_rank") < tests + stops, "early_stopping").otherwise("train")
        parts.append(mine.join(place, "_place").select("customer_id", split.alias("split")))
    return parts[0].union(parts[1])


NUMERIC_ATTRIBUTES = ["fn", "active", "age"]
TEXT_ATTRIBUTES = ["club_member_status", "fashion_news_frequency", "postal_code"]


def fit_imputer(customers: DataFrame, fit_keys: DataFrame) -> DataFrame:
    """Fill values from the fit customers: exact medians for numbers, modes
    (ties to the smallest value) for text. One row."""
    fit = customers.join(fit_keys.select("customer_id").distinct(), "customer_id", "left_semi")
    fills = fit.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in NUMERIC_ATTRIBUTES])
    for c in TEXT_ATTRIBUTES:  # counted in parallel: there can be as many postcodes as customers
        counts = fit.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        fills = attach_row(fills, counts.agg(F.min_by(c, F.struct(-F.col("_n"), F.col(c))).alias(c)))
    return fills


def apply_imputer(customers: DataFrame, fills: DataFrame) -> DataFrame:
    f = fills.select(*[F.col(c).alias(f"_fill_{c}") for c in fills.columns])
    out = attach_row(customers, f)
    return out.select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}")).alias(c) for c in NUMERIC_ATTRIBUTES],
        *[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) for c in TEXT_ATTRIBUTES],
    )


def ordinal_codes(customers: DataFrame, columns: tuple[str, ...] = ("club_member_status", "fashion_news_frequency")) -> DataFrame:
    """Codes in ascending value order, shared by all splits; null gets one
    code above the largest."""
    out = customers.select("customer_id", *columns)
    for c in columns:
        codes = dense_index(customers, c, f"{c}_code")
        n = codes.agg(F.count(F.lit(1)).alias(f"_n_{c}"))
        out = attach_row(out.join(codes, c, "left"), n).withColumn(
            f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.col(f"_n_{c}")).cast("int")
        )
    return out.select("customer_id", *[f"{c}_code" for c in columns])


def standard_scaler(features: DataFrame, fit_keys: DataFrame, columns: tuple[str, ...] = ("n_purchases", "avg_price", "age")) -> DataFrame:
    """Z-scores with mean and population std of the fit rows; std 0 gives 0."""
    fit = features.join(fit_keys, "customer_id", "left_semi")
    stats = fit.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns],
    )
    out = attach_row(features, stats)
    zs = []
    for c in columns:
        x, m, s = F.col(c).cast("double"), F.col(f"_m_{c}"), F.col(f"_s_{c}")
        zs.append(F.when(x.isNull(), F.lit(None)).when(s == 0, F.lit(0.0)).otherwise((x - m) / s).alias(f"{c}_z"))
    return out.select("customer_id", *zs)


def class_weights(labeled: DataFrame, damping: float = 0.9) -> DataFrame:
    g = labeled.agg(
        F.count_if(F.col("label") == 1).cast("long").alias("pos"), F.count_if(F.col("label") == 0).cast("long").alias("neg")
    )
    return g.select(
        "pos",
        "neg",
        F.when(F.col("pos") > 0, F.lit(damping) * F.col("neg") / F.col("pos")).otherwise(F.lit(damping * 1.5)).alias(
            "pos_weight"
        ),
    )


def query_groups(labeled: DataFrame) -> DataFrame:
    sizes = labeled.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("group_size"), F.count_if(F.col("label") == 1).cast("long").alias("positives")
    )
    index = dense_index(sizes, "customer_id", "group_index")
    return sizes.join(index, "customer_id").select("customer_id", "group_index", "group_size", "positives")


def training_only_customers(purchases: DataFrame, h: Horizon) -> DataFrame:
    """Customers without any validation purchase (as a key table)."""
    per = purchases.groupBy("customer_id").agg(F.bool_or(h.is_validation()).alias("_v"))
    return per.where(~F.col("_v")).select("customer_id")


# --------------------------------------------------------------------------
# Jobs over a data folder


def labeled_pairs(ctx: JobContext) -> DataFrame:
    return label_candidates(candidate_pairs(ctx.model_scores), ctx.purchases, ctx.horizon)


def run_label_candidates(spark, data_dir: str) -> DataFrame:
    return labeled_pairs(JobContext(spark, data_dir))


def run_label_distribution(spark, data_dir: str) -> DataFrame:
    return label_distribution(labeled_pairs(JobContext(spark, data_dir)))


def run_user_label_stats(spark, data_dir: str) -> DataFrame:
    stats = user_label_stats(labeled_pairs(JobContext(spark, data_dir)))
    row = user_label_summary(stats).first()
    log.info("per-customer label summary: %s", row.asDict() if row else None)
    return stats


def run_item_label_stats(spark, data_dir: str) -> DataFrame:
    return item_label_stats(labeled_pairs(JobContext(spark, data_dir)))


def run_feature_profile(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    pairs = candidate_pairs(ctx.model_scores)
    table = (
        labeled_pairs(ctx)
        .join(repeat_features(pairs, ctx.train, ctx.horizon), ["customer_id", "article_id"])
        .join(category_match(pairs, ctx.train, ctx.articles), ["customer_id", "article_id"])
        .join(price_affinity(pairs, ctx.train), ["customer_id", "article_id"])
    )
    return feature_profile(table, PAIR_FEATURES)


def run_compare_splits(spark, data_dir: str) -> DataFrame:
    return compare_splits(labeled_pairs(JobContext(spark, data_dir)))


def run_stratified_row_split(spark, data_dir: str) -> DataFrame:
    return stratified_row_split(labeled_pairs(JobContext(spark, data_dir)))


def run_downsample_negatives(spark, data_dir: str) -> DataFrame:
    return downsample_negatives(labeled_pairs(JobContext(spark, data_dir)))


def run_reranker_holdout_split(spark, data_dir: str) -> DataFrame:
    """All labelled pairs with the split of their customer."""
    labeled = labeled_pairs(JobContext(spark, data_dir))
    return labeled.join(reranker_splits(labeled), "customer_id").select("customer_id", "article_id", "user_type", "label", "split")


def run_user_holdout(spark, data_dir: str) -> DataFrame:
    return user_holdout(labeled_pairs(JobContext(spark, data_dir)))


def run_fit_imputer(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return apply_imputer(ctx.customers, fit_imputer(ctx.customers, ctx.train))


def run_ordinal_codes(spark, data_dir: str) -> DataFrame:
    return ordinal_codes(JobContext(spark, data_dir).customers)


def run_standard_scaler(spark, data_dir: str) -> DataFrame:
    from shelfwise.operators.features import user_features

    ctx = JobContext(spark, data_dir)
    feats = user_features(ctx.train, ctx.articles, ctx.customers, ctx.horizon)
    return standard_scaler(feats, training_only_customers(ctx.purchases, ctx.horizon))


def run_class_weights(spark, data_dir: str) -> DataFrame:
    return class_weights(labeled_pairs(JobContext(spark, data_dir)))


def run_query_groups(spark, data_dir: str) -> DataFrame:
    return query_groups(labeled_pairs(JobContext(spark, data_dir)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

_LABELS = """
WITH h AS (SELECT max(t_dat) - 8 AS e FROM purchases),
pairs AS (SELECT DISTINCT customer_id, article_id FROM model_scores),
b AS (SELECT customer_id, article_id, bool_or(t_dat <= e) AS tr, bool_or(t_dat > e) AS va FROM purchases, h GROUP BY 1, 2),
vu AS (SELECT DISTINCT customer_id FROM purchases, h WHERE t_dat > e),
labeled AS (
  SELECT p.customer_id, p.article_id, CAST(coalesce(b.tr, false) AS INTEGER) AS train_label,
         CAST(coalesce(b.va, false) AS INTEGER) AS val_label,
         CASE WHEN vu.customer_id IS NOT NULL THEN 'validation' ELSE 'training_only' END AS user_type,
         CAST(coalesce(b.va, false) AS INTEGER) AS label,
         CASE WHEN vu.customer_id IS NOT NULL THEN CAST(coalesce(b.va, false) AS INTEGER)
              ELSE CAST(coalesce(b.tr, false) AS INTEGER) END AS label_mixed
  FROM pairs p LEFT JOIN b USING (customer_id, article_id) LEFT JOIN vu USING (customer_id))
"""

LABEL_CANDIDATES_SQL = _LABELS + "SELECT * FROM labeled"

LABEL_DISTRIBUTION_SQL = _LABELS + """,
g AS (SELECT t.user_type, l.label FROM (VALUES ('validation'), ('training_only'), ('all')) t(user_type),
                                       (VALUES (0), (1)) l(label)),
c AS (SELECT user_type, label, count(*) AS n FROM labeled GROUP BY 1, 2
      UNION ALL SELECT 'all', label, count(*) FROM labeled GROUP BY 2),
j AS (SELECT g.user_type, g.label, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (user_type, label))
SELECT user_type, CAST(label AS INTEGER) AS label, n,
       CASE WHEN sum(n) OVER (PARTITION BY user_type) > 0 THEN n / sum(n) OVER (PARTITION BY user_type) ELSE 0 END AS share
FROM j
"""

USER_LABEL_STATS_SQL = _LABELS + """
SELECT customer_id, count(DISTINCT article_id) AS n_candidates, count(*) FILTER (WHERE label = 1) AS n_positives,
       count(*) FILTER (WHERE label = 1) / count(DISTINCT article_id) AS positive_ratio
FROM labeled GROUP BY 1
"""

ITEM_LABEL_STATS_SQL = _LABELS + """,
g AS (SELECT article_id, count(DISTINCT customer_id) AS unique_users, count(*) FILTER (WHERE label = 1) AS positive_labels
      FROM labeled GROUP BY 1)
SELECT article_id, unique_users, positive_labels, positive_labels / unique_users AS positive_ratio,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY positive_labels DESC, article_id) AS rank FROM g) WHERE rank <= 20
"""

COMPARE_SPLITS_SQL = _LABELS + """
SELECT user_type, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers, count(DISTINCT article_id) AS n_articles,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_ratio,
       count(*) / count(DISTINCT customer_id) AS candidates_per_customer,
       count(*) FILTER (WHERE label = 1) / count(DISTINCT customer_id) AS positives_per_customer
FROM labeled GROUP BY 1
"""

CLASS_WEIGHTS_SQL = _LABELS + """
SELECT count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN 0.9 * count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) ELSE 0.9 * 1.5 END AS pos_weight
FROM labeled
"""

QUERY_GROUPS_SQL = _LABELS + """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS group_index, count(*) AS group_size,
       count(*) FILTER (WHERE label = 1) AS positives
FROM labeled GROUP BY 1
"""

FIT_IMPUTER_SQL = """
WITH fit AS (SELECT * FROM customers WHERE customer_id IN (
               SELECT customer_id FROM purchases WHERE t_dat <= (SELECT max(t_dat) - 8 FROM purchases))),
m AS (SELECT median(fn::DOUBLE) AS fn, median(active::DOUBLE) AS active, median(age::DOUBLE) AS age FROM fit),
mc AS (SELECT club_member_status AS v FROM fit WHERE club_member_status IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mf AS (SELECT fashion_news_frequency AS v FROM fit WHERE fashion_news_frequency IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mp AS (SELECT postal_code AS v FROM fit WHERE postal_code IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT c.customer_id, coalesce(c.fn::DOUBLE, m.fn) AS fn, coalesce(c.active::DOUBLE, m.active) AS active,
       coalesce(c.age::DOUBLE, m.age) AS age,
       coalesce(c.club_member_status, (SELECT v FROM mc)) AS club_member_status,
       coalesce(c.fashion_news_frequency, (SELECT v FROM mf)) AS fashion_news_frequency,
       coalesce(c.postal_code, (SELECT v FROM mp)) AS postal_code
FROM customers c, m
"""

ORDINAL_CODES_SQL = """
WITH c AS (SELECT club_member_status AS v, row_number() OVER (ORDER BY club_member_status) - 1 AS code
           FROM (SELECT DISTINCT club_member_status FROM customers WHERE club_member_status IS NOT NULL)),
f AS (SELECT fashion_news_frequency AS v, row_number() OVER (ORDER BY fashion_news_frequency) - 1 AS code
      FROM (SELECT DISTINCT fashion_news_frequency FROM customers WHERE fashion_news_frequency IS NOT NULL))
SELECT x.customer_id, CAST(coalesce(c.code, (SELECT count(*) FROM c)) AS INTEGER) AS club_member_status_code,
       CAST(coalesce(f.code, (SELECT count(*) FROM f)) AS INTEGER) AS fashion_news_frequency_code
FROM customers x LEFT JOIN c ON c.v = x.club_member_status LEFT JOIN f ON f.v = x.fashion_news_frequency
"""
