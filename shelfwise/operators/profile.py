"""Profiling aggregates: the tables behind the exploratory views of a log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.joins import attach_row
from shelfwise.functions.ranking import top_k, top_k_global
from shelfwise.operators.prepare import trailing_window
from shelfwise.plans.context import JobContext


def dataset_summary(purchases: DataFrame) -> DataFrame:
    """Date range, rows, distinct customers and articles, and rows per each (one row)."""
    return purchases.agg(
        F.min("t_dat").alias("first_date"),
        F.max("t_dat").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.countDistinct("customer_id").cast("long").alias("n_customers"),
        F.countDistinct("article_id").cast("long").alias("n_articles"),
    ).select(
        "*",
        (F.col("n_rows") / F.col("n_customers")).alias("rows_per_customer"),
        (F.col("n_rows") / F.col("n_articles")).alias("rows_per_article"),
    )


def daily_volume(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("t_dat").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.countDistinct("customer_id").cast("long").alias("n_customers")
    )


def iso_week_volume(purchases: DataFrame) -> DataFrame:
    """Rows per ISO-8601 week number, years pooled."""
    return purchases.groupBy(F.weekofyear("t_dat").cast("int").alias("iso_week")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows")
    )


def activity_measures(purchases: DataFrame) -> DataFrame:
    """``(measure, x)``: rows per customer, rows per article, span per customer."""
    per_c = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.datediff(F.max("t_dat"), F.min("t_dat")).alias("span")
    )
    per_a = purchases.groupBy("article_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_c.select(F.lit("customer_rows").alias("measure"), F.col("rows").cast("long").alias("x"))
        .unionByName(per_a.select(F.lit("article_rows").alias("measure"), F.col("rows").cast("long").alias("x")))
        .unionByName(per_c.select(F.lit("customer_span_days").alias("measure"), F.col("span").cast("long").alias("x")))
    )


def equal_width_histogram(values: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of integer ``x`` per ``measure``, the last bin closed.

    Bin numbers use integer arithmetic, ``floor((x - lo) * bins / (hi - lo)) + 1``,
    so values on a bin edge land in the right bin. With ``lo = hi`` the range
    is ``[lo - 0.5, lo + 0.5]``. Every bin is listed, empty ones with 0.
    """
    ranges = values.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    span = F.col("hi") - F.col("lo")
    binned = values.join(F.broadcast(ranges), "measure").select(
        "measure",
        F.when(span == 0, F.lit(bins // 2 + 1))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) * bins / span) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).cast("long").alias("n"))
    lo_d = F.when(span == 0, F.col("lo") - 0.5).otherwise(F.col("lo").cast("double"))
    width = F.when(span == 0, F.lit(1.0)).otherwise(span.cast("double")) / bins
    grid = ranges.select(
        "measure", lo_d.alias("_lo"), width.alias("_w"), F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure",
        F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def activity_histogram(purchases: DataFrame, bins: int = 50) -> DataFrame:
    return equal_width_histogram(activity_measures(purchases), bins)


def _outer_trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def top_categories(
    purchases: DataFrame,
    articles: DataFrame,
    attributes: tuple[str, ...] = ("product_type_name", "product_group_name"),
    n: int = 15,
) -> DataFrame:
    """Best-selling names of each attribute by purchase rows.

    Names are grouped after trimming outer white space and lower-casing; each
    group shows its most frequent spelling among catalog articles.
    """
    out = None
    for attr in attributes:
        key = F.lower(_outer_trim(F.col(attr)))
        cat = articles.select("article_id", F.col(attr).alias("_orig"), key.alias("_key")).where(
            F.col("_key").isNotNull() & (F.col("_key") != "")
        )
        spellings = cat.groupBy("_key", "_orig").agg(F.count(F.lit(1)).alias("_c"))
        best = top_k(spellings, "_key", [F.col("_c").desc(), F.col("_orig")], 1, rank_col=None).select(
            "_key", F.col("_orig").alias("name")
        )
        sold = (
            purchases.select("article_id")
            .join(cat.select("article_id", "_key"), "article_id")
            .groupBy("_key")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        named = sold.join(best, "_key")
        ranked = top_k_global(named, [F.col("n_rows").desc(), F.col("name")], n).select(
            F.lit(attr).alias("attribute"), F.col("rank").cast("int"), "name", F.col("n_rows").cast("long")
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def basket_size_profile(train: DataFrame) -> DataFrame:
    """How many baskets have how many distinct articles, and the ordered pairs of
    different articles that each size gives co-purchase counting."""
    sizes = train.groupBy("customer_id", "t_dat").agg(F.countDistinct("article_id").alias("basket_size"))
    per = sizes.groupBy("basket_size").agg(F.count("*").alias("n_baskets"))
    per = per.withColumn("article_pairs", F.col("n_baskets") * F.col("basket_size") * (F.col("basket_size") - 1))
    totals = per.agg(F.sum("n_baskets").alias("_n"), F.sum("article_pairs").alias("_p"))
    return attach_row(per, totals).select(
        "basket_size",
        "n_baskets",
        (F.col("n_baskets") / F.col("_n")).alias("basket_share"),
        "article_pairs",
        F.coalesce(F.try_divide(F.col("article_pairs"), F.col("_p")), F.lit(0.0)).alias("pair_share"),
    )


def run_basket_size_profile(spark, data_dir: str) -> DataFrame:
    return basket_size_profile(JobContext(spark, data_dir).train)


BASKET_SIZE_PROFILE_SQL = """
WITH b AS (SELECT count(DISTINCT article_id) AS basket_size FROM purchases
           WHERE t_dat <= (SELECT max(t_dat) - 8 FROM purchases) GROUP BY customer_id, t_dat),
p AS (SELECT basket_size, count(*) AS n_baskets, CAST(count(*) * basket_size * (basket_size - 1) AS BIGINT) AS article_pairs FROM b GROUP BY 1)
SELECT basket_size, n_baskets, n_baskets / sum(n_baskets) OVER () AS basket_share, article_pairs,
       coalesce(article_pairs / nullif(sum(article_pairs) OVER (), 0), 0) AS pair_share
FROM p
"""


def user_behavior(purchases: DataFrame) -> DataFrame:
    g = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_purchases"),
        F.countDistinct("article_id").cast("long").alias("n_articles"),
        F.min("t_dat").alias("first_date"),
        F.max("t_dat").alias("last_date"),
    )
    return g.select(
        "*",
        F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        (F.col("n_purchases") / F.col("n_articles")).alias("purchases_per_article"),
    )


def weekly_activity(window_rows: DataFrame) -> DataFrame:
    return window_rows.groupBy("week").agg(
        F.countDistinct("customer_id").cast("long").alias("n_customers"), F.count(F.lit(1)).cast("long").alias("n_rows")
    ).select(F.col("week").cast("int"), "n_customers", "n_rows")


def purchase_distribution(purchases: DataFrame) -> DataFrame:
    """Moments, extremes and buckets of purchase rows per customer (one row).

    The median is exact: ``median`` keeps a count per distinct value, and
    per-customer row counts have few distinct values.
    """
    per = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("x"))
    return per.agg(
        F.avg("x").alias("mean_rows"),
        F.median("x").cast("double").alias("median_rows"),
        F.min("x").cast("long").alias("min_rows"),
        F.max("x").cast("long").alias("max_rows"),
        F.stddev_samp("x").alias("std_rows"),
        F.count_if(F.col("x") == 1).cast("long").alias("users_1"),
        F.count_if(F.col("x").between(2, 5)).cast("long").alias("users_2_5"),
        F.count_if(F.col("x") >= 6).cast("long").alias("users_6_plus"),
    )


def approx_distinct_buyers(purchases: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct buyers per article and ISO week (HyperLogLog, about 1% error).

    Most articles have few buyers in a week. These sketches grow with the buyers
    they have seen, up to ``2 ** precision`` registers, so that many small groups
    need little memory.
    """
    week = F.date_trunc("week", F.col("t_dat")).cast("date")
    return purchases.groupBy("article_id", week.alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).cast("long").alias("approx_buyers"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def run_approx_distinct_buyers(spark, data_dir: str) -> DataFrame:
    return approx_distinct_buyers(JobContext(spark, data_dir).purchases)


def run_dataset_summary(spark, data_dir: str) -> DataFrame:
    return dataset_summary(JobContext(spark, data_dir).purchases)


def run_daily_volume(spark, data_dir: str) -> DataFrame:
    return daily_volume(JobContext(spark, data_dir).purchases)


def run_iso_week_volume(spark, data_dir: str) -> DataFrame:
    return iso_week_volume(JobContext(spark, data_dir).purchases)


def run_activity_histogram(spark, data_dir: str) -> DataFrame:
    return activity_histogram(JobContext(spark, data_dir).purchases)


def run_top_categories(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return top_categories(ctx.purchases, ctx.articles)


def run_user_behavior(spark, data_dir: str) -> DataFrame:
    return user_behavior(JobContext(spark, data_dir).purchases)


def run_weekly_activity(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return weekly_activity(trailing_window(ctx.purchases, ctx.horizon.max_date))


def run_purchase_distribution(spark, data_dir: str) -> DataFrame:
    return purchase_distribution(JobContext(spark, data_dir).purchases)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

DATASET_SUMMARY_SQL = """
SELECT min(t_dat) AS first_date, max(t_dat) AS last_date, count(*) AS n_rows,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT article_id) AS n_articles,
       count(*) / count(DISTINCT customer_id) AS rows_per_customer, count(*) / count(DISTINCT article_id) AS rows_per_article
FROM purchases
"""

DAILY_VOLUME_SQL = """
SELECT t_dat, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers FROM purchases GROUP BY 1
"""

ISO_WEEK_VOLUME_SQL = """
SELECT CAST(weekofyear(t_dat) AS INTEGER) AS iso_week, count(*) AS n_rows FROM purchases GROUP BY 1
"""

ACTIVITY_HISTOGRAM_SQL = """
WITH pc AS (SELECT customer_id, count(*) AS r, max(t_dat) - min(t_dat) AS s FROM purchases GROUP BY 1),
pa AS (SELECT article_id, count(*) AS r FROM purchases GROUP BY 1),
v AS (SELECT 'customer_rows' AS measure, r AS x FROM pc UNION ALL SELECT 'article_rows', r FROM pa
      UNION ALL SELECT 'customer_span_days', s FROM pc),
rg AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1),
b AS (SELECT v.measure, CASE WHEN hi = lo THEN 26 ELSE least(floor((x - lo) * 50 / (hi - lo)) + 1, 50) END AS bin
      FROM v JOIN rg USING (measure)),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT measure, CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS l,
             CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) END / 50 AS w, range AS bin
      FROM rg, range(1, 51))
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, l + (g.bin - 1) * w AS lower, l + g.bin * w AS upper,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin
"""

TOP_CATEGORIES_SQL = """
WITH cat AS (
  SELECT article_id, 'product_type_name' AS attribute, product_type_name AS orig,
         lower(regexp_replace(product_type_name, '^\\s+|\\s+$', '', 'g')) AS k FROM articles
  UNION ALL
  SELECT article_id, 'product_group_name', product_group_name,
         lower(regexp_replace(product_group_name, '^\\s+|\\s+$', '', 'g')) FROM articles),
c AS (SELECT * FROM cat WHERE k IS NOT NULL AND k <> ''),
sp AS (SELECT attribute, k, orig, count(*) AS n FROM c GROUP BY 1, 2, 3),
best AS (SELECT attribute, k, orig AS name FROM (
  SELECT *, row_number() OVER (PARTITION BY attribute, k ORDER BY n DESC, orig) AS rn FROM sp) WHERE rn = 1),
sold AS (SELECT c.attribute, c.k, count(*) AS n_rows FROM purchases p JOIN c USING (article_id) GROUP BY 1, 2)
SELECT attribute, CAST(rank AS INTEGER) AS rank, name, n_rows FROM (
  SELECT s.attribute, b.name, s.n_rows,
         row_number() OVER (PARTITION BY s.attribute ORDER BY s.n_rows DESC, b.name) AS rank
  FROM sold s JOIN best b USING (attribute, k)) WHERE rank <= 15
"""

USER_BEHAVIOR_SQL = """
SELECT customer_id, count(*) AS n_purchases, count(DISTINCT article_id) AS n_articles, min(t_dat) AS first_date,
       max(t_dat) AS last_date, CAST(max(t_dat) - min(t_dat) AS INTEGER) AS span_days,
       count(*) / count(DISTINCT article_id) AS purchases_per_article
FROM purchases GROUP BY 1
"""

WEEKLY_ACTIVITY_SQL = """
WITH s AS (SELECT max(t_dat) - 168 AS start FROM purchases)
SELECT CAST(floor((t_dat - s.start) / 7) AS INTEGER) AS week, count(DISTINCT customer_id) AS n_customers,
       count(*) AS n_rows
FROM purchases, s WHERE t_dat >= s.start GROUP BY 1
"""

PURCHASE_DISTRIBUTION_SQL = """
WITH per AS (SELECT customer_id, count(*) AS x FROM purchases GROUP BY 1)
SELECT avg(x) AS mean_rows, median(x)::DOUBLE AS median_rows, min(x) AS min_rows, max(x) AS max_rows,
       stddev_samp(x) AS std_rows, count(*) FILTER (WHERE x = 1) AS users_1,
       count(*) FILTER (WHERE x BETWEEN 2 AND 5) AS users_2_5, count(*) FILTER (WHERE x >= 6) AS users_6_plus
FROM per
"""
