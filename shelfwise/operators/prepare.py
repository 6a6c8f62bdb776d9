"""Preparation: trailing windows, user activity and segments, sampling,
temporal splits, item filters, ground truth, checks, ids and manifests."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.horizon import Horizon
from shelfwise.functions.ids import dense_index
from shelfwise.functions.joins import attach_row
from shelfwise.functions.sampling import choose_exact
from shelfwise.plans.context import JobContext

log = logging.getLogger(__name__)

PURCHASE_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]

# Activity levels on right-closed bins of purchase rows: (0,5], (5,10], (10,20], (20,50], above 50.
ACTIVITY_LEVELS = ["low", "medium", "high", "very_high", "extreme"]
ACTIVITY_UPPER_BOUNDS = [5, 10, 20, 50]


def trailing_window(purchases: DataFrame, max_date: dt.date, weeks: int = 24) -> DataFrame:
    """Rows of the last ``7 * weeks`` days before ``max_date`` (inclusive of
    the start day), with ``week`` counted from the window start (0..weeks)."""
    start = max_date - dt.timedelta(days=7 * weeks)
    return purchases.where(F.col("t_dat") >= F.lit(start)).select(
        *PURCHASE_COLUMNS,
        F.floor(F.datediff(F.col("t_dat"), F.lit(start)) / 7).cast("int").alias("week"),
    )


def user_activity(window_rows: DataFrame) -> DataFrame:
    """Rows, first and last week, active weeks and week span per customer."""
    return window_rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.countDistinct("week").alias("active_weeks"),
    ).select(
        "customer_id",
        F.col("total_purchases").cast("long"),
        F.col("first_week").cast("int"),
        F.col("last_week").cast("int"),
        F.col("active_weeks").cast("long"),
        (F.col("last_week") - F.col("first_week") + 1).cast("int").alias("week_span"),
    )


def activity_level(n) -> F.Column:
    expr = F.when(n <= ACTIVITY_UPPER_BOUNDS[0], F.lit(ACTIVITY_LEVELS[0]))
    for bound, level in zip(ACTIVITY_UPPER_BOUNDS[1:], ACTIVITY_LEVELS[1:-1]):
        expr = expr.when(n <= bound, F.lit(level))
    return expr.otherwise(F.lit(ACTIVITY_LEVELS[-1]))


def user_segments(activity: DataFrame, cold_max: int = 1, min_purchases: int = 1) -> DataFrame:
    """Cold-start and regular flags and the activity level.

    With the defaults a cold-start customer (one purchase) is also regular.
    """
    n = F.col("total_purchases")
    return activity.select(
        "customer_id",
        "total_purchases",
        (n <= cold_max).alias("is_cold_start"),
        (n >= min_purchases).alias("is_regular"),
        activity_level(n).alias("activity_level"),
    )


def stratum_quotas(segments: DataFrame, target: int = 50000, cold_ratio: float = 0.15) -> DataFrame:
    """Share the regular-user target across activity levels by their sizes.

    Quotas are rounded half to even; the remainder goes to the largest quota
    (the first level in level order on a tie). All five levels are listed.
    """
    spark = segments.sparkSession
    n = target - int(target * cold_ratio)
    levels = spark.createDataFrame([(lvl, i) for i, lvl in enumerate(ACTIVITY_LEVELS)], "activity_level string, _ord int")
    counts = segments.where("is_regular").groupBy("activity_level").agg(F.count(F.lit(1)).alias("users"))
    # The level table has five rows; its windows are tiny.
    table = levels.join(counts, "activity_level", "left").fillna({"users": 0})
    total = Window.partitionBy()
    table = table.withColumn("_all", F.sum("users").over(total))
    table = table.withColumn(
        "_q",
        F.when(F.col("_all") > 0, F.bround(F.col("users") / F.col("_all") * F.lit(n), 0)).otherwise(0).cast("long"),
    )
    table = table.withColumn("_rest", F.lit(n) - F.sum("_q").over(total))
    table = table.withColumn("_pick", F.row_number().over(Window.orderBy(F.col("_q").desc(), F.col("_ord"))))
    return table.select(
        "activity_level",
        F.col("users").cast("long"),
        (F.col("_q") + F.when(F.col("_pick") == 1, F.col("_rest")).otherwise(0)).cast("long").alias("quota"),
    ).orderBy("_ord")


def stratified_user_sample(
    segments: DataFrame,
    target: int = 50000,
    cold_ratio: float = 0.15,
    stratify: bool = True,
    seed: int = 42,
) -> DataFrame:
    """Cold-start users plus an exact-quota sample of regular users.

    ``min(floor(target * cold_ratio), cold users)`` cold-start users and, per
    activity level, ``min(quota, users)`` regular users, each chosen uniformly
    at random by a seeded hash; a user chosen twice appears once.
    """
    cold_n = int(target * cold_ratio)
    cold = choose_exact(segments.where("is_cold_start"), ["customer_id"], cold_n, seed=seed)
    regular = segments.where("is_regular")
    if stratify:
        quotas = stratum_quotas(segments, target, cold_ratio).select("activity_level", "quota")
        reg = choose_exact(regular, ["customer_id"], quotas, strata=["activity_level"], seed=seed)
    else:
        reg = choose_exact(regular, ["customer_id"], target - cold_n, seed=seed)
    chosen = cold.where("chosen").select("customer_id").unionByName(reg.where("chosen").select("customer_id")).distinct()
    return chosen.join(segments, "customer_id").select("customer_id", "activity_level", "is_cold_start")


def restrict(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a semi join)."""
    on = [on] if isinstance(on, str) else on
    return df.join(keys.select(*on).distinct(), on, "left_semi")


def active_cohort(purchases: DataFrame, h: Horizon, weeks: int = 3) -> DataFrame:
    """Validation buyers plus buyers of the last ``7 * weeks`` training days."""
    start = h.train_end - dt.timedelta(days=7 * weeks)
    rows = purchases.where(F.col("t_dat") > F.lit(start))
    return rows.groupBy("customer_id").agg(
        F.bool_or(h.is_validation()).alias("in_validation"),
        F.bool_or(h.is_train()).alias("recent_train"),
    )


def temporal_split(purchases: DataFrame, h: Horizon) -> DataFrame:
    """Every row with ``split`` = 'train' (on or before ``train_end``) or 'validation'."""
    return purchases.select(
        *PURCHASE_COLUMNS, F.when(h.is_train(), F.lit("train")).otherwise(F.lit("validation")).alias("split")
    )


def item_filter(purchases: DataFrame, h: Horizon, min_purchases: int = 5) -> DataFrame:
    """Articles with at least ``min_purchases`` training rows or any validation row."""
    per = purchases.groupBy("article_id").agg(
        F.count_if(h.is_train()).alias("n_train"), F.bool_or(h.is_validation()).alias("in_validation")
    )
    return per.where((F.col("n_train") >= min_purchases) | F.col("in_validation")).select(
        "article_id", F.col("n_train").cast("long"), "in_validation"
    )


def filtered_purchase_log(purchases: DataFrame, h: Horizon, weeks: int = 24, min_purchases: int = 5) -> DataFrame:
    """The trailing window's rows of kept articles, with ``week`` and ``split``.

    Only sales inside the window decide which articles stay; every article with a
    validation row does.
    """
    window = trailing_window(purchases, h.max_date, weeks)
    kept = item_filter(window, h, min_purchases).select("article_id")
    split = F.when(h.is_train(), F.lit("train")).otherwise(F.lit("validation"))
    return window.withColumn("split", split).join(kept, "article_id", "left_semi").select(*PURCHASE_COLUMNS, "week", "split")


def ground_truth(validation: DataFrame) -> DataFrame:
    """What each customer bought in validation, repeats kept, ids ascending."""
    g = validation.groupBy("customer_id").agg(F.array_sort(F.collect_list("article_id")).alias("purchased_articles"))
    return g.select(
        "customer_id",
        "purchased_articles",
        F.size("purchased_articles").alias("n_items"),
        F.size(F.array_distinct("purchased_articles")).alias("n_distinct"),
    )


def data_checks(purchases: DataFrame, customers: DataFrame, articles: DataFrame, h: Horizon) -> DataFrame:
    """Null counts per column, row count, unknown references and validation
    customers unseen in training, as ``(table_name, check_name, value)``."""
    from shelfwise.sources.stages import null_counts

    parts = []
    for name, df in [("purchases", purchases), ("customers", customers), ("articles", articles)]:
        parts.append(
            null_counts(df, name).select(
                "table_name", F.concat(F.lit("nulls:"), F.col("column_name")).alias("check_name"), F.col("nulls").alias("value")
            )
        )
    known_c = customers.select("customer_id").distinct().withColumn("_kc", F.lit(1))
    known_a = articles.select("article_id").distinct().withColumn("_ka", F.lit(1))
    refs = (
        purchases.select("customer_id", "article_id")
        .join(known_c, "customer_id", "left")
        .join(known_a, "article_id", "left")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_kc").isNull()).alias("unknown_customer"),
            F.count_if(F.col("_ka").isNull()).alias("unknown_article"),
        )
    )
    per_cust = purchases.groupBy("customer_id").agg(
        F.bool_or(h.is_validation()).alias("_v"), F.bool_or(h.is_train()).alias("_t")
    )
    unseen = per_cust.agg(F.count_if(F.col("_v") & ~F.col("_t")).alias("val_customers_not_in_train"))
    both = attach_row(refs, unseen)
    stacked = both.selectExpr(
        "stack(4, 'rows', rows, 'unknown_customer', unknown_customer, 'unknown_article', unknown_article, "
        "'val_customers_not_in_train', val_customers_not_in_train) AS (check_name, value)"
    ).select(F.lit("purchases").alias("table_name"), "check_name", "value")
    out = stacked
    for p in parts:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("value").cast("long"))


def dense_id_index(purchases: DataFrame) -> DataFrame:
    """Every purchasing customer's zero-based position in ascending id order."""
    return dense_index(purchases, "customer_id", "user_index")


def interaction_matrix(train: DataFrame) -> DataFrame:
    """``(customer_id, article_id, purchase_count, bought)`` over training rows."""
    return train.groupBy("customer_id", "article_id").agg(
        F.count(F.lit(1)).cast("long").alias("purchase_count")
    ).withColumn("bought", F.lit(1))


def matrix_density(matrix: DataFrame) -> DataFrame:
    """Pairs / (customers x articles), one row."""
    return matrix.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("article_id").alias("articles"),
    ).withColumn("density", F.col("pairs") / (F.col("customers") * F.col("articles")))


_INTEGER_RANGES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]


def narrow_type_plan(tables: dict[str, DataFrame]) -> DataFrame:
    """Smallest storage type for each numeric column from its value range.

    Integers take the first of tinyint, smallint, int, bigint whose range
    strictly contains min and max; floating columns take float; a column with
    no value keeps its type. One aggregate pass per table.
    """
    parts = []
    for table, df in tables.items():
        numeric = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        if not numeric:
            continue
        aggs = []
        for f in numeric:
            c = F.col(f.name)
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                c = F.when(~F.isnan(c), c)
            aggs += [F.min(c).cast("double").alias(f"{f.name}__min"), F.max(c).cast("double").alias(f"{f.name}__max")]
        row = df.agg(*aggs)
        stack = ", ".join(
            f"'{f.name}', '{f.dataType.simpleString()}', "
            f"'{'float' if isinstance(f.dataType, T.FractionalType) else 'integer'}', `{f.name}__min`, `{f.name}__max`"
            for f in numeric
        )
        parts.append(
            row.selectExpr(f"stack({len(numeric)}, {stack}) AS (column_name, own_type, kind, min_value, max_value)").withColumn(
                "table_name", F.lit(table)
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    lo, hi = F.col("min_value"), F.col("max_value")
    choice = F.lit(None).cast("string")
    for name, tmin, tmax in reversed(_INTEGER_RANGES):
        choice = F.when((lo > F.lit(float(tmin))) & (hi < F.lit(float(tmax))), F.lit(name)).otherwise(choice)
    narrow = (
        F.when(lo.isNull(), F.col("own_type"))
        .when(F.col("kind") == "float", F.lit("float"))
        .otherwise(F.coalesce(choice, F.col("own_type")))
    )
    return out.select("table_name", "column_name", "min_value", "max_value", narrow.alias("narrow_type"))


def dataset_manifest(purchases: DataFrame, h: Horizon) -> DataFrame:
    """Split dates and row, customer and article counts of both splits (one row)."""
    tr, va = h.is_train(), h.is_validation()
    return purchases.agg(
        F.min(F.when(tr, F.col("t_dat"))).alias("train_start"),
        F.max(F.when(tr, F.col("t_dat"))).alias("train_end"),
        F.min(F.when(va, F.col("t_dat"))).alias("val_start"),
        F.max(F.when(va, F.col("t_dat"))).alias("val_end"),
        F.count_if(tr).cast("long").alias("train_rows"),
        F.count_if(va).cast("long").alias("val_rows"),
        F.countDistinct(F.when(tr, F.col("customer_id"))).cast("long").alias("train_customers"),
        F.countDistinct(F.when(va, F.col("customer_id"))).cast("long").alias("val_customers"),
        F.countDistinct(F.when(tr, F.col("article_id"))).cast("long").alias("train_articles"),
        F.countDistinct(F.when(va, F.col("article_id"))).cast("long").alias("val_articles"),
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def _window_rows(ctx: JobContext) -> DataFrame:
    return trailing_window(ctx.purchases, ctx.horizon.max_date)


def run_trailing_window(spark, data_dir: str) -> DataFrame:
    return _window_rows(JobContext(spark, data_dir))


def run_filtered_purchase_log(spark, data_dir: str) -> DataFrame:
    """Write the filtered log's training and validation rows, its articles and its
    customers as separate tables; return the log."""
    from shelfwise.sources.stages import write_stage

    ctx = JobContext(spark, data_dir)
    rows = write_stage(filtered_purchase_log(ctx.purchases, ctx.horizon), spark, "filtered_purchases")
    for split in ("train", "validation"):
        write_stage(rows.where(F.col("split") == split), spark, f"{split}_purchases")
    write_stage(restrict(ctx.articles, rows.select("article_id"), "article_id"), spark, "kept_articles")
    write_stage(restrict(ctx.customers, _window_rows(ctx).select("customer_id"), "customer_id"), spark, "kept_customers")
    return rows


def run_user_activity(spark, data_dir: str) -> DataFrame:
    return user_activity(_window_rows(JobContext(spark, data_dir)))


def run_user_segments(spark, data_dir: str) -> DataFrame:
    return user_segments(user_activity(_window_rows(JobContext(spark, data_dir))))


def run_stratum_quotas(spark, data_dir: str) -> DataFrame:
    return stratum_quotas(user_segments(user_activity(_window_rows(JobContext(spark, data_dir)))))


def run_stratified_user_sample(spark, data_dir: str) -> DataFrame:
    """Draw the sample, then write the purchases, customers and articles of
    the chosen customers as stage tables."""
    from shelfwise.sources.stages import write_stage

    ctx = JobContext(spark, data_dir)
    sample = write_stage(
        stratified_user_sample(user_segments(user_activity(_window_rows(ctx)))), spark, "user_sample"
    )
    kept = write_stage(restrict(ctx.purchases, sample, "customer_id"), spark, "sample_purchases")
    write_stage(restrict(ctx.customers, sample, "customer_id"), spark, "sample_customers")
    write_stage(restrict(ctx.articles, kept, "article_id"), spark, "sample_articles")
    return sample


def run_active_cohort(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return active_cohort(ctx.purchases, ctx.horizon)


def run_temporal_split(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return temporal_split(ctx.purchases, ctx.horizon)


def run_item_filter(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return item_filter(ctx.purchases, ctx.horizon)


def run_ground_truth(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return ground_truth(ctx.validation)


def run_data_checks(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return data_checks(ctx.purchases, ctx.customers, ctx.articles, ctx.horizon)


def run_dense_id_index(spark, data_dir: str) -> DataFrame:
    return dense_id_index(JobContext(spark, data_dir).purchases)


def run_interaction_matrix(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    matrix = interaction_matrix(ctx.train)
    row = matrix_density(matrix).first()
    log.info("interaction matrix density: %s", row["density"] if row else None)
    return matrix


def run_narrow_type_plan(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return narrow_type_plan({"purchases": ctx.purchases, "customers": ctx.customers, "articles": ctx.articles})


def run_dataset_manifest(spark, data_dir: str) -> DataFrame:
    """The manifest row, also written as a JSON document beside the stage tables."""
    from shelfwise.sources.stages import write_json_document

    ctx = JobContext(spark, data_dir)
    manifest = dataset_manifest(ctx.purchases, ctx.horizon)
    row = manifest.first()
    write_json_document(spark, "dataset_manifest", row.asDict() if row else {})
    return manifest


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

TRAILING_WINDOW_SQL = """
WITH s AS (SELECT max(t_dat) - 168 AS start FROM purchases)
SELECT t_dat, customer_id, article_id, price, sales_channel_id, CAST(floor((t_dat - s.start) / 7) AS INTEGER) AS week
FROM purchases, s WHERE t_dat >= s.start
"""

FILTERED_PURCHASE_LOG_SQL = """
WITH w AS (""" + TRAILING_WINDOW_SQL + """),
m AS (SELECT max(t_dat) - 8 AS train_end FROM purchases),
k AS (SELECT article_id FROM w, m GROUP BY 1
      HAVING count(*) FILTER (t_dat <= train_end) >= 5 OR count(*) FILTER (t_dat > train_end) > 0)
SELECT w.*, CASE WHEN t_dat <= train_end THEN 'train' ELSE 'validation' END AS split
FROM w, m WHERE article_id IN (SELECT article_id FROM k)
"""

USER_ACTIVITY_SQL = """
WITH w AS (""" + TRAILING_WINDOW_SQL + """)
SELECT customer_id, count(*) AS total_purchases, min(week) AS first_week, max(week) AS last_week,
       count(DISTINCT week) AS active_weeks, CAST(max(week) - min(week) + 1 AS INTEGER) AS week_span
FROM w GROUP BY 1
"""

USER_SEGMENTS_SQL = """
WITH a AS (""" + USER_ACTIVITY_SQL + """)
SELECT customer_id, total_purchases, total_purchases <= 1 AS is_cold_start, total_purchases >= 1 AS is_regular,
       CASE WHEN total_purchases <= 5 THEN 'low' WHEN total_purchases <= 10 THEN 'medium'
            WHEN total_purchases <= 20 THEN 'high' WHEN total_purchases <= 50 THEN 'very_high' ELSE 'extreme' END
         AS activity_level
FROM a
"""

STRATUM_QUOTAS_SQL = """
WITH s AS (""" + USER_SEGMENTS_SQL + """),
levels AS (SELECT * FROM (VALUES ('low', 0), ('medium', 1), ('high', 2), ('very_high', 3), ('extreme', 4)) v(activity_level, ord)),
c AS (SELECT l.activity_level, l.ord, count(s.customer_id) AS users
      FROM levels l LEFT JOIN s ON s.activity_level = l.activity_level AND s.is_regular GROUP BY 1, 2),
q AS (SELECT *, CASE WHEN sum(users) OVER () > 0
                     THEN CAST(round_even(users / sum(users) OVER () * 42500, 0) AS BIGINT) ELSE 0 END AS q FROM c),
r AS (SELECT *, 42500 - sum(q) OVER () AS rest, row_number() OVER (ORDER BY q DESC, ord) AS pick FROM q)
SELECT activity_level, users, q + CASE WHEN pick = 1 THEN rest ELSE 0 END AS quota FROM r
"""

ACTIVE_COHORT_SQL = """
WITH h AS (SELECT max(t_dat) - 8 AS train_end FROM purchases)
SELECT customer_id, bool_or(t_dat > h.train_end) AS in_validation, bool_or(t_dat <= h.train_end) AS recent_train
FROM purchases, h WHERE t_dat > h.train_end - 21 GROUP BY 1
"""

TEMPORAL_SPLIT_SQL = """
WITH h AS (SELECT max(t_dat) - 8 AS train_end FROM purchases)
SELECT t_dat, customer_id, article_id, price, sales_channel_id,
       CASE WHEN t_dat <= h.train_end THEN 'train' ELSE 'validation' END AS split
FROM purchases, h
"""

ITEM_FILTER_SQL = """
WITH h AS (SELECT max(t_dat) - 8 AS train_end FROM purchases),
a AS (SELECT article_id, count(*) FILTER (WHERE t_dat <= h.train_end) AS n_train,
             bool_or(t_dat > h.train_end) AS in_validation FROM purchases, h GROUP BY 1)
SELECT * FROM a WHERE n_train >= 5 OR in_validation
"""

GROUND_TRUTH_SQL = """
SELECT customer_id, list_sort(list(article_id)) AS purchased_articles, CAST(count(*) AS INTEGER) AS n_items,
       CAST(count(DISTINCT article_id) AS INTEGER) AS n_distinct
FROM purchases WHERE t_dat > (SELECT max(t_dat) - 8 FROM purchases) GROUP BY 1
"""

INTERACTION_MATRIX_SQL = """
SELECT customer_id, article_id, count(*) AS purchase_count, 1 AS bought FROM purchases
WHERE t_dat <= (SELECT max(t_dat) - 8 FROM purchases) GROUP BY 1, 2
"""

DENSE_ID_INDEX_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS user_index
FROM (SELECT DISTINCT customer_id FROM purchases)
"""

DATASET_MANIFEST_SQL = """
WITH h AS (SELECT max(t_dat) - 8 AS e FROM purchases)
SELECT min(t_dat) FILTER (WHERE t_dat <= e) AS train_start, max(t_dat) FILTER (WHERE t_dat <= e) AS train_end,
       min(t_dat) FILTER (WHERE t_dat > e) AS val_start, max(t_dat) FILTER (WHERE t_dat > e) AS val_end,
       count(*) FILTER (WHERE t_dat <= e) AS train_rows, count(*) FILTER (WHERE t_dat > e) AS val_rows,
       count(DISTINCT customer_id) FILTER (WHERE t_dat <= e) AS train_customers,
       count(DISTINCT customer_id) FILTER (WHERE t_dat > e) AS val_customers,
       count(DISTINCT article_id) FILTER (WHERE t_dat <= e) AS train_articles,
       count(DISTINCT article_id) FILTER (WHERE t_dat > e) AS val_articles
FROM purchases, h
"""


def _data_checks_sql() -> str:
    from shelfwise.sources.tables import SCHEMAS

    parts = []
    for table in ("purchases", "customers", "articles"):
        for f in SCHEMAS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, 'nulls:{f.name}' AS check_name, count(*) FILTER (WHERE {f.name} IS NULL) AS value FROM {table}")
    parts += [
        "SELECT 'purchases', 'rows', count(*) FROM purchases",
        "SELECT 'purchases', 'unknown_customer', count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) FROM purchases",
        "SELECT 'purchases', 'unknown_article', count(*) FILTER (WHERE article_id NOT IN (SELECT article_id FROM articles)) FROM purchases",
        "SELECT 'purchases', 'val_customers_not_in_train', count(*) FROM (SELECT customer_id FROM purchases "
        "GROUP BY 1 HAVING bool_or(t_dat > (SELECT max(t_dat) - 8 FROM purchases)) "
        "AND NOT bool_or(t_dat <= (SELECT max(t_dat) - 8 FROM purchases)))",
    ]
    return "\nUNION ALL\n".join(parts)


DATA_CHECKS_SQL = _data_checks_sql()


def _narrow_type_plan_sql() -> str:
    from pyspark.sql import types as T

    from shelfwise.sources.tables import SCHEMAS

    parts = []
    for table in ("purchases", "customers", "articles"):
        for f in SCHEMAS[table].fields:
            if not isinstance(f.dataType, T.NumericType):
                continue
            floating = isinstance(f.dataType, T.FractionalType)
            v = f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END" if floating else f.name
            own = f.dataType.simpleString()
            if floating:
                narrow = f"CASE WHEN min({v}) IS NULL THEN '{own}' ELSE 'float' END"
            else:
                narrow = (
                    f"CASE WHEN min({v}) IS NULL THEN '{own}' "
                    f"WHEN min({v}) > -128 AND max({v}) < 127 THEN 'tinyint' "
                    f"WHEN min({v}) > -32768 AND max({v}) < 32767 THEN 'smallint' "
                    f"WHEN min({v}) > -2147483648 AND max({v}) < 2147483647 THEN 'int' ELSE 'bigint' END"
                )
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, min({v})::DOUBLE AS min_value, "
                f"max({v})::DOUBLE AS max_value, {narrow} AS narrow_type FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NARROW_TYPE_PLAN_SQL = _narrow_type_plan_sql()
