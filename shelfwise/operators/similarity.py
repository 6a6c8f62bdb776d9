"""Sparse cosine similarity between customers or between articles.

Weights live in a long table ``(entity, via, w)``. The cosine of two
entities is ``sum(w1 * w2) / (norm1 * norm2)`` over their shared ``via``
values. The number of such pairs grows with the square of a bestseller's
audience, so pairs are never shuffled: whole vectors are dealt to cells of
bounded size, each pair of entities meets in one cell, and only finished
similarities, the best k of them or sums of them leave it.

For logs where exact all-pairs comparison is too costly,
``approx_user_neighbors`` replaces the self-join by MinHash LSH buckets and
then scores only the colliding pairs exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.horizon import Horizon
from shelfwise.functions.ids import dense_index
from shelfwise.functions.workspace import cut_lineage
from shelfwise.functions.ranking import score_order, top_k
from shelfwise.functions.vectors import stretches
from shelfwise.plans.context import JobContext

# A cell compares at most about so many entities, with so many weights, on its left side with so many weights on its right.
CELL_ENTITIES, CELL_WEIGHTS = 16_384, 1 << 21
# Stands for a missing ``via``, which nobody shares.
NO_VIA = -(1 << 63)
# Similarities that a cell hands over at once.
OUTPUT_ROWS = 1 << 18
# Roles of a row in a cell.
RIGHT, LEFT, ASKED = 0, 1, 2


def _side(entity: np.ndarray, via: np.ndarray, w: np.ndarray, by_via: bool):
    """The entities of one side, their squared norms, and entity, ``via`` and weight of
    every row that can be shared, in the order of the entities or of ``via``."""
    ids, at = np.unique(entity, return_inverse=True)
    squares, shared = np.bincount(at, w**2, len(ids)), via != NO_VIA
    at, via, w = at[shared], via[shared], w[shared]
    order = np.argsort(via if by_via else at, kind="stable")
    return ids, squares, at[order], via[order], w[order]


def _cell_kernel(k: int | None, min_sim: float | None, by_keys: bool, places: int | None):
    """Compare the left vectors of a cell with its right ones through lists of who has each ``via``.

    With ``by_keys`` only entities that share a ``via`` of weight 0 meet.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        side, entity, via, w = (rows[c].to_numpy() for c in ("_side", "_entity", "_via", "_w"))
        ids, squares, at, key, weight = _side(*(c[side == LEFT] for c in (entity, via, w)), by_via=False)
        ids2, squares2, at2, key2, weight2 = _side(*(c[side == RIGHT] for c in (entity, via, w)), by_via=True)
        first, last = np.searchsorted(key2, key, "left"), np.searchsorted(key2, key, "right")
        bounds = np.searchsorted(at, np.arange(len(ids) + 1))
        found, waiting = [], 0
        for i in range(len(ids)):
            mine = slice(bounds[i], bounds[i + 1])
            n = last[mine] - first[mine]
            if not n.sum():
                continue
            # Everyone who shares a ``via``.
            near = stretches(first[mine], n)
            dots = np.bincount(at2[near], weight2[near] * np.repeat(weight[mine], n), len(ids2))
            met = np.zeros(len(ids2), bool)
            met[at2[near[weight2[near] == 0] if by_keys else near]] = True
            met &= ids2 != ids[i]
            others = np.flatnonzero(met)
            sims = dots[others] / np.sqrt(squares[i] * squares2[others])
            if min_sim is not None:
                others, sims = others[sims >= min_sim], sims[sims >= min_sim]
            if k is not None and len(sims) > k:
                rounded = sims if places is None else np.round(sims, places)
                good = np.flatnonzero(rounded >= np.partition(rounded, len(sims) - k)[len(sims) - k])
                good = good[np.lexsort((others[good], -rounded[good]))][:k]
                others, sims = others[good], sims[good]
            found.append((np.full(len(others), ids[i]), ids2[others], sims))
            waiting += len(others)
            if waiting >= OUTPUT_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["_a", "_b", "similarity"])
                found, waiting = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["_a", "_b", "similarity"])

    return kernel


def _sum_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each asked left entity and ``via``, sum the similarities to the right entities that have this ``via``."""
    rows = pa.Table.from_batches(batches)
    side, entity, via, w = (rows[c].to_numpy() for c in ("_side", "_entity", "_via", "_w"))
    ids, squares, at, key, weight = _side(*(c[side == LEFT] for c in (entity, via, w)), by_via=False)
    ids2, squares2, at2, key2, weight2 = _side(*(c[side == RIGHT] for c in (entity, via, w)), by_via=True)
    order = np.argsort(entity[side == ASKED], kind="stable")
    asked, wanted = entity[side == ASKED][order], via[side == ASKED][order]
    ranges = lambda keys, of: (np.searchsorted(keys, of, "left"), np.searchsorted(keys, of, "right"))
    (first, last), (have, have_end), (ask, ask_end) = ranges(key2, key), ranges(key2, wanted), ranges(asked, ids)
    bounds, sums = np.searchsorted(at, np.arange(len(ids) + 1)), np.zeros(len(asked))
    for i in np.flatnonzero(ask_end > ask):
        mine, pairs = slice(bounds[i], bounds[i + 1]), slice(ask[i], ask_end[i])
        n = last[mine] - first[mine]
        near = stretches(first[mine], n)
        sims = np.bincount(at2[near], weight2[near] * np.repeat(weight[mine], n), len(ids2)) / np.sqrt(squares[i] * squares2)
        sims[ids2 == ids[i]] = 0
        n = have_end[pairs] - have[pairs]
        sums[pairs] = np.bincount(np.repeat(np.arange(len(n)), n), sims[at2[stretches(have[pairs], n)]], len(n))
    some = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (asked, wanted, sums)], ["_entity", "_via", "_sum"])


def _cells(w: DataFrame, left: int, n_left: int, n: int) -> tuple[DataFrame, int]:
    """Deal rows ``(_role, _entity, _via, _w)`` to cells; also the number of blocks.

    Entities are hashed into groups on the left and blocks on the right, and a
    cell compares one group with one block. What is shuffled is the weights, once
    for each cell that needs them. Rows of role ``LEFT`` stand on both sides.
    ``left`` counts the left entities, ``n_left`` their rows and ``n`` all rows.
    """
    groups = max(1, math.ceil(n_left / CELL_WEIGHTS), math.ceil(left / CELL_ENTITIES))
    blocks = max(1, math.ceil(n / CELL_WEIGHTS))
    part = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "_entity"), F.lit(n))
    cell = lambda side, at: F.struct(F.lit(side).alias("_side"), at.cast("int").alias("_cell"))
    in_group = lambda side: F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: cell(side, part(1, groups) * blocks + b))
    in_block = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: cell(RIGHT, g * blocks + part(2, blocks)))
    places = F.when(F.col("_role") == ASKED, in_group(ASKED)).when(F.col("_role") == LEFT, F.concat(in_group(LEFT), in_block)).otherwise(in_block)
    dealt = w.select("_entity", "_via", "_w", F.explode(places).alias("_c"))
    cells = dealt.select("_c._cell", "_c._side", "_entity", "_via", "_w").repartition(2 * groups * blocks, "_cell")
    return cells, blocks


def cosine_sums(weights: DataFrame, entity: str, via: str, weight: str, pairs: DataFrame) -> DataFrame:
    """``(entity, via, similarity)``: for each of the distinct ``pairs``, the sum of the
    entity's similarities to all other entities that have this ``via``.

    Both ids are integers. Pairs are dealt to the cells of their entity and summed up
    there, so no similarity of two entities leaves its cell. Pairs with a sum of 0 are left out.
    """
    w = weights.select(F.col(entity).cast("long").alias("_entity"), F.col(via).cast("long").alias("_via"), F.col(weight).cast("double").alias("_w"))
    asked = pairs.select(F.col(entity).cast("long").alias("_entity"), F.col(via).cast("long").alias("_via")).dropna()
    wanted = asked.select("_entity").distinct().withColumn("_role", F.lit(LEFT))
    w = w.where(F.col("_entity").isNotNull()).join(wanted, "_entity", "left")
    w = w.select(F.coalesce("_role", F.lit(RIGHT)).alias("_role"), "_entity", F.coalesce("_via", F.lit(NO_VIA)).alias("_via"), "_w")
    rows = cut_lineage(w.unionByName(asked.select(F.lit(ASKED).alias("_role"), "_entity", "_via", F.lit(0.0).alias("_w"))))
    known, to_left = F.col("_role") != ASKED, F.col("_role") != RIGHT
    sizes = rows.agg(F.count_if(known).alias("n"), F.count_if(to_left).alias("n_left"), F.count_distinct(F.when(to_left, F.col("_entity"))).alias("left")).first()
    cells, _ = _cells(rows, sizes["left"], sizes["n_left"], sizes["n"])
    found = cells.groupBy("_cell").applyInArrow(_sum_kernel, "_entity long, _via long, _sum double")
    return found.groupBy(F.col("_entity").alias(entity), F.col("_via").alias(via)).agg(F.sum("_sum").alias("similarity"))


def cosine_pairs(
    weights: DataFrame,
    entity: str,
    via: str,
    weight: str,
    other: str,
    targets: DataFrame | None = None,
    k: int | None = None,
    min_sim: float | None = None,
    by_keys: bool = False,
    places: int | None = 9,
) -> DataFrame:
    """``(entity, other, similarity)`` for every ordered pair with a shared ``via``.

    ``targets`` (one column named ``entity``) restricts the left side.
    Pairs of an entity with itself are left out. ``min_sim`` drops lower
    similarities, and ``k`` keeps each left entity's k highest (compared after
    rounding to ``places``, ties by id). With ``by_keys``, rows of weight 0 are
    keys, and only pairs that share a key are compared.
    """
    w = weights.select(F.col(entity).alias("_key"), F.col(via).alias("_via"), F.col(weight).cast("double").alias("_w"))
    w = w.where(F.col("_key").isNotNull())
    kind = dict(w.dtypes)
    if targets is not None:
        wanted = targets.select(F.col(entity).alias("_key")).distinct().withColumn("_role", F.lit(LEFT))
        w = w.join(wanted, "_key", "left").withColumn("_role", F.coalesce("_role", F.lit(RIGHT)))
    else:
        w = w.withColumn("_role", F.lit(LEFT))
    # Long string ids are replaced by dense integers in the same order.
    if kind["_key"] == "string":
        ids = dense_index(w, "_key", "_entity")
        w = w.join(ids, "_key")
    else:
        w = w.withColumn("_entity", F.col("_key").cast("long"))
    if kind["_via"] == "string":
        w = w.join(dense_index(w, "_via", "_v"), "_via", "left").withColumn("_via", F.col("_v"))
    # A weight without ``via`` is part of its entity's norm alone.
    w = cut_lineage(w.select("_role", "_entity", F.coalesce(F.col("_via").cast("long"), F.lit(NO_VIA)).alias("_via"), "_w"))

    left = F.col("_role") == LEFT
    sizes = w.agg(F.count("*").alias("n"), F.count_if(left).alias("n_left"), F.count_distinct(F.when(left, F.col("_entity"))).alias("left")).first()
    cells, blocks = _cells(w, sizes["left"], sizes["n_left"], sizes["n"])
    out = cells.groupBy("_cell").applyInArrow(_cell_kernel(k, min_sim, by_keys, places), "_a long, _b long, similarity double")
    if k is not None and blocks > 1:
        closest = F.col("similarity") if places is None else F.round("similarity", places)
        out = top_k(out, "_a", [closest.desc(), F.col("_b")], k, rank_col=None)
    if kind["_key"] == "string":
        names = lambda at, name: ids.select(F.col("_entity").alias(at), F.col("_key").alias(name))
        return out.join(names("_a", entity), "_a").join(names("_b", other), "_b").select(entity, other, "similarity")
    return out.select(F.col("_a").cast(kind["_key"]).alias(entity), F.col("_b").cast(kind["_key"]).alias(other), "similarity")


def top_cosine_neighbors(
    weights: DataFrame,
    entity: str,
    via: str,
    weight: str,
    other: str,
    targets: DataFrame,
    k: int,
    min_sim: float | None = None,
) -> DataFrame:
    """Exact top-k cosine neighbours: ``(entity, other, similarity)``.

    Entities with equal vectors are equally similar to everyone, so only one of
    each such group, the one with the smallest id, takes part in the pair join. The
    many buyers of nothing but a bestseller thus count once. Each target keeps its
    k + 1 best groups, and each group stands for its k + 1 smallest ids: whatever
    lies beyond has k better neighbours. Similarities are compared after rounding
    to nine places, ties by id; only those above 0, and at least ``min_sim``, count.
    """
    w = weights.select(entity, via, F.col(weight).cast("double").alias("_w"))
    vectors = w.groupBy(entity).agg(F.sort_array(F.collect_list(F.struct(via, "_w"))).alias("_v"))
    vectors = vectors.select(entity, F.sha2(F.to_json("_v"), 256).alias("_v"))
    first = vectors.groupBy("_v").agg(F.min(entity).alias("_group"))
    groups = cut_lineage(vectors.join(first, "_v").select(entity, "_group"))
    wanted = groups.join(targets.select(entity).distinct(), entity, "left_semi")

    heads = w.join(groups.where(F.col(entity) == F.col("_group")).select(entity), entity, "left_semi")
    pairs = cosine_pairs(heads, entity, via, "_w", other, wanted.select(F.col("_group").alias(entity)), k + 1, min_sim)
    same = wanted.select(F.col("_group").alias(entity), F.col("_group").alias(other)).distinct().withColumn("similarity", F.lit(1.0))
    sims = pairs.unionByName(same).where(F.round("similarity", 9) > 0)
    if min_sim is not None:
        sims = sims.where(F.col("similarity") >= min_sim)
    closest = F.round("similarity", 9).desc()
    best = top_k(sims, entity, [closest, F.col(other)], k + 1, rank_col=None)
    members = top_k(groups, "_group", [F.col(entity)], k + 1, rank_col=None)
    found = (
        wanted.join(best.select(F.col(entity).alias("_group"), F.col(other).alias("_other"), "similarity"), "_group")
        .join(members.select(F.col("_group").alias("_other"), F.col(entity).alias(other)), "_other")
        .where(F.col(entity) != F.col(other))
        .select(entity, other, "similarity")
    )
    return top_k(found, entity, [closest, F.col(other)], k, rank_col=None)


def purchase_counts(train: DataFrame) -> DataFrame:
    """``(customer_id, article_id, purchase_count)`` over training rows."""
    return train.groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def cosine_edges(train: DataFrame) -> DataFrame:
    """Article-to-article cosine of purchase-count columns (ordered pairs, a != b)."""
    sims = cosine_pairs(purchase_counts(train), "article_id", "customer_id", "purchase_count", "other_article_id")
    return sims.select("article_id", "other_article_id", "similarity")


# --------------------------------------------------------------------------
# Customer neighbours for KNN recall


def knn_targets(purchases: DataFrame, h: Horizon) -> DataFrame:
    """Validation buyers who also have a training row."""
    val = purchases.where(h.is_validation()).select("customer_id").distinct()
    tr = purchases.where(h.is_train()).select("customer_id").distinct()
    return val.join(tr, "customer_id", "left_semi")


def recent_binary_vectors(purchases: DataFrame, h: Horizon, days: int = 28) -> DataFrame:
    """Distinct articles bought in the last ``days`` training days, weight 1."""
    return (
        purchases.where(h.since(days))
        .select("customer_id", "article_id")
        .distinct()
        .withColumn("bought", F.lit(1.0))
    )


def user_neighbors(
    purchases: DataFrame,
    h: Horizon,
    weeks: int = 4,
    k: int = 20,
    min_sim: float = 0.01,
) -> DataFrame:
    """For each validation buyer, the k most similar other customers.

    Binary cosine ``common / sqrt(n_u * n_v)`` over the articles bought in the
    last ``7 * weeks`` training days; only similarities >= ``min_sim``.
    """
    vecs = recent_binary_vectors(purchases, h, 7 * weeks)
    sims = top_cosine_neighbors(
        vecs, "customer_id", "article_id", "bought", "neighbor_id", knn_targets(purchases, h), k, min_sim
    )
    ranked = top_k(sims, "customer_id", [F.round("similarity", 9).desc(), F.col("neighbor_id")], k)
    return ranked.select("customer_id", "neighbor_id", "similarity", F.col("rank").cast("int"))


def userknn_candidates(neighbors: DataFrame, train: DataFrame, k: int = 15) -> DataFrame:
    """Articles a buyer's neighbours bought in training and the buyer has not.

    ``userknn_score(a) = sum of similarity over neighbours who bought a``,
    each neighbour counted once per article.
    """
    bought = train.select("customer_id", "article_id").distinct()
    nb_items = bought.select(F.col("customer_id").alias("neighbor_id"), "article_id")
    summed = (
        neighbors.select("customer_id", "neighbor_id", "similarity")
        .join(nb_items, "neighbor_id")
        .groupBy("customer_id", "article_id")
        .agg(F.sum("similarity").alias("userknn_score"))
    )
    fresh = summed.join(bought, ["customer_id", "article_id"], "left_anti")
    ranked = top_k(fresh, "customer_id", [score_order("userknn_score"), F.col("article_id")], k)
    return ranked.select("customer_id", "article_id", "userknn_score", F.col("rank").cast("int"))


def approx_user_neighbors(
    purchases: DataFrame,
    h: Horizon,
    weeks: int = 4,
    k: int = 20,
    min_sim: float = 0.01,
    hash_tables: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Approximate ``user_neighbors`` through MinHash LSH.

    Each customer's article set is min-hashed ``hash_tables`` times with
    seeded hash functions of the article id; customers that share a min-hash
    in any table become a candidate pair. Only candidate pairs are scored,
    with the exact binary cosine, so the work follows the number of colliding
    pairs instead of the product of every article's audience.
    """
    vecs = recent_binary_vectors(purchases, h, 7 * weeks)
    hashed = [F.min(F.xxhash64(F.lit(seed), F.lit(t), F.col("article_id"))).alias(f"_{t}") for t in range(hash_tables)]
    minima = vecs.groupBy("customer_id").agg(*hashed)
    # Keys are negative, so that none equals an article id.
    keys = F.array(*(F.xxhash64(F.lit(t), f"_{t}").bitwiseOR(F.lit(-(1 << 63))) for t in range(hash_tables)))
    signatures = minima.select("customer_id", F.explode(keys).alias("article_id"), F.lit(0.0).alias("bought"))
    return cosine_pairs(
        vecs.unionByName(signatures), "customer_id", "article_id", "bought", "neighbor_id",
        knn_targets(purchases, h), k, min_sim, by_keys=True, places=None,
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def run_cosine_edges(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return cosine_edges(ctx.train)


def run_user_neighbors(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return user_neighbors(ctx.purchases, ctx.horizon)


def run_userknn_candidates(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return userknn_candidates(user_neighbors(ctx.purchases, ctx.horizon), ctx.train)


def run_approx_user_neighbors(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return approx_user_neighbors(ctx.purchases, ctx.horizon)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

_HORIZON_CTE = """
WITH horizon AS (SELECT max(t_dat) - 8 AS train_end FROM purchases),
train AS (SELECT p.* FROM purchases p, horizon h WHERE p.t_dat <= h.train_end),
anchor AS (SELECT max(t_dat) AS as_of FROM train)
"""

USER_NEIGHBORS_SQL = _HORIZON_CTE + """,
vec AS (SELECT DISTINCT t.customer_id, t.article_id FROM train t, anchor a WHERE a.as_of - t.t_dat <= 28),
n AS (SELECT customer_id, count(*) AS n FROM vec GROUP BY 1),
targets AS (SELECT DISTINCT customer_id FROM purchases, horizon h WHERE t_dat > h.train_end
            INTERSECT SELECT DISTINCT customer_id FROM train),
common AS (SELECT a.customer_id, b.customer_id AS neighbor_id, count(*) AS c
           FROM vec a JOIN vec b USING (article_id)
           WHERE a.customer_id IN (SELECT customer_id FROM targets) AND a.customer_id <> b.customer_id
           GROUP BY 1, 2),
sim AS (SELECT c.customer_id, c.neighbor_id, c.c / sqrt(n1.n * n2.n) AS similarity
        FROM common c JOIN n n1 ON n1.customer_id = c.customer_id JOIN n n2 ON n2.customer_id = c.neighbor_id)
SELECT customer_id, neighbor_id, similarity, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank
  FROM sim WHERE similarity >= 0.01) WHERE rank <= 20
"""

USERKNN_CANDIDATES_SQL = """
WITH nb AS (""" + USER_NEIGHBORS_SQL + """),
bought AS (SELECT DISTINCT customer_id, article_id FROM purchases
           WHERE t_dat <= (SELECT max(t_dat) - 8 FROM purchases)),
s AS (SELECT nb.customer_id, b.article_id, sum(nb.similarity) AS userknn_score
      FROM nb JOIN bought b ON b.customer_id = nb.neighbor_id GROUP BY 1, 2),
f AS (SELECT * FROM s WHERE NOT EXISTS (
        SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.article_id = s.article_id))
SELECT customer_id, article_id, userknn_score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(userknn_score, 9) DESC, article_id) AS rank
  FROM f) WHERE rank <= 15
"""

COSINE_EDGES_SQL = _HORIZON_CTE + """,
c AS (SELECT customer_id, article_id, count(*)::DOUBLE AS c FROM train GROUP BY 1, 2),
norm AS (SELECT article_id, sqrt(sum(c * c)) AS n FROM c GROUP BY 1),
d AS (SELECT a.article_id, b.article_id AS other_article_id, sum(a.c * b.c) AS dot
      FROM c a JOIN c b USING (customer_id) WHERE a.article_id <> b.article_id GROUP BY 1, 2)
SELECT d.article_id, d.other_article_id, d.dot / (n1.n * n2.n) AS similarity
FROM d JOIN norm n1 ON n1.article_id = d.article_id JOIN norm n2 ON n2.article_id = d.other_article_id
"""
