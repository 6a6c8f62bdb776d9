"""Property and brute-force checks for queries without a single SQL answer."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.horizon import horizon
from shelfwise.operators import prepare, similarity, training
from shelfwise.plans.context import JobContext
from tests.oracle import duckdb_result


@pytest.fixture(scope="module")
def ctx(spark, sf001):
    return JobContext(spark, sf001)


def test_stratified_row_split_exact_and_stable(spark, ctx):
    labeled = training.labeled_pairs(ctx)
    split = training.stratified_row_split(labeled)
    counts = {(r["label"], r["split"]): r["n"] for r in split.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    per_label = {r["label"]: r["n"] for r in labeled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    for label, n in per_label.items():
        assert counts.get((label, "val"), 0) == math.ceil(0.15 * n)
    again = training.stratified_row_split(labeled.repartition(3))
    a = {(r.customer_id, r.article_id, r.split) for r in split.collect()}
    b = {(r.customer_id, r.article_id, r.split) for r in again.collect()}
    assert a == b


def test_downsample_negatives_size(spark, ctx):
    labeled = training.labeled_pairs(ctx)
    pos = labeled.where("label = 1").count()
    neg = labeled.where("label = 0").count()
    out = training.downsample_negatives(labeled)
    assert out.where("label = 1").count() == pos
    assert out.where("label = 0").count() == min(math.floor(pos * (1 - 0.3) / 0.3), neg)
    assert out.select("customer_id", "article_id").distinct().count() == out.count()


def test_user_holdout_exact(spark, ctx):
    labeled = training.labeled_pairs(ctx)
    n = labeled.where("user_type = 'validation'").select("customer_id").distinct().count()
    out = training.user_holdout(labeled)
    assert out.count() == n
    assert out.where("split = 'test'").count() == math.ceil(0.3 * n)


def test_stratified_user_sample_quotas(spark, ctx):
    segments = prepare.user_segments(prepare.user_activity(prepare.trailing_window(ctx.purchases, ctx.horizon.max_date)))
    quotas = {r["activity_level"]: (r["users"], r["quota"]) for r in prepare.stratum_quotas(segments).collect()}
    assert sum(q for _, q in quotas.values()) == 42500
    # Small targets make the quotas bind.
    sample = prepare.stratified_user_sample(segments, target=200, cold_ratio=0.15)
    small = {r["activity_level"]: r["quota"] for r in prepare.stratum_quotas(segments, 200, 0.15).collect()}
    reg = segments.where("is_regular").join(sample.select("customer_id"), "customer_id", "left_semi")
    chosen = {r["activity_level"]: r["n"] for r in reg.groupBy("activity_level").agg(F.count("*").alias("n")).collect()}
    cold_total = segments.where("is_cold_start").count()
    cold_chosen = sample.where("is_cold_start").count()
    assert min(30, cold_total) <= cold_chosen <= cold_total
    assert sample.select("customer_id").distinct().count() == sample.count()
    for level, (users, _) in quotas.items():
        q = small[level]
        # Cold-start users are regular too; a level may receive a few extra through the cold draw.
        assert chosen.get(level, 0) >= min(q, users)


def test_dense_index_laws(spark, ctx):
    idx = prepare.dense_id_index(ctx.purchases).collect()
    ids = sorted(r.customer_id for r in idx)
    by_id = {r.customer_id: r.user_index for r in idx}
    assert [by_id[c] for c in ids] == list(range(len(ids)))


def test_approx_user_neighbors_recall(spark, ctx):
    exact = similarity.user_neighbors(ctx.purchases, ctx.horizon).select("customer_id", "neighbor_id")
    approx = similarity.approx_user_neighbors(ctx.purchases, ctx.horizon)
    e = {(r[0], r[1]) for r in exact.collect()}
    a = {(r.customer_id, r.neighbor_id): r.similarity for r in approx.collect()}
    assert len(e) > 0
    assert len(e & set(a)) / len(e) >= 0.9
    exact_sims = {
        (r.customer_id, r.neighbor_id): r.similarity
        for r in similarity.user_neighbors(ctx.purchases, ctx.horizon, k=10_000).collect()
    }
    for pair, sim in a.items():
        assert pair[0] != pair[1] and sim >= 0.01
        assert math.isclose(sim, exact_sims[pair], rel_tol=1e-12)


def test_horizon_dates(spark, ctx):
    h = horizon(ctx.purchases)
    assert (h.max_date - h.train_end).days == 8
    assert h.as_of <= h.train_end


def test_approx_distinct_buyers_error(spark, sf001, ctx):
    from shelfwise.operators import profile

    got = {(r.article_id, r.week_start): (r.approx_buyers, r.n_rows) for r in profile.approx_distinct_buyers(ctx.purchases).collect()}
    exact = duckdb_result(
        "SELECT article_id, CAST(date_trunc('week', t_dat) AS DATE) AS w, count(DISTINCT customer_id) AS b, "
        "count(*) AS n FROM purchases GROUP BY 1, 2",
        sf001,
    )
    assert len(got) == len(exact)
    within5 = 0
    for r in exact.itertuples(index=False):
        approx, n = got[(r.article_id, r.w.date() if hasattr(r.w, "date") else r.w)]
        assert n == r.n
        err = abs(approx - r.b)
        assert err <= max(1, 0.15 * r.b)
        within5 += err <= max(1, 0.05 * r.b)
    assert within5 >= 0.95 * len(exact)


def test_raw_load_typed_keeps_rows_and_reuses_stages(spark, sf001):
    import tempfile

    from shelfwise.sources import raw

    root = tempfile.mkdtemp(prefix="shelfwise-stages-")
    first = raw.raw_load_typed(spark, sf001, root=root)
    assert first.count() == read_table_count(spark, sf001)
    again = raw.raw_load_typed(spark, sf001, root=root)
    assert again.inputFiles() == first.inputFiles()


def read_table_count(spark, folder):
    from shelfwise.sources.tables import read_table

    return read_table(spark, folder, "purchases").count()


def test_grouped_neighbors_equal_plain_top_k(spark, ctx):
    from pyspark.sql import Window

    from shelfwise.operators.features import candidate_pairs

    counts = similarity.purchase_counts(ctx.train)
    targets = candidate_pairs(ctx.model_scores).select("customer_id")
    for entity, via, other, tg in [
        ("customer_id", "article_id", "neighbor_id", targets),
        ("article_id", "customer_id", "other_article_id", candidate_pairs(ctx.model_scores).select("article_id")),
    ]:
        fast = similarity.top_cosine_neighbors(
            counts, entity, via, "purchase_count", other, tg, 7
        )
        plain = similarity.cosine_pairs(counts, entity, via, "purchase_count", other, tg).where("similarity > 0")
        w = Window.partitionBy(entity).orderBy(F.round("similarity", 9).desc(), F.col(other))
        plain = plain.withColumn("_r", F.row_number().over(w)).where("_r <= 7").drop("_r")
        a = {(r[0], r[1]): r[2] for r in fast.collect()}
        b = {(r[0], r[1]): r[2] for r in plain.collect()}
        assert a.keys() == b.keys()
        for key, v in b.items():
            assert math.isclose(a[key], v, rel_tol=1e-9)


def test_approx_user_neighbors_recall_small_log(spark, sf0001):
    small = JobContext(spark, sf0001)
    exact = {(r[0], r[1]) for r in similarity.user_neighbors(small.purchases, small.horizon).select("customer_id", "neighbor_id").collect()}
    approx = {(r[0], r[1]) for r in similarity.approx_user_neighbors(small.purchases, small.horizon).collect()}
    assert exact and len(exact & approx) / len(exact) >= 0.9


def test_changed_input_is_staged_anew(spark, sf0001, tmp_path):
    import shutil

    from shelfwise.sources import raw
    from shelfwise.sources.tables import read_table

    for name in ("purchases", "customers", "articles"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    folder, root = str(tmp_path), str(tmp_path / "stages")
    rows = read_table(spark, sf0001, "purchases")
    first = raw.raw_load_typed(spark, folder, root=root)
    assert first.count() == rows.count()
    assert raw.raw_load_typed(spark, folder, root=root).inputFiles() == first.inputFiles()
    (tmp_path / "more").mkdir()
    rows.limit(10).coalesce(1).write.parquet(str(tmp_path / "more" / "part"))
    part = next((tmp_path / "more" / "part").glob("*.parquet"))
    shutil.copyfile(part, tmp_path / "purchases.parquet")
    spark.catalog.clearCache()
    assert raw.raw_load_typed(spark, folder, root=root).count() == 10


def test_equal_similarities_rank_by_id(spark):
    # Made-up counts: every customer but c0 has the same direction, with other lengths.
    rows = [("c0", 1, 1), ("c0", 2, 2)] + [(f"c{i}", a, a * i) for i in range(1, 9) for a in (1, 2, 3)]
    df = spark.createDataFrame(rows, "customer_id string, article_id long, n long")
    got = similarity.top_cosine_neighbors(df, "customer_id", "article_id", "n", "other", df.select("customer_id"), 3)
    found = {}
    for r in got.collect():
        found.setdefault(r.customer_id, set()).add(r.other)
    assert found["c0"] == {"c1", "c2", "c3"} and found["c1"] == {"c2", "c3", "c4"} and found["c8"] == {"c1", "c2", "c3"}


def test_each_article_gets_the_vector_of_its_own_file(spark):
    # The files are made up: a JPEG-like one, its repeated row, and a broken one.
    from shelfwise.operators.images import ByteProfileEncoder, embed_images, readable_vectors

    good = b"\xff\xd8" + bytes(range(60)) + b"\xff\xd9"
    files = spark.createDataFrame([("a", good), ("a", good), ("b", b"broken"), ("c", None)], "path string, content binary")
    catalog = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", True), (4, None, False)], "article_id long, path string, has_image boolean")
    found = {r.article_id: r for r in embed_images(catalog, files).collect()}
    assert sorted(found) == [1, 2, 3]
    assert np.allclose(found[1].embedding, ByteProfileEncoder().encode([good])[0])
    assert not found[2].readable and not any(found[2].embedding) and not found[3].readable
    vectors = readable_vectors(catalog, files).collect()
    assert [r.article_id for r in vectors] == [1]
    assert np.allclose(vectors[0].image_vector, [x / 255 for x in good[20:36]])


def test_feature_table_keeps_the_text_score(spark):
    from shelfwise.operators.assembly import KEYS, assemble_features
    from shelfwise.operators.candidates import behavioural_candidates

    ctx = JobContext(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    candidates = behavioural_candidates(ctx).limit(20).withColumn("text_similarity_score", F.lit(0.25)).persist()
    built = assemble_features(ctx, candidates.select(*KEYS), candidates)
    assert "text_similarity_score" in built.groups["candidate"]
    assert {r.text_similarity_score for r in built.table.select("text_similarity_score").collect()} == {0.25}


def test_feature_table_passes_over_the_purchases_once(spark):
    """Every feature group reads a stored copy, and customers keep their ids."""
    from shelfwise.operators.assembly import KEYS, assemble_features

    ctx = JobContext(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    bought = ctx.train.select(*KEYS).distinct().limit(20).collect()
    pairs = spark.createDataFrame([*bought, ("made-up customer", bought[0].article_id), (None, bought[0].article_id)], "customer_id string, article_id long")
    table = assemble_features(ctx, pairs).table
    assert not [f for f in table.inputFiles() if "purchases" in f]
    found = {(r.customer_id, r.article_id): (r.has_purchased_item, r.user_n_purchases > 0) for r in table.collect()}
    assert found == {tuple(r): (1, True) for r in bought} | {(c, bought[0].article_id): (0, False) for c in ("made-up customer", None)}


def test_semantic_diversity_moves_vectors_once(spark):
    """Made-up unit vectors: one customer buys the same two articles many times."""
    from shelfwise.operators.text import semantic_diversity

    angles = {k: 0.3 * k for k in range(5)}
    items = spark.createDataFrame([(k, [float(np.cos(a)), float(np.sin(a))]) for k, a in angles.items()], "article_id long, vector array<double>")
    bought = {"few": [0, 1, 4], "often": [0, 3] * 100, "distinct": list(range(5)) * 20, "one": [2], "unknown": [9, 9]}
    train = spark.createDataFrame([(c, a) for c, own in bought.items() for a in own], "customer_id string, article_id long")
    found = semantic_diversity(train, items, 2)
    got = {r.customer_id: (r.semantic_diversity, r.semantic_range) for r in found.collect()}
    for customer, own in bought.items():
        cosines = [np.cos(angles[a] - angles[b]) for i, a in enumerate(own) for b in own[:i] if a in angles]
        want = (1 - np.mean(cosines), max(cosines) - min(cosines)) if cosines else (0, 0)
        assert np.allclose(got[customer], want, atol=1e-8), customer
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
