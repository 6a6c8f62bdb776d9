"""Comparisons in cells: results do not depend on how vectors are dealt, and a cell stays small."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest

from shelfwise.operators import similarity


def _purchases(spark):
    # Made-up counts: everybody buys article 1, and most also two of 12 others.
    rows = {(f"c{i:02}", a): 1 + (i * a) % 3 for i in range(40) for a in {1, 2 + i % 12, 2 + i * 5 % 12}}
    df = spark.createDataFrame([(c, a, n) for (c, a), n in rows.items()], "customer_id string, article_id long, purchase_count long")
    return rows, df


def _cosines(rows, entity: int) -> dict:
    vectors = {}
    for key, n in rows.items():
        vectors.setdefault(key[entity], {})[key[1 - entity]] = n
    norm = {e: math.sqrt(sum(x * x for x in v.values())) for e, v in vectors.items()}
    return {
        (a, b): sum(n * w[x] for x, n in v.items() if x in w) / (norm[a] * norm[b])
        for a, v in vectors.items() for b, w in vectors.items() if a != b and v.keys() & w.keys()
    }


@pytest.mark.parametrize("entity, via, other", [("customer_id", "article_id", "neighbor_id"), ("article_id", "customer_id", "other_article_id")])
def test_every_pair_meets_in_one_cell(spark, monkeypatch, entity, via, other):
    monkeypatch.setattr(similarity, "CELL_WEIGHTS", 30)
    monkeypatch.setattr(similarity, "CELL_ENTITIES", 7)
    rows, df = _purchases(spark)
    got = similarity.cosine_pairs(df, entity, via, "purchase_count", other).collect()
    want = _cosines(rows, 0 if entity == "customer_id" else 1)
    assert len(got) == len(want)
    assert all(math.isclose(r.similarity, want[r[0], r[1]], rel_tol=1e-12) for r in got)


def test_cells_keep_the_best_neighbours(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CELL_WEIGHTS", 30)
    rows, df = _purchases(spark)
    got = similarity.cosine_pairs(df, "customer_id", "article_id", "purchase_count", "other", df.select("customer_id").where("customer_id < 'c10'"), k=3).collect()
    want = {}
    for (a, b), s in sorted(_cosines(rows, 0).items(), key=lambda x: (-round(x[1], 9), x[0])):
        want.setdefault(a, []).append(b)
    assert {(r[0], r[1]) for r in got} == {(a, b) for a, bs in want.items() if a < "c10" for b in bs[:3]}


def test_sums_of_similarities_are_formed_in_cells(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CELL_WEIGHTS", 30)
    monkeypatch.setattr(similarity, "CELL_ENTITIES", 7)
    rows, _ = _purchases(spark)
    rows = {(int(c[1:]), a): n for (c, a), n in rows.items()}
    df = spark.createDataFrame([(c, a, n) for (c, a), n in rows.items()], "customer_id long, article_id long, purchase_count long")
    pairs = spark.createDataFrame([(c, a) for c in range(45) for a in (1, 5, 99)], "customer_id long, article_id long")
    got = {(r.article_id, r.customer_id): r.similarity for r in similarity.cosine_sums(df, "article_id", "customer_id", "purchase_count", pairs).collect()}
    want = {}
    for (a, b), s in _cosines(rows, 1).items():
        for c in (c for c in range(45) if a in (1, 5) and (c, b) in rows):
            want[a, c] = want.get((a, c), 0) + s
    assert got == pytest.approx(want, rel=1e-12)


def test_text_search_holds_few_scores_at_once():
    import pandas as pd

    from shelfwise.operators.text import _cosine_topk_kernel

    rng = np.random.default_rng(7)
    items, profiles = rng.random((20_000, 4)), rng.random((1_500, 4))
    users = pd.DataFrame({"customer_id": [f"c{i}" for i in range(1_500)], "profile": list(profiles), "bought": [[i, i + 1] for i in range(1_500)]})
    articles = pd.DataFrame({"article_id": range(20_000), "vector": list(items)})
    tracemalloc.start()
    found = _cosine_topk_kernel(5)(users, articles)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6  # all scores of the cell take 240 MB
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    for i in (0, 700, 1_499):
        scores = np.round(unit(profiles[i : i + 1]) @ unit(items).T, 9)[0]
        scores[[i, i + 1]] = -1
        assert found[found.customer_id == f"c{i}"].article_id.tolist() == np.lexsort((np.arange(20_000), -scores))[:5].tolist()


def test_only_pairs_with_a_common_key_are_compared(spark):
    # Made-up weights: all three share article 1, but only a and b share the key -5.
    rows = [("a", 1, 1.0), ("b", 1, 1.0), ("c", 1, 1.0), ("b", 2, 1.0), ("a", -5, 0.0), ("b", -5, 0.0), ("c", -6, 0.0)]
    df = spark.createDataFrame(rows, "customer_id string, article_id long, w double")
    got = {tuple(r) for r in similarity.cosine_pairs(df, "customer_id", "article_id", "w", "other", by_keys=True).collect()}
    assert {(a, b, round(s, 9)) for a, b, s in got} == {("a", "b", round(0.5**0.5, 9)), ("b", "a", round(0.5**0.5, 9))}


def test_copurchase_scores_are_summed_without_another_shuffle(spark):
    from shelfwise.operators.candidates import copurchase_candidates

    # Made-up rows: article 1 is recent, so it is never proposed; article 4 has no neighbours.
    recent = spark.createDataFrame([("a", 1), ("a", 2), ("b", 4)], "customer_id string, article_id long")
    neighbors = spark.createDataFrame([(1, 3, 1.0), (2, 3, 0.5), (2, 1, 1.0), (2, 5, 0.25)], "article_id long, other_article_id long, score double")
    found = copurchase_candidates(recent, neighbors)
    above, _, _ = found._jdf.queryExecution().executedPlan().toString().partition("Generate inline")
    assert "Exchange" not in above
    assert {tuple(r) for r in found.collect()} == {("a", 3, 1.5, 1), ("a", 5, 0.25, 2)}


def test_scores_are_ranked_without_another_shuffle(spark):
    from shelfwise.operators.metrics import top_k_lists, valid_scores

    # Made-up scores; the first row was exported twice.
    rows = [("m", "a", 1, 0.5), ("m", "a", 1, 0.5), ("m", "a", 2, 0.9), ("n", "a", 1, None), ("n", "b", 3, float("nan")), ("n", "b", 4, 0.1)]
    lists = top_k_lists(valid_scores(spark.createDataFrame(rows, "model string, customer_id string, article_id long, pred_score double")))
    assert lists._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r.model, r.customer_id, r.article_id, r["rank"]) for r in lists.collect()} == {("m", "a", 2, 1), ("m", "a", 1, 2), ("n", "b", 4, 1)}
