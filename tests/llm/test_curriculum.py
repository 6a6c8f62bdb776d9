"""The mix of sources against targets computed by hand, and its order over time."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shelfwise.llm import curriculum
from shelfwise.llm.curriculum import alternating_schedules, mix_sources, training_order

SCHEMA = "doc_id long, text string, source string, target int"


def reshared(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by the plain rule: what is above a source's most goes to the others."""
    targets, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not above:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        open_ -= above
    return targets


def documents(n=900):
    rng = random.Random(2)  # made-up sizes; one source has a third of all rows
    sources = ["b"] * 5 + ["a", "é", "Z", "", None, "c", "d", "e", "f", "g"]
    return [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40, 200])), rng.choice(sources), 0) for i in range(n)]


def test_targets_and_words_taken(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "GROUP_DOCUMENTS", 50)
    rows = documents() + [(5000, None, "b", 0), (5001, "", None, 0), (None, "w w", "c", 0), (7, "x y", "c", 0), (7, "x y", "c", 0), (5002, "w " * 30_000, "é", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, alternating_schedules(docs)).collect()
    again = mix_sources(docs.repartition(7), alternating_schedules(docs.repartition(3))).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))

    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets = reshared(dict(sizes), {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5, 2)
    taken = defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
        assert 0 <= r.taken <= 2 * r.size and bool(r.taken) == bool(r.moments)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    firsts = [r.moments[0] for r in got if r.moments]
    assert firsts == sorted(firsts) and 0 <= firsts[0] and firsts[-1] <= 1


def test_sources_follow_their_schedules(spark):
    rows = [(i, "w " * 10, "ab"[i % 2], 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    shape = "array<struct<time: double, weight: double>>"
    plan = spark.createDataFrame([("a", [(0.0, 0.0), (0.5, 2.0), (1.0, 0.0)]), ("b", [(0.0, 1.0), (1.0, 1.0)])], f"source string, schedule {shape}")
    order = training_order(mix_sources(docs, plan, share=0.5)).collect()
    assert [r.moment for r in order] == sorted(r.moment for r in order) and len(order) == 2000
    for until, a, b in ((0.25, 1 / 8, 1 / 4), (0.5, 1 / 2, 1 / 2), (0.75, 7 / 8, 3 / 4)):
        done = [r.source for r in order if r.moment < until]
        assert abs(done.count("a") - 1000 * a) <= 1 and abs(done.count("b") - 1000 * b) <= 1


def test_sources_without_schedule_or_words(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 0), (2, "a b", "y", 0), (3, " ", None, 0)], SCHEMA)
    only = alternating_schedules(docs).where("source = 'x'")
    assert {r.doc_id: r.taken for r in mix_sources(docs, only).collect()} == {1: 4, 2: 0, 3: 0}
    assert mix_sources(docs.limit(0), only).collect() == []
    assert {r.taken for r in mix_sources(docs.where("doc_id = 3"), alternating_schedules(docs)).collect()} == {0}
