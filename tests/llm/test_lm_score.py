"""Language-model scores against the same models built from plain counters."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import lm_score
from shelfwise.llm.lm_score import PAIR_PRIOR, score_documents


def brute_force(docs: list[tuple], targets: set) -> list[tuple]:
    texts = [(i, (t or "").lower().split()) for i, t in docs]
    models = []
    for use in (lambda i: True, lambda i: i in targets):
        words = Counter(w for i, t in texts if use(i) for w in t)
        models.append((words, Counter(p for i, t in texts if use(i) for p in zip(t, t[1:]))))
    least = 1 / max(sum(models[0][0].values()), 1)
    out = []
    for i, text in texts:
        gain = 0.0
        for sign, (words, pairs) in zip((1, -1), models):
            for k, w in enumerate(text):
                chance = words[w] / max(sum(words.values()), 1) + least
                if k:
                    chance = (pairs[text[k - 1], w] + PAIR_PRIOR * chance) / (words[text[k - 1]] + PAIR_PRIOR)
                gain -= sign * math.log(chance)
        out.append((str(i), len(text), pytest.approx(gain / max(len(text), 1))))
    return sorted(out, key=lambda x: x[:2])


def check(spark, docs, targets):
    df = spark.createDataFrame([(i, t, "clash", 1.0) for i, t in docs], "doc_id long, text string, group string, score double").repartition(3)
    good = spark.createDataFrame([(t, 0) for t in targets], "doc_id long, text int")
    rows = score_documents(df, good).collect()
    assert sorted(((str(r.doc_id), r.n_words, r.score) for r in rows), key=lambda x: x[:2]) == brute_force(docs, set(targets) - {None})
    return {r.doc_id: r.score for r in rows}


def test_equals_plain_counters(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "GROUP_WORDS", 1500)  # several groups and ranges
    # Made-up words: targets favour the first half of the vocabulary.
    rng = random.Random(4)
    docs = [(i, " ".join(f"w{int(rng.triangular(0, 40, 5 if i % 3 else 35))}" for _ in range(rng.randint(1, 80)))) for i in range(300)]
    scores = check(spark, docs, [i for i in range(200) if i % 3])
    sides = defaultdict(list)
    for i in range(200, 300):  # documents that no target model has seen
        sides[bool(i % 3)].append(scores[i])
    assert min(sides[True]) > max(sides[False]) or sum(sides[True]) / len(sides[True]) > 0.3 + sum(sides[False]) / len(sides[False])


def test_words_that_no_target_has_score_alike(spark):
    common = "the cat sat on the mat " * 20
    docs = [(1, common), (2, common + "zyx"), (3, common + "wvu"), (4, common)]
    scores = check(spark, docs, [1, 4])
    assert scores[2] == pytest.approx(scores[3]) and scores[2] < scores[1]


def test_odd_rows(spark):
    docs = [(None, "a b"), (1, None), (2, ""), (3, " \n"), (4, "a"), (5, "A b a B"), (6, "x " * 300_000), (7, "a b")]
    check(spark, docs, [5, 6, None, 99])
    check(spark, docs[:5] + [(4, "a"), (4, "a")], [])
    check(spark, [(1, None)], [1])
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(none, none).collect() == []
