"""Runs of repeated words against a direct search, over small and odd texts."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256

from shelfwise.llm.word_runs import collapse_runs, run_digests


def brute_force(text: str | None, least: int, repeats: int) -> tuple[list, str]:
    words = (text or "").encode().split()
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        a = 0
        while a + q < n:
            b = a
            while b + q < n and words[b] == words[b + q]:
                b += 1
            if b > a and b - a + q >= max(least, repeats * q):
                found.setdefault((a, b - a + q), q)
            a = b + 1
    runs = sorted((a, size, q) for (a, size), q in found.items())
    gone = {k for a, size, q in runs for k in range(a + q, a + size)}
    return runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def check(spark, docs, least=24, repeats=3):
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, runs int").repartition(3)
    found = collapse_runs(df, least, repeats).cache()
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    want = sorted((str(i), len((t or "").encode().split()), *brute_force(t, least, repeats)) for i, t in docs)
    assert got == want
    return found


def test_matches_a_direct_search(spark):
    # Made-up words; small vocabularies give nested and overlapping runs.
    rng = random.Random(11)
    docs = []
    for i in range(300):
        words = []
        while len(words) < rng.randint(0, 90):
            root = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))]
            words += (root * rng.randint(1, 9))[: rng.randint(1, 60)]
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    check(spark, docs)
    check(spark, docs, 4, 2)


def test_odd_rows(spark):
    line = "one two three four five six seven eight nine"
    check(spark, [
        (None, "x " * 30), (1, None), (2, ""), (3, " \n"), (4, "a"), (5, "x " * 24), (5, "x " * 24), (6, "x " * 23),
        (7, f"{line}\n" * 3), (8, f"{line} " * 2), (9, "x " * 12), (10, "é\x1c b " * 20), (11, "x " * 4000), (12, f"{line} " * 500),
    ])
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_very_long_text_is_searched_whole(spark):
    # Longer than the slice that texts are usually read in.
    rng = random.Random(3)
    text = [f"w{rng.randint(0, 5000)}" for _ in range(400_000)]
    text += text[-100_000:] * 3
    (row,) = collapse_runs(spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")).collect()
    (run,) = row.runs
    assert (run.length, run.period) == (400_000, 100_000) and len(row.collapsed.split()) == 400_000


def test_digests_name_the_run_with_most_repeats(spark):
    docs = [(1, "a " * 30 + "z " + "b c " * 15), (2, "a b " * 15 + "z " + "c d " * 15), (3, "no run")]
    found = check(spark, docs)
    for r in run_digests(found).collect():
        runs, left = brute_force(dict(docs)[r.doc_id], 24, 3)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2])) if runs else None
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *(best or (None,) * 3))
        assert r.exponent_milli == (best and 1000 * best[1] // best[2])
        assert r.runs_sha256 == sha256("".join(f"{a},{b},{q}\n" for a, b, q in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == sha256(left.encode()).hexdigest()
