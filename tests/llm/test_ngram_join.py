"""Jaccard groups against a direct comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from shelfwise.llm.ngram_join import likely_among, linked_groups, segment_keys


def brute_force(docs, n, percent):
    sets = {}
    for i, t in docs:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        w = low.encode().split()
        sets[i] = {tuple(w)} if 0 < len(w) < n else {tuple(w[k : k + n]) for k in range(len(w) - n + 1)}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_groups_match_all_pairs(spark):
    # Texts are made up: copies with a few changed words, chains of them, short texts.
    rng = random.Random(11)
    docs = []
    for family in range(25):
        text = [f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([3, 9, 12, 20, 40, 90, 200]))]
        for _ in range(rng.randint(1, 12)):
            text = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 60))):
                text[rng.randrange(len(text))] = f"W{rng.randint(0, 3000)}"
            docs.append((rng.randint(0, 10**9), " ".join(text)))
    docs += [(-5, "a b"), (-4, "A  b"), (-3, "a b c d"), (-2, ""), (-1, None), (1, " ")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, part int").repartition(4)
    for block in (1024, 4):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_groups(df, 4, 85, block).collect()}
        assert got == brute_force(docs, 4, 85)


def test_linked_sets_share_a_segment():
    rng = np.random.default_rng(3)
    for size in [7, 8, 13, 20, 50, 120, 400]:
        for _ in range(40):
            common = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            most = int(size / 0.85) - size
            a = rng.integers(0, most + 1)
            more = rng.integers(0, 1 << 63, most, dtype=np.uint64)
            left, right = np.unique(np.append(common, more[:a])), np.unique(np.append(common, more[a:]))
            if most:
                assert np.isin(segment_keys(left, 85), segment_keys(right, 85)).any()


def test_every_pair_of_small_sizes_shares_a_key():
    rng = np.random.default_rng(5)
    for percent in (80, 85):
        for small in range(1, 31):
            for large in range(small, small * 100 // percent + 1):
                for common in range(1, small + 1):
                    if common == large or 100 * common < percent * (small + large - common):
                        continue
                    grams = rng.integers(0, 1 << 63, small + large - common, dtype=np.uint64)
                    left, right = np.sort(grams[:small]), np.sort(grams[small - common :])
                    assert np.isin(segment_keys(left, percent), segment_keys(right, percent)).any(), (percent, small, large, common)


def test_one_more_word_keeps_texts_linked(spark):
    for n, percent, size in ((4, 85, 19), (5, 80, 15)):
        words = [f"w{k}" for k in range(size + 1)]
        df = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words))], "doc_id long, text string")
        assert {r.component_id for r in linked_groups(df, n, percent).collect()} == {1}


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (4, "a b c d")], "doc_id long, text string")
    got = sorted(map(tuple, linked_groups(df, 4, 85).collect()), key=str)
    assert got == [(3, 1, 3), (3, 1, 3), (4, 1, 3), (None, 1, None)]
    assert linked_groups(df.limit(0)).collect() == []


def test_filter_keeps_every_listed_document(spark):
    docs = spark.range(-50, 20000).withColumnRenamed("id", "doc_id")
    listed = spark.range(-50, 20000, 9).withColumnRenamed("id", "node")
    found = {r.doc_id for r in likely_among(docs, listed).collect()}
    assert found >= set(range(-50, 20000, 9))
    assert len(found) < 2400
    assert likely_among(docs, listed.where("node > 30000")).isEmpty()
