"""Substring removal against a direct search over small, odd texts."""

from __future__ import annotations

import random

import numpy as np

from shelfwise.llm.substring_dedup import EDGES, PIECES, _compact, remove_repeated_spans


def brute_force(docs: list[tuple], window: int) -> dict:
    words = {i: (t or "").encode().split() for i, t in docs}
    starts: dict[tuple, int] = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            if i is not None:
                starts[key] = min(starts.get(key, i), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and starts[tuple(w[k : k + window])] < i:
                gone |= set(range(k, k + window))
        out[i] = (" ".join(x.decode() for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    return out


def check(spark, docs, window):
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, part string")
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_spans(df.repartition(3), window).collect()}
    assert got == brute_force(docs, window)


def test_matches_a_direct_search(spark):
    # Words are made up; small vocabularies force overlapping repeats and branches.
    rng = random.Random(5)
    passage = [f"p{k}" for k in range(40)]
    docs = []
    for i in range(150):
        text = [rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(0, 60))]
        if i % 3 == 0:
            a = rng.randint(0, 20)
            text[5:5] = passage[a : a + rng.randint(3, 20)]
        docs.append((i * 7 - 100, rng.choice([" ", "\n", " \t "]).join(text)))
    docs += [(5000, docs[3][1]), (5001, docs[3][1]), (5002, "x " * 3000), (5003, "x " * 100)]
    check(spark, docs, 13)
    check(spark, docs, 4)


def test_words_with_equal_hashes_stay(spark):
    # Made-up words: these two have the same rolling hash but differ in every letter.
    bits = [k.bit_count() % 2 for k in range(2048)]
    one, other = ("".join(letters[b] for b in bits) for letters in ("ab", "ba"))
    check(spark, [(1, f"x y {one} z"), (2, f"x y {other} z")], 3)


def test_windows_that_share_half_a_hash_differ():
    pieces = {name: np.array(v, PIECES[name]) for name, v in {"anchor": [7, 7], "doc": [1, 2], "start": [0, 0], "size": [1, 1]}.items()}
    for high, spans in ((0, 1), (1 << 32, 0)):
        assert len(_compact(pieces, np.array([5, 5 + high], np.uint64).astype(EDGES["edge"]))["source"]) == spans


def test_odd_rows(spark):
    text = "é b c d e f"
    check(spark, [(None, text), (1, None), (2, ""), (3, " \n"), (4, text), (9, text + " " + text)], 3)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_spans(empty).collect() == []
