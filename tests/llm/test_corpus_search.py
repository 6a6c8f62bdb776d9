"""Line removal, benchmark search and model scores against direct versions."""

from __future__ import annotations

import random
from itertools import combinations

from shelfwise.llm.decontaminate import benchmark_overlaps, without_benchmark
from shelfwise.llm.line_dedup import remove_repeated_lines
from shelfwise.llm.lm_score import score_documents


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_match_all_pairs(spark):
    # Lines are made up: families of lines that differ in a few words.
    rng = random.Random(8)
    families = [[f"w{rng.randint(0, 500)}" for _ in range(rng.choice([3, 5, 9, 10, 11, 15, 24]))] for _ in range(12)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(families))
            for _ in range(rng.choice([0, 1, 1, 2])):
                k = rng.randrange(len(line))
                line[k : k + rng.randint(0, 1)] = rng.choice([[], ["new"], [f"x{rng.randint(0, 3)}"]])
            lines.append(" ".join(line))
        docs.append((i * 5 % 61, "\n".join(lines)))
    expected, earlier = {}, []
    for i, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            near = any(words == x or (min(len(words), len(x)) >= 10 and edits(words, x) <= 1) for x in earlier)
            if not words or not near:
                kept.append(line)
            earlier.append(words)
        expected[i] = "\n".join(kept)
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, part string").repartition(4)
    assert {r.doc_id: r.text for r in remove_repeated_lines(df).collect()} == expected


def test_odd_lines(spark):
    line = "one two three four five six"
    df = spark.createDataFrame([(None, line), (1, None), (2, ""), (3, line), (4, f"{line}\n\na"), (5, f" {line} \r\n{line}")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(df).collect()}
    assert got == {None: (line, 1, 0), 1: (None, 0, 0), 2: ("", 1, 0), 3: (line, 1, 0), 4: ("\na", 3, 1), 5: ("", 2, 2)}
    assert remove_repeated_lines(df.limit(0)).collect() == []


def test_short_lines_go_when_repeated(spark):
    lines = ["All rights reserved.", "Menu", "Read more", "one two three four"]
    df = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["", *lines, "Read less"])), (3, "Menu\n \nMenu")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(df).collect()}
    assert got == {1: ("\n".join(lines), 0), 2: ("\nRead less", 4), 3: (" ", 2)}


def test_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    words = lambda n, mark="w": [f"{mark}{rng.randint(0, 5000)}" for _ in range(n)]
    items = [words(rng.randint(13, 60)) for _ in range(30)]
    docs, expected = [], set()
    for i in range(200):
        text = words(rng.randint(0, 300))
        if i % 4 == 0:
            item = rng.randrange(30)
            start = rng.randint(0, len(items[item]) - 13)
            part = list(items[item][start : start + rng.randint(13, 40)])
            if i % 8 == 0:
                part[rng.randrange(len(part))] = "changed"
            text[len(text) // 2 : len(text) // 2] = [p.upper() if i % 3 else p for p in part]
            expected.add((i, item))
        docs.append((i, " ".join(text)))
    df = spark.createDataFrame([*docs, (900, None), (None, docs[0][1])], "doc_id long, text string")
    bench = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (50, None), (51, ""), (52, "a b")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(df, bench).collect()} == expected
    assert without_benchmark(df, bench).count() == 202 - len(expected)
    assert without_benchmark(df, bench.limit(0)).count() == 202


def test_all_changes_that_leave_enough_words_are_found(spark):
    docs, items = [], []
    for size in range(1, 15):
        item = [f"s{size}w{k}" for k in range(size)]
        items.append((size, " ".join(item)))
        for count in range(4):
            for places in combinations(range(min(size, 13)), count):
                text = ["changed" if k in places else x for k, x in enumerate(item[:13])]
                docs.append((len(docs), " ".join(["before", *text, "after"]), size, min(size, 13), count))
    df = spark.createDataFrame(docs, "doc_id long, text string, size int, span int, count int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.matched_words) for r in benchmark_overlaps(df, bench).collect()}
    assert got == {(i, size, span - count) for i, _, size, span, count in docs if 10 * (span - count) >= 8 * span}


def test_target_texts_score_higher(spark):
    # Made-up texts over one vocabulary whose word order tells target from background.
    rng = random.Random(6)
    rows = []
    for i in range(400):
        text, k = [], rng.randint(0, 29)
        for _ in range(rng.randint(30, 80)):
            text.append(f"v{k}")
            k = (k + (1 if i % 2 else 7)) % 30 if rng.random() < 0.8 else rng.randint(0, 29)
        rows.append((i, " ".join(text)))
    df = spark.createDataFrame([*rows, (1000, None), (1001, " ")], "doc_id long, text string")
    good = df.where("doc_id % 2 = 1 AND doc_id < 300").select("doc_id", "text")
    scores = {r.doc_id: r.score for r in score_documents(df, good).collect()}
    assert all((scores[i] > 0) == (i % 2 == 1) for i in range(300, 400))
    assert scores[1000] == scores[1001] == 0
