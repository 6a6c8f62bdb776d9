"""Quality votes, line labels and URL verdicts: held-out accuracy, counts, odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import line_labels, quality_classifier, url_filter
from shelfwise.llm.folds import held_out

WORDS = "the river runs past old mills and quiet gardens where people walk on warm evenings with their dogs".split()


def corpus(spark, size=1500):
    """Made-up documents: plain sentences, or junk with signs or repeated words."""
    rng = random.Random(1)
    rows = []
    for i in range(size):
        words = [rng.choice(WORDS) + str(rng.randint(0, 99) if rng.random() < 0.05 else "") for _ in range(rng.randint(60, 200))]
        kind = i % 4
        if kind == 0:
            words = [w + rng.choice(["***", "$$$", "%%%"]) for w in words]
        if kind == 1 and i % 8 == 1:
            words = [w for w in words[:10] for _ in range(15)]
            kind = 0
        cut = rng.randint(5, 30)
        rows.append((i, " ".join(words[:cut]) + ".\n" + " ".join(words[cut:]) + ".", int(kind != 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality")


def test_held_out_documents_get_their_quality(spark):
    docs, labels = corpus(spark)
    votes = quality_classifier.score_quality(docs, quality_classifier.fit(docs, labels))
    lines = line_labels.judge_lines(docs, line_labels.fit(docs, labels))
    rows = votes.join(lines, "doc_id").join(labels, "doc_id").where(held_out()).collect()
    assert len(rows) > 50
    assert np.mean([(r.score >= quality_classifier.CUTOFF) == (r.quality == 1) for r in rows]) > 0.97
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_counts_match_a_direct_count(spark):
    texts = [None, "", " \n", "a b c a b c\n a b c\n\n a b c", "é# ** x<y|z\n1\n1\n1 ", "a a a a", "x y " * 200, "a\tb\x0bc\r\nq\r\nq"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in line_labels.judge_lines(df, line_labels.LineField(10)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(2)
    field = line_labels.LineField(3)
    field.line, field.step = rng.normal(size=3), rng.normal(size=(2, 2))
    sizes = [1, 5, 3, 7]
    owner = np.repeat(np.arange(4), sizes)
    measures = rng.normal(size=(16, 3))
    got = field.decode(line_labels.Lines(owner, np.ones(16), measures, np.zeros((4, 5))))
    for k in range(4):
        score = measures[owner == k] @ field.line
        ways = [[(n >> j) & 1 for j in range(sizes[k])] for n in range(1 << sizes[k])]
        best = max(ways, key=lambda y: sum(s for s, b in zip(score, y) if b) + sum(field.step[a, b] for a, b in zip(y, y[1:])))
        assert got[owner == k].tolist() == best


def test_junk_lines_in_a_good_text_get_their_own_label(spark):
    """Made-up junk lines at the start, in the middle or at the end of plain text."""
    docs, labels = corpus(spark)
    field = line_labels.fit(docs, labels)
    good, junk = " ".join(WORDS * 4) + ".", " ".join(w + "***" for w in WORDS * 2)
    texts = [[junk, good, good], [good, junk, good], [good, good, junk], [good, junk, junk, junk, junk, junk]]
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    df = df.withColumn("kept", F.lit("carried by the input"))
    found = {r.doc_id: r for r in line_labels.judge_lines(df, field).collect()}
    for i, lines in enumerate(texts):
        sizes = [(len(x.split()), x is good) for x in lines]
        assert found[i].content_share == sum(n for n, ok in sizes if ok) / sum(n for n, _ in sizes)
    mixed = line_labels.training_chains([np.ones((4, 1))] * 6, [np.zeros((2, 1))] * 6)
    assert [y.tolist() for _, y in mixed if 0 < y.mean() < 1] == [[0, 0, 1, 1, 1, 1], [1, 1, 0, 0, 1, 1], [1, 1, 1, 1, 0, 0]]


def test_line_labels_of_odd_rows(spark):
    """No rows at all, rows given twice, and a text of one very long line."""
    field = line_labels.LineField(10)
    rows = [(1, "word " * 60), (1, "word " * 60), (None, None), (2, " ".join(f"w{k}" for k in range(300_000)))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert line_labels.judge_lines(df.limit(0), field).collect() == []
    assert sorted((r.doc_id or 0, r.n_words) for r in line_labels.judge_lines(df, field).collect()) == [(0, 0), (1, 60), (1, 60), (2, 300_000)]


def test_models_without_labels(spark):
    docs, labels = corpus(spark, 8)
    none = labels.limit(0)
    assert {r.score for r in quality_classifier.score_quality(docs, quality_classifier.fit(docs, none)).collect()} == {0.5}
    assert line_labels.judge_lines(docs, line_labels.fit(docs, none)).count() == 8
    odd = spark.createDataFrame([(None, "x"), (1, None), (1, "")], "doc_id long, text string")
    assert quality_classifier.score_quality(odd, quality_classifier.fit(docs, labels)).count() == 3


def test_url_verdicts(spark):
    urls = {
        1: ("http://Example.COM/en/5?x=1", "example.com", "/en/5", "example.com/en/", "block"),
        2: ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("https://blog.example.com/fr/#top", "blog.example.com", "/fr/", "com/", "allow"),
        4: ("https://a.b.net/es/1", "a.b.net", "/es/1", "net/es/", "block"),
        5: (None, "", "", None, "allow"),
        6: ("example.com/en/", "", "", None, "allow"),
        7: ("x://casino-bets.org/free-pills", "casino-bets.org", "/free-pills", None, "block"),
        8: ("https://www.library.org/books/3", "www.library.org", "/books/3", None, "allow"),
        9: ("http://com?u=a://b/c", "com", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    for r in url_filter.judge_urls(df, url_filter.default_model()).collect():
        assert tuple(r)[1:4] == urls[r.page_id][1:4]
        assert r.page_id == 9 or r.verdict == urls[r.page_id][4]
