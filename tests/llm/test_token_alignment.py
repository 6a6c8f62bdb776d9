"""Token alignment against a direct search that only uses the two libraries."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm.bpe import tokenizer_text
from shelfwise.llm.token_alignment import align, align_tokens

FOLDER = Path(os.environ["TOKENIZER_DIR"])

# Made-up texts with white space, marks, special strings and control characters in awkward places.
ODD = [
    None, "", " ", "\n\n", "a", "hello world, hello alignment", "hello world", "x  \n y’ z’ \n", "é ́ it's I'LL \x85 \x1c b",
    "a <|endoftext|> b<s> </s><unk> <0x0A> ▁x", "中文 中文。 \U0001f600", "\x00 a", "De " * 3000, "long" * 2000, "﻿ b​", "12345 " * 40, "hello world",
]


def brute_force(texts: list) -> list[tuple]:
    a_side, b_side = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json")), SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}

    def spans(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out, b"".join(d for _, d in tokens)

    found = []
    for text in texts:
        want = (" " + text).encode() if text else b""
        a = [(i, bytes(of[x] for x in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text or "")]
        (a, a_data), (b, b_data) = spans(a), spans(b)
        if not text or a_data != want or b_data != want:
            a, b = [], []
        links = [(i, j) for i, s, e in a for j, u, v in b if max(s, u) < min(e, v)] if len(a) < 500 else [
            (i, j) for i, s, e in a for j, u, v in b[max(0, s // 12 - 5) :] if max(s, u) < min(e, v)]
        groups = []
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            start = groups[-1][0] if groups else 0
            groups.append((end, [i for i, s, e in a if start < e <= end], [j for j, s, e in b if start < e <= end]))
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for _, x, y in groups)
        found.append((len(a), len(b), len(groups), links, sha256(text.encode()).hexdigest() if a else ""))
    seen = Counter(link for f in found for link in f[3])
    best: dict = {}
    for (_, b), n in seen.items():
        best[b] = max(best.get(b, 0), n)
    return [(a, b, g, len(l), sum(seen[x] == best[x[1]] for x in l), sum(seen[x] for x in l), h) for a, b, g, l, h in found]


def test_matches_a_direct_search(spark):
    docs = [*enumerate(ODD), (None, "hello world"), (5, "hello world, hello alignment")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, chunk int").repartition(3)
    got = align_tokens(df, tokenizer_text("byte_bpe_50k.json"), (FOLDER / "piece_bpe_32k.model").read_bytes())
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = sorted((str(r.doc_id), *r[1:]) for r in got.collect())
    assert rows == sorted((str(i), *x) for (i, _), x in zip(docs, brute_force([t for _, t in docs])))
    assert any(r[1] for r in rows)


def test_tokens_point_to_the_last_of_their_group():
    # Ends of a: 2 4 6 8 10 | 12, of b: 3 5 7 9 10 | 12; the first ten tokens form one chain.
    found = align(np.array([2, 4, 6, 8, 10, 12]), np.array([3, 5, 7, 9, 10, 12]))
    assert found.last.tolist() == [4] * 5 + [5] + [4] * 5 + [5]
    chain = align(np.arange(2, 20001, 2), np.append(np.arange(1, 20000, 2), 20000))
    assert set(chain.last.tolist()) == {9999}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(none, tokenizer_text("byte_bpe_50k.json"), (FOLDER / "piece_bpe_32k.model").read_bytes()).collect() == []
