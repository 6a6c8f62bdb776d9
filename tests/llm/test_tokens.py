"""Chunked encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from shelfwise.llm.bpe import encode, tokenizer_text
from shelfwise.llm.token_files import read_tokens, token_digests, write_tokens

# Made-up texts with white space, marks and special strings in awkward places.
ODD = [
    None, "", " ", "\n\n", "a   b", "a　 b", "x  \n y’ z’ \n", "a   b   c", "é ́ it's I'LL  \x1c \x1f a\x85 \x85 b",
    "\n a <|endoftext|> b<|endoftext|>c", "!  ! \n\n!", "Straße ÉTÉ,12x3 don't*** ×÷", "中文 中文。 \U0001f600", "De " * 5000, "long" * 3000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_library(spark, name):
    definition = tokenizer_text(name)
    whole = Tokenizer.from_str(definition)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD * 2)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in encode(df, definition, decoded=True).collect()}
    for i, text in enumerate(ODD * 2):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == whole.decode(ids, skip_special_tokens=False)


def test_files_hold_all_ids_in_order(spark, tmp_path):
    definition = tokenizer_text("byte_bpe_50k.json")
    whole = Tokenizer.from_str(definition)
    docs = [(i * 3 % 101, t) for i, t in enumerate(ODD * 3)]
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), definition, path)
    got = {r.doc_id: r for r in read_tokens(spark, path).collect()}
    digests = {r.doc_id: r for r in token_digests(spark, path).collect()}
    start = 0
    for i, text in sorted(docs, key=lambda x: x[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].ids) == (start, ids)
        assert digests[i][1:] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert any(f.endswith(".orc") for f in os.listdir(path))


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode(none, tokenizer_text("word_bpe_49k.json")).collect() == []
    write_tokens(none, tokenizer_text("byte_bpe_50k.json"), str(tmp_path / "none"))
    assert token_digests(spark, str(tmp_path / "none")).collect() == []
