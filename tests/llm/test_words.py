"""Word and range hashes, and what the operators make of texts built to collide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.bpe import encode, tokenizer_text
from shelfwise.llm.line_dedup import remove_repeated_lines
from shelfwise.llm.ngram_join import linked_groups
from shelfwise.llm.substring_dedup import remove_repeated_spans
from shelfwise.llm.words import words_of

# Made-up words: each is the other with its letters exchanged, in a pattern that
# gives both the same value in any polynomial hash modulo a power of two.
_bits = [k.bit_count() % 2 for k in range(2048)]
ONE, OTHER = ("".join(letters[b] for b in _bits) for letters in ("ab", "ba"))


@pytest.mark.parametrize("lower", [False, True])
def test_equal_words_have_equal_hashes(lower):
    words = ["a", "A", "ab", "ba", "é", "x" * 63, "x" * 64, "x" * 65, "x" * 300, ONE, OTHER]
    texts = [" ".join(words), None, "", "\n".join(words[::-1]), "  ".join(w.upper() for w in words)]
    ((_, w),) = words_of(pa.array(texts), lower)
    data = w.data.tobytes()
    spelt = [data[a:b].lower() if lower else data[a:b] for a, b in zip(w.start, w.end)]
    assert len(set(w.hash.tolist())) == len(set(spelt)) == len(set(zip(spelt, w.hash.tolist())))
    assert np.array_equal(w.span_hash(w.start, w.end), w.hash)


def rows(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")


def test_colliding_lines_both_stay(spark):
    assert {r.n_removed for r in remove_repeated_lines(rows(spark, ONE, OTHER)).collect()} == {0}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_colliding_words_keep_their_ids(spark, name):
    definition = tokenizer_text(name)
    whole = Tokenizer.from_str(definition)
    for r in encode(rows(spark, f"{ONE} {OTHER}", OTHER), definition).collect():
        assert r.ids == whole.encode((f"{ONE} {OTHER}", OTHER)[r.doc_id - 1], add_special_tokens=False).ids


def test_colliding_passages_keep_their_source(spark):
    texts = rows(spark, f"x y {ONE} z", f"x y {OTHER} z", f"x y {OTHER} z")
    assert {r.doc_id: r.n_removed for r in remove_repeated_spans(texts, 3).collect()} == {1: 0, 2: 0, 3: 4}


def test_colliding_texts_stay_apart(spark):
    found = linked_groups(rows(spark, f"x y z {ONE}", f"x y z {OTHER}"), n=4, percent=85).collect()
    assert {r.component_id for r in found} == {1, 2}
