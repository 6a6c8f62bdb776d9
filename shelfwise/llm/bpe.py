"""Encode whole documents as token ids, and decode them, with chunk reuse.

Texts are cut into content-defined chunks, words with the white space before
them and the signs after them, so the cuts follow the content, not its position. A rolling hash names
each chunk. Chunks that documents share are encoded once in a worker process and
looked up afterwards; the ids of a document are gathered from the chunks' ids.

A cut is only right if the tokenizer would cut there too. Where a chunk may end
in white space of its own, the join isn't certain: both chunks are encoded again
as one, and so on, until a join is certain. The result equals that of encoding
the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import table
from shelfwise.llm.words import Words, ragged, words_of

#: A worker forgets its chunks beyond so many chunks or tokens.
MOST_CHUNKS = 400_000
MOST_TOKENS = 8_000_000

#: Words for which a tokenizer's first steps can be looked up letter by letter.
_PLAIN_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[33:127] = ~_LETTER[33:127]


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The definition file of a tokenizer, from ``folder`` or else TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class ChunkEncoder:
    """Token ids of texts by way of their chunks; one for each worker and tokenizer."""

    _own: dict[int, ChunkEncoder] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = self.tokenizer.decoder is None
        self.names = np.array([])
        self.letters = self._letters()
        self._forget()

    @classmethod
    def of(cls, definition: str) -> ChunkEncoder:
        key = hash(definition)
        if key not in cls._own:
            cls._own[key] = cls(definition)
        return cls._own[key]

    def _split(self, text: str) -> list[str]:
        """What the tokenizer hands to its merge rules."""
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return [piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(text)]

    def _letters(self) -> dict[int, str] | None:
        """How the tokenizer spells each letter of plain words, if it does so one by one."""
        if self.tokenizer.pre_tokenizer is None:
            return None
        letters = [chr(k) for k in range(256) if _PLAIN_WORD.fullmatch(chr(k))]
        spelt = {ord(x): "".join(self._split(x)) for x in letters}
        spelt[32] = "".join(self._split(" a")).removesuffix(spelt[97])
        words = [" " + "".join(letters), "".join(letters), " Straße", "ÉTÉ"]
        return spelt if all(self._split(x) == [x.translate(spelt)] for x in words) else None

    def _encode(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """Ids of the chunks one after the other, and how many each chunk has.
        Plain words go straight to the merge rules."""
        plain = [self.letters is not None and _PLAIN_WORD.fullmatch(x) is not None for x in texts]
        others = iter(self.tokenizer.encode_batch_fast([x for x, p in zip(texts, plain) if not p], add_special_tokens=False))
        ids, ends, merge = [], [0], self.tokenizer.model.tokenize
        for text, p in zip(texts, plain):
            ids.extend([x.id for x in merge(text.translate(self.letters))] if p else next(others).ids)
            ends.append(len(ids))
        return ids, ends

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.start = np.zeros(1 << 16, np.int64)
        self.size = np.zeros(1 << 16, np.int32)
        self.tokens, self.used = np.zeros(1 << 18, np.int32), 0

    def encode(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of ``w`` one after the other, and how many each text has."""
        data = w.data.tobytes()
        begin, end, owner = _chunks(w, finer=not any(x in data for x in self.special))
        codes, first = _distinct(w, begin, end)
        if len(self.known) + len(first) > MOST_CHUNKS or self.used > MOST_TOKENS:
            self._forget()
        keys = [data[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist())]
        place = [self.known.get(k, -1) for k in keys]
        new = [k for k, p in enumerate(place) if p < 0]
        if new:
            self._learn([keys[k] for k in new], *self._encode([keys[k].decode() for k in new]))
            for k in new:
                place[k] = self.known[keys[k]]
        index = np.array(place, np.int64)[codes] if keys else np.zeros(0, np.int64)
        size = self.size[index].astype(np.int64)
        return self.tokens[ragged(self.start[index], size)], np.bincount(owner, size, w.rows).astype(np.int64)

    def _learn(self, keys: list[bytes], ids: list[int], ends: list[int]) -> None:
        count, total = len(self.known), self.used
        flat, sizes = np.array(ids, np.int32), np.diff(ends)
        while len(self.size) < count + len(keys):
            self.size, self.start = (np.concatenate([x, np.zeros_like(x)]) for x in (self.size, self.start))
        while len(self.tokens) < total + len(flat):
            self.tokens = np.concatenate([self.tokens, np.zeros_like(self.tokens)])
        self.size[count : count + len(keys)] = sizes
        self.start[count : count + len(keys)] = total + np.cumsum(sizes) - sizes
        self.tokens[total : total + len(flat)] = flat
        self.used = total + len(flat)
        self.known.update(zip(keys, range(count, count + len(keys))))

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Texts of the id sequences that follow each other in ``ids``."""
        ends = np.cumsum(sizes)
        if not self.plain:
            return [self.tokenizer.decode(ids[b - n : b].tolist(), skip_special_tokens=False) for b, n in zip(ends, sizes)]
        if not len(self.names):  # without a decoder, tokens are joined by spaces
            count = self.tokenizer.get_vocab_size(with_added_tokens=True)
            self.names = np.array([self.tokenizer.id_to_token(k) or "" for k in range(count)], object)
        names = self.names[ids]
        return [" ".join(names[b - n : b]) for b, n in zip(ends, sizes)]


def _distinct(w: Words, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each chunk's content, and one chunk for each number.

    Chunks with equal hashes count as equal once their bytes agree. The chunks
    cover all of ``w.data``, so one comparison settles them all.
    """
    codes, distinct = pd.factorize(w.span_hash(begin, end))
    first = np.zeros(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    size, like = end - begin, first[codes]
    other = size != size[like]
    shift = np.repeat(np.where(other, 0, begin[like] - begin).astype(np.int32), size)
    differs = np.flatnonzero(w.data != w.data[np.arange(len(shift), dtype=np.int32) + shift])
    other[np.searchsorted(end, differs, side="right")] = True
    if other.any():
        odd = np.flatnonzero(other)
        more, names = pd.factorize(np.array([w.data[begin[k] : end[k]].tobytes() for k in odd], object))
        codes = codes.copy()
        codes[odd] = len(first) + more
        extra = np.zeros(len(names), np.int64)
        extra[more[::-1]] = odd[::-1]
        first = np.append(first, extra)
    return codes, first


def _chunks(w: Words, finer: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text of each chunk; together they cover every text.

    Each word begins a chunk with the white space before it, unless the join to
    the word before isn't certain. With ``finer``, a chunk also begins at ASCII
    digits and signs that follow a letter.
    """
    data = w.data
    # White space beyond ASCII ends in these bytes; other characters may, too.
    last = w.end - 1
    before = data[np.maximum(last - 1, 0)]
    unsure = (data[last] >= 0x80) & ((before == 0xC2) | (before == 0x80) | (before == 0x81) | (before == 0x9A))
    joined = np.append(True, w.text[1:] == w.text[:-1]) & np.append(False, ~unsure[:-1]) if len(last) else np.zeros(0, bool)
    cuts = [w.bounds[:-1][w.bounds[1:] > w.bounds[:-1]], w.end[:-1][joined[1:]]]
    if finer and len(data):
        sign = _SIGN[data]
        at = np.flatnonzero(sign[1:] & ~sign[:-1]) + 1
        left, lead = data[at - 1], data[np.maximum(at - 2, 0)]
        letter = _LETTER[left] | ((lead == 0xC3) & (left >= 0x80) & (left != 0x97) & (left != 0xB7))
        cuts.append(at[letter])
    new = np.zeros(len(data) + 1, bool)
    for cut in cuts:
        new[cut] = True
    begin = np.flatnonzero(new[:-1])
    return begin, np.append(begin[1:], len(data)), np.searchsorted(w.bounds, begin, side="right") - 1


def encode(docs: DataFrame, definition: str, decoded: bool = False) -> DataFrame:
    """doc_id and ids (array<int>) of each document of ``docs`` (doc_id, text),
    and with ``decoded`` the text that the ids stand for.

    The ids are those of the tokenizers library for the whole text without added
    special tokens; strings of special tokens in a text count as such. A null
    text counts as empty and has no ids. Every row gives one row, in the same
    order; further columns are ignored.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(definition)
        for batch in batches:
            for row, w in words_of(batch.column(1)):
                ids, sizes = encoder.encode(w)
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                columns = [batch.column(0).slice(row, w.rows), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))]
                if decoded:
                    columns.append(pa.array(encoder.decode(ids, sizes), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return texts.mapInArrow(apply, "doc_id long, ids array<int>" + ", decoded string" * decoded)


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and decoded texts."""
    found = encode(table(spark, data_dir, "documents"), tokenizer_text("word_bpe_49k.json"), decoded=True)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
