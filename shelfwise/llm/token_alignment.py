"""Line up the tokens of two tokenizers over the same texts.

Texts encoded for one model can so be compared with, or taught to, a model with
another vocabulary. Two tokens overlap where their byte ranges do; the smallest
ranges at whose ends tokens of both sides end are the groups that correspond.

Groups are the components of the overlaps, and pointer jumping finds them: each
token points to the token overlapping it that reaches farthest to the right, and
successors of successors are taken until nothing changes. Every token then points to
the last one of its group.

Overlapping pairs of ids are counted over the whole corpus. Tasks gather the pairs
of many documents into a chunk, whose distinct pairs go to numbered parts, are
summed there and return to the chunk, so no task needs the table of all pairs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import tokenizer_text
from shelfwise.llm.packed import part_count
from shelfwise.llm.tables import stored, table
from shelfwise.llm.words import group_edges, mix, pack, ragged, slices, text_buffer, unpack

CHUNK_LINKS = 2_000_000
SLICE_BYTES = 1 << 20

#: How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
DOCUMENT = f"struct<doc_id: bigint, {', '.join(f'{c}: bigint' for c in COUNTS)}, groups_sha256: string>"
ALIGNED = f"chunk long, docs array<{DOCUMENT}>, pair binary, seen binary, codes binary"


class Vocabulary:
    """The bytes of each token id, and its number as text followed by one free byte."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens] or [0], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        names = [b"%d," % k for k in range(len(tokens))]
        self.name_size = np.array([len(n) for n in names] or [0], np.int64)
        self.name_start = np.cumsum(self.name_size) - self.name_size
        self.names = np.frombuffer(b"".join(names), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.start[ids], self.size[ids])]


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of a byte-level tokenizer's entries; nothing for special tokens.
    Printable Latin letters stand for their own byte; the other bytes follow in
    order from code point 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}
    rules = json.loads(definition)
    special = {t["id"] for t in rules["added_tokens"]}
    entries = {i: t for t, i in rules["model"]["vocab"].items() if i not in special}
    return [bytes(letters[x] for x in entries.get(i, "")) for i in range(max(entries, default=-1) + 1)]


def piece_tokens(model) -> list[bytes]:
    """The bytes of a sentencepiece model's pieces: ``▁`` is a space, and pieces
    like ``<0x0A>`` are single bytes."""
    return [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


class TokenizerPair:
    """Both tokenizers of a worker process."""

    _own: dict[int, TokenizerPair] = {}

    def __init__(self, definition: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        tokens = byte_level_tokens(definition)
        self.model = SentencePieceProcessor(model_proto=pieces)
        self.a, self.b = Vocabulary(tokens), Vocabulary(piece_tokens(self.model))
        # Ids number the merges in order, so the faster library gives the same ids.
        self.fast = Encoding("a", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens) if t}, special_tokens={})
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        self.whole.no_truncation()
        self.whole.no_padding()

    @classmethod
    def of(cls, definition: str, pieces: bytes) -> TokenizerPair:
        key = hash((definition, pieces))
        if key not in cls._own:
            cls._own[key] = cls(definition, pieces)
        return cls._own[key]

    def _encode_a(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        try:
            return self.fast.encode_to_numpy(" " + text)
        except ValueError:  # more white space in a row than its splitter can take
            return np.array(self.whole.encode(" " + text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both sides, one text after the other, and how many each text has."""
        a = [self._encode_a(t) for t in texts]
        b = self.model.encode([t or "" for t in texts], num_threads=1)
        a_size, b_size = (np.array([len(i) for i in ids], np.int64) for ids in (a, b))
        return np.concatenate([np.zeros(0, np.uint32), *a]).astype(np.int64), a_size, np.fromiter(chain.from_iterable(b), np.int64, int(b_size.sum())), b_size


@dataclass
class Alignment:
    """How two token sequences over the same bytes correspond."""

    last: np.ndarray  #: for each token, those of a first, the last token of its group
    link_a: np.ndarray  #: overlapping tokens of a and b
    link_b: np.ndarray


def align(a_end: np.ndarray, b_end: np.ndarray) -> Alignment:
    """Overlaps and groups of non-empty tokens that end at these bytes; both sides
    cover the same bytes."""
    a_start, b_start = np.append(0, a_end[:-1]), np.append(0, b_end[:-1])
    first = np.searchsorted(b_end, a_start, side="right")
    last = np.searchsorted(b_start, a_end, side="left") - 1
    count = last - first + 1
    link_a, link_b = np.repeat(np.arange(len(a_end)), count), ragged(first, count)

    # The farthest of what overlaps a token holds its last byte; of two tokens with
    # the same end, that of a is the last of the group.
    n = len(a_end)
    over_b = np.searchsorted(a_start, b_end, side="left") - 1
    to = np.concatenate([np.where(b_end[last] > a_end, n + last, np.arange(n)), over_b]) if n else np.zeros(0, np.int64)
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return Alignment(to, link_a, link_b)
        to = farther


def _group_text(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all groups as ``a1,a2|b1;a3|b2``, and where each token of a ends in it."""
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.argsort(2 * last + side, kind="stable")
    of_b = side[order] == 1
    ids = np.concatenate([a, b])[order]
    size = np.where(of_b, pair.b.name_size[np.where(of_b, ids, 0)], pair.a.name_size[np.where(of_b, 0, ids)])
    ends = np.cumsum(size)
    longer = pair.a if len(pair.a.names) >= len(pair.b.names) else pair.b  # both spell numbers alike
    out = longer.names[ragged(longer.name_start[ids], size)]
    turn = np.append(np.flatnonzero(of_b[1:] != of_b[:-1]), len(ids) - 1) if len(ids) else np.zeros(0, np.int64)
    out[ends[turn] - 1] = np.where(of_b[turn], ord(";"), ord("|"))
    return out, np.append(0, ends)


def _aligned(pair: TokenizerPair, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For some texts: counts, digests, and the overlapping pairs of ids as ``a << 32 | b``."""
    a, a_size, b, b_size = pair.encode(texts)
    data, bounds = text_buffer(pa.array([" " + t if t else "" for t in texts], pa.string()))
    length = np.diff(bounds)
    # Side a merges the text's own bytes; side b may change or lack characters.
    owner = np.repeat(np.arange(len(texts)), b_size)
    size = pair.b.size[b]
    good = (length > 0) & (np.bincount(owner, size, len(texts)).astype(np.int64) == length)
    spelt, given = pair.b.spell(b[good[owner]]), data[ragged(bounds[:-1][good], length[good])]
    wrong = np.flatnonzero(spelt != given)
    good[np.flatnonzero(good)[np.searchsorted(np.cumsum(length[good]), wrong, side="right")]] = False
    a, b = a[np.repeat(good, a_size)], b[np.repeat(good, b_size)]
    a_size, b_size = a_size * good, b_size * good

    found = align(np.cumsum(pair.a.size[a]), np.cumsum(pair.b.size[b]))
    owner = np.repeat(np.arange(len(texts)), a_size)
    final = found.last[: len(a)] == np.arange(len(a))
    counts = np.stack([a_size, b_size, np.bincount(owner[final], minlength=len(texts)), np.bincount(owner[found.link_a], minlength=len(texts))], 1)
    text, ends = _group_text(pair, a, b, found.last)
    text = text.tobytes()
    edges = ends[np.append(0, np.cumsum(a_size + b_size))].tolist()
    digests = [sha256(text[x : y - 1]).hexdigest() if x < y else "" for x, y in zip(edges[:-1], edges[1:])]
    return counts, digests, (a[found.link_a] << 32) | b[found.link_b]


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, after how many bytes they have uncompressed."""
    data = pack(values)
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expand(data: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return unpack(pa.decompress(data[8:], size, codec="zstd", asbytes=True), dtype) if size else np.zeros(0, dtype)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    edges = group_edges(keys[order])[:-1]
    return keys[order][edges], np.add.reduceat(counts[order], edges) if len(edges) else counts


def aligned_chunks(docs: DataFrame, definition: str, pieces: bytes) -> DataFrame:
    """One row for each chunk of documents: their counts and digests, the chunk's
    distinct pairs of ids with how often each occurs, and for every overlap, in the
    order of the documents, the number of its pair."""

    def settle(number: int, held: list) -> pa.RecordBatch:
        ids = pa.concat_arrays([h[0] for h in held])
        counts = np.concatenate([h[1] for h in held])
        codes, pairs = pd.factorize(np.concatenate([h[3] for h in held]))
        seen = np.bincount(codes, minlength=len(pairs))
        order = np.argsort(-seen, kind="stable")  # small numbers for frequent pairs
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        rows = pa.StructArray.from_arrays([ids, *map(pa.array, counts.T.copy()), pa.array([d for h in held for d in h[2]], pa.string())], ["doc_id", *COUNTS, "groups_sha256"])
        columns = [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)]
        binary = [_squeeze(pairs[order]), _squeeze(seen[order]), _squeeze(place[codes])]
        return pa.RecordBatch.from_arrays(columns + [pa.array([x], pa.binary()) for x in binary], ["chunk", "docs", "pair", "seen", "codes"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held, size = TokenizerPair.of(definition, pieces), [], 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(text_buffer(batch.column(1))[1], SLICE_BYTES):
                counts, digests, links = _aligned(pair, batch.column(1).slice(a, b - a).to_pylist())
                held.append((batch.column(0).slice(a, b - a), counts, digests, links))
                size += len(links)
                if size >= CHUNK_LINKS:
                    yield settle(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield settle(number, held)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(apply, ALIGNED)


def align_tokens(docs: DataFrame, definition: str, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document of ``docs``
    (doc_id, text).

    Side a is a byte-level tokenizer of the tokenizers library, given by its
    definition, side b a sentencepiece model that puts a space before each text; a
    gets that space too. Strings of special tokens are ordinary text.

    Returns doc_id; the numbers of tokens n_a and n_b, of groups n_groups and of
    overlapping token pairs n_links; n_best, those overlaps whose pair of ids is the
    most frequent one of its b id in the corpus, ties included; count_sum, how often
    the pairs of all its overlaps occur in the corpus; and groups_sha256, a digest of
    the groups' ids written as ``a1,a2|b1;a3|b2``. A null or empty text, or one that a
    tokenizer doesn't give back byte by byte, has no tokens, zeros and an empty
    digest. Every row counts and gives one row, also if it repeats another or has no
    doc_id. A very long text is aligned whole. Further columns are ignored.
    """
    spark = docs.sparkSession
    parts = part_count(spark)
    chunks = stored(aligned_chunks(docs, definition, pieces), "aligned")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, pairs, seen in zip(batch.column("chunk").to_pylist(), batch.column("pair"), batch.column("seen")):
                pairs, seen = _expand(pairs.as_py(), np.int64), _expand(seen.as_py(), np.int64)
                part = (mix(pairs.astype(np.uint64), 71) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                edges = group_edges(part[order])
                rows = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[order[edges[:-1]]].astype(np.int32)), pa.array([chunk] * len(rows), pa.int64()), pa.array([pack(pairs[r]) for r in rows], pa.binary()), pa.array([pack(seen[r]) for r in rows], pa.binary())],
                    ["part", "chunk", "pair", "seen"],
                )

    def total(group: pa.Table) -> pa.Table:
        """Each chunk's pairs with their total counts, and the best count of each b id."""
        pairs = [unpack(x.as_buffer(), np.int64) for x in group.column("pair")]
        keys, counts = _summed(np.concatenate(pairs), np.concatenate([unpack(x.as_buffer(), np.int64) for x in group.column("seen")]))
        rows = [(chunk, pack(p), pack(counts[np.searchsorted(keys, p)])) for chunk, p in zip(group.column("chunk").to_pylist(), pairs)]
        b = keys & 0xFFFFFFFF
        order = np.lexsort((counts, b))
        best = order[group_edges(b[order])[1:] - 1]
        rows.append((None, pack(b[best]), pack(counts[best])))
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], ["chunk", "pair", "seen"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b, count in zip(batch.column("pair"), batch.column("seen")):
                yield pa.RecordBatch.from_arrays([pa.array(unpack(b.as_buffer(), np.int64)), pa.array(unpack(count.as_buffer(), np.int64))], ["b", "n"])

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return _rows([])
        (row,) = left.to_pylist()
        pairs, codes = _expand(row["pair"], np.int64), _expand(row["codes"], np.uint32)
        found, counts = (np.concatenate([np.zeros(0, np.int64), *(unpack(x.as_buffer(), np.int64) for x in right.column(c))]) for c in ("pair", "seen"))
        order = np.argsort(found)
        total = counts[order][np.searchsorted(found[order], pairs)]
        best = np.zeros(int(max((x["b"] for x in row["best"] or []), default=0)) + 1, np.int64)
        for x in row["best"] or []:
            best[x["b"]] = x["n"]
        top = (total == best[pairs & 0xFFFFFFFF]).astype(np.int64)
        ends = np.append(0, np.cumsum([d["n_links"] for d in row["docs"]]))
        sums = [np.append(0, np.cumsum(x[codes]))[ends] for x in (top, total)]
        return _rows([d | {"n_best": int(n), "count_sum": int(s)} for d, n, s in zip(row["docs"], *(np.diff(x) for x in sums))])

    totals = chunks.mapInArrow(ask, "part int, chunk long, pair binary, seen binary").groupBy("part").applyInArrow(total, "chunk long, pair binary, seen binary")
    # One count for each id of b's vocabulary.
    best = totals.where("chunk IS NULL").mapInArrow(spread, "b long, n long").groupBy("b").agg(F.max("n").alias("n")).agg(F.collect_list(F.struct("b", "n")).alias("best"))
    answers = totals.where("chunk IS NOT NULL")
    return chunks.withColumn("best", best.scalar()).groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish, ", ".join(f"{f.name} {f.type}" for f in _ROWS).replace("int64", "long"))


_ROWS = pa.schema([*((c, pa.int64()) for c in ("doc_id", *COUNTS, "n_best", "count_sum")), ("groups_sha256", pa.string())])


def _rows(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, _ROWS)


def run_token_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer over all documents; their
    files lie in ``folder`` or else in TOKENIZER_DIR."""
    pieces = Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return align_tokens(table(spark, data_dir, "documents"), tokenizer_text("byte_bpe_50k.json", folder), pieces)
