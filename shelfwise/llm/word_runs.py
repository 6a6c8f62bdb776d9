"""Find stretches of a text in which a word sequence repeats over and over.

Generated pages, logs and broken crawls hold such runs. Each text is searched on
its own, by its suffix array with an inverse (ISA) and an array of longest common
prefixes (LCP):

1. Prefix doubling ranks all suffixes of a slice of texts. The ranks of every
   doubling step are kept: they tell in a few look-ups how far any two suffixes
   agree.
2. A square is a word sequence of some length ``d`` that follows itself at once. If the
   word after it breaks the period, the suffixes at its two halves agree in exactly
   ``d`` words, so they lie on different sides of one LCP interval of depth ``d``.
   The suffixes of the interval's smaller side look up whether the suffix ``d`` words
   after or before them lies on the other side. No tree is built; an interval is a
   pair of array bounds.
3. Each square rotates to the left as far as the period holds. Squares that reach
   the same stretch merge into one run with the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import Words, group_edges, mix, ragged, words_of

LEAST_WORDS = 24
LEAST_REPEATS = 3
STEP_SUFFIXES = 4_000_000  #: looked up at once

RUN = "struct<start: bigint, length: bigint, period: bigint>"


@dataclass
class Runs:
    """Runs of some texts, sorted by text, start and period."""

    text: np.ndarray
    start: np.ndarray  #: number of the run's first word in its text
    length: np.ndarray
    period: np.ndarray


class Suffixes:
    """Ranks of all suffixes of a symbol sequence in which no text runs into the next."""

    def __init__(self, symbols: np.ndarray):
        self.levels = [_ranks(symbols)]
        width = 1
        while True:
            rank = self.levels[-1]
            count = np.bincount(rank, minlength=len(rank))
            open_ = np.flatnonzero(count[rank] > 1)
            if not len(open_):
                break
            after = np.minimum(open_ + width, len(rank) - 1)
            key = (rank[open_].astype(np.int64) << 32) | rank[after]
            order = np.argsort(key)
            edges = group_edges(key[order])
            base = rank[open_][order]
            first = group_edges(base)
            inside = np.repeat(edges[:-1], np.diff(edges)) - np.repeat(first[:-1], np.diff(first))
            finer = rank.copy()
            finer[open_[order]] = base + inside
            self.levels.append(finer)
            width *= 2
        self.isa = self.levels[-1]
        self.sa = np.empty(len(symbols), np.int64)
        self.sa[self.isa] = np.arange(len(symbols))

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols two suffixes have in common from their start."""
        size, last = np.zeros(len(a), np.int64), len(self.isa) - 1
        for k in range(len(self.levels) - 1, -1, -1):
            rank = self.levels[k]
            size += (rank[np.minimum(a + size, last)] == rank[np.minimum(b + size, last)]).astype(np.int64) << k
        return size

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before two positions a < b are the same."""
        size = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            rank, start = self.levels[k], a - size - (1 << k)
            same = (start >= 0) & (rank[np.maximum(start, 0)] == rank[np.maximum(b - size - (1 << k), 0)])
            size += same.astype(np.int64) << k
        return size


def _ranks(symbols: np.ndarray) -> np.ndarray:
    """For each symbol, how many entries are smaller."""
    order = np.argsort(symbols, kind="stable")
    edges = group_edges(symbols[order])
    rank = np.empty(len(symbols), np.int32)
    rank[order] = np.repeat(edges[:-1], np.diff(edges))
    return rank


def _bounds(lcp: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last LCP entry around each of ``at`` that isn't smaller; entries
    as small as its own end the range on the left only."""
    least = [lcp]
    longest = int(np.diff(group_edges(np.cumsum(lcp == 0))).max(initial=1))
    while 2 << (len(least) - 1) <= longest:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1], np.append(least[-1][half:], np.zeros(half, lcp.dtype))))
    depth, low, high = lcp[at], at.copy(), at.copy()
    for k in range(len(least) - 1, -1, -1):
        size = 1 << k
        start = low - size
        low = np.where((start >= 0) & (least[k][np.maximum(start, 0)] > depth), start, low)
        start = np.minimum(high + 1, len(lcp) - 1)
        high = np.where((high + size < len(lcp)) & (least[k][start] >= depth), high + size, high)
    return low, high


def squares(s: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose next symbol breaks the period."""
    lcp = np.append(0, s.agree(s.sa[:-1], s.sa[1:])).astype(np.int32)
    at = np.flatnonzero(lcp)
    low, high = _bounds(lcp, at)
    # Entry k parts the suffixes low - 1 .. k - 1 from k .. high.
    left, right = at - low + 1, high - at + 1
    small = np.where(left <= right, low - 1, at)
    count = np.minimum(left, right)
    other = np.where(left <= right, at, low - 1), np.where(left <= right, high, at - 1)
    found_at, found_depth = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = np.cumsum(count)
    a = 0
    while a < len(at):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + STEP_SUFFIXES)))
        owner = np.repeat(np.arange(a, b), count[a:b])
        suffix, depth = s.sa[ragged(small[a:b], count[a:b])], lcp[at[owner]].astype(np.int64)
        for start, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            inside = (partner >= 0) & (partner < len(s.isa))
            rank = s.isa[np.where(inside, partner, 0)]
            hit = inside & (rank >= other[0][owner]) & (rank <= other[1][owner])
            found_at.append(start[hit])
            found_depth.append(depth[hit])
        a = b
    return np.concatenate(found_at), np.concatenate(found_depth)


def runs_of(w: Words, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> Runs:
    """All runs of the texts of ``w``: maximal stretches of a smallest period, at
    least ``least_words`` and ``least_repeats`` (2 or more) periods long."""
    own = w.hash ^ mix(w.text.astype(np.uint64), 61)  # texts share no symbols
    codes, names = pd.factorize(own)
    twice = np.bincount(codes, minlength=len(names))[codes] > 1
    # Words found once in their text are in no run; neighbours of them stand for one break.
    kept = np.flatnonzero(twice)
    gap = np.flatnonzero(np.diff(kept, prepend=-2) > 1)
    if len(kept):
        gap = np.union1d(gap, np.flatnonzero(np.diff(w.text[kept], prepend=-1)))
    symbols = np.insert(codes[kept].astype(np.int64), gap, len(names) + np.arange(len(gap)))
    place = np.insert(kept, gap, -1)
    symbols, place = np.append(symbols, len(names) + len(gap)), np.append(place, -1)

    s = Suffixes(symbols)
    start, period = squares(s)
    end = start + 2 * period
    order = np.lexsort((period, end))
    end, period = end[order], period[order]
    first, size, root = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(end):  # the smallest period left at each end; then its multiples go
        groups = group_edges(end)
        lead = groups[:-1]
        e, q = end[lead], period[lead]
        length = 2 * q + s.agree_before(e - 2 * q, e - q)
        first.append(e - length)
        size.append(length)
        root.append(q)
        of = np.repeat(np.arange(len(lead)), np.diff(groups))
        rest = (period % q[of] != 0) | (2 * period > length[of])
        end, period = end[rest], period[rest]
    first, size, root = (np.concatenate(x) for x in (first, size, root))
    long = (size >= least_words) & (size >= least_repeats * root)
    word, size, root = place[first[long]], size[long], root[long]
    order = np.lexsort((root, word))
    word = word[order]
    return Runs(w.text[word], word - w.first[w.text[word]], size[order], root[order])


def _joined(w: Words, kept: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by single spaces."""
    at = np.flatnonzero(kept)
    size = w.end[at] - w.start[at] + 1
    ends = np.cumsum(size)
    out = np.full(int(size.sum()), 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[ends - 1] = False
    out[inside] = w.data[ragged(w.start[at], size - 1)]
    data = out.tobytes()
    edges = np.append(0, ends)[np.searchsorted(at, w.first)]
    return [data[a : max(a, b - 1)] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """The runs of each document of ``docs`` (doc_id, text), and its text without
    their repeats.

    Returns doc_id, n_words, runs (array of start, length and period in words, by
    start, then period) and collapsed: the words joined by single spaces, without
    those that any run holds after its first period. Every row gives one row. A null
    or empty text has no words; a document without doc_id is treated like any other,
    and rows that repeat a doc_id each on their own. A text longer than a slice is
    searched whole, in memory in proportion to its length. Further columns are
    ignored.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, w in words_of(batch.column(1)):
                r = runs_of(w, least_words, least_repeats)
                depth = np.zeros(len(w.text) + 1, np.int64)
                word = w.first[r.text] + r.start
                np.add.at(depth, word + r.period, 1)
                np.add.at(depth, word + r.length, -1)
                texts = _joined(w, np.cumsum(depth[:-1]) == 0)
                found = pa.StructArray.from_arrays([pa.array(x) for x in (r.start, r.length, r.period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(r.text, np.arange(w.rows + 1)).astype(np.int32)), found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, w.rows), pa.array(np.diff(w.first)), lists, pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return texts.mapInArrow(apply, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row for each document of ``found``, as ``collapse_runs`` returns it: the
    number of runs, the run with the greatest length / period (ties: smallest start,
    then period; nulls without runs), and digests of all runs and of the text left."""

    def better(best, x):
        # length and period are whole numbers, so products compare the shares exactly
        return F.when(best.isNull() | (x.length * best.period > best.length * x.period), x).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast(RUN), better)
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x.start, x.length, x.period), F.lit("\n")))
    top = found.withColumn("best", best)
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
