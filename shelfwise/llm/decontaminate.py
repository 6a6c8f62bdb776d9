"""Find documents that contain passages of a benchmark, changed words included.

A spaced seed is a fixed mask over consecutive words that looks at some positions
and ignores the others. Masked windows of benchmark items and of documents are
hashed and joined; an equal hash is a hit that tolerates any word at the ignored
positions. At each hit the two windows are compared word for word, and a passage
counts when enough words agree. The masks of a window leave out every choice of
words that may differ, so no such passage is missed.

The benchmark's hashes go to the tasks in blocks of bounded size, one pass over
the documents for each block, so neither side of the join is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import table
from shelfwise.llm.words import Words, group_edges, ragged, runs, slices, words_of

SPAN = 13
AGREE = 0.8
BLOCK_WORDS = 1 << 20  #: benchmark words that a task holds at most
MOST_MASKS = 20  #: of a window, unless more words may differ
HITS = 1 << 20  #: compared at a time


def masks(size: int, agree: float) -> list[list[tuple[int, int]]]:
    """Masks over ``size`` words, each as start and length of the pieces it looks at.

    The words are cut into more pieces than words may differ, by up to three, and
    each choice of that many pieces is a mask. So one mask at least sees no
    difference.
    """
    differ = size - max(1, ceil(agree * size))
    whole = next(k for k in (3, 2, 1) if k == 1 or (differ + k <= size and comb(differ + k, k) <= MOST_MASKS))
    cuts = [size * k // (differ + whole) for k in range(differ + whole + 1)]
    return [[(cuts[k], cuts[k + 1] - cuts[k]) for k in kept] for kept in combinations(range(differ + whole), whole)]


def masked(pieces: dict[int, np.ndarray], mask: list[tuple[int, int]], count: int) -> np.ndarray:
    """Hashes of the first ``count`` windows, ignored positions left out.
    ``pieces`` has the hashes of all runs of each length."""
    total = np.zeros(count, np.uint64)
    for start, length in mask:
        total = total * np.uint64(0xD1342543DE82EF95) + pieces[length][start : start + count]
    return total


class Benchmark:
    """The masked windows of some benchmark items, ready to be looked up. A window
    has ``span`` words, or all words of a shorter item."""

    def __init__(self, texts: list[str], span: int, agree: float):
        found = [w for _, w in words_of(pa.array(texts, pa.string()), lower=True)]
        self.agree = agree
        self.words = np.concatenate([np.zeros(0, np.uint64), *(w.hash for w in found)])
        self.item = np.concatenate([np.zeros(0, np.int64), *(w.text + row for row, w in zip(np.cumsum([0, *(w.rows for w in found)]), found))])
        sizes = np.minimum(np.bincount(self.item, minlength=len(texts)), span)
        chosen = {size: masks(size, agree) for size in np.unique(sizes[sizes > 0]).tolist()}
        self.lengths = {length for some in chosen.values() for mask in some for _, length in mask}
        pieces = {n: runs(self.words, n) for n in self.lengths}
        self.seeds = []
        for size, some in chosen.items():
            count = len(self.words) - size + 1
            at = np.flatnonzero((self.item[:count] == self.item[size - 1 :]) & (sizes[self.item[:count]] == size))
            width = min(22, max(16, (16 * len(at)).bit_length()))
            for mask in some:
                hashes = masked(pieces, mask, count)[at]
                order = np.argsort(hashes, kind="stable")
                bits = np.zeros(1 << width, bool)
                bits[(hashes >> np.uint64(64 - width)).astype(np.int64)] = True
                self.seeds.append((size, mask, hashes[order], at[order], bits, np.uint64(64 - width)))

    def passages(self, w: Words) -> dict[str, np.ndarray]:
        """For each text and item that share a passage, how many words agree in the
        best window."""
        pieces = {n: runs(w.hash, n) for n in self.lengths}
        found = [np.zeros((3, 0), np.int64)]
        for size, mask, hashes, order, bits, shift in self.seeds:
            own = masked(pieces, mask, len(w.hash) - size + 1) if len(w.hash) >= size else w.hash[:0]
            at = np.flatnonzero(bits[(own >> shift).astype(np.int64)])
            at = at[w.text[at] == w.text[at + size - 1]]
            low = np.searchsorted(hashes, own[at])
            hits = np.searchsorted(hashes, own[at], side="right") - low
            for a, b in slices(np.append(0, np.cumsum(hits)), HITS):
                here, there = np.repeat(at[a:b], hits[a:b]), order[ragged(low[a:b], hits[a:b])]
                equal = np.zeros(len(here), np.int64)
                for k in range(size):
                    equal += w.hash[here + k] == self.words[there + k]
                good = equal >= self.agree * size
                found.append(_best(np.stack([w.text[here], self.item[there], equal])[:, good]))
        return dict(zip(("text", "item", "words"), _best(np.concatenate(found, 1))))


def _best(found: np.ndarray) -> np.ndarray:
    """Of each text and item, the column with the most words."""
    text, item, words = found
    order = np.lexsort((-words, item, text))
    return found[:, order[group_edges(text[order], item[order])[:-1]]]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, agree: float = AGREE) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) that
    share a passage of ``span`` words, of which a share of ``agree`` is equal.

    Returns doc_id, item_id and matched_words. A-Z are lower-cased. Of items with
    fewer than ``span`` words, that share of the whole item must be equal, so an
    item of four words or less is found word for word. Texts without words match
    nothing. Repeated rows give one pair. Further columns are ignored.
    """
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    kind = rows.schema["item_id"].dataType.simpleString()
    sized = rows.withColumn("size", F.length("text") + 1)
    blocks = max(1, -(-(sized.agg(F.sum("size")).first()[0] or 0) // (4 * BLOCK_WORDS)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).where("doc_id IS NOT NULL")
    found = []
    for block in range(blocks):
        items = [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()]
        found.append(texts.mapInArrow(_finder(items, span, agree), f"doc_id long, item_id {kind}, matched_words long"))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"))


def _finder(items: list[tuple], span: int, agree: float):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Benchmark([t for _, t in items], span, agree)
        names = pa.array([i for i, _ in items])
        for batch in batches:
            for row, w in words_of(batch.column(1), lower=True):
                x = known.passages(w)
                if len(x["text"]):
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(x["text"] + row)), names.take(pa.array(x["item"])), pa.array(x["words"])], ["doc_id", "item_id", "matched_words"])

    return apply


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark."""
    found = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def run_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain benchmark passages, with the passages' items."""
    return benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
