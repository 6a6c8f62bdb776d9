"""Score documents by how much better a target language model predicts them.

Two bigram models share one vocabulary: the target model counts the target
documents, the background model all documents. A word's loss is the negative
logarithm of its probability after the word before it; a document's score is the
mean difference of background loss and target loss. Texts that read like the
target score high.

Every word and word pair of the corpus counts, so the models grow with it and no task
can hold them. Documents are dealt to groups instead. A group asks for the counts of its
distinct terms; numbered ranges of terms add up what all groups have and answer each in
the order in which it asked, so answers need no terms. The group then scores its
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import table
from shelfwise.llm.words import Words, group_edges, mix, pack, unpack, words_of

GROUP_WORDS = 2_000_000  #: whose terms one range adds up; a group of documents has half of it
PAIR_PRIOR = 5.0  #: occurrences of a word before its pairs outweigh single words
WORD = r"[^\x20\x09-\x0D]+"


def _terms(words: list[Words]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct words and word pairs, and where each word and each pair is
    among them. Pairs are those of a word with the one before it in its text."""
    pairs = [mix(w.hash[:-1] * np.uint64(3) + w.hash[1:], 41)[w.text[1:] == w.text[:-1]] for w in words]
    single = np.concatenate([np.zeros(0, np.uint64), *(w.hash for w in words)])
    terms, place = np.unique(np.concatenate([single, *pairs]), return_inverse=True)
    return terms, place[: len(single)], place[len(single) :]


def _ranges(terms: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbered ranges that sorted terms fall into, and the edges between them."""
    part = ((terms >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    edges = group_edges(part)
    return part[edges[:-1]].astype(np.int32), edges


def _loss(words: np.ndarray, pairs: np.ndarray, before: np.ndarray, after: np.ndarray, total: int, least: float) -> np.ndarray:
    """A model's loss for each word, given its counts of the words and of the pairs."""
    # A word that no model has seen gets ``least`` from each, whatever their sizes.
    chance = words / max(total, 1) + least
    known = words[before]
    chance[after] = (pairs + PAIR_PRIOR * chance[after]) / (known + PAIR_PRIOR)
    return -np.log(chance)


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """doc_id, score and n_words of each document of ``docs`` (doc_id, text), one row
    for each given.

    Documents whose doc_id is in ``targets`` make up the target model; ``docs`` as a whole
    are the background. Positive scores mean that the target model predicts the text
    better. A-Z are lower-cased. Null or empty texts score 0; a document without doc_id is
    scored and counts as background; rows that repeat a doc_id count one by one. Without
    target words every score is 0 or less. A very long text is scored whole. Further
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    good = targets.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    sizes = texts.select("doc_id", F.regexp_count("text", F.lit(WORD)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    target_total = sizes.join(good, "doc_id", "left_semi").agg(F.sum("n")).first()[0] or 0
    least = 1 / max(total, 1)
    groups, parts = 2 * (total // GROUP_WORDS) + 1, total // GROUP_WORDS + 1

    group = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(groups)).cast("int").alias("group")
    texts, good = texts.select("doc_id", "text", group), good.select("doc_id", group_of(groups))

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        words = [w for _, w in words_of(left.column("text"), lower=True)]
        terms, single, pair = _terms(words)
        marked = np.isin(left.column("doc_id").fill_null(0).to_numpy(), right.column("doc_id").to_numpy()) & left.column("doc_id").is_valid().to_numpy()
        first = np.cumsum([0, *(w.rows for w in words)])
        owner = np.concatenate([np.zeros(0, np.int64), *(w.text + f for w, f in zip(words, first))])
        later = np.flatnonzero(owner[1:] == owner[:-1]) + 1
        seen = np.bincount(single, minlength=len(terms)) + np.bincount(pair, minlength=len(terms))
        chosen = marked[owner] if len(owner) else np.zeros(0, bool)
        target = np.bincount(single[chosen], minlength=len(terms)) + np.bincount(pair[chosen[later]], minlength=len(terms))
        part, edges = _ranges(terms, parts)
        number = left.column("group")[0].as_py() if left.num_rows else 0
        cut = list(zip(edges[:-1], edges[1:]))
        steps = [np.diff(terms[a:b], prepend=np.uint64(0)) for a, b in cut]
        data = [steps, *([c[a:b].astype(np.uint32) for a, b in cut] for c in (seen, target))]
        return pa.table([pa.array(part), pa.array([number] * len(part), pa.int32()), *(pa.array(map(pack, d), pa.binary()) for d in data)], ["part", "group", "term", "seen", "target"])

    def answer(rows: pa.Table) -> pa.Table:
        terms = [np.cumsum(unpack(x.as_buffer(), np.uint64), dtype=np.uint64) for x in rows.column("term")]
        _, place = np.unique(np.concatenate(terms), return_inverse=True)
        ends = np.cumsum([len(t) for t in terms])[:-1]
        found = []
        for name in ("seen", "target"):
            sums = np.bincount(place, np.concatenate([unpack(x.as_buffer(), np.uint32) for x in rows.column(name)]))
            found.append(pa.array([pack(s.astype(np.int64)) for s in np.split(sums[place], ends)], pa.binary()))
        return pa.table([rows.column("group"), rows.column("part"), *found], ["group", "part", "seen", "target"])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        words = [w for _, w in words_of(left.column("text"), lower=True)]
        _, single, pair = _terms(words)
        right = right.sort_by("part")
        first = np.cumsum([0, *(w.rows for w in words)])
        owner = np.concatenate([np.zeros(0, np.int64), *(w.text + f for w, f in zip(words, first))])
        after = np.flatnonzero(owner[1:] == owner[:-1]) + 1
        gain = np.zeros(len(single))
        for name, size, sign in (("seen", total, 1), ("target", target_total, -1)):
            counts = np.concatenate([np.zeros(0, np.int64), *(unpack(x.as_buffer(), np.int64) for x in right.column(name))])
            gain += sign * _loss(counts[single], counts[pair], after - 1, after, size, least)
        n = np.bincount(owner, minlength=left.num_rows)
        mean = np.bincount(owner, gain, left.num_rows) / np.maximum(n, 1)
        return pa.table([left.column("doc_id"), pa.array(mean), pa.array(n.astype(np.int64))], ["doc_id", "score", "n_words"])

    asked = texts.groupBy("group").cogroup(good.groupBy("group")).applyInArrow(ask, "part int, group int, term binary, seen binary, target binary")
    answers = asked.groupBy("part").applyInArrow(answer, "group int, part int, seen binary, target binary")
    return texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(score, "doc_id long, score double, n_words long")


def group_of(groups: int):
    """The group of a document with an id."""
    return F.pmod("doc_id", F.lit(groups)).cast("int").alias("group")


def run_lm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents against those labelled as good and not toxic."""
    good = table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return score_documents(table(spark, data_dir, "documents"), good)
