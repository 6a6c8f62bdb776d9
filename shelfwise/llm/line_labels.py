"""Keep documents whose lines are mostly content, judged line after line.

A linear-chain conditional random field labels each line as content or
boilerplate from measures of the line and from the line before it. Viterbi
decoding finds the likeliest labels of a whole document at once; the share of
words in content lines decides whether it stays. Plain counts of the text can
rule a document out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.folds import labelled_sample
from shelfwise.llm.tables import table
from shelfwise.llm.words import Words, mix, run_starts, runs, words_of

PER_CLASS = 1000  #: labelled documents of each class that the model learns from at most
CONTENT_SHARE = 0.5
LEAST_WORDS = 50
MOST_REPEATED = 50  #: percent of words in repeated three-word windows


def _of(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[[ord(x) for x in characters]] = True
    return found


_SYMBOL = _of("#*$%&|<>")
_KINDS = [_SYMBOL, _of("!?"), _of(",.;:"), _of("0123456789"), _of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _of("{}[]()=/\\_\"'")]
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class Lines:
    """The lines with a word of some texts, and plain counts of each text."""

    owner: np.ndarray  #: text of each line
    words: np.ndarray  #: words in each line
    measures: np.ndarray  #: one row for each line
    counts: np.ndarray  #: one row for each text, by ``_COUNTS``


def _sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values, dtype=np.int64))


def measure(w: Words) -> Lines:
    """Measure each line and each text of a slice."""
    data = w.data
    new = np.zeros(len(data) + 1, bool)
    new[w.bounds[:-1]] = True
    new[np.flatnonzero(data == 10) + 1] = True
    start = np.flatnonzero(new[: len(data)])
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 10) if len(start) else end
    first, last = np.searchsorted(w.start, start), np.searchsorted(w.start, end)
    filled = last > first
    start, end, first, last = start[filled], end[filled], first[filled], last[filled]
    owner, words = w.text[first], last - first

    same = pd.Series(w.span_hash(start, end) ^ mix(owner.astype(np.uint64))).duplicated().to_numpy()
    at = run_starts(w, 3)
    codes, distinct = pd.factorize(runs(w.hash, 3)[at] ^ mix(w.text[at].astype(np.uint64)))
    twice = at[np.bincount(codes, minlength=len(distinct))[codes] > 1]
    repeated = np.zeros(len(w.text) + 2, bool)
    for k in range(3):
        repeated[twice + k] = True
    repeated = repeated[: len(w.text)]

    inside = _sums((data & 0xC0) != 0x80)
    chars = inside[w.end] - inside[w.start]
    size = np.maximum(end - start, 1)
    shares = []
    for kind in _KINDS:
        total = _sums(kind[data])
        shares.append((total[end] - total[start]) / size)
        if kind is _SYMBOL:
            symbols = total[w.bounds[1:]] - total[w.bounds[:-1]]
    again = _sums(np.append(False, (w.hash[1:] == w.hash[:-1]) & (w.text[1:] == w.text[:-1]))[: len(w.text)])
    measures = np.stack([np.ones(len(start)), np.log1p(words) / 4, *(np.minimum(5 * s, 2) for s in shares), (again[last] - again[first]) / words, np.minimum(size / words / 10, 2)], 1)
    by_text = lambda values, of: np.bincount(of, values, w.rows).astype(np.int64)
    counts = np.stack([np.diff(w.first), by_text(chars, w.text), symbols, by_text(same, owner), by_text(repeated, w.text)], 1)
    return Lines(owner, words, measures, counts)


class LineField:
    """A chain over content (1) and boilerplate (0) lines."""

    def __init__(self, features: int):
        self.line = np.zeros(features)  # for content, against boilerplate
        self.step = np.zeros((2, 2))

    @staticmethod
    def _chains(owner: np.ndarray) -> Iterator[np.ndarray]:
        """Line numbers at each step of all chains, the longest chain first."""
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(owner)))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        for t in range(int(size[0]) if len(size) else 0):
            yield first[: np.searchsorted(-size, -t, side="left")] + t

    def _scores(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.zeros(len(measures)), measures @ self.line], 1)

    def decode(self, x: Lines) -> np.ndarray:
        """The likeliest labels of all lines (Viterbi)."""
        best, back = self._scores(x.measures), np.zeros((len(x.owner), 2), np.int8)
        steps = list(self._chains(x.owner))
        for before, now in zip(steps, steps[1:]):
            ways = best[before[: len(now)]][:, :, None] + self.step
            back[now] = ways.argmax(1)
            best[now] += ways.max(1)
        label = np.zeros(len(x.owner), np.int8)
        done = 0
        for t in range(len(steps) - 1, -1, -1):
            now = steps[t]
            label[now[done:]] = best[now[done:]].argmax(1)  # chains that end here
            if t:
                label[steps[t - 1][: len(now)]] = back[now, label[now]]
            done = len(now)
        return label

    def learn(self, x: Lines, labels: np.ndarray, rounds: int = 150, rate: float = 1.0, decay: float = 1e-4) -> None:
        """Raise the likelihood of the labels by gradient steps."""
        steps = list(self._chains(x.owner))
        if not steps:
            return
        seen = np.zeros((2, 2))
        for before, now in zip(steps, steps[1:]):
            np.add.at(seen, (labels[before[: len(now)]], labels[now]), 1)
        chains = len(steps[0])
        line_speed, step_speed = np.zeros_like(self.line), np.zeros((2, 2))
        for _ in range(rounds):
            here = self._scores(x.measures)
            ahead, behind = here.copy(), np.zeros_like(here)
            for before, now in zip(steps, steps[1:]):
                ahead[now] += np.logaddexp.reduce(ahead[before[: len(now)]][:, :, None] + self.step, axis=1)
            expected = np.zeros((2, 2))
            for before, now in zip(steps[-2::-1], steps[:0:-1]):
                before, follow = before[: len(now)], here[now] + behind[now]
                behind[before] = np.logaddexp.reduce(self.step + follow[:, None, :], axis=2)
                both = ahead[before][:, :, None] + self.step + follow[:, None, :]
                expected += np.exp(both - np.logaddexp.reduce(both.reshape(len(now), 4), axis=1)[:, None, None]).sum(0)
            share = ahead + behind
            share = np.exp(share[:, 1] - np.logaddexp(share[:, 0], share[:, 1]))
            line_speed = 0.9 * line_speed + rate * (x.measures.T @ (labels - share) / len(labels) - decay * self.line)
            step_speed = 0.9 * step_speed + rate * ((seen - expected) / max(len(labels) - chains, 1) - decay * self.step)
            self.line, self.step = self.line + line_speed, self.step + step_speed


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> LineField:
    """Learn from the lines of at most ``per_class`` documents of each quality.
    A line has the label of the document that it comes from, also where
    ``training_chains`` puts it into another one."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, w in words_of(batch.column("text")):
                x = measure(w)
                ids, quality = (batch.column(c).slice(row, w.rows).to_numpy() for c in ("doc_id", "quality"))
                rows = [r.astype(np.float32).tobytes() for r in np.split(x.measures, np.flatnonzero(np.diff(x.owner)) + 1)] if len(x.owner) else []
                owners = pd.unique(x.owner)
                yield pa.RecordBatch.from_arrays([pa.array(ids[owners].astype(np.int64)), pa.array(quality[owners].astype(np.int32)), pa.array(rows, pa.binary())], ["doc_id", "quality", "lines"])

    rows = labelled_sample(docs, labels, per_class).mapInArrow(apply, "doc_id long, quality int, lines binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.lines))
    field = LineField(len(_KINDS) + 4)
    lines = {k: [np.frombuffer(r.lines, np.float32).reshape(-1, len(field.line)) for r in rows if r.quality == k] for k in (0, 1)}
    chains = list(training_chains(lines[1], lines[0]))
    if chains:
        owner = np.repeat(np.arange(len(chains)), [len(y) for _, y in chains])
        measures = np.concatenate([x for x, _ in chains]).astype(float)
        field.learn(Lines(owner, np.ones(len(owner)), measures, np.zeros((0, 5))), np.concatenate([y for _, y in chains]))
    return field


def training_chains(good: list[np.ndarray], poor: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lines and their labels for the chain to learn from.

    Every other good document takes in the lines of a poor one, at its start, its
    middle or its end in turn, and each line keeps its own label. Thus the chain
    sees how labels change within a text. The other documents stay as they are.
    """
    for k in range(max(len(good), len(poor))):
        x, y = (group[k] if k < len(group) else None for group in (good, poor))
        if k % 2 and x is not None and y is not None:
            at = (k // 2 % 3) * len(x) // 2
            yield np.concatenate([x[:at], y, x[at:]]), np.repeat([1, 0, 1], [at, len(y), len(x) - at])
        else:
            yield from ((lines, np.full(len(lines), label)) for lines, label in ((x, 1), (y, 0)) if lines is not None)


def judge_lines(docs: DataFrame, field: LineField, share: float = CONTENT_SHARE) -> DataFrame:
    """Counts and verdict for each document of ``docs`` (doc_id, text), one row
    for each given.

    word_chars counts characters in words, n_symbols the characters ``#*$%&|<>``,
    n_dup_lines lines equal to an earlier one, n_repeat_words words in three-word
    windows found twice or more. base_failed marks texts that are too short or
    repeat too much; kept also asks that content lines hold ``share`` of the
    words. A null or empty text has no words and isn't kept. Further columns are
    ignored.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, w in words_of(batch.column(1)):
                x = measure(w)
                content = np.bincount(x.owner, x.words * field.decode(x), w.rows)
                words, again = x.counts[:, 0], x.counts[:, 4]
                failed = (words < LEAST_WORDS) | (100 * again > MOST_REPEATED * words)
                part = content / np.maximum(words, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, w.rows), *(pa.array(c.copy()) for c in x.counts.T), pa.array(failed), pa.array(~failed & (part >= share)), pa.array(part)],
                    ["doc_id", *_COUNTS, "base_failed", "kept", "content_share"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return texts.mapInArrow(apply, f"doc_id long, {', '.join(f'{c} long' for c in _COUNTS)}, base_failed boolean, kept boolean, content_share double")


def run_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-based verdicts on all documents."""
    docs = table(spark, data_dir, "documents")
    return judge_lines(docs, fit(docs, table(spark, data_dir, "labels")))
