"""Score document quality by a vote of similar labelled documents.

Texts become latent-semantic vectors: square roots of hashed character trigram
counts, and of the count of immediately repeated words, weighted by how rare a trigram is, projected on the leading singular
directions of a labelled sample. Each document is compared with every labelled
vector, block by block, and its nearest neighbours vote with their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.folds import held_out, labelled_sample
from shelfwise.llm.tables import table
from shelfwise.llm.words import words_of

FEATURES = 2048
DIMENSIONS = 48
PER_CLASS = 1500  #: labelled documents of each class that the model keeps at most
NEIGHBOURS = 15
CUTOFF = 0.3


def trigram_counts(column) -> Iterator[tuple[int, np.ndarray]]:
    """First row number and the hashed trigram counts of consecutive texts. The
    last count is that of words that repeat the word before them."""
    for row, w in words_of(column):
        data = w.data.astype(np.uint32)
        owner = np.repeat(np.arange(w.rows), np.diff(w.bounds))[2:]
        code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
        code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(8)) % np.uint32(FEATURES - 1)
        inside = np.ones(len(code), bool)
        for k in (1, 2):  # no trigram reaches into the next text
            inside[w.bounds[(w.bounds >= k) & (w.bounds < len(code) + k)] - k] = False
        counts = np.bincount(owner[inside] * FEATURES + code[inside], minlength=w.rows * FEATURES).reshape(w.rows, FEATURES)
        again = (w.hash[1:] == w.hash[:-1]) & (w.text[1:] == w.text[:-1])
        counts[:, -1] = np.bincount(w.text[1:][again], minlength=w.rows)
        yield row, counts.astype(np.float32)


@dataclass
class Neighbours:
    """Labelled vectors and what turns trigram counts into such vectors."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float  #: of label 1 in the sample

    def embed(self, counts: np.ndarray) -> np.ndarray:
        found = _unit(np.sqrt(counts) * self.weights)
        return _unit(found @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, each weighted by its cosine."""
        if not len(self.labels):
            return np.full(len(counts), self.share)
        out = np.empty(len(counts))
        for a in range(0, len(counts), 256):
            cosines = self.embed(counts[a : a + 256]) @ self.vectors.T
            k = min(NEIGHBOURS, cosines.shape[1])
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(float)
            total = weight.sum(1)
            vote = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-12)
            out[a : a + 256] = np.where(total > 0, vote, self.share)
        return np.clip(out, 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Neighbours:
    """Learn from at most ``per_class`` documents of each quality."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in trigram_counts(batch.column("text")):
                quality = batch.column("quality").slice(row, len(counts)).cast(pa.int32())
                rows = [x.tobytes() for x in np.minimum(counts, 65535).astype(np.uint16)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(counts)).cast(pa.int64()), quality, pa.array(rows, pa.binary())], ["doc_id", "quality", "counts"])

    rows = labelled_sample(docs, labels, per_class).mapInArrow(apply, "doc_id long, quality int, counts binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.counts))
    counts = np.array([np.frombuffer(r.counts, np.uint16) for r in rows], np.float32).reshape(len(rows), FEATURES)
    quality = np.array([r.quality for r in rows], float)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    found = _unit(np.sqrt(counts) * weights)
    _, directions = np.linalg.eigh((found.T @ found).astype(np.float64))
    directions = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS], np.float32)
    model = Neighbours(weights, directions, np.zeros((0, DIMENSIONS), np.float32), quality, float(quality.mean()) if len(rows) else 0.5)
    model.vectors = model.embed(counts)
    return model


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """doc_id and score (0 to 1; higher: good quality is likelier) of each
    document of ``docs`` (doc_id, text), one row for each given.

    A text without trigrams, null or empty, gets the share of good documents in
    the labelled sample; without any labels every score is 0.5. Further columns
    are ignored.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in trigram_counts(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)), pa.array(model.score(counts))], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return texts.mapInArrow(apply, "doc_id long, score double")


def good_documents(docs: DataFrame, model: Neighbours, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of ``docs`` whose text scores ``cutoff`` or more, with all columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in trigram_counts(batch.column("text")):
                yield batch.slice(row, len(counts)).filter(pa.array(model.score(counts) >= cutoff))

    return docs.mapInArrow(apply, docs.schema)


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, and which were held out from learning."""
    docs = table(spark, data_dir, "documents")
    scores = score_quality(docs, fit(docs, table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
