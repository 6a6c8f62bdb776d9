"""Remove long word sequences that an earlier document already has.

The method is de Bruijn compaction. Every window of ``window`` words is an edge
between its first and its last ``window - 1`` words.

1. Edges are dealt out by their anchor, the least hash among the shorter word
   runs inside the window. Neighbouring edges mostly share an anchor, so they
   travel together as one path piece, and equal edges of all documents meet.
2. Where an edge occurs in several documents, the smallest doc_id is its source.
   As long as a document and its source advance together, the path doesn't
   branch, and its edges compact into one span with source coordinates.
3. Spans go to their sources in a join on the id and take a digest of the words
   there along to their own documents. Where the words have the same digest,
   pieces that continue each other cover the words to remove.

Pieces that many documents of one task share are settled in that task: only the
smallest doc_id goes on, so a passage found everywhere costs one record a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.packed import deal, gather, id_part, part_count, schema
from shelfwise.llm.tables import table
from shelfwise.llm.words import Words, group_edges, mix, ragged, run_starts, runs, words_of

WINDOW = 13
ANCHOR_WORDS = 6
TASK_WORDS = 3_000_000

PIECES = {"anchor": np.uint64, "doc": np.int64, "start": np.uint32, "size": np.uint8}
EDGES = {"edge": np.uint64}
SPANS = {"span_doc": np.int64, "span_start": np.uint32, "span_size": np.uint32, "source": np.int64, "source_start": np.uint32}
OWN = {name: SPANS[name] for name in ("span_doc", "span_start", "span_size")}
PRINTS = {"print_a": np.uint64, "print_b": np.uint64}
SCHEMA = "doc_id long, text string, n_words long, n_removed long"


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Packed spans of ``docs`` (doc_id, text) whose windows also start in a
    document with a smaller doc_id: the first word, how many windows follow each
    other, and the source's doc_id and first word. They are dealt out by source."""
    parts = part_count(docs.sparkSession)
    anchor_words = min(ANCHOR_WORDS, window)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, w in words_of(batch.column(1)):
                held.append(_pieces(w, ids[row : row + w.rows], window, anchor_words))
                words += len(w.text)
                if words >= TASK_WORDS:
                    yield from _settle(held, parts)
                    held, words = [], 0
        if held:
            yield from _settle(held, parts)

    def compact(group: pa.Table) -> pa.Table:
        known = gather(group, SPANS)
        found = _compact(gather(group, PIECES), gather(group, EDGES)["edge"])
        spans = {name: np.concatenate([known[name], found[name]]) for name in SPANS}
        return pa.Table.from_batches([deal(spans["source"] % parts, spans)])

    usable = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return usable.mapInArrow(pieces, schema(PIECES | EDGES | SPANS)).groupBy("part").applyInArrow(compact, schema(SPANS))


def _pieces(w: Words, ids: np.ndarray, window: int, anchor_words: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that share their anchor."""
    at = run_starts(w, window)
    short = runs(w.hash, anchor_words)
    size = max(0, len(w.hash) - window + 1)
    least, where = short[:size].copy(), np.zeros(size, np.uint8)
    for k in range(1, window - anchor_words + 1):
        where[short[k : k + size] < least] = k
        np.minimum(least, short[k : k + size], out=least)
    edge = runs(w.hash, window)[at]
    new = group_edges(at + where[at], at - np.arange(len(at)))
    first, count = at[new[:-1]], np.diff(new)
    inside = np.arange(len(at)) - np.repeat(new[:-1], count)
    return {
        "anchor": least[first],
        "doc": ids[w.text[first]].astype(np.int64),
        "start": (first - w.first[w.text[first]]).astype(np.uint32),
        "size": count.astype(np.uint8),
        "edge": edge,
        "content": np.add.reduceat(mix(edge + inside.astype(np.uint64)), new[:-1]) if len(at) else edge,
    }


def _settle(held: list[dict[str, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Settle pieces repeated within the task; deal out the others by anchor."""
    x = {name: np.concatenate([h[name] for h in held]) for name in held[0]}
    if not len(x["doc"]):
        return
    order = np.lexsort((x["start"], x["doc"], x["content"]))
    same = group_edges(x["content"][order], x["anchor"][order], x["size"][order])
    source = np.empty(len(order), np.int64)
    source[order] = np.repeat(order[same[:-1]], np.diff(same))
    later = x["doc"] > x["doc"][source]
    go, known = np.flatnonzero(~later), np.flatnonzero(later)
    size = x["size"][go].astype(np.int64)
    edges = x["edge"][ragged((np.cumsum(x["size"], dtype=np.int64) - x["size"])[go], size)]
    yield _filled(deal((x["anchor"][go] % np.uint64(parts)).astype(np.int64), {k: x[k][go] for k in PIECES}, size, {"edge": edges}))
    spans = (x["doc"][known], x["start"][known], x["size"][known].astype(np.uint32), x["doc"][source[known]], x["start"][source[known]])
    yield _filled(deal(spans[0] % parts, dict(zip(SPANS, spans))))


def _filled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with all columns of pieces and spans, nulls where it has none."""
    names = ["part", *PIECES, *EDGES, *SPANS]
    none = pa.nulls(batch.num_rows, pa.binary())
    return pa.RecordBatch.from_arrays([batch.column(n) if n in batch.schema.names else none for n in names], names)


def _compact(x: dict[str, np.ndarray], edge: np.ndarray) -> dict[str, np.ndarray]:
    """Spans of windows found in several documents, as far as a document and
    its source advance together."""
    order = np.argsort(x["anchor"], kind="stable")
    groups = group_edges(x["anchor"][order])
    if len(groups) == 1:
        return {name: np.zeros(0, kind) for name, kind in SPANS.items()}
    docs = x["doc"][order]
    shared = np.minimum.reduceat(docs, groups[:-1]) < np.maximum.reduceat(docs, groups[:-1])
    count = np.diff(groups)
    kept = order[np.repeat(shared, count)]
    group = np.repeat(np.arange(len(count)), count)[np.repeat(shared, count)]

    size = x["size"][kept].astype(np.int64)
    offsets = np.cumsum(x["size"], dtype=np.int64) - x["size"]
    piece = np.repeat(np.arange(len(kept)), size)
    group, key = group[piece], edge[ragged(offsets[kept], size)]
    doc, at = x["doc"][kept][piece], ragged(x["start"][kept].astype(np.int64), size)

    order = np.lexsort((at, doc, key, group))
    same = group_edges(group[order], key[order])
    source = np.repeat(order[same[:-1]], np.diff(same))
    later = doc[order] > doc[source]
    order, source = order[later], source[later]
    path = np.lexsort((at[order], doc[order]))
    order, source = order[path], source[path]
    step = np.arange(len(order))
    new = group_edges(doc[order], at[order] - step, doc[source], at[source] - step)
    first = new[:-1]
    spans = (doc[order[first]], at[order[first]], np.diff(new), doc[source[first]], at[source[first]])
    return {name: values.astype(kind) for (name, kind), values in zip(SPANS.items(), spans)}


def _prints(words: list[bytes], start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each span of ``words``, in two columns."""
    spans = list(zip(start.tolist(), size.tolist()))
    known = {(a, n): blake2b(b" ".join(words[a : a + n]), digest_size=16).digest() for a, n in set(spans)}
    return np.frombuffer(b"".join(known[x] for x in spans), np.uint64).reshape(-1, 2)


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) without the words of windows
    that also start in a document with a smaller doc_id.

    Returns doc_id, text (the kept words joined by single spaces), n_words and
    n_removed. Windows are judged on the given texts. A null text counts as
    empty; a document without doc_id is compared with none and keeps its words;
    rows that repeat a doc_id must repeat its text, and none removes the others'
    words. Further columns are ignored.
    """
    parts = part_count(docs.sparkSession)

    def at_source(left: pa.Table, right: pa.Table) -> pa.Table:
        spans = gather(right, SPANS)
        order = np.argsort(spans["source"], kind="stable")
        spans = {name: values[order] for name, values in spans.items()}
        prints = np.zeros((len(order), 2), np.uint64)
        size = spans["span_size"].astype(np.int64) + window - 1
        for doc, text in zip(left.column("doc_id").to_pylist(), left.column("text")):
            a, b = (0, 0) if doc is None else np.searchsorted(spans["source"], [doc, doc + 1])
            if a < b:
                prints[a:b] = _prints(text.as_buffer().to_pybytes().split(), spans["source_start"][a:b], size[a:b])
        found = {name: spans[name] for name in OWN} | {"print_a": prints[:, 0].copy(), "print_b": prints[:, 1].copy()}
        return pa.Table.from_batches([deal(spans["span_doc"] % parts, found)])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        spans = gather(right, OWN | PRINTS)
        order = np.argsort(spans["span_doc"], kind="stable")
        owner, start = spans["span_doc"][order], spans["span_start"][order].astype(np.int64)
        size = spans["span_size"][order].astype(np.int64) + window - 1
        prints = np.stack([spans["print_a"][order], spans["print_b"][order]], 1)
        ids = left.column("doc_id")
        kept, words, removed = [], [], []
        for doc, text in zip(ids.to_pylist(), left.column("text")):
            found = text.as_buffer().to_pybytes().split() if text.is_valid else []
            words.append(len(found))
            a, b = (0, 0) if doc is None else np.searchsorted(owner, [doc, doc + 1])
            if a < b:
                same = a + np.flatnonzero((_prints(found, start[a:b], size[a:b]) == prints[a:b]).all(1))
                depth = np.zeros(len(found) + 1, np.int64)
                np.add.at(depth, np.minimum(start[same], len(found)), 1)
                np.add.at(depth, np.minimum(start[same] + size[same], len(found)), -1)
                found = [found[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            removed.append(words[-1] - len(found))
            kept.append(b" ".join(found))
        texts = pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string())
        return pa.table([ids, texts, pa.array(words, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("part", id_part("doc_id", parts))
    spans = texts.groupBy("part").cogroup(repeated_spans(docs, window).groupBy("part")).applyInArrow(at_source, schema(OWN | PRINTS))
    return texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(cut, SCHEMA)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept and removed for each document, with a digest of what is kept."""
    cut = remove_repeated_spans(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
