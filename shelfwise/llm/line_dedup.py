"""Remove lines that an earlier line of the corpus repeats, give or take one word.

The method is a deletion-neighbourhood join. Two word sequences are within one
edit exactly if they agree after deleting at most one word from each, at the same
place or from the longer one. So each line's variants with one word deleted
become hashed keys, equal keys meet, and the earliest line of each key is checked
against the others by its edits.

Only lines that can have a partner spread out into variants: one edit leaves the
first or the last half of a line as it was, so lines first meet by the hash of a
half and bring the words of the other half along. Lines are ordered by doc_id and
then by their place in the document. Equal lines of one task count once, so a
line found everywhere costs one record a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.packed import deal, gather, id_part, part_count, schema
from shelfwise.llm.tables import table
from shelfwise.llm.words import Words, group_edges, mix, ragged, words_of

LEAST_WORDS_EDIT = 10  #: shorter lines must be equal to be repeats
TASK_WORDS = 2_000_000

HALVES = {"half": np.uint64, "line": np.uint64, "doc": np.int64, "place": np.uint32, "size": np.uint32}
REST = {"word": np.uint32}
GONE = {"gone_doc": np.int64, "gone_place": np.uint32}


def _lines(w: Words, ids: np.ndarray) -> dict[str, np.ndarray]:
    """Lines that have a word: document, place, hash, first word and size."""
    newline = np.append(0, np.cumsum(w.data == 10))
    place = newline[w.start] - newline[w.bounds[w.text]]
    edges = group_edges(w.text, place)
    first, size = edges[:-1], np.diff(edges)
    inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    words = w.hash[ragged(first, size)]
    line = np.add.reduceat(mix(words + inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 51), np.cumsum(size) - size) if len(size) else words
    return {"doc": ids[w.text[first]].astype(np.int64), "place": place[first].astype(np.uint32), "line": line, "first": first, "size": size}


def _halves(x: dict[str, np.ndarray], word: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """A record for each half by which a line can meet another, with the words of
    the rest. Whole lines meet by their own hash, which isn't repeated, and bring none."""
    long = np.flatnonzero(x["size"] >= LEAST_WORDS_EDIT)
    out, rest = [(x["line"], np.arange(len(x["line"])), np.zeros(len(x["line"]), np.int64))], []
    size, first = x["size"][long], x["first"][long]
    for shorter in (0, 1):  # as the shorter or as the longer line of a pair
        half = (size - shorter - 1) // 2
        new = np.ones(len(long), bool) if not shorter else half != (size - 1) // 2
        for last in (False, True):
            a = first[new] + (size[new] - half[new] if last else 0)
            inside = ragged(np.zeros(int(new.sum()), np.int64), half[new])
            begin = np.cumsum(half[new]) - half[new]
            key = np.add.reduceat(mix(word[ragged(a, half[new])] + inside.astype(np.uint64) * np.uint64(0xD1342543DE82EF95), 52 + last), begin) if new.any() else word[:0]
            out.append((mix(key + half[new].astype(np.uint64), 54), long[new], size[new] - half[new]))
            rest.append(word[ragged(first[new] + (0 if last else half[new]), size[new] - half[new])])
    half, row, count = (np.concatenate(c) for c in zip(*out))
    return {"half": half, "line": np.where(count > 0, x["line"][row], np.uint64(0)), "doc": x["doc"][row], "place": x["place"][row], "size": count.astype(np.uint32)}, np.concatenate([word[:0], *rest]).astype(np.uint32)


def one_edit(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether one word inserted, deleted or replaced at most turns a into b."""
    if abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[:short] != b[:short])
    if not len(differs):
        return True
    k = differs[0]
    if len(a) == len(b):
        return len(differs) == 1
    a, b = (a, b) if len(a) < len(b) else (b, a)
    return bool((a[k:] == b[k + 1 :]).all())


def _repeats(x: dict[str, np.ndarray], word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of lines with an earlier line within one edit."""
    offsets = np.cumsum(x["size"], dtype=np.int64) - x["size"]
    order = np.lexsort((x["place"], x["doc"], x["half"]))
    edges = group_edges(x["half"][order])
    if len(edges) == 1:
        return x["doc"], x["place"]
    rank = np.empty(len(order), np.int64)  # earlier lines rank lower within a half
    rank[order] = np.arange(len(order))
    size = np.diff(edges)
    whole = x["size"][order] == 0
    gone = [order[whole & (np.arange(len(order)) != np.repeat(edges[:-1], size))]]

    line = x["line"][order]
    several = np.minimum.reduceat(line, edges[:-1]) != np.maximum.reduceat(line, edges[:-1])
    rows = order[np.repeat(several, size) & ~whole]
    group = np.repeat(np.arange(len(size)), size)[np.repeat(several, size) & ~whole]
    if len(rows):
        count = x["size"][rows].astype(np.int64)
        owner = np.repeat(np.arange(len(rows)), count)
        at = ragged(np.zeros(len(rows), np.int64), count)
        own = word[ragged(offsets[rows], count)].astype(np.uint64)
        step = np.uint64(0x9E3779B97F4A7C15)
        here, moved = mix(own + at.astype(np.uint64) * step, 55), mix(own + (at - 1).astype(np.uint64) * step, 55)
        begin = np.cumsum(count) - count
        before = np.cumsum(here) - here
        full = np.add.reduceat(here, begin)
        left = before - before[begin][owner]
        right = np.cumsum(moved)
        right = right[begin + count - 1][owner] - right
        seed = mix(group.astype(np.uint64), 56)
        variant = mix(left + right + seed[owner], 57)  # without the word at ``at``
        full = mix(full + seed, 57)
        # Replaced words: variants of equal length with the gap at the same place.
        gone += _later(rank, rows, mix(variant + at.astype(np.uint64), 58), owner, x, word, offsets)
        # Inserted words: a whole line is a variant of the longer one.
        gone += _later(rank, rows, np.concatenate([variant, full]), np.concatenate([owner, np.arange(len(rows))]), x, word, offsets, np.repeat([1, 0], [len(variant), len(full)]))
    found = np.unique(np.concatenate(gone))
    return x["doc"][found], x["place"][found]


def _later(rank, rows, key, owner, x, word, offsets, side=None) -> list[np.ndarray]:
    """Records that an earlier one shares a key with, once the edits are checked.
    With ``side``, only records of the other side count."""
    out = []
    for mine in (None,) if side is None else (0, 1):
        order = np.lexsort((rank[rows[owner]], key))
        edges = group_edges(key[order])
        size = np.diff(edges)
        if mine is None:
            first = np.repeat(order[edges[:-1]], size)
            pairs = np.stack([rows[owner[order]], rows[owner[first]]], 1)
        else:
            place = np.where(side[order] != mine, np.arange(len(order)), len(order))
            least = np.repeat(np.minimum.reduceat(place, edges[:-1]), size)
            use = (side[order] == mine) & (least < np.arange(len(order)))
            pairs = np.stack([rows[owner[order[use]]], rows[owner[order[least[use]]]]], 1)
        pairs = np.unique(pairs[x["line"][pairs[:, 0]] != x["line"][pairs[:, 1]]], axis=0)
        sizes = x["size"].astype(np.int64)
        good = [one_edit(word[offsets[a] : offsets[a] + sizes[a]], word[offsets[b] : offsets[b] + sizes[b]]) for a, b in pairs]
        out.append(pairs[np.array(good, bool), 0] if len(pairs) else pairs[:, 0])
    return out


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Packed doc_id and place of the lines of ``docs`` (doc_id, text) to remove."""
    parts = part_count(docs.sparkSession)
    names = ["part", *HALVES, *REST, *GONE]

    def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
        none = pa.nulls(batch.num_rows, pa.binary())
        return pa.RecordBatch.from_arrays([batch.column(n) if n in batch.schema.names else none for n in names], names)

    def settle(held: list) -> Iterator[pa.RecordBatch]:
        """Equal lines of the task: only the earliest goes on."""
        x = {c: np.concatenate([h[c] for h, _ in held]) for c in ("doc", "place", "line", "size")}
        starts = np.cumsum([0, *(len(w) for _, w in held)])
        x["first"] = np.concatenate([h["first"] + s for (h, _), s in zip(held, starts)])
        order = np.lexsort((x["place"], x["doc"], x["line"]))
        new = np.zeros(len(order), bool)
        new[order[group_edges(x["line"][order])[:-1]]] = True
        records, rest = _halves({c: v[new] for c, v in x.items()}, np.concatenate([w for _, w in held]))
        yield filled(deal((records["half"] % np.uint64(parts)).astype(np.int64), records, records["size"], {"word": rest}))
        yield filled(deal(x["doc"][~new] % parts, {"gone_doc": x["doc"][~new], "gone_place": x["place"][~new]}))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, w in words_of(batch.column(1)):
                held.append((_lines(w, ids[row : row + w.rows]), w.hash))
                size += len(w.hash)
                if size >= TASK_WORDS:
                    yield from settle(held)
                    held, size = [], 0
        if size:
            yield from settle(held)

    def meet(group: pa.Table) -> pa.Table:
        gone = gather(group, GONE)
        doc, place = _repeats(gather(group, HALVES), gather(group, REST)["word"])
        doc, place = np.append(gone["gone_doc"], doc), np.append(gone["gone_place"], place.astype(np.uint32))
        return pa.Table.from_batches([deal(doc % parts, {"gone_doc": doc, "gone_place": place})])

    usable = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return usable.mapInArrow(lines, schema(HALVES | REST | GONE)).groupBy("part").applyInArrow(meet, schema(GONE))


def remove_repeated_lines(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) without repeated lines.

    Returns doc_id, text, n_lines, n_removed and the columns named in ``carry``. A line goes if an earlier line of
    the corpus has the same words, or, from ten words on, the same words after one
    is inserted, deleted or replaced. Lines without words always stay, and so does
    each first occurrence. Lines are judged on the given texts. A null
    text stays null with no lines; documents without doc_id stay as they are; rows
    that repeat a doc_id must repeat its text. A carried column named like a count
    takes its place. Other columns are ignored. A very long text is cut whole.
    """
    parts = part_count(docs.sparkSession)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        gone = gather(right, GONE)
        order = np.argsort(gone["gone_doc"], kind="stable")
        owner, place = gone["gone_doc"][order], gone["gone_place"][order]
        ids, texts, lines, removed = left.column("doc_id"), [], [], []
        for doc, text in zip(ids.to_pylist(), left.column("text").to_pylist()):
            found = [] if text is None else text.split("\n")
            a, b = (0, 0) if doc is None else np.searchsorted(owner, [doc, doc + 1])
            drop = set(place[a:b].tolist()) if a < b else ()
            kept = [x for k, x in enumerate(found) if k not in drop] if drop else found
            texts.append(None if text is None else "\n".join(kept) if drop else text)
            lines.append(len(found))
            removed.append(len(found) - len(kept))
        names = ["doc_id", "text", "n_lines", "n_removed", "carried"]
        return pa.table([ids, pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(removed, pa.int64()), left.column("carried")], names)

    carried = F.struct(F.lit(0).alias("0"), *(F.col(f"`{c}`").alias(str(k)) for k, c in enumerate(carry, 1)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"), carried.alias("carried"))
    texts = texts.withColumn("part", id_part("doc_id", parts))
    result = StructType(texts.schema.fields[:2]).add("n_lines", "long").add("n_removed", "long").add("carried", texts.schema["carried"].dataType)
    found = texts.groupBy("part").cogroup(repeated_lines(docs).groupBy("part")).applyInArrow(cut, result)
    counts = [c for c in ("n_lines", "n_removed") if c not in carry]
    return found.select("doc_id", "text", *counts, *(F.col("carried")[str(k)].alias(c) for k, c in enumerate(carry, 1)))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a folder without repeated lines."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))
