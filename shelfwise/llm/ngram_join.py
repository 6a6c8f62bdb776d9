"""Group documents whose word n-gram sets have a high Jaccard similarity.

The method is vertical partitioning. N-grams have one global order, that of
their hashes, which is cut into fragments; each document's set falls into one
segment per fragment.

1. Sets of two linked documents differ in at most d n-grams, where d follows from
   their sizes. With d + 1 fragments some segment is equal in both, so equal
   segments are the join keys. Documents whose keys meet form a loose group.
2. Within a loose group, each fragment says separately whether two documents
   disagree there; the sum over the fragments is the least number of n-grams in
   which the pair differs and rules out nearly all pairs that aren't linked.
3. What is left is compared n-gram by n-gram, unless links found before already
   join the two documents.

Documents with equal sets count once until the end. Groups larger than a block
are compared block against block in separate tasks, and each task reports only
links that join what was apart, so no step lists all pairs of a group. A segment
of one or two n-grams is no key, since common phrases would bring unrelated texts
together. Small sets, where that could hide a link, are cut in several independent
ways, so that less than one linked pair in 10**7 is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.graph import components
from shelfwise.llm.packed import deal, gather, part_count, schema
from shelfwise.llm.tables import stored, table
from shelfwise.llm.words import group_edges, mix, run_starts, runs, words_of

NGRAM = 5
PERCENT = 80
BLOCK = 1024
TASK_KEYS = 1_000_000
SKETCH = 128
LEAST_GRAMS = 3  #: n-grams of a segment that serves as a key
LEAST_SEGMENTS = 46  #: segments of a set, over all ways to cut it
FILTER_BITS = 1 << 25  #: of the filter that spares texts a needless shuffle

KEYS = {"key": np.uint64, "doc": np.int64}
PAIRS = {"a": np.int64, "b": np.int64}


def ngram_sets(column, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of each text, A-Z lower-cased.

    A text with fewer than n words has its whole word sequence as one n-gram; a
    text without words has none.
    """
    for row, w in words_of(column, lower=True):
        at = run_starts(w, n)
        grams = runs(w.hash, n)[at]
        ends = np.searchsorted(at, w.first)
        size = np.diff(w.first)
        for k in range(w.rows):
            if 0 < size[k] < n:
                yield row + k, runs(w.hash[w.first[k] : w.first[k + 1]], int(size[k]))
            else:
                found = np.sort(grams[ends[k] : ends[k + 1]])
                yield row + k, found[np.append(found[1:] != found[:-1], True)] if len(found) else found


def most_apart(size: int, percent: int) -> int:
    """In how many n-grams two linked sets of ``size`` n-grams together can differ."""
    return size * (100 - percent) // (100 + percent)


def size_classes(size: int, percent: int) -> list[tuple[int, int]]:
    """Number and largest set size of the classes that a set of ``size`` n-grams
    shares with every set it can link to."""
    found, number, bound = [], 0, 1
    while bound < size:
        number, bound = number + 1, max(bound + 1, bound * 7 // 5)
    found.append((number, bound))
    while bound < size * 100 // percent:
        number, bound = number + 1, max(bound + 1, bound * 7 // 5)
        found.append((number, bound))
    return found


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's segments. Linked but different sets share one at least.

    Sets so small that linked ones differ in two n-grams at most have no segments
    but every subset that lacks up to two of their n-grams. Larger sets that can
    link to such a small one have both.
    """
    size, keys = len(grams), []
    apart = [most_apart(k + k * 100 // percent, percent) for k in (size, -(-size * percent // 100))]
    if apart[0] == 0:
        return np.zeros(0, np.uint64)  # linked sets of this size are equal
    if apart[1] <= 2:
        each = mix(grams, 12)
        one = each.sum() - each
        a, b = np.triu_indices(size, 1)
        keys.append(mix(np.concatenate([each.sum()[None], one, one[a] - each[b]]), 13))
    if apart[0] <= 2:
        return keys[0]
    for number, bound in size_classes(len(grams), percent):
        fragments = most_apart(2 * bound, percent) + 1
        if fragments == 1:
            continue  # linked sets of this size are equal
        for cut in range(-(-LEAST_SEGMENTS // fragments)):
            order = np.sort(mix(grams, cut)) if cut else grams
            fragment = ((order >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            edges = group_edges(fragment)
            first = edges[:-1]
            found = mix(np.add.reduceat(mix(order, 11), first) + fragment[first], 100 * number + cut + 1000)
            keys.append(found[np.diff(edges) >= LEAST_GRAMS])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def set_prints(docs: DataFrame, n: int = NGRAM) -> DataFrame:
    """doc_id, number of distinct n-grams, and a 128-bit fingerprint of the set."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, grams in ngram_sets(batch.column(1), n):
                rows[row] = len(grams), *_print(grams)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", "n_shingles", "print_a", "print_b"])

    return _texts(docs).mapInArrow(prints, "doc_id long, n_shingles long, print_a long, print_b long")


def _print(grams: np.ndarray) -> np.ndarray:
    return np.array([mix(grams, 21).sum(), mix(grams, 22).sum()], np.uint64).view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))


def alike(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Pairs (a, b) of doc_ids whose sets have an equal segment; not all such
    pairs, but enough to connect every two of them."""
    parts = part_count(docs.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, grams in ngram_sets(batch.column(1), n):
                own = _print(grams).tobytes()
                if len(grams) and own not in seen:  # equal sets meet by their fingerprints
                    seen.add(own)
                    found = segment_keys(grams, percent)
                    held.append((found, np.full(len(found), ids[row], np.int64)))
                    size += len(found)
                if size >= TASK_KEYS:
                    yield from settle(held)
                    held, size, seen = [], 0, set()
        if size:
            yield from settle(held)

    def settle(held: list) -> Iterator[pa.RecordBatch]:
        """Pairs within the task; of each key only one document goes on."""
        key, doc = (np.concatenate(x) for x in zip(*held))
        first, pairs = _stars(key, doc)
        yield _filled(deal((key[first] % np.uint64(parts)).astype(np.int64), {"key": key[first], "doc": doc[first]}))
        yield _filled(deal(pairs["a"] % parts, pairs))

    def meet(group: pa.Table) -> pa.Table:
        found = gather(group, KEYS)
        pairs = [gather(group, PAIRS), _stars(found["key"], found["doc"])[1]]
        both = np.unique(np.concatenate([np.stack([p["a"], p["b"]], 1) for p in pairs]), axis=0)
        return pa.table([both[:, 0].copy(), both[:, 1].copy()], ["a", "b"])

    usable = _texts(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    return usable.mapInArrow(keys, schema(KEYS | PAIRS)).groupBy("part").applyInArrow(meet, "a long, b long").distinct()


def _stars(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The record with each key's smallest doc_id, and that id with the others."""
    order = np.lexsort((doc, key))
    same = group_edges(key[order])
    first = order[same[:-1]]
    least = np.repeat(doc[first], np.diff(same))
    other = doc[order] != least
    pairs = np.unique(np.stack([doc[order][other], least[other]], 1), axis=0)
    return first, {"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()}


def _filled(batch: pa.RecordBatch) -> pa.RecordBatch:
    names = ["part", *KEYS, *PAIRS]
    none = pa.nulls(batch.num_rows, pa.binary())
    return pa.RecordBatch.from_arrays([batch.column(x) if x in batch.schema.names else none for x in names], names)


def _sketch(grams: np.ndarray) -> np.ndarray:
    """A hash of each of a few coarse segments."""
    out = np.zeros(SKETCH, np.uint16)
    fragment = (grams >> np.uint64(57)).astype(np.int64)
    first = group_edges(fragment)[:-1]
    out[fragment[first]] = np.add.reduceat(mix(grams, 31), first).astype(np.uint16)
    return out


def joining_links(ids: np.ndarray, sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Linked pairs that join what was apart, comparing across blocks if there are two."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets, block = ids[order], [sets[k] for k in order], block[order]
    size = np.array([len(s) for s in sets])
    most = np.searchsorted(size, size * 100 // percent, side="right")
    sketches = np.stack([_sketch(s) for s in sets])
    group, links, two = np.arange(len(sets)), [], block.min() != block.max()
    for k in range(len(sets) - 1):
        near = slice(k + 1, most[k])
        use = group[near] != group[k]
        if two:
            use &= block[near] != block[k]
        if not use.any():
            continue
        apart = (sketches[near] != sketches[k]).sum(1)
        rest = k + 1 + np.flatnonzero(use & (apart * (100 + percent) <= (size[near] + size[k]) * (100 - percent)))
        while len(rest):
            other, rest = rest[0], rest[1:]
            common = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
            if 100 * common >= percent * (size[k] + size[other] - common):
                links.append((int(ids[k]), int(ids[other])))
                group[group == group[other]] = group[k]
                rest = rest[group[rest] != group[k]]
    return links


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is one of ``ids`` (node), and by chance a few others.

    Hashed ids set bits in bitmaps that together have ``FILTER_BITS`` bits for
    any corpus. They go to every task, so texts that nothing is compared with
    mostly stay out of the join that follows.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1
    slots = ids.select(slot("node").alias("slot")).withColumn("bucket", F.bitmap_bucket_number("slot"))
    bits = slots.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    place = F.bitmap_bit_position(slot("doc_id")).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    fits = (F.bitmap_bucket_number(slot("doc_id")) == F.col("bucket")) & (F.getbit(byte, place % 8) == 1)
    return docs.join(F.broadcast(bits), fits, "left_semi")


def linked_groups(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) with its group of linked documents.

    Two documents link when the Jaccard similarity of their sets of word n-grams
    is at least ``percent`` in a hundred. Returns doc_id, n_shingles (size of the
    set) and component_id (smallest doc_id reachable by links, itself included).
    Texts without words, null or empty, link with nothing. A document without
    doc_id gets no component_id. Rows that repeat a doc_id must repeat its text.
    Further columns are ignored.
    """
    spark = docs.sparkSession
    parts = part_count(spark)
    prints = stored(set_prints(docs, n), "prints")
    equal = ["n_shingles", "print_a", "print_b"]
    first = prints.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    known = stored(prints.join(first, equal, "left").select("doc_id", "n_shingles", own.alias("first")), "sets")

    names = known.where("doc_id IS NOT NULL").select("doc_id", "first").distinct()
    pairs = alike(docs, n, percent)
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("doc_id").alias(side), F.col("first").alias(f"{side}_first")), side).drop(side).withColumnRenamed(f"{side}_first", side)
    loose = components(pairs.select("a", "b"))
    blocks = loose.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (
        loose.join(blocks, "component")
        .select("component", F.col("node").alias("doc_id"), "blocks", own.alias("own"), others.alias("other"))
        .select(
            "component", "doc_id", "own",
            F.when(F.col("blocks") == 1, F.pmod("component", F.lit(parts))).otherwise(F.col("component")).alias("part"),
            F.when(F.col("blocks") > 1, F.least("own", "other")).otherwise(-1).alias("low"),
            F.when(F.col("blocks") > 1, F.greatest("own", "other")).otherwise(-1).alias("high"),
        )
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("component")
        ids, owner, own = (group.column(x).to_numpy() for x in ("doc_id", "component", "own"))
        sets = [grams for _, grams in ngram_sets(group.column("text"), n)]
        links: list[tuple[int, int]] = []
        edges = group_edges(owner)
        for a, b in zip(edges[:-1], edges[1:]):
            links += joining_links(ids[a:b], sets[a:b], own[a:b], percent)
        return pa.table([pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"])

    texts = members.join(likely_among(_texts(docs).where("text IS NOT NULL"), loose), "doc_id")
    links = texts.groupBy("part", "low", "high").applyInArrow(compare, "a long, b long")
    linked = components(links).withColumnRenamed("node", "first")
    return known.join(linked, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def run_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return linked_groups(table(spark, data_dir, "documents"), n=4, percent=85)


def one_of_each_group(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` but for those with a linked document of smaller doc_id
    in their group."""
    copies = linked_groups(docs, n, percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
