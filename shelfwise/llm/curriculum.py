"""Mix the sources of a corpus by weights that change during training.

Each source has a schedule: its weight over the course of training, from 0 to 1, with
straight lines between given points.

1. The area under a schedule is the source's share of all words that training takes.
   A source can be repeated a limited number of times; what it can't give is shared
   among the others by their weights.
2. Documents of a source stand in a random but fixed order. The words that the source
   has to give up to some moment grow with the area under its schedule, so inverting
   that sum turns the words before a document into the moment at which it is due.
3. A range sort by these moments gives the order in which training reads.

Running sums are taken in groups of documents and then over the groups, so the
largest source needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.ids import dense_index
from shelfwise.llm.tables import stored, table

GROUP_DOCUMENTS = 10_000  #: in one running sum
WORD = r"[^\x20\x09-\x0D]+"

#: Weights over time that average 1: fading out, coming in, and strongest halfway.
FADING, RISING, MIDDLE = ([(0.0, 1.5), (1.0, 0.5)], [(0.0, 0.5), (1.0, 1.5)], [(0.0, 0.5), (0.5, 1.5), (1.0, 0.5)])


def _segments(schedule: Column) -> Column:
    """The straight pieces of a schedule, each with the area before it."""
    pieces = F.transform(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        lambda k: F.struct(
            F.element_at(schedule, k)["time"].alias("begin"),
            (F.element_at(schedule, k + 1)["time"] - F.element_at(schedule, k)["time"]).alias("length"),
            F.element_at(schedule, k)["weight"].alias("a"),
            F.element_at(schedule, k + 1)["weight"].alias("b"),
        ),
    )
    area = lambda p: (p["a"] + p["b"]) / 2 * p["length"]
    return F.transform(
        pieces,
        lambda p, k: F.struct(p["begin"].alias("begin"), p["length"].alias("length"), p["a"].alias("a"), p["b"].alias("b"), area(p).alias("area"),
                              F.aggregate(F.slice(pieces, F.lit(1), k), F.lit(0.0), lambda s, q: s + area(q)).alias("before")),
    )


def _moment(share: Column, segments: Column, weight: Column) -> Column:
    """When a source has given this share of its words."""
    due = share * weight
    piece = F.element_at(F.filter(segments, lambda p: (p["before"] <= due) & (p["area"] > 0)), -1)
    rest = F.least(due - piece["before"], piece["area"])
    root = F.sqrt(F.greatest(piece["a"] * piece["a"] + 2 * (piece["b"] - piece["a"]) * rest / piece["length"], F.lit(0.0)))
    return piece["begin"] + F.when(rest > 0, F.least(2 * rest / (piece["a"] + root), piece["length"])).otherwise(0.0)


def _level(sources: DataFrame, words: float) -> float:
    """Words for each unit of weight, so that all sources together give ``words``,
    though none gives more than its ``most``. Full sources leave the rest to the others."""
    level = 0.0
    while True:
        full = F.col("most") <= level * F.col("weight")
        given, weight = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return float("inf")
        higher = (words - (given or 0.0)) / weight
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def mix_sources(docs: DataFrame, schedules: DataFrame, share: float = 1.5, most_passes: float = 2.0) -> DataFrame:
    """When training reads each document of ``docs`` (doc_id, text, source), and how
    much of it.

    ``schedules`` (source, schedule array<struct<time double, weight double>>) has the
    weights of each source from time 0 to 1. Training takes ``share`` times as many
    words as there are, and ``most_passes`` times a source's words at most.

    Returns doc_id, source, size (words), source_size, target (words that the source
    should give), taken (words that the document gives, repeats counted) and moments
    (array of the times at which it is due), sorted by the first of them. The words
    taken of a source add up to its target, rounded; the last document is cut to fit.
    Order and result depend on the rows alone, not on their partitions. A null source
    is a source like others; one without a schedule, and texts without words, null or
    empty, give nothing and have no moments. Rows that repeat a doc_id count one by one.
    A very long text is one document of that size. Further columns are ignored.
    """
    sized = stored(
        docs.select(F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("draw", F.xxhash64("doc_id", "size")),
        "sizes",
    )
    count, words = sized.agg(F.count("*"), F.sum("size")).first()
    sized = sized.withColumn("group", F.pmod("draw", F.lit(count // GROUP_DOCUMENTS + 1)))
    groups = stored(sized.groupBy("source", "group").agg(F.sum("size").alias("words")), "groups")

    sources = groups.groupBy("source").agg(F.sum("words").alias("source_size"))
    given = schedules.select(F.col("source").alias("of"), _segments(F.col("schedule")).alias("segments"))
    sources = sources.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    weight = F.coalesce(F.aggregate("segments", F.lit(0.0), lambda s, p: s + p["area"]), F.lit(0.0))
    sources = stored(sources.withColumn("weight", weight).withColumn("most", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(most_passes))).otherwise(0.0)), "sources")
    level = _level(sources, share * (words or 0))
    target = F.when(F.col("weight") > 0, F.least("most", F.lit(level) * F.col("weight"))).otherwise(0.0)
    sources = sources.withColumn("target", target).withColumn("budget", F.round("target").cast("long"))

    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.withColumn("first", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    starts = _same_source(starts, sources).withColumnsRenamed({"source": "of", "group": "of_group"})
    before = Window.partitionBy("source", "group").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("of_group")))

    place, size, whole, budget = F.col("first") + F.col("inside"), F.col("size"), F.col("source_size"), F.col("budget")
    starts_at = F.filter(F.transform(F.sequence(F.lit(0), F.lit(int(most_passes))), lambda k: place + k * whole), lambda w: (w < budget) & (size > 0))
    taken = F.aggregate(starts_at, F.lit(0).cast("long"), lambda s, w: s + F.least(size, budget - w))
    moments = F.transform(starts_at, lambda w: _moment(w / budget, F.col("segments"), F.col("weight")))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), moments.alias("moments")).orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("source", "of")
    return left.join(right, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time that training reads a document of ``mixed``, as
    ``mix_sources`` returns it: moment, doc_id and source, range-sorted by moment."""
    return mixed.select(F.explode("moments").alias("moment"), "doc_id", "source").orderBy("moment", "doc_id")


def alternating_schedules(docs: DataFrame) -> DataFrame:
    """Schedules for the sources of ``docs`` in ascending order, null last: they weigh
    3, 1 and 2 on average, in turn, and fade out, come in, or peak halfway."""
    numbers = dense_index(docs, "source", "number")
    null = docs.where("source IS NULL").select("source").distinct().withColumn("number", numbers.agg(F.count("*")).scalar())
    turns = [F.array(*(F.struct(F.lit(t).alias("time"), F.lit(w * weight).alias("weight")) for t, w in shape)) for weight, shape in ((3.0, FADING), (1.0, RISING), (2.0, MIDDLE))]
    turn = F.pmod("number", F.lit(3))
    return numbers.union(null).select("source", F.when(turn == 0, turns[0]).when(turn == 1, turns[1]).otherwise(turns[2]).alias("schedule"))


def run_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by alternating weights."""
    docs = table(spark, data_dir, "documents")
    mixed = mix_sources(docs, alternating_schedules(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "moments")
