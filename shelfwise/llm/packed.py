"""Packed rows: many small records shuffled as one row for each part.

A corpus has far more shingles than documents. Tasks therefore deal their
records to numbered parts and send each part's records as one row of binary
columns; whoever receives a part joins its rows and works on NumPy arrays. The
number of parts follows the session's shuffle partitions, so the memory a part
takes doesn't grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import pack, ragged, unpack

PARTS_PER_PARTITION = 8


def part_count(spark: SparkSession) -> int:
    """Number of parts; odd, so that ids with an even stride spread too."""
    return PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")) + 1


def id_part(column: str, parts: int) -> Column:
    """The part that a 64-bit id belongs to, as ``ids % parts`` gives it in NumPy."""
    return F.pmod(F.col(column), F.lit(parts)).cast("int")


def schema(columns: dict[str, type]) -> str:
    """Spark schema of packed rows with these columns."""
    return ", ".join(["part int", *(f"{name} binary" for name in columns)])


def deal(part: np.ndarray, columns: dict[str, np.ndarray], counts: np.ndarray | None = None, tails: dict[str, np.ndarray] | None = None) -> pa.RecordBatch:
    """One row for each part that occurs. ``tails`` hold ``counts[i]`` entries of record i."""
    order = np.argsort(part, kind="stable")
    dealt = part[order]
    new = np.ones(len(dealt), dtype=bool)
    new[1:] = dealt[1:] != dealt[:-1]
    at = np.flatnonzero(new)
    edges = np.append(at, len(dealt))
    rows: dict[str, pa.Array] = {"part": pa.array(dealt[at].astype(np.int32))}
    for name, values in columns.items():
        values = values[order]
        rows[name] = pa.array([pack(values[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())
    if tails:
        size = counts[order].astype(np.int64)
        index = ragged((np.cumsum(counts, dtype=np.int64) - counts)[order], size)
        ends = np.concatenate([[0], np.cumsum(size)])[edges]
        for name, values in tails.items():
            values = values[index]
            rows[name] = pa.array([pack(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(rows)


def gather(group: pa.Table, columns: dict[str, type]) -> dict[str, np.ndarray]:
    """The records of a part's rows, column by column."""
    return {
        name: np.concatenate([np.zeros(0, kind), *(unpack(x.as_buffer(), kind) for x in group.column(name) if x.is_valid)])
        for name, kind in columns.items()
    }
