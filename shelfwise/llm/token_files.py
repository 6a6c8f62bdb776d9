"""Token ids of a corpus as ORC files, in ascending doc_id order.

ORC stores integer columns run-length encoded in stripes. Stripes are read in
parallel; row indexes and Bloom filters on doc_id let a reader skip what can't
hold the documents it wants. Each file has one range of doc_ids, and each row
says how many ids of its file come before it, so a document's place in the whole
id sequence follows from the files' totals alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.workspace import checkpoint_root
from shelfwise.llm.bpe import ChunkEncoder, tokenizer_text
from shelfwise.llm.packed import part_count
from shelfwise.llm.tables import table
from shelfwise.llm.words import words_of

END_ID = 0
LAYOUT = "doc_id long, before long, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
}


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of each document of ``docs`` (doc_id, text), each followed
    by ``end_id``, to new ORC files at ``path``.

    A null or empty text has the end id alone. Documents without doc_id come
    first; rows that repeat a doc_id stay next to each other, in text order.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = ChunkEncoder.of(definition), 0
        for batch in batches:
            for row, w in words_of(batch.column(1)):
                ids, sizes = encoder.encode(w)
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id).astype(np.int32)
                offsets = np.append(0, ends + np.arange(1, w.rows + 1))
                place = pa.array(before + offsets[:-1])
                before += int(offsets[-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, w.rows), place, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))], ["doc_id", "before", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    files = max(1, part_count(docs.sparkSession) // 8)
    ordered = texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(apply, LAYOUT).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents: doc_id, ids, and start, the number of ids before
    them in all files. Filters on doc_id reach the files' indexes."""
    rows = spark.read.schema(LAYOUT).orc(path).select("doc_id", "before", "ids", F.col("_metadata.file_name").alias("file"))
    return rows.join(file_starts(spark, path), "file").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "ids")


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids come before each file; one row a file."""
    rows = spark.read.schema(LAYOUT).orc(path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "before", F.size("ids").alias("size"))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("least"), F.max(F.col("before") + F.col("size")).alias("total"))
    order = Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("first"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """For each document of the files doc_id, start, n_tokens and the CRC-32 of
    its ids as little-endian 32-bit integers."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = pc.list_flatten(lists).to_numpy().astype("<u4").tobytes()
            ends = 4 * np.cumsum(pc.list_value_length(lists).to_numpy())
            crc = [zlib.crc32(data[a:b]) for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("doc_id"), batch.column("before"), pc.list_value_length(lists).cast(pa.int64()), pa.array(crc, pa.int64())], ["file", "doc_id", "before", "n_tokens", "ids_crc32"])

    rows = spark.read.schema(LAYOUT).orc(path).select("doc_id", "before", "ids", F.col("_metadata.file_name").alias("file"))
    digests = rows.mapInArrow(apply, "file string, doc_id long, before long, n_tokens long, ids_crc32 long")
    return digests.join(file_starts(spark, path), "file").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as files, and report what the files hold."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(table(spark, data_dir, "documents"), tokenizer_text("byte_bpe_50k.json"), path)
    return token_digests(spark, path)
