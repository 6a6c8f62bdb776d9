"""Stage tables and report files.

A stage table is written once per set of parameters and reused afterwards.
Jobs put ``source_version`` among the parameters, so changed inputs are staged anew.
Each write goes to a fresh attempt folder inside the stage folder. Only
after the data write has committed is a small ``done-<attempt>`` marker
table written beside it, so a marker proves a finished attempt while an
attempt that died half-way has none. A restart lists the markers (file
listing skips names that start with ``_``, so Spark's own ``_SUCCESS``
files cannot serve) and reads a finished attempt: no row is lost or
written twice, and nothing an earlier run wrote is deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.functions.workspace import output_root, run_folder


def stage_folder(spark: SparkSession, name: str, params: dict | None = None, root: str | None = None) -> str:
    tag = hashlib.sha1(json.dumps(params or {}, sort_keys=True, default=str).encode()).hexdigest()[:12]
    return f"{(root or output_root(spark) + '/stages').rstrip('/')}/{name}-{tag}"


def source_version(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and modification times of input files.

    As part of a stage's parameters it makes a changed input a new stage. Only
    the file listing is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    mixed = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first()
    return "-".join(map(str, row))


def finished_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Attempt folders of ``folder`` whose completion marker exists, sorted."""
    try:
        markers = spark.read.format("binaryFile").load(f"{folder}/done-*").select("path").collect()
    except AnalysisException:
        return []
    tags = {r.path.rstrip("/").rsplit("/", 2)[-2].removeprefix("done-") for r in markers}
    base = folder.rstrip("/")
    return sorted(f"{base}/attempt-{t}" for t in tags)


def _mark_done(spark: SparkSession, folder: str, tag: str) -> None:
    spark.createDataFrame([(tag,)], "attempt string").coalesce(1).write.mode("errorifexists").json(
        f"{folder.rstrip('/')}/done-{tag}"
    )


def materialize(
    df_or_build,
    spark: SparkSession,
    name: str,
    params: dict | None = None,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write a stage table unless a finished copy exists; return a scan of it.

    ``df_or_build`` is a DataFrame or a function that builds one; the
    function is only called when the stage has to be written.
    """
    folder = stage_folder(spark, name, params, root)
    done = finished_attempts(spark, folder)
    if not done:
        df = df_or_build() if callable(df_or_build) else df_or_build
        tag = uuid.uuid4().hex
        target = f"{folder}/attempt-{tag}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        _mark_done(spark, folder, tag)
        done = [target]
    return spark.read.parquet(done[0])


def write_stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a new run folder and return a scan of what was written."""
    target = f"{run_folder(spark, name)}/table"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_csv_report(df: DataFrame, spark: SparkSession, name: str, one_file: bool = True) -> str:
    """Write ``df`` as CSV with a header; return its folder.

    Small reports such as leaderboards are one file. Tables that grow with the
    customers, such as submissions, are written in parts, each with a header.
    """
    target = f"{run_folder(spark, name)}/csv"
    (df.coalesce(1) if one_file else df).write.mode("errorifexists").option("header", True).csv(target)
    return target


def write_json_document(spark: SparkSession, name: str, document: dict) -> str:
    """Write one JSON document (a manifest) and return its folder."""
    target = f"{run_folder(spark, name)}/json"
    spark.createDataFrame([(json.dumps(document, default=str, sort_keys=True),)], "value string").coalesce(
        1
    ).write.mode("errorifexists").text(target)
    return target


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, nulls)`` for every column, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return agg.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, nulls)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("long")
    )
