"""The stages of the corpus pipeline on a small table folder."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_filter(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).persist()
        assert docs.columns == columns
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(left) == len(set(left)) and set(left) <= ids
        if name == "quality_classifier":
            good = {r.doc_id for r in labels.where("quality = 1").collect()}
            assert len(good & set(left)) >= 0.95 * len(good)
        ids = set(left)
    assert docs.where("n_chars <> length(text)").count() == 0
    done = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in done.where("n_tokens = size(ids)").collect()} == ids


def test_odd_rows_and_clashing_columns_pass_every_stage(spark, sf0001, tmp_path):
    names = ["part", "n_lines", "n_removed", "n_chars", "component", "first", "hits", "ids", "score", "lang"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    clash = [F.lit(k).alias(c) for k, c in enumerate(names)]
    odd = spark.createDataFrame([(90001, None), (90002, ""), (90003, "\n \n"), (90004, "word " * 60_000), (None, "no id")], "doc_id long, text string")
    rows = docs.select("doc_id", "text", *clash).union(odd.select("doc_id", "text", *clash))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, str(tmp_path))
        assert kept.columns == rows.columns and kept.select(*names[:3], "lang").distinct().collect() == [(0, 1, 2, 9)], name
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(done) > 50 and all(len(r.ids) == r.n_tokens for r in done)
    assert corpus_pipeline.STAGES[1][1](spark, rows.limit(0), str(tmp_path)).collect() == []
