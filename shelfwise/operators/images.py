"""Article images: locating files, embedding them and filling gaps.

Image files come as a table of ``(path, modification_time, length,
content)``, as listed from a folder (Spark's ``binaryFile`` source gives the
same shape). Lookups are joins on the path; embeddings run in
``mapInPandas`` batches with the encoder created once per Python worker.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.joins import attach_row
from shelfwise.functions.vectors import collect_vector, vector_avg_aggs
from shelfwise.plans.context import JobContext

log = logging.getLogger(__name__)

IMAGE_ROOT = "/mnt/catalog/images"
STAND_IN_OFFSET = 20
STAND_IN_WIDTH = 16


def id10(col: str = "article_id") -> F.Column:
    """The id as decimal, zero-padded to 10 digits (longer ids unchanged)."""
    s = F.col(col).cast("string")
    return F.when(F.length(s) >= 10, s).otherwise(F.lpad(s, 10, "0"))


def image_catalog(articles: DataFrame, images: DataFrame, root: str = IMAGE_ROOT) -> DataFrame:
    """Each article's image path: the first of ``<root>/<3 digits>/<id10>.jpg``,
    ``<root>/<id10>.jpg`` and ``<root>/<id>.jpg`` present among the files."""
    r = root.rstrip("/")
    ten = id10()
    candidates = articles.select(
        "article_id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("prio"), F.concat_ws("/", F.lit(r), F.substring(ten, 1, 3), F.concat(ten, F.lit(".jpg"))).alias("path")),
                F.struct(F.lit(1).alias("prio"), F.concat(F.lit(r + "/"), ten, F.lit(".jpg")).alias("path")),
                F.struct(F.lit(2).alias("prio"), F.concat(F.lit(r + "/"), F.col("article_id").cast("string"), F.lit(".jpg")).alias("path")),
            )
        ).alias("c"),
    ).select("article_id", "c.prio", "c.path")
    found = candidates.join(images.select("path").distinct(), "path").groupBy("article_id").agg(
        F.min_by("path", "prio").alias("path")
    )
    return articles.select("article_id").join(found, "article_id", "left").select(
        "article_id", "path", F.col("path").isNotNull().alias("has_image")
    )


def missing_image_report(catalog: DataFrame) -> DataFrame:
    """Number and share of articles without an image (one row)."""
    return catalog.agg(
        F.count_if(~F.col("has_image")).alias("missing"), F.avg((~F.col("has_image")).cast("double")).alias("share")
    )


def readable(content: str = "content") -> F.Column:
    """A JPEG-like file: starts with FF D8, ends with FF D9, at least 40 bytes."""
    c = F.col(content)
    return (
        (F.length(c) >= 40)
        & (F.hex(F.substring(c, 1, 2)) == F.lit("FFD8"))
        & (F.hex(F.substring(c, -2, 2)) == F.lit("FFD9"))
    )


def stand_in_vector(content: str = "content") -> F.Column:
    """Bytes 20..35 of the file divided by 255: a fixed stand-in image vector."""
    h = F.hex(F.substring(F.col(content), STAND_IN_OFFSET + 1, STAND_IN_WIDTH))
    return F.array(
        *[F.conv(F.substring(h, 2 * i + 1, 2), 16, 10).cast("double") / 255.0 for i in range(STAND_IN_WIDTH)]
    )


def readable_vectors(catalog: DataFrame, images: DataFrame) -> DataFrame:
    """``(article_id, image_vector)`` for articles whose found file is readable."""
    files = images.where(readable()).select("path", stand_in_vector().alias("image_vector")).dropDuplicates(["path"])
    return catalog.where("has_image").join(files, "path").select("article_id", "image_vector")


def fill_missing_vectors(articles: DataFrame, vectors: DataFrame, dim: int = STAND_IN_WIDTH) -> DataFrame:
    """Every article gets a vector; those without one get the mean vector."""
    mean = collect_vector(vectors.agg(*vector_avg_aggs("image_vector", dim)), dim, "_mean")
    out = attach_row(articles.select("article_id").join(vectors, "article_id", "left"), mean)
    return out.select(
        "article_id",
        F.coalesce(F.col("image_vector"), F.col("_mean")).alias("image_vector"),
        F.col("image_vector").isNull().alias("imputed"),
    )


def image_features(pairs: DataFrame, vectors: DataFrame, dim: int = STAND_IN_WIDTH) -> DataFrame:
    """Attach vectors to candidate pairs; gaps get the mean over the pairs
    that have a vector (each pair counts once)."""
    joined = pairs.join(vectors, "article_id", "left")
    mean = collect_vector(joined.agg(*vector_avg_aggs("image_vector", dim)), dim, "_mean")
    out = attach_row(joined, mean)
    return out.select(
        "customer_id",
        "article_id",
        F.coalesce(F.col("image_vector"), F.col("_mean")).alias("image_vector"),
        F.col("image_vector").isNull().alias("imputed"),
    )


class ByteProfileEncoder:
    """A small deterministic encoder: a normalised histogram of byte values.

    It stands in for a pretrained image model; any object with ``dim`` and
    ``encode(list[bytes]) -> ndarray`` can replace it.
    """

    def __init__(self, dim: int = 32):
        self.dim = dim

    def encode(self, images: list[bytes]) -> np.ndarray:
        out = np.zeros((len(images), self.dim), dtype=np.float32)
        for i, data in enumerate(images):
            arr = np.frombuffer(data, dtype=np.uint8)
            hist = np.bincount(arr.astype(np.int64) * self.dim // 256, minlength=self.dim)[: self.dim].astype(np.float32)
            n = np.linalg.norm(hist)
            out[i] = hist / n if n > 0 else hist
        return out


def embed_images(
    catalog: DataFrame,
    images: DataFrame,
    encoder_factory: Callable[[], object] = ByteProfileEncoder,
    batch: int = 64,
) -> DataFrame:
    """Batch inference with a caller-supplied encoder; unreadable files get zeros.

    ``encoder_factory`` is called once per Python worker process and must
    return an object with ``dim`` and ``encode(list[bytes])``. Files are encoded
    where they are read, so only their vectors are shuffled.
    """
    import pandas as pd

    dim = int(encoder_factory().dim)
    files = images.select("path", "content", F.coalesce(readable(), F.lit(False)).alias("ok"))

    def run(batches):
        encoder = encoder_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch):
                part = pdf.iloc[start : start + batch]
                vecs = np.zeros((len(part), dim), dtype=np.float32)
                ok = part["ok"].to_numpy(bool)
                if ok.any():
                    vecs[ok] = encoder.encode([bytes(b) for b in part["content"][ok]])
                yield pd.DataFrame(
                    {"path": part["path"].to_numpy(), "embedding": list(vecs.astype(np.float64)), "readable": ok}
                )

    vectors = files.mapInPandas(run, "path string, embedding array<double>, readable boolean").dropDuplicates(["path"])
    return catalog.where("has_image").join(vectors, "path").select("article_id", "embedding", "readable")


def project_vectors(vectors: DataFrame, dims: int, col: str = "embedding") -> DataFrame:
    """Centred PCA to ``dims`` components when the width differs from ``dims``."""
    width = len(vectors.select(col).first()[0])
    if width == dims:
        return vectors.select("article_id", F.col(col).alias("image_vector"))
    mean = collect_vector(vectors.agg(*vector_avg_aggs(col, width)), width, "_mean")
    centred = attach_row(vectors, mean).select(
        "article_id", array_to_vector(F.zip_with(col, "_mean", lambda x, m: x - m)).alias("_x")
    )
    model = PCA(k=min(dims, width), inputCol="_x", outputCol="_p").fit(centred)
    return model.transform(centred).select("article_id", vector_to_array("_p").alias("image_vector"))


# --------------------------------------------------------------------------
# Jobs over a data folder


def run_image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    catalog = image_catalog(ctx.articles, ctx.images)
    row = missing_image_report(catalog).first()
    log.info("articles without an image: %s", row.asDict() if row else None)
    return catalog


def run_fill_missing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return fill_missing_vectors(ctx.articles, readable_vectors(image_catalog(ctx.articles, ctx.images), ctx.images))


def run_image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwise.operators.features import candidate_pairs

    ctx = JobContext(spark, data_dir)
    vecs = readable_vectors(image_catalog(ctx.articles, ctx.images), ctx.images)
    return image_features(candidate_pairs(ctx.model_scores), vecs)


def run_image_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return embed_images(image_catalog(ctx.articles, ctx.images), ctx.images)


def run_project_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    emb = embed_images(image_catalog(ctx.articles, ctx.images), ctx.images)
    return project_vectors(emb.where("readable"), dims=STAND_IN_WIDTH)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

IMAGE_CATALOG_SQL = """
WITH a AS (SELECT article_id, CASE WHEN length(CAST(article_id AS VARCHAR)) >= 10 THEN CAST(article_id AS VARCHAR)
                                   ELSE lpad(CAST(article_id AS VARCHAR), 10, '0') END AS t FROM articles),
c AS (SELECT article_id, 0 AS prio, '/mnt/catalog/images/' || substr(t, 1, 3) || '/' || t || '.jpg' AS path FROM a
      UNION ALL SELECT article_id, 1, '/mnt/catalog/images/' || t || '.jpg' FROM a
      UNION ALL SELECT article_id, 2, '/mnt/catalog/images/' || CAST(article_id AS VARCHAR) || '.jpg' FROM a),
f AS (SELECT article_id, arg_min(path, prio) AS path FROM c WHERE path IN (SELECT path FROM images) GROUP BY 1)
SELECT a.article_id, f.path, f.path IS NOT NULL AS has_image FROM a LEFT JOIN f USING (article_id)
"""

_READABLE_VECTORS = """
cat AS (""" + IMAGE_CATALOG_SQL + """),
f AS (SELECT path, any_value(content) AS content FROM images GROUP BY 1),
r AS (SELECT cat.article_id, hex(f.content) AS h FROM cat JOIN f USING (path)
      WHERE octet_length(f.content) >= 40 AND hex(f.content) LIKE 'FFD8%' AND hex(f.content) LIKE '%FFD9'),
v AS (SELECT article_id,
             list_transform(range(0, 16), lambda i: ('0x' || substr(h, 2 * (20 + i) + 1, 2))::INTEGER / 255.0) AS image_vector
      FROM r)
"""

FILL_MISSING_VECTORS_SQL = "WITH " + _READABLE_VECTORS + """,
m AS (SELECT [""" + ", ".join(f"avg(image_vector[{i}])" for i in range(1, 17)) + """] AS mv FROM v)
SELECT a.article_id, coalesce(v.image_vector, (SELECT mv FROM m)) AS image_vector, v.image_vector IS NULL AS imputed
FROM articles a LEFT JOIN v USING (article_id)
"""

IMAGE_FEATURES_SQL = "WITH " + _READABLE_VECTORS + """,
p AS (SELECT DISTINCT customer_id, article_id FROM model_scores),
j AS (SELECT p.customer_id, p.article_id, v.image_vector FROM p LEFT JOIN v USING (article_id)),
m AS (SELECT [""" + ", ".join(f"avg(image_vector[{i}])" for i in range(1, 17)) + """] AS mv FROM j)
SELECT customer_id, article_id, coalesce(image_vector, (SELECT mv FROM m)) AS image_vector,
       image_vector IS NULL AS imputed
FROM j
"""
