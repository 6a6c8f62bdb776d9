"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts and quality of at most ``per_class`` documents of each class, chosen
    by a hash of the id among those that models may learn from."""
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out())
    chosen = [usable.where(F.col("quality") == k).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    ids = F.broadcast(chosen[0].union(chosen[1]))  # 2 * per_class rows at most
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(ids, "doc_id")
