"""The wide reranker feature table and its feature registry.

Candidate pairs are joined with user, item, pair, text and image features.
Every feature column belongs to exactly one group of an explicit registry,
so that models and ablations select groups by name and never by substring;
ids and labels belong to no group. Numeric gaps become 0 and categorical
gaps the column's most frequent value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ids import numbered_keys, with_numbers
from shelfwise.functions.workspace import cut_lineage
from shelfwise.operators import features as feat
from shelfwise.operators import images as img
from shelfwise.operators import text as txt
from shelfwise.operators.candidates import STRATEGY_SCORES
from shelfwise.plans.context import JobContext
from shelfwise.sources.stages import write_json_document, write_stage

KEYS = ["customer_id", "article_id"]


@dataclass
class FeatureTable:
    """A feature table and the registry of its feature groups."""

    table: DataFrame
    groups: dict[str, list[str]] = field(default_factory=dict)

    def columns(self, include: list[str] | None = None, exclude: list[str] | None = None) -> list[str]:
        names = [g for g in self.groups if (include is None or g in include) and g not in (exclude or [])]
        return [c for g in names for c in self.groups[g]]

    def select(self, include: list[str] | None = None, exclude: list[str] | None = None) -> DataFrame:
        extra = [c for c in self.table.columns if c not in self.columns()]
        return self.table.select(*extra, *self.columns(include, exclude))


def _prefixed(df: DataFrame, key: str, prefix: str) -> tuple[DataFrame, list[str]]:
    cols = [c for c in df.columns if c != key]
    return df.select(key, *[F.col(c).alias(f"{prefix}{c}") for c in cols]), [f"{prefix}{c}" for c in cols]


def assemble_features(
    ctx: JobContext,
    pairs: DataFrame,
    candidates: DataFrame | None = None,
    with_images: bool = False,
) -> FeatureTable:
    """Join every feature group onto ``pairs``.

    ``candidates`` (the merged candidate table) adds the strategy scores,
    their per-customer ranks and the co-purchase normalisation. Image
    vectors are expanded to scalar columns only here, at the model boundary.

    Every group joins the pairs and passes over the purchases, so both are stored
    once, with customers as numbers: ids of 64 characters would make up most of
    what the joins move.
    """
    h = ctx.horizon
    known = [df.select("customer_id") for df in (pairs, ctx.train)]
    names = cut_lineage(numbered_keys(known[0].union(known[1]).distinct(), "customer_id"))
    numbered = lambda df: cut_lineage(with_numbers(df, names, "customer_id"))
    train = numbered(ctx.train.select("customer_id", "article_id", "t_dat", "price"))
    customers = with_numbers(ctx.customers, names, "customer_id").where(F.col("customer_id").isNotNull())
    pairs = numbered(pairs.select(*KEYS).distinct())
    candidates = None if candidates is None else numbered(candidates)
    groups: dict[str, list[str]] = {}

    users, ucols = _prefixed(feat.user_features(train, ctx.articles, customers, h), "customer_id", "user_")
    items, icols = _prefixed(feat.item_features(train, ctx.articles, h), "article_id", "item_")
    groups["user"], groups["item"] = ucols, icols

    # The ids themselves come along while the rows are still narrow.
    users = names.where("customer_id_name IS NOT NULL").join(users, "customer_id", "left")
    table = pairs.join(users, "customer_id", "left").join(items, "article_id", "left")
    pair_parts = [
        feat.repeat_features(pairs, train, h),
        feat.category_match(pairs, train, ctx.articles),
        feat.price_affinity(pairs, train),
    ]
    groups["interaction"] = []
    for part in pair_parts:
        table = table.join(part, KEYS, "left")
        groups["interaction"] += [c for c in part.columns if c not in KEYS]

    if candidates is not None:
        scores = STRATEGY_SCORES + [c for c in ["text_similarity_score"] if c in candidates.columns]
        cand = candidates.select(*KEYS, *scores, "n_strategies")
        table = (
            table.join(cand, KEYS, "left")
            .join(feat.rank_features(candidates), KEYS, "left")
            .join(feat.copurchase_features(candidates), KEYS, "left")
        )
        groups["candidate"] = (
            scores
            + ["n_strategies"]
            + [f"{s}_rank" for s in STRATEGY_SCORES]
            + ["overall_rank", "copurchase_score_normalized", "has_copurchase_signal"]
        )

    vectors = txt.fitted_vectors(ctx.articles)
    profiles = txt.user_profiles(train, vectors, txt.LSA_DIMS)
    text = txt.fitted_text_features(pairs, train, ctx.articles, vectors, profiles)
    table = table.join(text, KEYS, "left")
    groups["text"] = [c for c in text.columns if c not in KEYS]

    if with_images:
        catalog = img.image_catalog(ctx.articles, ctx.images)
        vectors = img.readable_vectors(catalog, ctx.images)
        image = img.image_features(pairs, vectors).select(
            *KEYS, *[F.col("image_vector")[i].alias(f"image_emb_{i}") for i in range(img.STAND_IN_WIDTH)]
        )
        table = table.join(image, KEYS, "left")
        groups["image"] = [f"image_emb_{i}" for i in range(img.STAND_IN_WIDTH)]

    table = table.select(F.col("customer_id_name").alias("customer_id"), *(c for c in table.columns if not c.startswith("customer_id")))
    numeric = []
    categorical = []
    types = dict(table.dtypes)
    for cols in groups.values():
        for c in cols:
            (categorical if types.get(c) == "string" else numeric).append(c)
    table = table.fillna(0, subset=[c for c in numeric if types[c] not in ("double", "float")]).fillna(
        0.0, subset=[c for c in numeric if types[c] in ("double", "float")]
    )
    for c in categorical:
        mode = table.agg(F.mode(F.col(c), True).alias("m")).first()["m"]
        table = table.fillna({c: mode})
    return FeatureTable(table, groups)


def numeric_feature_columns(ft: FeatureTable, include=None, exclude=None) -> list[str]:
    types = dict(ft.table.dtypes)
    return [c for c in ft.columns(include, exclude) if types.get(c) != "string"]


def run_feature_assembly(spark, data_dir: str) -> DataFrame:
    """Feature table over the merged behavioural candidates, images included;
    the feature registry is written beside it as a JSON document."""
    from shelfwise.operators.candidates import behavioural_candidates

    ctx = JobContext(spark, data_dir)
    # Many feature groups read the candidates.
    cands = write_stage(behavioural_candidates(ctx), spark, "merged_candidates")
    ft = assemble_features(ctx, cands.select(*KEYS), cands, with_images=True)
    write_json_document(spark, "feature_registry", ft.groups)
    return ft.table
