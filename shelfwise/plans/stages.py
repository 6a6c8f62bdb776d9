"""End-to-end stage jobs: each writes its stage tables and returns its main one.

1. ``training_window_prep``: trailing window, activity, segments, user
   sample, temporal split, item filter, ground truth and manifest.
2. ``candidate_generation``: six recall strategies merged per pair.
3. ``feature_table_build``: the wide feature table over the candidates.
4. ``reranker_training``: labels, user split, downsampling, boosted and
   neural rerankers, saved models and hold-out scores.
5. ``cf_ensemble_tuning``: six collaborative scorers, aligned, blended and
   compared by MAP@12.
6. ``sequence_recommender``: token sequences, masking, next-item model and
   candidate scores.
7. ``image_vector_build``: image lookup, encoder embeddings, mean filling
   and projection.

Stage tables go through ``materialize``, so a rerun reuses every finished
stage of the same inputs and parameters.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.workspace import run_folder
from shelfwise.operators import collaborative as cf
from shelfwise.operators import ensemble, images, prepare, rankers, sequences
from shelfwise.operators.assembly import KEYS, assemble_features
from shelfwise.operators.candidates import six_strategy_candidates
from shelfwise.operators.features import candidate_pairs
from shelfwise.operators.metrics import distinct_truth, map_at_k
from shelfwise.plans.context import JobContext
from shelfwise.sources.stages import materialize, source_version, write_json_document
from shelfwise.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)


def _params(ctx: JobContext, **extra) -> dict:
    paths = [table_path(ctx.data_dir, name) for name in SCHEMAS]
    return {"data": ctx.data_dir, "version": source_version(ctx.spark, *paths), "val_weeks": ctx.val_weeks, **extra}


def training_window_prep(spark: SparkSession, data_dir: str, target: int = 50_000, seed: int = 42) -> DataFrame:
    """Stage one; returns the sampled users' purchases in the trailing window,
    split by time and without articles that sell too little."""
    ctx = JobContext(spark, data_dir)
    p = _params(ctx, target=target, seed=seed)
    window = prepare.trailing_window(ctx.purchases, ctx.horizon.max_date)
    segments = materialize(lambda: prepare.user_segments(prepare.user_activity(window)), spark, "segments", p)
    sample = materialize(lambda: prepare.stratified_user_sample(segments, target, seed=seed), spark, "user_sample", p)
    log_rows = prepare.filtered_purchase_log(ctx.purchases, ctx.horizon)
    split = materialize(lambda: prepare.restrict(log_rows, sample, "customer_id"), spark, "temporal_split", p)
    materialize(lambda: prepare.restrict(ctx.articles, split.select("article_id"), "article_id"), spark, "kept_articles", p)
    materialize(lambda: prepare.restrict(ctx.customers, sample, "customer_id"), spark, "kept_customers", p)
    materialize(lambda: prepare.ground_truth(split.where("split = 'validation'")), spark, "ground_truth", p)
    manifest = prepare.dataset_manifest(split, ctx.horizon).first()
    write_json_document(spark, "training_manifest", manifest.asDict() if manifest else {})
    return split


def candidate_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two; returns the merged six-strategy candidate table."""
    ctx = JobContext(spark, data_dir)
    return materialize(lambda: six_strategy_candidates(ctx), spark, "candidates", _params(ctx))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three; returns the wide feature table over the candidates."""
    ctx = JobContext(spark, data_dir)
    cands = candidate_generation(spark, data_dir)
    ft = assemble_features(ctx, cands.select(*KEYS), cands, with_images=True)
    write_json_document(spark, "feature_registry", ft.groups)
    return materialize(ft.table, spark, "feature_table", _params(ctx))


def reranker_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage four; trains on the candidates that stage two found for the customers
    worth scoring, saves every reranker and returns the reloaded models' scores of the
    test customers' pairs."""
    ctx = JobContext(spark, data_dir)
    active = prepare.active_cohort(ctx.purchases, ctx.horizon)
    pairs = prepare.restrict(candidate_generation(spark, data_dir), active, "customer_id").select(*KEYS)
    data = rankers.reranker_data(ctx, with_images=True, pairs=pairs)
    popular = cf.popularity_scorer(data.test.select(*KEYS), ctx.train)
    report, scores = rankers.judge_reloaded(data, rankers.fit_all(data), popular, run_folder(spark, "rerankers"))
    log.info("test MAP@12: %s", {r.model: r.map_at_12 for r in report.collect()})
    return scores


CF_MODELS = ["user_cf", "item_cf", "user_cf_weighted", "item_cf_weighted", "svd", "als"]


def cf_scores(ctx: JobContext) -> DataFrame:
    """Six collaborative scorers on the export's candidate pairs, long format."""
    pairs = candidate_pairs(ctx.model_scores)
    train = ctx.train
    fitted = {
        "user_cf": cf.user_cf_scorer(pairs, train),
        "item_cf": cf.item_cf_scorer(pairs, train),
        "user_cf_weighted": cf.user_cf_weighted(pairs, train),
        "item_cf_weighted": cf.item_cf_weighted(pairs, train),
        "svd": cf.svd_scorer(pairs, train),
        "als": cf.als_scorer(pairs, train),
    }
    out = None
    for name, df in fitted.items():
        part = df.select(F.lit(name).alias("model"), *KEYS, F.col("score").alias("pred_score"))
        out = part if out is None else out.unionByName(part)
    return out


def cf_ensemble_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage five; returns the per-model MAP@12 and the tuned ensemble's."""
    ctx = JobContext(spark, data_dir)
    scores = materialize(lambda: cf_scores(ctx), spark, "cf_scores", _params(ctx))
    truth = distinct_truth(ctx.validation)
    singles = map_at_k(scores, truth).where(F.col("variant") == "standard").select("model", "map")
    weights = {r["model"]: r["weight"] for r in ensemble.weight_search(scores, truth, CF_MODELS).collect()}
    blend = ensemble.weighted_blend(scores, weights)
    tuned = map_at_k(ensemble.blend_to_scores(blend, "tuned_blend", "blend_score"), truth)
    tuned = tuned.where(F.col("variant") == "standard").select("model", "map")
    log.info("tuned CF blend weights: %s", weights)
    return singles.unionByName(tuned)


def sequence_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage six; returns next-item scores of the candidate pairs."""
    ctx = JobContext(spark, data_dir)
    cohort = sequences.sequence_cohort(ctx.model_scores)
    vocab = materialize(lambda: sequences.item_vocabulary(ctx.purchases, cohort), spark, "vocabulary", _params(ctx))
    seqs = materialize(lambda: sequences.user_sequences(ctx.train, cohort, vocab), spark, "sequences", _params(ctx))
    epochs = sequences.TRAINING_EPOCHS
    masked = materialize(lambda: sequences.masked_sequences(seqs, vocab.count(), epochs=epochs), spark, "masked_sequences", _params(ctx, epochs=epochs))
    model = sequences.next_item_model(masked)
    contexts = sequences.scoring_context(seqs, cohort)
    scores = sequences.next_item_scorer(candidate_pairs(ctx.model_scores), contexts, model, vocab)
    scores = materialize(scores, spark, "next_item_scores", _params(ctx, epochs=epochs))
    m = map_at_k(scores.select(F.lit("next_item").alias("model"), *KEYS, F.col("score").alias("pred_score")), distinct_truth(ctx.validation))
    row = m.where(F.col("variant") == "standard").first()
    log.info("next-item MAP@12: %s", row["map"] if row else None)
    return scores


def image_vector_build(spark: SparkSession, data_dir: str, dims: int = images.STAND_IN_WIDTH) -> DataFrame:
    """Stage seven; returns one image vector per article."""
    ctx = JobContext(spark, data_dir)
    catalog = images.image_catalog(ctx.articles, ctx.images)
    emb = materialize(lambda: images.embed_images(catalog, ctx.images), spark, "image_embeddings", _params(ctx))
    projected = images.project_vectors(emb.where("readable"), dims)
    return materialize(lambda: images.fill_missing_vectors(ctx.articles, projected, dims), spark, "image_vectors", _params(ctx, dims=dims))
