"""Rerankers: boosted trees, ranking boosters, tower networks and stacking.

All models train on a labelled candidate table (label = the customer
bought the article in the validation period). Customers are split whole into
those that test, those that stop training early and those that train; only the
negatives of the last are downsampled. Input
tables are checkpointed before any iterative fit, so every round rereads
the same files instead of replanning the feature joins.

* ``fit_gbt``: MLlib gradient-boosted trees with log loss, boosted until more
  rounds no longer help; depth approximates the leaf counts of the
  standard and deep presets.
* ``fit_ranking_booster``: LambdaRank (pairwise NDCG) and XE-NDCG (listwise)
  boosting. Gradients are computed per customer group in Arrow batches;
  each round fits one MLlib regression tree on Newton targets.
* ``fit_towers``: a user / item / image tower network in NumPy, trained
  data-parallel: weights are broadcast, each partition trains locally and
  the driver averages the weights (a bounded parameter vector).
"""

from __future__ import annotations

import logging
import math
import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.joins import attach_row
from shelfwise.functions.workspace import cut_lineage
from shelfwise.operators.assembly import KEYS, FeatureTable, assemble_features, numeric_feature_columns
from shelfwise.operators.features import candidate_pairs
from shelfwise.operators.metrics import distinct_truth, map_at_k
from shelfwise.operators.training import class_weights, downsample_negatives, label_candidates, reranker_splits, user_holdout
from shelfwise.operators.trees import TreeEnsemble
from shelfwise.plans.context import JobContext

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GBTPreset:
    name: str
    max_depth: int
    step_size: float
    subsample: float
    feature_share: float
    min_instances: int


# Log-loss presets: standard (about 31 leaves, rate 0.05, shares 0.8) and
# deep (about 127 leaves, rate 0.03, shares 0.7, 20 rows per leaf).
TASK_ROWS = 50_000
PATIENCE = 100
MOST_ROUNDS = 2000
STANDARD = GBTPreset("gbt_standard", 5, 0.05, 0.8, 0.8, 1)
DEEP = GBTPreset("gbt_deep", 7, 0.03, 0.7, 0.7, 20)


@dataclass
class RerankerData:
    features: FeatureTable
    columns: list[str]
    train: DataFrame  #: training rows, and with ``is_val`` the full pools for early stopping
    test: DataFrame
    truth: DataFrame  #: later purchases of the test customers
    stop_truth: DataFrame  #: and of those for early stopping


def reranker_data(
    ctx: JobContext,
    with_images: bool = False,
    positive_ratio: float = 0.30,
    seed: int = 42,
    pairs: DataFrame | None = None,
) -> RerankerData:
    """Labelled feature rows split by customer, checkpointed.

    Training customers keep all positives and some negatives; customers for early
    stopping and for the test keep their full candidate pools, and their truth holds
    every later purchase, candidate or not.
    """
    # Features, labels and splits read both many times.
    pairs = cut_lineage(pairs if pairs is not None else candidate_pairs(ctx.model_scores))
    labeled = cut_lineage(label_candidates(pairs, ctx.purchases, ctx.horizon))
    ft = assemble_features(ctx, pairs, with_images=with_images)
    cols = numeric_feature_columns(ft)
    table = ft.table.join(labeled.select(*KEYS, "label", "user_type"), KEYS)
    table = cut_lineage(table.join(reranker_splits(labeled, seed), "customer_id"))
    fit_rows = table.where("split = 'train'")
    kept = downsample_negatives(fit_rows.select(*KEYS, "label"), positive_ratio, seed)
    train = fit_rows.join(kept.select(*KEYS), KEYS, "left_semi").unionByName(table.where("split = 'early_stopping'"))
    train = cut_lineage(train.withColumn("is_val", F.col("split") == "early_stopping"))
    test = table.where("split = 'test'")
    later = distinct_truth(ctx.validation)
    truth, stop_truth = (later.join(t.select("customer_id").distinct(), "customer_id", "left_semi") for t in (test, train.where("is_val")))
    return RerankerData(ft, cols, train, test, truth, cut_lineage(stop_truth))


def by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows, stored in as few partitions as their number needs: each round of
    boosting starts a task for every partition and level. Equal ``keys`` stay together."""
    rows = cut_lineage(rows)
    return cut_lineage(rows.repartition(rows.count() // TASK_ROWS + 1, *keys))


def _vectors(rows: DataFrame, columns: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep").transform(rows)


def fit_gbt(
    data: RerankerData,
    preset: GBTPreset = STANDARD,
    columns: list[str] | None = None,
    seed: int = 42,
    rounds: int | None = None,
    patience: int = PATIENCE,
    most_rounds: int = MOST_ROUNDS,
) -> TreeEnsemble:
    """Boosted trees with as many rounds as serve the early-stopping customers best.

    Boosting goes on until ``patience`` rounds brought no lower loss on their pairs;
    the rounds after the best one are cut off. ``rounds`` fixes the number instead.
    """
    return _fit_gbt(data, preset, columns, seed, rounds, patience, most_rounds)[0]


def _fit_gbt(data, preset, columns=None, seed=42, rounds=None, patience=PATIENCE, most_rounds=MOST_ROUNDS):
    cols = columns or data.columns
    train, validation = by_size(_vectors(data.train.where("NOT is_val"), cols).select("features", "label")), data.train.where("is_val")
    stop = rounds is None and not validation.isEmpty()
    count = rounds or patience * 6 // 5
    while True:
        model = GBTClassifier(
            labelCol="label",
            featuresCol="features",
            maxDepth=preset.max_depth,
            stepSize=preset.step_size,
            subsamplingRate=preset.subsample,
            featureSubsetStrategy=str(preset.feature_share),
            minInstancesPerNode=preset.min_instances,
            maxIter=count,
            seed=seed,
        ).fit(train)
        packed = TreeEnsemble.of(model.trees, model.treeWeights, cols, logistic=True)
        best = int(np.argmin(packed.losses(validation))) + 1 if stop else len(packed)
        if not stop or count - best >= patience or count >= most_rounds:
            return packed.first(best), model
        count = min(2 * count, most_rounds)  # the first trees stay the same


def map_of(scores: DataFrame, truth: DataFrame) -> float:
    row = map_at_k(scores, truth).where(F.col("variant") == "standard").select("map").first()
    return float(row["map"]) if row else 0.0


def feature_importance(model, columns: list[str], threshold: float = 0.001, top: int = 20) -> DataFrame:
    """Gain share per feature (shares sum to 1), with rank and a low-gain flag."""
    from pyspark.sql import SparkSession

    imp = model.featureImportances.toArray()
    rows = sorted(((c, float(v)) for c, v in zip(columns, imp)), key=lambda r: (-r[1], r[0]))
    spark = SparkSession.getActiveSession()
    table = spark.createDataFrame(
        [(c, v, i + 1, i < top, v < threshold) for i, (c, v) in enumerate(rows)],
        "feature string, importance double, rank int, in_top boolean, below_threshold boolean",
    )
    return table


# --------------------------------------------------------------------------
# Ranking boosters


def _lambda_kernel(objective: str, seed: int):
    import pandas as pd

    def grads(pdf: pd.DataFrame) -> pd.DataFrame:
        s = pdf["score"].to_numpy(np.float64)
        y = pdf["label"].to_numpy(np.float64)
        n = len(s)
        g = np.zeros(n)
        h = np.zeros(n)
        if y.max() > 0 and y.min() == 0:
            if objective == "lambdarank":
                order = np.argsort(-s, kind="stable")
                rank = np.empty(n)
                rank[order] = np.arange(1, n + 1)
                disc = 1.0 / np.log2(1.0 + rank)
                n_pos = int(y.sum())
                ideal = float(np.sum(1.0 / np.log2(2.0 + np.arange(n_pos))))
                pos = np.flatnonzero(y > 0)
                neg = np.flatnonzero(y == 0)
                delta = np.abs(disc[pos][:, None] - disc[neg][None, :]) / ideal
                rho = 1.0 / (1.0 + np.exp(s[pos][:, None] - s[neg][None, :]))
                lam = rho * delta
                hess = rho * (1.0 - rho) * delta
                g[pos] -= lam.sum(axis=1)
                g[neg] += lam.sum(axis=0)
                h[pos] += hess.sum(axis=1)
                h[neg] += hess.sum(axis=0)
            else:
                rng = np.random.default_rng([seed, zlib.crc32(str(pdf["customer_id"].iloc[0]).encode())])
                phi = np.power(2.0, y) - rng.random(n)
                phi = phi / phi.sum()
                p = np.exp(s - s.max())
                p = p / p.sum()
                g = p - phi
                h = p * (1.0 - p)
        return pd.DataFrame({"customer_id": pdf["customer_id"], "article_id": pdf["article_id"], "g": g, "h": h})

    return grads


def _newton_rows(kernel, model: TreeEnsemble):
    """Per partition of whole customers: rows with the target and weight of the next tree."""
    import pandas as pd

    def run(batches):
        pdf = pd.concat(batches, ignore_index=True)
        pdf["score"] += model.margins(np.stack(pdf["x"])) if len(pdf) else 0.0
        found = [kernel(group)[["g", "h"]].set_axis(group.index) for _, group in pdf.groupby("customer_id", sort=False)]
        if found:
            rows = pdf.join(pd.concat(found)).query("h > 1e-12")
            yield pd.DataFrame({"x": rows["x"], "target": -rows["g"] / rows["h"], "w": rows["h"]})

    return run


def _scored(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """The rows with the model's output added to their score."""

    def run(batches):
        for pdf in batches:
            yield pdf.assign(score=pdf["score"] + model.margins(np.stack(pdf["x"]))) if len(pdf) else pdf

    return rows.mapInPandas(run, rows.schema)


def fit_ranking_booster(
    data: RerankerData,
    objective: str = "lambdarank",
    max_rounds: int = MOST_ROUNDS,
    rate: float = 0.05,
    max_depth: int = 5,
    subsample: float = 1.0,
    patience: int = 20,
    seed: int = 42,
    judge_every: int = 5,
    start: TreeEnsemble | None = None,
) -> tuple[TreeEnsemble, list[dict]]:
    """Gradient boosting on a ranking objective with per-customer groups.

    The training rows lie in partitions of whole customers. Each round computes
    gradients and Newton weights within every customer's candidate list, without a
    shuffle, fits one regression tree to ``-g / h`` weighted by ``h``, and adds
    ``rate`` times its output. Every ``judge_every`` rounds the model
    ranks the full pools of the early-stopping customers; training ends after
    ``patience`` rounds without a better MAP@12. ``start`` continues an earlier model.
    """
    model = start or TreeEnsemble.of([], [], data.columns)
    features = F.array(*(F.col(c).cast("double") for c in data.columns))
    rows = data.train.where("NOT is_val").select(*KEYS, "label", F.lit(0.0).alias("score"), features.alias("x"))
    rows = cut_lineage(_scored(by_size(rows, "customer_id"), model))
    judged = cut_lineage(data.train.where("is_val").select(*KEYS, *data.columns))
    history, best, trees = [], (-1.0, 0), []
    for r in range(len(model), len(model) + max_rounds):
        pending = TreeEnsemble.of(trees, [rate] * len(trees), data.columns)
        newton = rows.mapInPandas(_newton_rows(_lambda_kernel(objective, seed + r), pending), "x array<double>, target double, w double")
        if subsample < 1.0:
            newton = newton.sample(fraction=subsample, seed=seed + r)
        newton = newton.select(array_to_vector("x").alias("features"), "target", "w").persist()  # a tree reads its rows several times
        if not trees and newton.isEmpty():
            break  # no customer bought some candidates and left others
        trees.append(DecisionTreeRegressor(featuresCol="features", labelCol="target", weightCol="w", maxDepth=max_depth, seed=seed + r).fit(newton))
        newton.unpersist()
        if len(trees) == judge_every:
            grown, trees = TreeEnsemble.of(trees, [rate] * judge_every, data.columns), []
            rows, model = cut_lineage(_scored(rows, grown)), model + grown
            val = map_of(model.score(judged, objective), data.stop_truth)
            history.append({"round": r + 1, "val_map": val})
            if val > best[0] + 1e-12:
                best = val, r + 1
            elif r + 1 - best[1] >= patience:
                break
    return model.first(best[1]), history


# --------------------------------------------------------------------------
# Tower network


def _init_layer(rng, n_in: int, n_out: int):
    return rng.normal(0, math.sqrt(2.0 / max(n_in, 1)), (n_in, n_out)), np.zeros(n_out)


def init_towers(dims: dict[str, int], seed: int = 42) -> dict[str, np.ndarray]:
    """User 256->96, item 128->48, image 256->96 towers; head 192->96->48->1."""
    rng = np.random.default_rng(seed)
    sizes = {"user": (256, 96), "item": (128, 48), "image": (256, 96)}
    params = {}
    concat = 0
    for tower, d in dims.items():
        h1, h2 = sizes[tower]
        params[f"{tower}_w1"], params[f"{tower}_b1"] = _init_layer(rng, d, h1)
        params[f"{tower}_w2"], params[f"{tower}_b2"] = _init_layer(rng, h1, h2)
        concat += h2
    for name, (a, b) in {"h1": (concat, 192), "h2": (192, 96), "h3": (96, 48), "h4": (48, 1)}.items():
        params[f"{name}_w"], params[f"{name}_b"] = _init_layer(rng, a, b)
    return params


def _forward(params, xs: dict[str, np.ndarray], rng=None, dropout: float = 0.5):
    """Returns logits and a cache for the backward pass."""
    cache = {}
    outs = []
    for tower, x in xs.items():
        z1 = x @ params[f"{tower}_w1"] + params[f"{tower}_b1"]
        a1 = np.maximum(z1, 0)
        z2 = a1 @ params[f"{tower}_w2"] + params[f"{tower}_b2"]
        a2 = np.maximum(z2, 0)
        mask = (rng.random(a2.shape) >= dropout) / (1 - dropout) if rng is not None else np.ones_like(a2)
        cache[tower] = (x, z1, a1, z2, mask)
        outs.append(a2 * mask)
    h = np.concatenate(outs, axis=1)
    cache["concat"] = h
    layers = []
    for name in ("h1", "h2", "h3"):
        z = h @ params[f"{name}_w"] + params[f"{name}_b"]
        a = np.maximum(z, 0)
        mask = (rng.random(a.shape) >= dropout) / (1 - dropout) if rng is not None else np.ones_like(a)
        layers.append((h, z, mask))
        h = a * mask
    cache["layers"] = layers
    cache["last"] = h
    logits = (h @ params["h4_w"] + params["h4_b"]).ravel()
    return logits, cache


def _backward(params, cache, dlogits: np.ndarray, towers: list[str]):
    grads = {}
    h = cache["last"]
    d = dlogits[:, None]
    grads["h4_w"], grads["h4_b"] = h.T @ d, d.sum(axis=0)
    dh = d @ params["h4_w"].T
    for name, (inp, z, mask) in zip(("h3", "h2", "h1"), reversed(cache["layers"])):
        dz = dh * mask * (z > 0)
        grads[f"{name}_w"], grads[f"{name}_b"] = inp.T @ dz, dz.sum(axis=0)
        dh = dz @ params[f"{name}_w"].T
    start = 0
    for tower in towers:
        x, z1, a1, z2, mask = cache[tower]
        width = z2.shape[1]
        dz2 = dh[:, start : start + width] * mask * (z2 > 0)
        start += width
        grads[f"{tower}_w2"], grads[f"{tower}_b2"] = a1.T @ dz2, dz2.sum(axis=0)
        dz1 = (dz2 @ params[f"{tower}_w2"].T) * (z1 > 0)
        grads[f"{tower}_w1"], grads[f"{tower}_b1"] = x.T @ dz1, dz1.sum(axis=0)
    return grads


def _tower_train_kernel(bc, towers: dict[str, list[str]], batch: int, lr: float, wd: float, pos_weight: float, seed: int):
    import pandas as pd

    def run(batches):
        params, mean, std, epoch = bc.value
        params = {k: v.copy() for k, v in params.items()}
        m = {k: np.zeros_like(v) for k, v in params.items()}
        v2 = {k: np.zeros_like(v) for k, v in params.items()}
        rng = np.random.default_rng(seed + epoch)
        step, n_rows = 0, 0
        for pdf in batches:
            if not len(pdf):
                continue
            n_rows += len(pdf)
            for start in range(0, len(pdf), batch):
                part = pdf.iloc[start : start + batch]
                xs = {t: (part[c].to_numpy(np.float64) - mean[t]) / std[t] for t, c in towers.items()}
                y = part["label"].to_numpy(np.float64)
                logits, cache = _forward(params, xs, rng)
                p = 1.0 / (1.0 + np.exp(-logits))
                w = np.where(y > 0, pos_weight, 1.0)
                dlogits = w * (p - y) / len(y)
                grads = _backward(params, cache, dlogits, list(towers))
                step += 1
                for k in params:
                    m[k] = 0.9 * m[k] + 0.1 * grads[k]
                    v2[k] = 0.999 * v2[k] + 0.001 * grads[k] ** 2
                    mh = m[k] / (1 - 0.9**step)
                    vh = v2[k] / (1 - 0.999**step)
                    params[k] = params[k] - lr * (mh / (np.sqrt(vh) + 1e-8) + wd * params[k])
        flat = np.concatenate([params[k].ravel() for k in sorted(params)]) if n_rows else np.zeros(0)
        yield pd.DataFrame({"n": [n_rows], "w": [flat.tolist()]})

    return run


@dataclass
class TowerModel:
    params: dict[str, np.ndarray]
    towers: dict[str, list[str]]
    mean: dict[str, np.ndarray]
    std: dict[str, np.ndarray]

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        import pandas as pd

        spark = rows.sparkSession
        bc = spark.sparkContext.broadcast((self.params, self.mean, self.std))
        towers = self.towers

        def run(batches):
            params, mean, std = bc.value
            for pdf in batches:
                if not len(pdf):
                    continue
                xs = {t: (pdf[c].to_numpy(np.float64) - mean[t]) / std[t] for t, c in towers.items()}
                logits, _ = _forward(params, xs, None)
                yield pd.DataFrame(
                    {"customer_id": pdf["customer_id"], "article_id": pdf["article_id"], "pred_score": 1 / (1 + np.exp(-logits))}
                )

        cols = [c for cs in towers.values() for c in cs]
        out = rows.select(*KEYS, *cols).mapInPandas(run, "customer_id string, article_id long, pred_score double")
        return out.select(F.lit(name).alias("model"), *KEYS, "pred_score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        rows = [("weights", k, list(v.shape), v.ravel().tolist(), None) for k, v in self.params.items()]
        for place, (t, columns) in enumerate(self.towers.items()):
            rows.append(("mean", t, [place], self.mean[t].tolist(), columns))
            rows.append(("std", t, [place], self.std[t].tolist(), columns))
        spark.createDataFrame(rows, "kind string, name string, shape array<int>, numbers array<double>, columns array<string>").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TowerModel:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r.shape)
        params = {r.name: np.array(r.numbers).reshape(r.shape) for r in rows if r.kind == "weights"}
        mean, std = ({r.name: np.array(r.numbers) for r in rows if r.kind == kind} for kind in ("mean", "std"))
        return cls(params, {r.name: r.columns for r in rows if r.kind == "mean"}, mean, std)


def tower_groups(ft: FeatureTable, columns: list[str]) -> dict[str, list[str]]:
    cols = set(columns)
    groups = {"user": [c for c in ft.groups["user"] if c in cols]}
    item_side = [c for g in ("item", "interaction", "text", "candidate") for c in ft.groups.get(g, []) if c in cols]
    groups["item"] = item_side
    if "image" in ft.groups:
        groups["image"] = [c for c in ft.groups["image"] if c in cols]
    return {k: v for k, v in groups.items() if v}


def select_epochs(history: list[dict], patience: int = 5) -> dict:
    """Best epoch by validation MAP@12 and whether training should stop."""
    best = max(history, key=lambda h: (h["val_map"], -h["epoch"]))
    stop = history[-1]["epoch"] - best["epoch"] >= patience
    return {"best_epoch": best["epoch"], "best_map": best["val_map"], "stop": stop}


def fit_towers(
    data: RerankerData,
    max_epochs: int = 20,
    lr: float = 3e-4,
    wd: float = 2e-4,
    batch: int = 4096,
    patience: int = 5,
    plateau: int = 3,
    seed: int = 42,
) -> tuple[TowerModel, list[dict]]:
    """Data-parallel training with per-epoch weight averaging.

    Each epoch broadcasts the weights, lets every training partition run
    AdamW over its rows, and averages the returned weights by row count.
    Validation MAP@12 picks the best epoch; the rate halves after
    ``plateau`` epochs without gain and training stops after ``patience``.
    """
    spark = data.train.sparkSession
    towers = tower_groups(data.features, data.columns)
    cols = [c for cs in towers.values() for c in cs]
    stats = data.train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    mean = {t: np.asarray([stats[f"m_{c}"] or 0.0 for c in cs]) for t, cs in towers.items()}
    std = {t: np.asarray([(stats[f"s_{c}"] or 0.0) or 1.0 for c in cs]) for t, cs in towers.items()}
    weights_row = class_weights(data.train.where("NOT is_val")).first()
    pos_weight = float(weights_row["pos_weight"])
    params = init_towers({t: len(cs) for t, cs in towers.items()}, seed)
    keys = sorted(params)
    shapes = {k: params[k].shape for k in keys}
    fit_rows = data.train.where(~F.col("is_val")).select(*KEYS, "label", *cols)
    val_rows = data.train.where("is_val")
    history, best_params, best_map, since_best, rate = [], params, -1.0, 0, lr
    for epoch in range(max_epochs):
        bc = spark.sparkContext.broadcast((params, mean, std, epoch))
        parts = fit_rows.mapInPandas(
            _tower_train_kernel(bc, towers, batch, rate, wd, pos_weight, seed), "n long, w array<double>"
        ).collect()
        bc.unpersist()
        total = sum(p["n"] for p in parts if p["n"])
        if total == 0:
            break
        flat = sum(np.asarray(p["w"]) * p["n"] for p in parts if p["n"]) / total
        offset = 0
        new = {}
        for k in keys:
            size = int(np.prod(shapes[k]))
            new[k] = flat[offset : offset + size].reshape(shapes[k])
            offset += size
        params = new
        model = TowerModel(params, towers, mean, std)
        val_scores = model.score(val_rows, "two_tower")
        val = map_of(val_scores, data.stop_truth)
        history.append({"epoch": epoch + 1, "val_map": val, "lr": rate})
        if val > best_map + 1e-12:
            best_map, best_params, since_best = val, params, 0
        else:
            since_best += 1
            if since_best % plateau == 0:
                rate /= 2
        if select_epochs(history, patience)["stop"]:
            break
    return TowerModel(best_params, towers, mean, std), history


# --------------------------------------------------------------------------
# Jobs over a data folder


def run_gbt_reranker(spark, data_dir: str) -> DataFrame:
    """Standard and deep boosted trees; test-customer scores of both."""
    data = reranker_data(JobContext(spark, data_dir))
    out = None
    for preset in (STANDARD, DEEP):
        model = fit_gbt(data, preset)
        scores = model.score(data.test, preset.name)
        out = scores if out is None else out.unionByName(scores)
    return out


def run_lambdarank_reranker(spark, data_dir: str) -> DataFrame:
    data = reranker_data(JobContext(spark, data_dir))
    model, _ = fit_ranking_booster(data, "lambdarank", rate=0.05, max_depth=5)
    return model.score(data.test, "lambdarank")


def run_xendcg_reranker(spark, data_dir: str) -> DataFrame:
    data = reranker_data(JobContext(spark, data_dir))
    model, _ = fit_ranking_booster(data, "xendcg", rate=0.03, max_depth=6, subsample=0.9)
    return model.score(data.test, "xendcg")


def run_tower_reranker(spark, data_dir: str) -> DataFrame:
    data = reranker_data(JobContext(spark, data_dir), with_images=True)
    model, _ = fit_towers(data)
    return model.score(data.test, "two_tower")


def run_epoch_selection(spark, data_dir: str) -> DataFrame:
    """Per-epoch validation MAP@12, rate and the chosen epoch of the tower model."""
    data = reranker_data(JobContext(spark, data_dir), with_images=True)
    _, history = fit_towers(data)
    best = select_epochs(history)["best_epoch"] if history else None
    rows = [(h["epoch"], h["val_map"], h["lr"], h["epoch"] == best) for h in history]
    return spark.createDataFrame(rows, "epoch int, val_map double, lr double, is_best boolean")


def run_feature_importance(spark, data_dir: str) -> DataFrame:
    data = reranker_data(JobContext(spark, data_dir))
    return feature_importance(_fit_gbt(data, STANDARD)[1], data.columns)


def run_batch_scoring(spark, data_dir: str) -> DataFrame:
    """Train, save, reload and score the hold-out pairs with the saved model."""
    from shelfwise.functions.workspace import run_folder

    data = reranker_data(JobContext(spark, data_dir))
    model = fit_gbt(data, STANDARD)
    path = f"{run_folder(spark, 'gbt_model')}/model"
    model.save(spark, path)
    return TreeEnsemble.load(spark, path).score(data.test, STANDARD.name).select(*KEYS, "pred_score")


def fit_all(data: RerankerData) -> dict[str, TreeEnsemble | TowerModel]:
    """Every reranker by name, fitted on the same split."""
    return {
        "gbt_standard": fit_gbt(data, STANDARD),
        "gbt_deep": fit_gbt(data, DEEP),
        "lambdarank": fit_ranking_booster(data, "lambdarank", rate=0.05, max_depth=5)[0],
        "xendcg": fit_ranking_booster(data, "xendcg", rate=0.03, max_depth=6, subsample=0.9)[0],
        "two_tower": fit_towers(data)[0],
    }


def _with_ensemble(scores: DataFrame) -> DataFrame:
    """The scores, and the mean of three unlike models' rescaled ones."""
    from shelfwise.operators.ensemble import minmax_scores

    parts = minmax_scores(scores.where(F.col("model").isin("two_tower", "lambdarank", "gbt_standard")))
    mean = parts.groupBy(*KEYS).agg((F.sum("norm_score") / 3).alias("pred_score"))
    return scores.unionByName(mean.withColumn("model", F.lit("ensemble")))


def judge_reloaded(data: RerankerData, models: dict, popular: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Save and reload every model, and judge the reloaded ones on the test customers.

    ``popular`` has the popularity scores of the same pairs. Returns the report, one
    row for each model, and the scores of all test pairs.
    """
    from shelfwise.operators.metrics import leaderboard
    from shelfwise.sources.stages import write_stage

    spark = data.test.sparkSession
    before, after = [], []
    for name, model in models.items():
        model.save(spark, f"{folder}/{name}")
        before.append(model.score(data.test, name))
        after.append(type(model).load(spark, f"{folder}/{name}").score(data.test, name))
    before, after = (write_stage(_with_ensemble(reduce(DataFrame.unionByName, x)), spark, "reranker_test_scores") for x in (before, after))
    both = after.join(before.withColumnRenamed("pred_score", "saved"), ["model", *KEYS])
    difference = both.groupBy("model").agg(F.max(F.abs(F.col("pred_score") - F.col("saved"))).alias("reload_difference"))
    board = leaderboard(after, data.truth, ks=(12,)).select("model", *(F.col(c).alias(f"{c}_at_12") for c in ("map", "precision", "recall", "ndcg")))
    size = data.test.agg(F.countDistinct("customer_id").alias("n_customers"), F.count("*").alias("n_pairs"))
    known = popular.select(F.lit("popularity").alias("model"), *KEYS, F.col("score").alias("pred_score"))
    report = attach_row(board.join(difference, "model"), size).withColumn("popularity_map", F.lit(map_of(known, data.truth)))
    columns = ["model", "map_at_12", "precision_at_12", "recall_at_12", "ndcg_at_12", "popularity_map", "n_customers", "n_pairs", "reload_difference"]
    return report.select(*columns), after


def run_reranker_test_report(spark, data_dir: str) -> DataFrame:
    """Fit, save, reload and test all rerankers; the report is also written as CSV."""
    from shelfwise.functions.workspace import run_folder
    from shelfwise.operators.collaborative import popularity_scorer
    from shelfwise.sources.stages import write_csv_report, write_stage

    ctx = JobContext(spark, data_dir)
    data = reranker_data(ctx, with_images=True)
    popular = popularity_scorer(data.test.select(*KEYS), ctx.train)
    report, _ = judge_reloaded(data, fit_all(data), popular, run_folder(spark, "rerankers"))
    report = write_stage(report, spark, "reranker_test_report")
    write_csv_report(report, spark, "reranker_test_report")
    return report


def run_ablation_study(spark, data_dir: str) -> DataFrame:
    """Refit without each feature group; MAP@12 change against the full model."""
    data = reranker_data(JobContext(spark, data_dir), with_images=True)
    model = fit_gbt(data, STANDARD)
    full = map_of(model.score(data.test, "full"), data.truth)
    rows = []
    types = dict(data.features.table.dtypes)
    for group, cols in data.features.groups.items():
        keep = [c for c in data.columns if c not in cols and types.get(c) != "string"]
        m = map_of(fit_gbt(data, STANDARD, keep, rounds=len(model)).score(data.test, group), data.truth)
        rows.append((group, full, m, full - m, (100.0 * (full - m) / full) if full else None))
    table = spark.createDataFrame(
        rows, "dropped_group string, full_map double, map double, contribution double, contribution_pct double"
    )
    return table


def run_stacked_ensemble(spark, data_dir: str) -> DataFrame:
    """A 100-round boosted classifier on rescaled model scores, fitted on the
    held-out customers and applied to every other customer."""
    from shelfwise.operators.ensemble import MODELS, minmax_scores
    from shelfwise.operators.metrics import valid_scores

    ctx = JobContext(spark, data_dir)
    norm = minmax_scores(valid_scores(ctx.model_scores))
    wide = norm.groupBy(*KEYS).agg(
        *[F.coalesce(F.max(F.when(F.col("model") == m, F.col("norm_score"))), F.lit(0.0)).alias(m) for m in MODELS]
    )
    pairs = candidate_pairs(ctx.model_scores)
    wide = pairs.join(wide, KEYS, "left").fillna(0.0, subset=MODELS)
    labeled = label_candidates(pairs, ctx.purchases, ctx.horizon)
    holdout = user_holdout(labeled)
    table = cut_lineage(
        wide.join(labeled.select(*KEYS, "label"), KEYS).join(holdout, "customer_id", "left").fillna({"split": "train"})
    )
    fit_rows = table.where("split = 'test'")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=MODELS, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=100, maxDepth=5, stepSize=0.1, seed=42),
        ]
    ).fit(fit_rows)
    scored = model.transform(table.where("split != 'test'"))
    return scored.select(*KEYS, vector_to_array("probability")[1].alias("stack_score"))
