"""Text features and text-similarity recall.

Article documents are built from the catalog's name columns. Vectors are
fixed-width ``array<double>`` columns: either stand-in vectors from the nine
catalog codes, or TF-IDF over a 100-term vocabulary reduced to 20 LSA
dimensions. A customer's taste vector is the mean vector of the articles
they bought.

Dense scoring of customers against the whole catalog runs blockwise: the
catalog is cut into item blocks and customers into user groups, each
(user group, item block) cell is one task that scores a bounded matrix in
NumPy and keeps a local top-k, and a final window keeps the global top-k.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.joins import attach_bounded, attach_row
from shelfwise.functions.ranking import score_order, top_k, top_k_global
from shelfwise.functions.vectors import collect_vector, dot, stretches, unit
from shelfwise.functions.workspace import cut_lineage
from shelfwise.plans.context import JobContext

log = logging.getLogger(__name__)

# Scores that a cell holds at once, and scores per strip in the search for the best.
CELL_SCORES, STRIP = 1 << 22, 64

# Name columns of an article, in document order.
NAME_COLUMNS = [
    "prod_name",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_name",
    "colour_group_name",
    "perceived_colour_value_name",
    "perceived_colour_master_name",
    "department_name",
    "index_name",
    "index_group_name",
    "section_name",
    "garment_group_name",
]

# Category name columns encoded by frequency.
ENCODED_COLUMNS = [
    "product_type_name",
    "product_group_name",
    "colour_group_name",
    "department_name",
    "index_group_name",
    "section_name",
    "garment_group_name",
]

# Catalog codes that make up the stand-in article vector.
CODE_VECTOR_COLUMNS = [
    "product_type_no",
    "graphical_appearance_no",
    "colour_group_code",
    "perceived_colour_value_id",
    "perceived_colour_master_id",
    "department_no",
    "index_group_no",
    "section_no",
    "garment_group_no",
]

LSA_DIMS = 20  #: width of fitted article vectors
FEW_VECTORS = 64  #: that are compared without a search for copies

_OUTER_SPACE = r"(?U)^\s+|\s+$"


def text_corpus(articles: DataFrame, columns: list[str] = NAME_COLUMNS) -> DataFrame:
    """One lower-cased document per article: non-blank names joined by a space."""
    parts = [F.nullif(F.regexp_replace(F.lower(F.col(c)), _OUTER_SPACE, ""), F.lit("")) for c in columns]
    return articles.select("article_id", F.concat_ws(" ", *parts).alias("document"))


def category_encoding(articles: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """``<c>_count`` (articles sharing the exact value) and ``<c>_frequency``
    (that count over articles with a value) for each category column."""
    out = articles.select("article_id", *columns)
    for c in columns:
        counts = articles.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(f"{c}_count"))
        total = articles.agg(F.count(c).alias(f"_n_{c}"))
        out = attach_row(out.join(counts, c, "left"), total).withColumn(
            f"{c}_frequency", F.col(f"{c}_count") / F.col(f"_n_{c}")
        )
    cols = []
    for c in columns:
        cols += [F.col(f"{c}_count").cast("int"), F.col(f"{c}_frequency").cast("double")]
    return out.select("article_id", *cols)


def code_vectors(articles: DataFrame, columns: list[str] = CODE_VECTOR_COLUMNS) -> DataFrame:
    """Stand-in article vectors: the catalog codes as doubles, unit length."""
    raw = F.array(*[F.col(c).cast("double") for c in columns])
    return articles.select("article_id", unit(raw).alias("vector"))


def _vector_sums_kernel(dim: int):
    """Sum the vectors of one item block over the purchases of one customer group."""

    def kernel(bought: pa.Table, items: pa.Table) -> pa.Table:
        ids, at = np.unique(items["article_id"].to_numpy(), return_inverse=True)
        # A null element is no part of its dimension's mean; ids that come twice count twice.
        known = np.array([[x is not None for x in v] for v in items["vector"].to_pylist()], float).reshape(-1, dim)
        vectors = np.array([[x or 0.0 for x in v] for v in items["vector"].to_pylist()], float).reshape(-1, dim)
        table = np.zeros((len(ids), 2 * dim + 1))
        np.add.at(table, at, np.hstack([vectors, known, np.ones((len(at), 1))]))
        article = bought["article_id"].to_numpy()
        place = np.minimum(np.searchsorted(ids, article), max(len(ids) - 1, 0))
        found = ids[place] == article if len(ids) else np.zeros(len(article), bool)
        customers = pc.dictionary_encode(bought["customer_id"].combine_chunks(), null_encoding="encode")
        who, place = customers.indices.to_numpy(zero_copy_only=False)[found], place[found]
        n = len(customers.dictionary)
        sums = [np.bincount(who, table[place, c], n).astype(float) for c in range(2 * dim + 1)]
        some = np.flatnonzero(sums[-1])
        names = ["customer_id", *(f"_s{i}" for i in range(dim)), *(f"_n{i}" for i in range(dim)), "_rows"]
        return pa.table([customers.dictionary.take(pa.array(some)), *(pa.array(c[some]) for c in sums)], names)

    return kernel


def user_profiles(
    train: DataFrame, item_vectors: DataFrame, dim: int, block_items: int = 262_144, users_per_group: int = 131_072
) -> DataFrame:
    """Mean item vector over each customer's training rows (repeats count).

    A vector is far wider than a purchase. So vectors don't travel with purchases:
    each block of articles meets each group of customers in one cell, which hands
    over one sum per customer.
    """
    blocks = max(1, math.ceil(item_vectors.count() / block_items))
    groups = max(1, math.ceil(train.agg(F.approx_count_distinct("customer_id")).first()[0] / users_per_group))
    block = F.pmod(F.xxhash64("article_id"), F.lit(blocks)).cast("int").alias("_b")
    group = F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("_g")
    rows = train.where(F.col("article_id").isNotNull()).select("customer_id", "article_id", group, block)
    items = item_vectors.where(F.col("article_id").isNotNull()).select("article_id", "vector", block)
    items = items.withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    kind = dict(train.dtypes)["customer_id"]
    sums = ", ".join(f"{c} double" for c in [*(f"_s{i}" for i in range(dim)), *(f"_n{i}" for i in range(dim)), "_rows"])
    dealt = lambda df: df.repartition(2 * groups * blocks, "_g", "_b").groupBy("_g", "_b")
    cells = dealt(rows).cogroup(dealt(items)).applyInArrow(_vector_sums_kernel(dim), f"customer_id {kind}, {sums}")
    means = [F.try_divide(F.sum(f"_s{i}"), F.sum(f"_n{i}")).alias(f"_v{i}") for i in range(dim)]
    agg = cells.groupBy("customer_id").agg(*means, F.sum("_rows").alias("n_rows"))
    return collect_vector(agg, dim, "profile").select("customer_id", "profile", F.col("n_rows").cast("long"))


def text_match(pairs: DataFrame, profiles: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Dot product of the customer's profile and the article's vector (0 when missing)."""
    out = pairs.join(profiles.select("customer_id", "profile"), "customer_id", "left").join(
        item_vectors, "article_id", "left"
    )
    score = F.when(F.col("profile").isNotNull() & F.col("vector").isNotNull(), dot("profile", "vector"))
    return out.select("customer_id", "article_id", F.coalesce(score, F.lit(0.0)).alias("user_item_text_similarity"))


def _cosine_topk_kernel(k: int):
    """Score one (user group, item block) cell and keep each user's top k."""
    import pandas as pd

    def kernel(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"customer_id": [], "article_id": [], "score": []})
        if users.empty or items.empty:
            return empty
        directed = lambda v: (v / np.where((n := np.linalg.norm(v, axis=1)) > 0, n, np.nan)[:, None])
        items = items.sort_values("article_id")
        mat = directed(np.vstack(items["vector"].to_numpy()).astype(np.float64))
        uvec = directed(np.vstack(users["profile"].to_numpy()).astype(np.float64))
        known, usable = ~np.isnan(uvec).any(axis=1), ~np.isnan(mat).any(axis=1)
        users, uvec, ids, mat = users[known], uvec[known], items["article_id"].to_numpy()[usable], mat[usable]
        if users.empty or not len(ids):
            return empty
        # Articles lie in ``strips`` columns of ``STRIP`` scores; the rest of the last row stays empty.
        strips = -(-len(ids) // STRIP)
        mat = np.vstack([mat, np.zeros((strips * STRIP - len(ids), mat.shape[1]))]).T
        bought = [np.asarray(b if b is not None else [], np.int64) for b in users["bought"]]
        step, found = max(1, CELL_SCORES // (strips * STRIP)), []
        for start in range(0, len(users), step):
            scores = uvec[start : start + step] @ mat
            scores[:, len(ids) :] = -np.inf
            own = bought[start : start + step]
            gone = np.concatenate(own)
            first = np.searchsorted(ids, gone, "left")
            n = np.searchsorted(ids, gone, "right") - first
            scores[np.repeat(np.repeat(np.arange(len(own)), [len(b) for b in own]), n), stretches(first, n)] = -np.inf
            # The k-th highest of the strips' best scores is a lower bound of the k-th best score.
            scores = scores.reshape(len(own), STRIP, strips)
            best = scores.max(axis=1)
            bound = np.partition(best, strips - k, axis=1)[:, strips - k] if strips > k else np.full(len(own), -np.inf)
            row, strip = np.nonzero(best >= bound[:, None] - 1e-8)
            score = np.round(scores[row, :, strip], 9)
            row, item = np.repeat(row, STRIP), (np.arange(STRIP) * strips + strip[:, None]).ravel()
            score = score.ravel()
            kept = np.flatnonzero(score >= np.maximum(bound, -2.0)[row] - 1e-8)
            kept = kept[np.lexsort((item[kept], -score[kept], row[kept]))]
            row = row[kept]
            top = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((row[top] + start, item[kept][top], score[kept][top]))
        row, item, score = (np.concatenate(c) for c in zip(*found))
        return pd.DataFrame({"customer_id": users["customer_id"].to_numpy()[row], "article_id": ids[item], "score": score})

    return kernel


def similarity_candidates(
    profiles: DataFrame,
    item_vectors: DataFrame,
    train: DataFrame,
    k: int = 15,
    block_items: int = 262_144,
    users_per_group: int = 65_536,
    score_col: str = "text_similarity_score",
) -> DataFrame:
    """Exact cosine top-k over each customer's unbought articles, blockwise.

    Items are hashed into ``ceil(n_items / block_items)`` blocks and
    customers into ``ceil(n_users / users_per_group)`` groups. Each cell is
    one cogroup of a user group's profiles (with the user's bought articles
    of that block) and one item block; only the local top-k leaves a cell.
    Cell sizes are bounded by the two parameters whatever the data size. Every
    customer is shuffled once per block and every article once per group, so
    large cells keep the shuffle small; a cell holds its scores a few customers at a time.
    """
    n_items = max(1, item_vectors.count())
    n_users = max(1, profiles.count())
    blocks = max(1, math.ceil(n_items / block_items))
    spark = profiles.sparkSession
    # Smaller groups where there would be too few cells for all cores.
    groups = max(1, math.ceil(n_users / users_per_group), min(2 * spark.sparkContext.defaultParallelism, n_users // 2_048))
    items = item_vectors.withColumn("_b", F.pmod(F.xxhash64("article_id"), F.lit(blocks)).cast("int"))
    bought = (
        train.where(F.col("article_id").isNotNull())
        .groupBy("customer_id", F.pmod(F.xxhash64("article_id"), F.lit(blocks)).cast("int").alias("_b"))
        .agg(F.collect_set("article_id").alias("bought"))
    )
    block_ids = spark.range(blocks).select(F.col("id").cast("int").alias("_b"))
    users = (
        profiles.select("customer_id", "profile")
        .withColumn("_g", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int"))
    )
    # Each customer meets every item block once; the block list has ``blocks`` rows.
    users = attach_bounded(users, block_ids).join(bought, ["customer_id", "_b"], "left")
    group_ids = spark.range(groups).select(F.col("id").cast("int").alias("_g"))
    # Each item block is copied once per user group; the group list has ``groups`` rows.
    item_cells = attach_bounded(items, group_ids)
    # A fixed number of partitions: cells are small to move but long to score, and must not be put together.
    dealt = lambda df: df.repartition(2 * groups * blocks, "_g", "_b").groupBy("_g", "_b")
    local = (
        dealt(users)
        .cogroup(dealt(item_cells))
        .applyInPandas(_cosine_topk_kernel(k), f"customer_id {dict(profiles.dtypes)['customer_id']}, article_id long, score double")
    )
    ranked = top_k(local, "customer_id", [score_order("score"), F.col("article_id")], k)
    return ranked.select("customer_id", "article_id", F.col("score").alias(score_col), F.col("rank").cast("int"))


def _cosine_extremes(dim: int, strip: int = 1024):
    """Per customer, the highest and lowest dot product of two of the vectors in ``v``."""

    def run(batches):
        for batch in batches:
            lists = batch.column("v")
            ends = lists.offsets.to_numpy() // dim
            rows = lists.values.to_numpy(zero_copy_only=False)[: ends[-1] * dim].reshape(-1, dim)
            found = np.full((len(lists), 2), np.nan)
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                own = rows[a:b]
                if len(own) > FEW_VECTORS:  # a vector and one copy stand for all its copies
                    _, first, n = np.unique(own, axis=0, return_index=True, return_counts=True)
                    own = own[np.concatenate([first, first[n > 1]])]
                for start in range(0, len(own) - 1, strip):
                    some = own[start : start + strip]
                    dots = some @ own[start:].T
                    dots[np.tril_indices(len(some), 0, len(own) - start)] = np.nan  # each pair once, and none with itself
                    found[k] = np.fmax(found[k][0], np.fmax.reduce(dots, None)), np.fmin(found[k][1], np.fmin.reduce(dots, None))
            kept = [batch.column(c) for c in ("customer_id", "n", "_mean")]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, from_pandas=True) for c in found.T)], ["customer_id", "n", "_mean", "_max", "_min"])

    return run


def semantic_diversity(train: DataFrame, item_vectors: DataFrame, dim: int) -> DataFrame:
    """``1 - mean pairwise cosine`` and the range of cosines over a customer's rows.

    ``item_vectors`` have unit length or are zero, so a cosine is a dot product. The
    mean over unordered row pairs needs no pairs:
    ``sum_{i<j} v_i.v_j = (|sum v|^2 - sum |v_i|^2) / 2``. The extremes compare all
    pairs of a customer's rows. Vectors move once, in the order of their articles, so
    that equal ones lie together and compress well.
    """
    rows = train.select("customer_id", "article_id").join(item_vectors, "article_id")
    rows = rows.select("customer_id", "vector").repartition("customer_id").withColumn("_own", F.round(dot("vector", "vector"), 9))
    sums = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_own").alias("_sq"), F.flatten(F.collect_list("vector")).alias("v"), *[F.sum(F.col("vector")[i]).alias(f"_s{i}") for i in range(dim)]
    )
    sq = sum(F.col(f"_s{i}") * F.col(f"_s{i}") for i in range(dim))
    sums = sums.select("customer_id", "n", F.try_divide(sq - F.col("_sq"), F.col("n") * (F.col("n") - 1)).alias("_mean"), "v")
    kind = dict(train.dtypes)["customer_id"]
    found = sums.mapInArrow(_cosine_extremes(dim), f"customer_id {kind}, n long, _mean double, _max double, _min double")
    out = train.select("customer_id").distinct().join(found, "customer_id", "left")
    enough = F.coalesce(F.col("n"), F.lit(0)) >= 2
    return out.select(
        "customer_id",
        F.when(enough, F.lit(1.0) - F.col("_mean")).otherwise(0.0).alias("semantic_diversity"),
        F.when(enough, F.col("_max") - F.col("_min")).otherwise(0.0).alias("semantic_range"),
    )


# --------------------------------------------------------------------------
# TF-IDF and LSA


def tokenize(documents: DataFrame) -> DataFrame:
    """Unigrams and bigrams of each non-empty document, English stop words removed.

    Tokens are runs of two or more word characters; bigrams join neighbours
    left after stop-word removal.
    """
    stop = F.array(*[F.lit(w) for w in StopWordsRemover.loadDefaultStopWords("english")])
    toks = F.regexp_extract_all(F.col("document"), F.lit(r"(?U)\b\w\w+\b"), 0)
    kept = F.filter(toks, lambda t: ~F.array_contains(stop, t))
    docs = documents.where(F.length(F.trim("document")) > 0).select("article_id", kept.alias("_t"))
    bigrams = F.when(
        F.size("_t") >= 2,
        F.transform(F.sequence(F.lit(0), F.size("_t") - 2), lambda i: F.concat_ws(" ", F.col("_t")[i], F.col("_t")[i + 1])),
    ).otherwise(F.array().cast("array<string>"))
    return docs.select("article_id", F.explode(F.concat(F.col("_t"), bigrams)).alias("term"))


def tfidf_vectors(documents: DataFrame, max_features: int = 100, min_df: int = 5, max_df: float = 0.5):
    """TF-IDF over the ``max_features`` most frequent terms within the df bounds.

    ``idf = ln((1 + n) / (1 + df)) + 1``; rows are L2-normalised. Returns
    ``(vectors, vocabulary)``: ``(article_id, tfidf array<double>)`` and
    ``(term, term_index, df, idf)``.
    """
    terms = tokenize(documents)
    n_docs = documents.where(F.length(F.trim("document")) > 0).agg(F.count(F.lit(1)).alias("_n"))
    tf = terms.groupBy("article_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    stats = attach_row(stats, n_docs).where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * F.col("_n")))
    vocab = top_k_global(stats, [F.col("total").desc(), F.col("term")], max_features, rank_col="_r").select(
        "term",
        (F.col("_r") - 1).cast("int").alias("term_index"),
        "df",
        (F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1).alias("idf"),
    )
    weighted = tf.join(F.broadcast(vocab), "term").select(
        "article_id", "term_index", (F.col("tf") * F.col("idf")).alias("w")
    )
    norms = weighted.groupBy("article_id").agg(
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"),
        F.map_from_entries(F.collect_list(F.struct("term_index", "w"))).alias("_m"),
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(max_features - 1)),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)) / F.col("_norm"),
    )
    docs = documents.where(F.length(F.trim("document")) > 0).select("article_id")
    vectors = docs.join(norms, "article_id", "left").select(
        "article_id",
        F.when(F.col("_m").isNotNull(), dense)
        .otherwise(F.array_repeat(F.lit(0.0), max_features))
        .alias("tfidf"),
    )
    return vectors, vocab


def lsa_vectors(tfidf: DataFrame, dims: int = LSA_DIMS):
    """Uncentred truncated SVD of the TF-IDF rows, rows normalised to unit length.

    The Gram matrix ``X^T X`` (vocabulary x vocabulary, bounded by the
    vocabulary size) is summed by Spark from each row's non-zero products;
    its top eigenvectors are the right singular vectors. Returns
    ``(vectors, components)``: ``(article_id, vector)`` and the explained
    variance ratio per component as a list.
    """
    spark = tfidf.sparkSession
    tfidf = cut_lineage(tfidf)
    width = len(tfidf.select("tfidf").first()[0])
    entries = tfidf.select("article_id", F.posexplode("tfidf").alias("i", "x")).where(F.col("x") != 0)
    gram_rows = (
        entries.alias("l")
        .join(entries.alias("r"), "article_id")
        .groupBy(F.col("l.i").alias("i"), F.col("r.i").alias("j"))
        .agg(F.sum(F.col("l.x") * F.col("r.x")).alias("g"))
        .collect()
    )
    gram = np.zeros((width, width))
    for r in gram_rows:
        gram[r["i"], r["j"]] = r["g"]
    eigval, eigvec = np.linalg.eigh(gram)
    order = np.argsort(eigval)[::-1][:dims]
    comps = eigvec[:, order]
    for c in range(comps.shape[1]):
        if comps[np.argmax(np.abs(comps[:, c])), c] < 0:
            comps[:, c] *= -1
    total = float(np.trace(gram)) or 1.0
    explained = [float(max(v, 0.0)) / total for v in eigval[order]]
    comp_df = spark.createDataFrame(
        [(int(i), [float(v) for v in comps[i]]) for i in range(width)], "i int, comp array<double>"
    )
    projected = entries.join(F.broadcast(comp_df), "i").groupBy("article_id").agg(
        *[F.sum(F.col("x") * F.col("comp")[d]).alias(f"_v{d}") for d in range(comps.shape[1])]
    )
    vecs = collect_vector(projected, comps.shape[1], "_raw")
    out = tfidf.select("article_id").join(vecs, "article_id", "left").select(
        "article_id",
        F.coalesce(unit("_raw"), F.array_repeat(F.lit(0.0), comps.shape[1])).alias("vector"),
    )
    return out, explained


def fitted_vectors(articles: DataFrame) -> DataFrame:
    """``(article_id, vector)`` learned from the catalog's documents, stored once.

    Articles with equal documents have the same vector, bit for bit. An article
    without any term of the vocabulary has a zero vector.
    """
    corpus = text_corpus(articles)
    vectors, explained = lsa_vectors(tfidf_vectors(corpus)[0])
    log.info("LSA explained variance ratio: %s", [round(v, 4) for v in explained])
    one = corpus.join(vectors, "article_id").groupBy("document").agg(F.min_by("vector", "article_id").alias("vector"))
    return cut_lineage(corpus.join(one, "document").select("article_id", "vector"))


def fitted_text_features(pairs: DataFrame, train: DataFrame, articles: DataFrame, vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Seventeen text features of each pair, from fitted vectors and profiles.

    The similarity of customer and article, how varied the customer's purchases are,
    and how common the article's categories are. Missing vectors and customers
    without purchases give 0; an article that isn't in the catalog has no counts.
    """
    variety = semantic_diversity(train, vectors, LSA_DIMS)
    encoded = category_encoding(articles)
    found = text_match(pairs, profiles, vectors).join(variety, "customer_id", "left").join(encoded, "article_id", "left")
    return found.select(
        "customer_id",
        "article_id",
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "user_item_text_similarity")).alias("user_item_text_similarity"),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("semantic_diversity", "semantic_range")),
        *(c for c in encoded.columns if c != "article_id"),
    )


# --------------------------------------------------------------------------
# Jobs over a data folder


def _code_profiles(ctx: JobContext) -> tuple[DataFrame, DataFrame]:
    vecs = code_vectors(ctx.articles)
    return vecs, user_profiles(ctx.train, vecs, len(CODE_VECTOR_COLUMNS))


def run_text_corpus(spark, data_dir: str) -> DataFrame:
    return text_corpus(JobContext(spark, data_dir).articles)


def run_category_encoding(spark, data_dir: str) -> DataFrame:
    return category_encoding(JobContext(spark, data_dir).articles)


def run_user_text_profiles(spark, data_dir: str) -> DataFrame:
    return _code_profiles(JobContext(spark, data_dir))[1]


def run_text_match(spark, data_dir: str) -> DataFrame:
    from shelfwise.operators.features import candidate_pairs

    ctx = JobContext(spark, data_dir)
    vecs, profiles = _code_profiles(ctx)
    return text_match(candidate_pairs(ctx.model_scores), profiles, vecs)


def numbered_code_vector_candidates(ctx: JobContext) -> DataFrame:
    """``code_vector_candidates`` with the customers of ``numbered_purchases``."""
    train = ctx.numbered_purchases.where(ctx.horizon.is_train())
    vecs = code_vectors(ctx.articles)
    profiles = cut_lineage(user_profiles(train, vecs, len(CODE_VECTOR_COLUMNS)))
    return similarity_candidates(profiles, vecs, train)


def code_vector_candidates(ctx: JobContext) -> DataFrame:
    """Unbought articles nearest to each customer by catalog-code vectors."""
    return ctx.named_customers(numbered_code_vector_candidates(ctx))


def run_text_candidates(spark, data_dir: str) -> DataFrame:
    return code_vector_candidates(JobContext(spark, data_dir))


def run_semantic_diversity(spark, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return semantic_diversity(ctx.train, code_vectors(ctx.articles), len(CODE_VECTOR_COLUMNS))


def run_tfidf_vectors(spark, data_dir: str) -> DataFrame:
    return tfidf_vectors(text_corpus(JobContext(spark, data_dir).articles))[0]


def run_lsa_vectors(spark, data_dir: str) -> DataFrame:
    tfidf, _ = tfidf_vectors(text_corpus(JobContext(spark, data_dir).articles))
    vectors, explained = lsa_vectors(tfidf)
    log.info("LSA explained variance ratio: %s", [round(v, 4) for v in explained])
    return vectors


def run_fitted_text_features(spark, data_dir: str) -> DataFrame:
    """Text features of all scored pairs; the fitted vectors and customer profiles
    are kept as stage tables for recall and scoring."""
    from shelfwise.operators.features import candidate_pairs
    from shelfwise.sources.stages import write_stage

    ctx = JobContext(spark, data_dir)
    vectors = write_stage(fitted_vectors(ctx.articles), spark, "article_text_vectors")
    profiles = write_stage(user_profiles(ctx.train, vectors, LSA_DIMS), spark, "customer_text_profiles")
    return fitted_text_features(candidate_pairs(ctx.model_scores), ctx.train, ctx.articles, vectors, profiles)


def text_recall(ctx: JobContext, k: int = 15) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Corpus -> TF-IDF -> LSA -> customer profiles -> unbought nearest articles.

    Returns ``(candidates, item_vectors, profiles)`` so that the vectors can
    feed the text features of the reranker.
    """
    vectors = fitted_vectors(ctx.articles)
    train = ctx.numbered_purchases.where(ctx.horizon.is_train())
    profiles = cut_lineage(user_profiles(train, vectors, LSA_DIMS))
    found = similarity_candidates(profiles, vectors, train, k=k)
    return ctx.named_customers(found), vectors, ctx.named_customers(profiles)


def run_text_recall(spark, data_dir: str) -> DataFrame:
    return text_recall(JobContext(spark, data_dir))[0]


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

_CODE_VECTORS = """
raw AS (SELECT article_id, [product_type_no::DOUBLE, graphical_appearance_no, colour_group_code,
               perceived_colour_value_id, perceived_colour_master_id, department_no, index_group_no, section_no,
               garment_group_no]::DOUBLE[] AS v FROM articles),
vec AS (SELECT article_id, list_transform(v, lambda x: x / sqrt(list_sum(list_transform(v, lambda y: y * y)))) AS v FROM raw),
train AS (SELECT * FROM purchases WHERE t_dat <= (SELECT max(t_dat) - 8 FROM purchases)),
prof AS (SELECT customer_id, count(*) AS n_rows,
                [avg(v[1]), avg(v[2]), avg(v[3]), avg(v[4]), avg(v[5]), avg(v[6]), avg(v[7]), avg(v[8]), avg(v[9])] AS profile
         FROM train JOIN vec USING (article_id) GROUP BY 1)
"""

TEXT_CORPUS_SQL = """
SELECT article_id, concat_ws(' ', """ + ", ".join(
    f"nullif(regexp_replace(lower({c}), '^\\s+|\\s+$', '', 'g'), '')" for c in NAME_COLUMNS
) + """) AS document FROM articles
"""

CATEGORY_ENCODING_SQL = "SELECT a.article_id, " + ", ".join(
    f"CAST((SELECT count(*) FROM articles b WHERE b.{c} = a.{c}) * (CASE WHEN a.{c} IS NULL THEN NULL ELSE 1 END) AS INTEGER) AS {c}_count, "
    f"(SELECT count(*) FROM articles b WHERE b.{c} = a.{c}) / (SELECT count({c}) FROM articles) * (CASE WHEN a.{c} IS NULL THEN NULL ELSE 1 END) AS {c}_frequency"
    for c in ENCODED_COLUMNS
) + " FROM articles a"

USER_TEXT_PROFILES_SQL = "WITH " + _CODE_VECTORS + "SELECT customer_id, profile, n_rows FROM prof"

TEXT_MATCH_SQL = "WITH " + _CODE_VECTORS + """
SELECT p.customer_id, p.article_id,
       coalesce(list_sum(list_transform(range(1, 10), lambda i: prof.profile[i] * vec.v[i])), 0) AS user_item_text_similarity
FROM (SELECT DISTINCT customer_id, article_id FROM model_scores) p
LEFT JOIN prof USING (customer_id) LEFT JOIN vec USING (article_id)
"""

TEXT_CANDIDATES_SQL = "WITH " + _CODE_VECTORS + """,
bought AS (SELECT DISTINCT customer_id, article_id FROM train),
s AS (SELECT prof.customer_id, vec.article_id,
             round(list_sum(list_transform(range(1, 10), lambda i: prof.profile[i] * vec.v[i]))
               / (sqrt(list_sum(list_transform(prof.profile, lambda x: x * x)))
                  * sqrt(list_sum(list_transform(vec.v, lambda x: x * x)))), 9) AS text_similarity_score
      FROM prof, vec
      WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = prof.customer_id AND b.article_id = vec.article_id))
SELECT customer_id, article_id, text_similarity_score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY text_similarity_score DESC, article_id) AS rank FROM s)
WHERE rank <= 15
"""

SEMANTIC_DIVERSITY_SQL = "WITH " + _CODE_VECTORS + """,
r AS (SELECT row_number() OVER () AS rid, customer_id, v FROM train JOIN vec USING (article_id)),
pairs AS (SELECT a.customer_id, list_sum(list_transform(range(1, 10), lambda i: a.v[i] * b.v[i])) AS c
          FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.rid < b.rid),
agg AS (SELECT customer_id, avg(c) AS m, max(c) - min(c) AS rg FROM pairs GROUP BY 1)
SELECT u.customer_id, coalesce(1 - agg.m, 0) AS semantic_diversity, coalesce(agg.rg, 0) AS semantic_range
FROM (SELECT DISTINCT customer_id FROM train) u LEFT JOIN agg USING (customer_id)
"""
