"""Each job against its reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from shelfwise.operators import candidates, features, images, text, metrics, prepare, profile, similarity, training
from shelfwise.plans import recommend
from tests.oracle import assert_same

CASES = {
    "top12_recommendations": (recommend.top12_for_folder, recommend.TOP12_RECOMMENDATIONS_SQL),
    "repurchase_candidates": (candidates.run_repurchase_candidates, candidates.REPURCHASE_CANDIDATES_SQL),
    "item_popularity": (candidates.run_item_popularity, candidates.ITEM_POPULARITY_SQL),
    "popularity_candidates": (candidates.run_popularity_candidates, candidates.POPULARITY_CANDIDATES_SQL),
    "copurchase_counts": (candidates.run_copurchase_counts, candidates.COPURCHASE_COUNTS_SQL),
    "item_neighbors": (candidates.run_item_neighbors, candidates.ITEM_NEIGHBORS_SQL),
    "recent_items": (candidates.run_recent_items, candidates.RECENT_ITEMS_SQL),
    "copurchase_candidates": (candidates.run_copurchase_candidates, candidates.COPURCHASE_CANDIDATES_SQL),
    "user_top_categories": (candidates.run_user_top_categories, candidates.USER_TOP_CATEGORIES_SQL),
    "category_top_items": (candidates.run_category_top_items, candidates.CATEGORY_TOP_ITEMS_SQL),
    "category_candidates": (candidates.run_category_candidates, candidates.CATEGORY_CANDIDATES_SQL),
    "user_neighbors": (similarity.run_user_neighbors, similarity.USER_NEIGHBORS_SQL),
    "userknn_candidates": (similarity.run_userknn_candidates, similarity.USERKNN_CANDIDATES_SQL),
    "cosine_edges": (similarity.run_cosine_edges, similarity.COSINE_EDGES_SQL),
    "top_k_lists": (metrics.run_top_k_lists, metrics.TOP_K_LISTS_SQL),
    "map_at_k": (metrics.run_map_at_k, metrics.MAP_AT_K_SQL),
    "precision_at_k": (metrics.run_precision_at_k, metrics.PRECISION_AT_K_SQL),
    "recall_at_k": (metrics.run_recall_at_k, metrics.RECALL_AT_K_SQL),
    "ndcg_at_k": (metrics.run_ndcg_at_k, metrics.NDCG_AT_K_SQL),
    "weighted_log_loss": (metrics.run_weighted_log_loss, metrics.WEIGHTED_LOG_LOSS_SQL),
    "candidate_coverage": (metrics.run_candidate_coverage, metrics.CANDIDATE_COVERAGE_SQL),
}



CASES.update(
    {
        "trailing_window": (prepare.run_trailing_window, prepare.TRAILING_WINDOW_SQL),
        "filtered_purchase_log": (prepare.run_filtered_purchase_log, prepare.FILTERED_PURCHASE_LOG_SQL),
        "basket_size_profile": (profile.run_basket_size_profile, profile.BASKET_SIZE_PROFILE_SQL),
        "user_activity": (prepare.run_user_activity, prepare.USER_ACTIVITY_SQL),
        "user_segments": (prepare.run_user_segments, prepare.USER_SEGMENTS_SQL),
        "stratum_quotas": (prepare.run_stratum_quotas, prepare.STRATUM_QUOTAS_SQL),
        "active_cohort": (prepare.run_active_cohort, prepare.ACTIVE_COHORT_SQL),
        "temporal_split": (prepare.run_temporal_split, prepare.TEMPORAL_SPLIT_SQL),
        "item_filter": (prepare.run_item_filter, prepare.ITEM_FILTER_SQL),
        "ground_truth": (prepare.run_ground_truth, prepare.GROUND_TRUTH_SQL),
        "interaction_matrix": (prepare.run_interaction_matrix, prepare.INTERACTION_MATRIX_SQL),
        "dense_id_index": (prepare.run_dense_id_index, prepare.DENSE_ID_INDEX_SQL),
        "dataset_manifest": (prepare.run_dataset_manifest, prepare.DATASET_MANIFEST_SQL),
        "dataset_summary": (profile.run_dataset_summary, profile.DATASET_SUMMARY_SQL),
        "daily_volume": (profile.run_daily_volume, profile.DAILY_VOLUME_SQL),
        "iso_week_volume": (profile.run_iso_week_volume, profile.ISO_WEEK_VOLUME_SQL),
        "activity_histogram": (profile.run_activity_histogram, profile.ACTIVITY_HISTOGRAM_SQL),
        "top_categories": (profile.run_top_categories, profile.TOP_CATEGORIES_SQL),
        "user_behavior": (profile.run_user_behavior, profile.USER_BEHAVIOR_SQL),
        "weekly_activity": (profile.run_weekly_activity, profile.WEEKLY_ACTIVITY_SQL),
        "purchase_distribution": (profile.run_purchase_distribution, profile.PURCHASE_DISTRIBUTION_SQL),
    }
)


CASES.update(
    {
        "user_features": (features.run_user_features, features.USER_FEATURES_SQL),
        "item_features": (features.run_item_features, features.ITEM_FEATURES_SQL),
        "purchase_history": (features.run_purchase_history, features.PURCHASE_HISTORY_SQL),
        "repeat_features": (features.run_repeat_features, features.REPEAT_FEATURES_SQL),
        "category_match": (features.run_category_match, features.CATEGORY_MATCH_SQL),
        "price_affinity": (features.run_price_affinity, features.PRICE_AFFINITY_SQL),
        "label_candidates": (training.run_label_candidates, training.LABEL_CANDIDATES_SQL),
        "label_distribution": (training.run_label_distribution, training.LABEL_DISTRIBUTION_SQL),
        "user_label_stats": (training.run_user_label_stats, training.USER_LABEL_STATS_SQL),
        "item_label_stats": (training.run_item_label_stats, training.ITEM_LABEL_STATS_SQL),
        "compare_splits": (training.run_compare_splits, training.COMPARE_SPLITS_SQL),
        "class_weights": (training.run_class_weights, training.CLASS_WEIGHTS_SQL),
        "query_groups": (training.run_query_groups, training.QUERY_GROUPS_SQL),
        "fit_imputer": (training.run_fit_imputer, training.FIT_IMPUTER_SQL),
        "ordinal_codes": (training.run_ordinal_codes, training.ORDINAL_CODES_SQL),
    }
)


CASES.update(
    {
        "text_corpus": (text.run_text_corpus, text.TEXT_CORPUS_SQL),
        "category_encoding": (text.run_category_encoding, text.CATEGORY_ENCODING_SQL),
        "user_text_profiles": (text.run_user_text_profiles, text.USER_TEXT_PROFILES_SQL),
        "text_match": (text.run_text_match, text.TEXT_MATCH_SQL),
        "text_candidates": (text.run_text_candidates, text.TEXT_CANDIDATES_SQL),
        "semantic_diversity": (text.run_semantic_diversity, text.SEMANTIC_DIVERSITY_SQL),
        "image_catalog": (images.run_image_catalog, images.IMAGE_CATALOG_SQL),
        "fill_missing_vectors": (images.run_fill_missing_vectors, images.FILL_MISSING_VECTORS_SQL),
        "image_features": (images.run_image_features, images.IMAGE_FEATURES_SQL),
    }
)


CASES.update(
    {
        "merged_candidates": (candidates.run_merged_candidates, candidates.MERGED_CANDIDATES_SQL),
        "candidate_stats": (candidates.run_candidate_stats, candidates.CANDIDATE_STATS_SQL),
        "candidate_recall": (metrics.run_candidate_recall, metrics.CANDIDATE_RECALL_SQL),
        "copurchase_features": (features.run_copurchase_features, features.COPURCHASE_FEATURES_SQL),
        "rank_features": (features.run_rank_features, features.RANK_FEATURES_SQL),
    }
)


CASES.update(
    {
        "data_checks": (prepare.run_data_checks, prepare.DATA_CHECKS_SQL),
        "narrow_type_plan": (prepare.run_narrow_type_plan, prepare.NARROW_TYPE_PLAN_SQL),
    }
)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), sql, data_dir)
