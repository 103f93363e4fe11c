"""Vector, means and neighbour reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from linesmith.plans import vectors as V
from tests.conftest import assert_same_rows

CASES = [
    (V.load_vectors_lenient, V.LOAD_VECTORS_LENIENT_SQL),
    (V.vector_quarantine, V.VECTOR_QUARANTINE_SQL),
    (V.rejected_records, V.REJECTED_RECORDS_SQL),
    (V.dedupe_vector_rows, V.DEDUPE_VECTOR_ROWS_SQL),
    (V.unpivot_features, V.UNPIVOT_FEATURES_SQL),
    (V.restore_input_order, V.RESTORE_INPUT_ORDER_SQL),
    (V.distance_to_query, V.DISTANCE_TO_QUERY_SQL),
    (V.distance_ranking, V.DISTANCE_RANKING_SQL),
    (V.feature_means, V.FEATURE_MEANS_SQL),
    (V.feature_coverage, V.FEATURE_COVERAGE_SQL),
    (V.load_means, V.LOAD_MEANS_SQL),
    (V.means_file_check, V.MEANS_FILE_CHECK_SQL),
    (V.means_drift, V.MEANS_DRIFT_SQL),
    (V.features_without_mean, V.FEATURES_WITHOUT_MEAN_SQL),
    (V.center_keep_missing, V.CENTER_KEEP_MISSING_SQL),
    (V.label_counts, V.LABEL_COUNTS_SQL),
    (V.vector_width_profile, V.VECTOR_WIDTH_PROFILE_SQL),
    (V.class_centroids, V.CLASS_CENTROIDS_SQL),
    (V.nearest_centroid_classify, V.NEAREST_CENTROID_CLASSIFY_SQL),
    (V.knn_top_k_per_query, V.KNN_TOP_K_PER_QUERY_SQL),
    (V.knn_classify_queries, V.KNN_CLASSIFY_QUERIES_SQL),
    (V.distance_within_radius, V.DISTANCE_WITHIN_RADIUS_SQL),
    (V.knn_self_top_k, V.KNN_SELF_TOP_K_SQL),
    (V.knn_leave_one_out_accuracy, V.KNN_LEAVE_ONE_OUT_ACCURACY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_oracle(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


ORDERED = [
    (V.mean_center, V.MEAN_CENTER_SQL),
    (V.center_drop_missing, V.CENTER_DROP_MISSING_SQL),
    (V.mean_center_saved_means, V.MEAN_CENTER_SAVED_MEANS_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_centering_matches_oracle(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)
