"""Every job whose result SQL can state is compared with that SQL in DuckDB."""

from functools import partial

import pytest

from basketry.plans import (
    catalogue,
    catalogue_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    purchases,
    purchases_sql,
    recommendations,
    recommendations_sql,
    sentiment,
    sentiment_sql,
    serving,
    serving_sql,
)
from basketry.session import run_concurrently
from tests.support import assert_same_rows

REFERENCE_SQL_BY_JOB = {
    exploration.exploration_report: exploration_sql.HEADLINE_FIGURES,
    exploration.key_integrity_report: exploration_sql.KEY_INTEGRITY,
    exploration.join_inflation_audit: exploration_sql.JOIN_INFLATION,
    exploration.table_shapes: exploration_sql.TABLE_SHAPES,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.review_score_distribution: exploration_sql.REVIEW_SCORE_DISTRIBUTION,
    exploration.top_categories: exploration_sql.TOP_CATEGORIES,
    exploration.payment_type_counts: exploration_sql.PAYMENT_TYPE_COUNTS,
    exploration.order_values: exploration_sql.ORDER_VALUES,
    exploration.order_value_summary: exploration_sql.ORDER_VALUE_SUMMARY,
    exploration.order_value_histogram: exploration_sql.ORDER_VALUE_HISTOGRAM,
    exploration.wide_order_table: exploration_sql.WIDE_ORDER_TABLE,
    exploration.order_lines_with_reviews: exploration_sql.ORDER_LINES_WITH_REVIEWS,
    purchases.purchase_interactions: purchases_sql.PURCHASE_INTERACTIONS,
    purchases.interaction_matrix: purchases_sql.INTERACTION_MATRIX,
    purchases.interaction_stats: purchases_sql.INTERACTION_STATS,
    purchases.repeat_buyers: purchases_sql.REPEAT_BUYERS,
    purchases.top_buyers: purchases_sql.TOP_BUYERS,
    purchases.holdout_last_order: purchases_sql.HOLDOUT_LAST_ORDER,
    purchases.purchased_categories: purchases_sql.PURCHASED_CATEGORIES,
    features.customer_features: features_sql.CUSTOMER_FEATURES,
    features.notebook_customer_features: features_sql.NOTEBOOK_FEATURES,
    features.weekly_customer_features: features_sql.WEEKLY_FEATURES,
    features.customer_feature_snapshots: features_sql.FEATURE_SNAPSHOTS,
    features.scaled_customer_features: features_sql.SCALED_FEATURES,
    sentiment.text_reviews: sentiment_sql.TEXT_REVIEWS,
    catalogue.category_codes: catalogue_sql.CATEGORY_CODES,
    catalogue.product_vectors: catalogue_sql.PRODUCT_VECTORS,
    catalogue.similar_products: catalogue_sql.SIMILAR_PRODUCTS,
    recommendations.content_recommendations: recommendations_sql.CONTENT_RECOMMENDATIONS,
    recommendations.popularity_hybrid_recommendations: recommendations_sql.POPULARITY_HYBRID,
    recommendations.content_hit_rate: recommendations_sql.CONTENT_HIT_RATE,
    serving.unknown_customer_ids: serving_sql.UNKNOWN_CUSTOMER_IDS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_returns_what_its_sql_states(spark, sample, odd, empty, job):
    def compare(market):
        result = job(spark, market.source)
        expected = market.table(REFERENCE_SQL_BY_JOB[job])
        assert result.columns == expected.column_names
        assert_same_rows(result, expected.to_pylist())

    run_concurrently(
        spark, *(partial(compare, market) for market in (sample, odd, empty))
    )
