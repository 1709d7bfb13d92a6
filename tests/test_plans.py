import pytest

from conftest import data_root
from quill.jobs import batch_jobs

# Jobs whose result is a plan over the input tables (model jobs and column descriptions
# return small computed results).
RELATIONAL = [
    "product_ratings", "catalog_flatten", "also_viewed_prices", "also_viewed_edges", "also_viewed_in_degree",
    "also_viewed_ratings", "catalog_impute", "catalog_quality_report", "duplicate_asin_check",
    "price_by_category", "sales_rank_category_summary", "orphan_reviews", "category_rating_summary",
    "product_feature_table", "product_ingest", "review_ingest", "review_quarantine", "review_latest_state",
    "review_exact_dedup", "reviewer_profile", "reviews_by_year",
    "helpfulness_by_rating", "late_review_report", "daily_review_counts", "product_rating_trend",
    "credit_ingest", "credit_clean", "class_weights", "credit_one_hot_features", "label_encoding_state",
    "default_rate_by_income_bracket", "default_rate_by_state", "default_rate_by_level",
    "credit_null_profile", "income_ranking", "credit_split_assignment", "stratified_folds",
    "vantage_score_auc", "vantage_score_roc_curve", "title_tokens", "title_vocabulary", "title_vectors",
    "category_one_hot_mean",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", RELATIONAL)
def test_plan_stays_in_the_jvm_without_pair_products(spark, capsys, job):
    df = batch_jobs()[job](spark, data_root("sf0.01"))
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    for node in FORBIDDEN:
        assert node not in plan, f"{job} plans {node}"
