import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from quill.operators.latest import latest_state
from quill.plans.models import rating_models as RM
from quill.plans.reviews import reviews as R
from quill.plans.text import titles as T


def test_latest_state_merges_into_existing_table(spark):
    root = data_root("odd")
    out = tempfile.mkdtemp(prefix="quill-merge-")
    reviews = spark.read.parquet(f"{root}/user_reviews.parquet")
    first = R.review_latest_state(spark, root, output=out)
    assert first.exceptAll(latest_state(reviews)).count() == 0
    # A second load of the same export changes nothing: stored rows only lose to winners.
    second = R.review_latest_state(spark, root, output=out)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0


def test_summary_records_are_written(spark):
    out = tempfile.mkdtemp(prefix="quill-summaries-")
    root = data_root("sf0.1")
    T.title_synonyms(spark, root, output=out)
    T.category_one_hot_mean(spark, root, output=out)
    T.category_pca(spark, root, output=out)
    RM.rating_tree(spark, root, output=out)
    RM.rating_tree_tuning(spark, root, output=out)
    summaries = os.path.join(out, "summaries")
    assert sorted(os.listdir(summaries)) == sorted(
        ["title_synonyms", "category_one_hot_mean", "category_pca", "rating_tree", "rating_tree_tuning"])
    syn = spark.read.json(os.path.join(summaries, "title_synonyms")).first()
    assert syn["size_vocabulary"] > 10 and len(syn["word_0_synonyms"]) == 10
    oh = spark.read.json(os.path.join(summaries, "category_one_hot_mean")).first()
    assert abs(sum(oh["meanVector_categoryOneHot"]) - 1.0) < 1e-9
    tune = spark.read.json(os.path.join(summaries, "rating_tree_tuning")).first()
    assert set(tune.asDict()) == {"test_rmse", "valid_rmse_depth_5", "valid_rmse_depth_7",
                                  "valid_rmse_depth_9", "valid_rmse_depth_12"}
    assert spark.read.json(os.path.join(summaries, "category_pca")).select(
        F.size("meanVector_categoryPCA")).first()[0] == 15


def test_one_hot_table_keeps_levels_that_differ_in_case(spark, tmp_path):
    from quill.plans.credit import credit
    from quill.session import case_sensitive

    levels = credit.credit_one_hot_features(spark, data_root("sf0.01"), str(tmp_path)).collect()
    with case_sensitive(spark):
        encoded = spark.read.parquet(f"{tmp_path}/credit_one_hot")
        assert encoded.columns[0] == "snapshot_id"
        assert sorted(encoded.columns[1:]) == sorted(r["feature_name"] for r in levels)
        for name in ("channel_branch", "channel_BRANCH"):
            expected = next(r["n_rows"] for r in levels if r["feature_name"] == name)
            assert encoded.selectExpr(f"sum(`{name}`)").first()[0] == expected
