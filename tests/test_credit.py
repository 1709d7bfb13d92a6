import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from quill.plans.credit import credit as C

CREDIT_JOBS = [
    "credit_ingest", "credit_clean", "class_weights", "credit_one_hot_features", "label_encoding_state",
    "default_rate_by_income_bracket", "default_rate_by_state", "default_rate_by_level",
    "credit_describe", "credit_null_profile", "income_ranking", "stratified_folds", "label_bins",
    "vantage_score_auc", "vantage_score_roc_curve", "account_consistency_check",
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_split_is_exact_and_repeatable(spark, dataset):
    root = data_root(dataset)
    a = C.credit_split_assignment(spark, root)
    n = a.count()
    n_test = a.where(F.col("split") == "test").count()
    assert n_test == math.ceil(0.2 * n)
    shuffled = C.split_assignment(C.clean(C.read_credit(spark, root)).select("snapshot_id").repartition(7))
    assert shuffled.select("snapshot_id", "split").exceptAll(a).count() == 0


def test_score_deciles_are_within_rank_tolerance(spark):
    root = data_root("sf0.01")
    got = {r["decile"]: r["score"] for r in C.score_deciles_approx(spark, root).collect()}
    scores = sorted(r[0] for r in spark.read.parquet(f"{root}/credit_snapshots.parquet")
                    .select("vantage3_score").where(F.col("vantage3_score").isNotNull()
                                                    & ~F.isnan("vantage3_score")).collect())
    n = len(scores)
    prev = -math.inf
    for d in range(1, 10):
        v = got[d]
        assert v >= prev
        prev = v
        lo = sum(1 for x in scores if x < v) + 1
        hi = sum(1 for x in scores if x <= v)
        target = math.ceil(d * n / 10)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_folds_survive_repartitioning(spark):
    root = data_root("odd")
    a = C.stratified_folds(spark, root)
    credit = C.read_credit(spark, root).repartition(5)
    from quill.operators import split
    b = split.stratified_folds(C.all_feature_rows(credit).select("snapshot_id", "bad"),
                               "snapshot_id", "bad", 3).select("snapshot_id", "bad", "fold")
    assert a.exceptAll(b).count() == 0


def test_score_bands_partition_the_book(spark):
    root = data_root("sf0.01")
    bands = C.default_rate_by_score_band(spark, root).collect()
    n = spark.read.parquet(f"{root}/credit_snapshots.parquet").count()
    assert sum(r["n_snapshots"] for r in bands) == n
    scored = sorted((r for r in bands if r["score_band"] is not None), key=lambda r: r["score_band"])
    assert [r["score_band"] for r in scored] == list(range(1, len(scored) + 1))
    for a, b in zip(scored, scored[1:]):
        assert a["max_score"] <= b["min_score"]


def test_account_consistency_flags_changed_income(spark):
    import tempfile
    root = tempfile.mkdtemp(prefix="quill-accounts-")
    credit = spark.read.parquet(f"{data_root('odd')}/credit_snapshots.parquet")
    multi = credit.groupBy("account_id").count().where(F.col("count") > 1).orderBy("account_id").first()[0]
    first_snapshot = credit.where(F.col("account_id") == multi).agg(F.min("snapshot_id")).first()[0]
    # Made-up change: one snapshot of that account states a different income.
    changed = credit.withColumn("annual_income", F.when(F.col("snapshot_id") == first_snapshot,
                                                        F.col("annual_income") + 1.0).otherwise(F.col("annual_income")))
    changed.write.parquet(f"{root}/credit_snapshots.parquet")
    flagged = C.account_consistency_check(spark, root).collect()
    assert [(r["account_id"], r["n_incomes"], r["n_home_ownership"]) for r in flagged] == [(multi, 2, 1)]
