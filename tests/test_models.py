import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from conftest import data_root
from quill.plans.credit import credit as C
from quill.plans.models import credit_models as M
from quill.plans.models import rating_models as R


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(0)
    n = 400
    x = np.column_stack([rng.normal(size=n), rng.normal(size=n) * 3 + 1])
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.7 * x[:, 0] - 0.4 * x[:, 1] + 0.2)))).astype(float)
    w = np.where(y == 1, 2.0, 0.5)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x[:, 0], x[:, 1], y, w)],
                               "a double, b double, bad double, weight double")
    train = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    model = M.fit_logistic(train, c=1.0, weight_col="weight")
    # Newton iterations on 0.5 ||beta||^2 + C * sum w_i logloss_i (intercept unpenalised).
    X = np.column_stack([np.ones(n), x])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + np.r_[0, beta[1:]]
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + np.diag([0, 1, 1])
        beta -= np.linalg.solve(hess, grad)
    assert model.intercept == pytest.approx(beta[0], abs=1e-4)
    assert list(model.coefficients) == pytest.approx(list(beta[1:]), abs=1e-4)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_default_probability_model_laws(spark, dataset):
    root = data_root(dataset)
    n = C.credit_clean(spark, root).count()
    row = M.default_probability_model(spark, root).first()
    assert row["n_test"] == math.ceil(0.2 * n) and row["n_train"] + row["n_test"] == n
    assert 0 <= row["test_auc"] <= 1 and 0 <= row["brier"] <= 1


def test_scoring_covers_every_cleaned_row(spark):
    root = data_root("sf0.01")
    scores = M.default_probability_scoring(spark, root)
    split = C.credit_split_assignment(spark, root)
    assert scores.count() == split.count()
    assert scores.select("snapshot_id", "split").exceptAll(split).count() == 0
    assert scores.where((F.col("probability") <= 0) | (F.col("probability") >= 1)).count() == 0


def test_loss_model_predictions_are_least_squares(spark):
    root = data_root("sf0.01")
    row = M.loss_model(spark, root).first()
    cleaned = C.clean(C.read_credit(spark, root))
    table = M.default_features(cleaned, with_balance=True, with_label=True)
    rows = M.split_rows(table, 0.2, 42).toPandas()
    X = np.column_stack([np.ones(len(rows)), rows[table.columns].to_numpy(float)])
    y = rows["bad_balance"].to_numpy(float)
    train = (rows["split"] == "train").to_numpy()
    beta = np.linalg.lstsq(X[train], y[train], rcond=None)[0]
    pred = X[~train] @ beta
    assert row["loss_prevented"] == pytest.approx(pred.sum(), rel=1e-4)
    assert row["test_mse"] == pytest.approx(np.mean((y[~train] - pred) ** 2), rel=1e-4)


def test_bracket_and_selected_models(spark):
    root = data_root("sf0.01")
    n = C.credit_clean(spark, root).count()
    b = M.income_bracket_model(spark, root).first()
    assert b["n_test"] == math.ceil(0.3 * n)
    assert 0 <= b["hard_auc"] <= 1 and 0 <= b["prob_auc"] <= 1
    s = M.selected_feature_model(spark, root).first()
    names = M.bracket_table(spark, root).names
    assert len(set(s["selected_features"])) == 10 and set(s["selected_features"]) <= set(names)
    assert [names.index(x) for x in s["selected_features"]] == sorted(names.index(x) for x in s["selected_features"])


def test_all_features_and_forests(spark):
    root = data_root("sf0.001")
    a = M.all_features_model(spark, root).first()
    assert 0 <= a["predicted_positives"] <= a["n_test"]
    rows = M.forest_comparison(spark, root).collect()
    assert sorted((r["metric"], r["max_depth"], r["fold"]) for r in rows) == sorted(
        [("holdout_hard_auc", 8, 0)] + [("cv_accuracy", d, f) for d in (8, 10) for f in (1, 2, 3)])
    assert all(0 <= r["value"] <= 1 for r in rows)


def test_mutual_information_and_chi_square_tables(spark):
    root = data_root("sf0.01")
    mi = M.mutual_information_scores(spark, root).collect()
    assert all(r["mutual_information"] >= 0 for r in mi)
    chi = M.chi_square_ranking(spark, root).orderBy("rank").collect()
    assert [r["rank"] for r in chi] == list(range(1, len(chi) + 1))
    ps = [r["p_value"] for r in chi if r["p_value"] is not None]
    assert ps == sorted(ps, reverse=True)


def test_rating_trees(spark):
    root = data_root("sf0.01")
    t = R.rating_tree(spark, root).first()
    assert t["test_rmse"] < t["baseline_rmse"]
    tune = R.rating_tree_tuning(spark, root).collect()
    chosen = [r for r in tune if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["test_rmse"] is not None
    assert chosen[0]["valid_rmse"] == min(r["valid_rmse"] for r in tune)
    assert all(r["test_rmse"] is None for r in tune if not r["chosen"])
