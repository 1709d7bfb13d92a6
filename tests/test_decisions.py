"""Cutoffs, drift, explanations and expected losses against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quill.plans.credit import monitoring
from quill.plans.models import credit_decisions
from quill.plans.models.credit_models import default_features, default_probability_scoring
from quill.plans.models.credit_validation import default_model_out_of_time
from quill.sources.tables import nan_to_null, read_credit, read_snapshot_dates


def test_cutoffs_equal_brute_force(spark):
    rows = [(r["vantage3_score"], r["bad"], r["bad_balance"]) for r in nan_to_null(read_credit(spark, data_root("odd")))
            .where("snapshot_type = 'origination' and vantage3_score is not null and bad in (0, 1)").collect()]
    known = [loss for _, bad, loss in rows if bad == 1 and loss is not None]
    found = {r["cutoff"]: r for r in monitoring.loss_prevented_by_cutoff(spark, data_root("odd")).collect()}
    assert found.keys() == {score for score, _, _ in rows}
    for cutoff, r in found.items():
        approved = [bad for score, bad, _ in rows if score >= cutoff]
        rejected = [(bad, loss) for score, bad, loss in rows if score < cutoff]
        assert r["approval_rate"] == pytest.approx(len(approved) / len(rows))
        assert r["approved_default_rate"] == pytest.approx(np.mean(approved))
        assert r["n_good_rejected"] == sum(bad == 0 for bad, _ in rejected)
        assert r["loss_prevented"] == pytest.approx(
            sum(np.mean(known) if loss is None else loss for bad, loss in rejected if bad == 1))


def test_cutoffs_without_known_losses(spark):
    rows = [("origination", 600.0, 1.0, None), ("origination", 700.0, 0.0, 0.0), ("month_6", 500.0, 1.0, 9.0),
            ("origination", math.nan, 1.0, 5.0), ("origination", 650.0, -1.0, None)]
    credit = spark.createDataFrame(rows, "snapshot_type string, vantage3_score double, bad double, bad_balance double")
    found = monitoring.cutoff_table(credit).orderBy("cutoff").collect()
    assert list(map(tuple, found)) == [(600.0, 1.0, 0.5, 0, 0.0), (700.0, 0.5, 0.0, 0, 0.0)]
    assert monitoring.cutoff_table(credit.limit(0)).count() == 0


def test_drift_equals_brute_force(spark):
    root = data_root("odd")
    found = monitoring.credit_drift_report(spark, root).collect()
    start = default_model_out_of_time(spark, root).first()["test_from"]
    rows = nan_to_null(read_credit(spark, root)).join(
        read_snapshot_dates(spark, root).where("snapshot_date is not null"), "snapshot_id").toPandas()
    new = np.array([day >= start for day in rows["snapshot_date"]])
    quarters = np.array([day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1) for day in rows["snapshot_date"]])
    assert len(found) == len(set(quarters[new])) * len(monitoring.ATTRIBUTES)
    for r in found:
        values = rows[r["attribute"]].astype(float).to_numpy()
        old, now = values[~new], values[new & (quarters == r["quarter"])]
        assert r["n_rows"] == len(now) and r["missing_share"] == pytest.approx(np.isnan(now).mean())
        assert r["base_missing_share"] == pytest.approx(np.isnan(old).mean())
        old, now = np.sort(old[~np.isnan(old)]), np.sort(now[~np.isnan(now)])
        every = np.concatenate([old, now])
        if len(now):
            shares = [np.searchsorted(side, every, "right") / len(side) for side in (old, now)]
            assert r["distance"] == pytest.approx(np.abs(shares[0] - shares[1]).max())
        else:
            assert r["distance"] is None


def test_drift_without_a_base_or_values(spark):
    rows = [("q1", 1.0), ("q1", None), ("q2", None)]
    df = spark.createDataFrame(rows, "q string, x double")
    found = {r["period"]: tuple(r)[2:] for r in monitoring.drift(df, "q", ["x"]).collect()}
    assert found == {"q1": (2, 0.5, None, None), "q2": (1, 1.0, None, None)}
    based = df.union(spark.createDataFrame([(None, 3.0), (None, 0.0)], df.schema))
    found = {r["period"]: tuple(r)[2:] for r in monitoring.drift(based, "q", ["x"]).collect()}
    assert found == {"q1": (2, 0.5, 0.0, 0.5), "q2": (1, 1.0, 0.0, None)}


def test_explanations_add_up(spark):
    root = data_root("odd")
    parts = credit_decisions.default_explanations(spark, root).toPandas()
    scores = default_probability_scoring(spark, root).toPandas().drop_duplicates("snapshot_id").set_index("snapshot_id")
    parts = parts.drop_duplicates(["snapshot_id", "attribute"])
    logit = np.log(scores["probability"] / (1 - scores["probability"]))
    rest = logit - parts.groupby("snapshot_id")["contribution"].sum()
    assert len(parts) == 5 * len(scores) and rest.max() - rest.min() < 1e-6
    for _, one in list(parts.groupby("snapshot_id"))[:200]:
        order = sorted(zip(-one["contribution"], one["attribute"], one["rank"], strict=True))
        assert [rank for _, _, rank in order] == [1, 2, 3, 4, 5]


def test_training_rows_average_to_nothing(spark):
    root = data_root("sf0.001")
    train = default_probability_scoring(spark, root).where("split = 'train'").select("snapshot_id")
    means = (credit_decisions.default_explanations(spark, root).join(train, "snapshot_id")
             .groupBy("attribute").agg(F.avg("contribution").alias("mean")).collect())
    assert len(means) == 5 and all(abs(r["mean"]) < 1e-9 for r in means)


def test_losses_equal_least_squares_and_leave_other_rows_alone(spark):
    credit = read_credit(spark, data_root("sf0.01"))
    found = {r["snapshot_id"]: r for r in credit_decisions.expected_losses(credit).collect()}
    rows = nan_to_null(credit)
    known, unknown = rows.where("bad in (0, 1)"), rows.where("bad is null or bad = -1")
    assert len(found) == unknown.count()
    score, loss = known.agg(F.avg("vantage3_score"), F.avg(F.when(F.col("bad") == 1, F.col("bad_balance")))).first()
    known, unknown = (df.fillna({"vantage3_score": score, "bad_balance": loss}) for df in (known, unknown))
    learned = default_features(known, with_balance=True, with_label=True)
    data = learned.df.toPandas()
    new = default_features(unknown.withColumn("bad", F.lit(1.0)), with_label=True, fitted_on=known).df.toPandas()
    scale = data[learned.columns].abs().max()

    def design(frame):
        return np.column_stack([np.ones(len(frame)), frame[learned.columns] / scale])

    weights = np.linalg.lstsq(design(data), data["bad_balance"], rcond=None)[0]
    for key, value in zip(new["snapshot_id"], design(new) @ weights, strict=True):
        assert found[key]["loss_at_default"] == pytest.approx(value, rel=1e-3)
        assert found[key]["expected_loss"] == pytest.approx(found[key]["probability"] * found[key]["loss_at_default"])

    changed = min(found)
    again = credit_decisions.expected_losses(credit.withColumn("vantage3_score", F.when(
        F.col("snapshot_id") == changed, 300.0).otherwise(F.col("vantage3_score")))).collect()
    for r in again:
        if r["snapshot_id"] != changed:
            assert r["probability"] == pytest.approx(found[r["snapshot_id"]]["probability"], rel=1e-6)
    assert credit_decisions.expected_losses(credit.where("bad = 0 or bad is null")) is None
