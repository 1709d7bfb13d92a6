"""Validation of the default-probability model: its ROC curve and calibration on the test rows, and
its performance on snapshots newer than those it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import metrics
from quill.plans.credit.credit import clean, first_test_day
from quill.plans.models.credit_models import (KEY, LABEL, default_features, default_probability_fit, fit_logistic,
                                              persisted, require_binary_label, with_probability)
from quill.session import checkpoint_dir
from quill.sources.tables import missing_as_null, read_credit, read_snapshot_dates

SCHEMA = ("quarter date, test_from date, n_rows bigint, n_bad bigint, default_rate double, mean_probability double, "
          "auc double, brier double")


def _test_scores(spark: SparkSession, root: str) -> DataFrame:
    _, rows, model = default_probability_fit(spark, root)
    return with_probability(model.transform(rows.where(F.col("split") == "test"))).select(LABEL, "p")


def default_model_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the default-probability model on its test rows, points on straight lines dropped."""
    return metrics.roc_curve(_test_scores(spark, root), LABEL, "p")


def default_model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Observed default rate and mean predicted probability of the test rows, in three equal ranges
    of probability."""
    table = metrics.calibration_table(_test_scores(spark, root), LABEL, "p", 3)
    return table.select((F.col("bin") + 1).alias("bin"), "n_rows", F.col("fraction_of_positives").alias("positive_share"),
                        F.col("mean_predicted_value").alias("mean_probability"))


def score_newer(credit: DataFrame, dates: DataFrame, share: float = 0.2):
    """Fit the default model to the older snapshots and score the newest ``share`` of them.

    Nothing that the model uses comes from newer rows: missing scores get the mean of the older
    rows' own scores, or zero if they have none.  Returns the first day that was held back and the
    scored rows ``(snapshot_date, bad, p)``, or None for both if nothing is left to learn from.
    """
    cleaned = clean(credit.withColumn("own_score", missing_as_null(F.col("vantage3_score"))))
    dated = cleaned.join(dates.where(F.col("snapshot_date").isNotNull()), KEY)
    start = first_test_day(dated, share)
    older = F.col("snapshot_date") < F.lit(start)
    mean, n = dated.where(older).agg(F.avg("own_score"), F.count("*")).first()
    if not n:
        return None, None
    require_binary_label(dated)
    filled = dated.withColumn("vantage3_score", F.coalesce("own_score", F.lit(mean).cast("double"), F.lit(0.0)))
    rows = default_features(filled, keep=["snapshot_date"]).assembled()
    with persisted(rows.where(older)) as train:
        model = fit_logistic(train)
    return start, with_probability(model.transform(rows.where(~older))).select("snapshot_date", LABEL, "p")


def by_quarter(scored: DataFrame) -> DataFrame:
    """Default rate, mean probability, exact ROC area and mean squared error for each quarter."""
    rows = scored.select(F.trunc("snapshot_date", "quarter").alias("quarter"), LABEL, "p").checkpoint()
    label = F.col(LABEL)
    quarters = rows.groupBy("quarter").agg(
        F.count("*").alias("n_rows"), F.count_if(label == 1).alias("n_bad"), F.avg(label).alias("default_rate"),
        F.avg("p").alias("mean_probability"), metrics.brier(LABEL, "p").alias("brier"))
    return quarters.join(metrics.roc_auc(rows, LABEL, "p", by=["quarter"]).select("quarter", "auc"), "quarter")


def default_model_out_of_time(spark: SparkSession, root: str) -> DataFrame:
    """Ranking and calibration of the default model on newer snapshots than it was fitted to, one
    row for each quarter."""
    checkpoint_dir(spark)
    start, scored = score_newer(read_credit(spark, root), read_snapshot_dates(spark, root))
    if scored is None:
        return spark.createDataFrame([], SCHEMA)
    return by_quarter(scored).select("quarter", F.lit(start).alias("test_from"), "n_rows", "n_bad", "default_rate",
                                     "mean_probability", "auc", "brier")
