"""Model evaluation as aggregations.

Every metric is computed by Spark from the scored rows; only one-row results reach the
caller.  Rank-based metrics (ROC area, ROC curve) group by distinct score first and use
the distributed running totals of ``ranking`` instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.operators.ranking import running_totals


def score_counts(df: DataFrame, label: str, score: str, positive: float = 1.0,
                 weight: str | None = None, by: list[str] | None = None) -> DataFrame:
    """Per group and distinct score: positive and negative (weighted) counts."""
    w = F.lit(1.0) if weight is None else F.col(weight)
    is_pos = F.col(label) == F.lit(positive)
    return (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(*(by or []), score)
            .agg(F.sum(F.when(is_pos, w).otherwise(F.lit(0.0))).alias("pos"),
                 F.sum(F.when(~is_pos, w).otherwise(F.lit(0.0))).alias("neg")))


def roc_auc(df: DataFrame, label: str, score: str, positive: float = 1.0, by: list[str] | None = None) -> DataFrame:
    """Exact ROC area with ties counting one half: one row ``(n_pos, n_neg, auc)``, or one for each
    group of the columns ``by`` (which must not be NULL).  NULL where only one class occurs.

    auc = sum over distinct scores of pos * (negatives strictly below + neg / 2) / (P * N).
    """
    groups = by or []
    counts = score_counts(df, label, score, positive, by=groups)
    rt = running_totals(counts, [score], groups, unique=True, weight=F.col("neg"), extra_sums=["pos"])
    agg = rt.groupBy(*groups).agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
        F.sum(F.col("pos") * (F.col("w_before") + F.col("neg") / F.lit(2.0))).alias("num"))
    return agg.select(
        *groups,
        F.coalesce(F.col("p"), F.lit(0.0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n"), F.lit(0.0)).cast("bigint").alias("n_neg"),
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("num") / (F.col("p") * F.col("n")))
        .alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str, positive: float = 1.0,
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points ``(point, threshold, fpr, tpr)``, descending threshold from (0, 0).

    The sequence is (0, 0) followed by one point per distinct score.  With ``drop_intermediate``,
    a point between two other scores' points is dropped where it lies on a straight segment: its
    (fp, tp) step equals the next point's.  The first and last scores' points always stay.
    """
    counts = score_counts(df, label, score, positive)
    rt = running_totals(counts, [score], unique=True, weight=F.col("neg"), extra_sums=["pos"])
    # Position in descending order: 1 for the highest score (0 is the origin).
    pts = rt.select(
        F.col(score).cast("double").alias("threshold"),
        (F.col("d_after") + F.lit(1)).alias("idx"),
        F.col("d_group").alias("n_points"),
        F.col("neg"), F.col("pos"),
        (F.col("w_group") - F.col("w_before")).alias("fp"),
        (F.col("pos_group") - F.col("pos_before")).alias("tp"),
        F.col("w_group").alias("n_neg"), F.col("pos_group").alias("n_pos"))
    if drop_intermediate:
        nxt = pts.select((F.col("idx") - F.lit(1)).alias("idx"),
                         F.col("neg").alias("next_neg"), F.col("pos").alias("next_pos"))
        pts = pts.join(nxt, on="idx", how="left")
        same_step = (F.col("next_neg") == F.col("neg")) & (F.col("next_pos") == F.col("pos"))
        pts = pts.where((F.col("idx") == 1) | ~F.coalesce(same_step, F.lit(False)))
    kept = running_totals(pts, ["idx"], unique=True)
    curve = kept.select(
        F.col("d_before").cast("int").alias("point_minus_one"), "threshold",
        F.when(F.col("n_neg") > 0, F.col("fp") / F.col("n_neg")).alias("fpr"),
        F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos")).alias("tpr"))
    curve = curve.select((F.col("point_minus_one") + F.lit(1)).alias("point"), "threshold", "fpr", "tpr")
    origin = df.sparkSession.range(1).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def hard_label_auc(df: DataFrame, label: str, prediction: str, positive: float = 1.0) -> Column:
    """Aggregate expression: (TPR + TNR) / 2 of hard predictions."""
    y_pos = F.col(label) == F.lit(positive)
    p_pos = F.col(prediction) == F.lit(positive)
    tp = F.count_if(y_pos & p_pos)
    fn = F.count_if(y_pos & ~p_pos)
    tn = F.count_if(~y_pos & ~p_pos)
    fp = F.count_if(~y_pos & p_pos)
    tpr = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    tnr = F.try_divide(tn.cast("double"), (tn + fp).cast("double"))
    return (tpr + tnr) / F.lit(2.0)


def brier(label: str, probability: str) -> Column:
    return F.avg(F.pow(F.col(label) - F.col(probability), F.lit(2.0)))


def mse(label: str, prediction: str) -> Column:
    return F.avg(F.pow(F.col(label) - F.col(prediction), F.lit(2.0)))


def rmse(label: str, prediction: str) -> Column:
    return F.sqrt(mse(label, prediction))


def accuracy(label: str, prediction: str) -> Column:
    return F.avg((F.col(label) == F.col(prediction)).cast("double"))


def calibration_table(df: DataFrame, label: str, probability: str, n_bins: int = 3) -> DataFrame:
    """Equal-width, right-closed probability bins; empty bins omitted.

    bin = number of inner edges (1/n, 2/n, ...) strictly below the probability.
    """
    p = F.col(probability)
    b = F.lit(0)
    for i in range(1, n_bins):
        b = b + (p > F.lit(i / n_bins)).cast("int")
    return (df.withColumn("bin", b).groupBy("bin")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(F.col(label).cast("double")).alias("fraction_of_positives"),
                 F.avg(p).alias("mean_predicted_value")))
