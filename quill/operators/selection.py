"""Feature scores for selection: k-nearest-neighbour mutual information with a discrete
label (Ross, PLoS ONE 2014) and the chi-square statistic of non-negative features.

Both take a long table ``(key, feature, value, label)`` so every feature is scored in
the same distributed passes.  Only the per-feature result (one row per feature) is
small; nothing is collected per row.

kNN estimator, per feature, over points whose class has at least two members:

    MI = psi(N) + <psi(k_i)> - <psi(N_c(i))> - <psi(m_i)>,   clipped at 0

with ``d_i`` the distance to the ``k_i = min(k, N_c - 1)``-th nearest same-class
neighbour and ``m_i`` the number of points (any class, the point itself included)
closer than ``d_i``.  Where that neighbour is an equal value, ``d_i`` is 0, and ``k_i`` and
``m_i`` count the other points of the class and all points with that value; for features of a
few values the score then is that of their table of counts.

Equal points have equal terms, so everything after the first aggregation works on distinct
values with their counts: a feature of two values costs two rows per class, however many
points there are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.special import chi2_sf_value, digamma
from quill.operators.ranking import dense_codes, running_totals


def _neighbours(ranked: DataFrame, k: int) -> DataFrame:
    """Add ``at``, the value of the ``need``-th nearest same-class point with another value.  It is
    at most ``k`` distinct values away, whose positions are joined."""
    steps = F.array(*[F.lit(j) for j in range(-k, k + 1) if j])
    own = ["feature", "label", "value", "c", "nc", "need"]
    probes = ranked.select(*own, "pos", F.explode(steps).alias("step")).select(
        *own, (F.col("pos") + F.col("step")).alias("pos"))
    others = ranked.select("feature", "label", "pos", F.col("value").alias("other"), F.col("c").alias("n"))
    near = probes.where("need > 0").join(others, ["feature", "label", "pos"]).groupBy(*own).agg(
        F.array_sort(F.collect_list(F.struct(F.abs(F.col("other") - F.col("value")).alias("d"), "other", "n"))).alias("near"))
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("double").alias("at"))
    reached = F.aggregate("near", start, lambda so_far, x: F.when(so_far["seen"] >= F.col("need"), so_far).otherwise(
        F.struct((so_far["seen"] + x["n"]).alias("seen"), x["other"].alias("at"))))
    return near.select(*own, reached["at"].alias("at"))


def knn_mutual_information(long: DataFrame, feature: str = "feature", value: str = "value", label: str = "label",
                           k: int = 3) -> DataFrame:
    """``(feature, mutual_information)`` in nats for every feature of ``long``; rows without a
    value or label do not count."""
    counts = long.select(F.col(feature).alias("feature"), F.col(value).cast("double").alias("value"),
                         F.col(label).alias("label")).where("value IS NOT NULL AND label IS NOT NULL") \
        .groupBy("feature", "label", "value").agg(F.count(F.lit(1)).alias("c"))
    others = F.least(F.lit(k), F.col("w_group") - 1)
    ranked = running_totals(counts, ["value"], ["feature", "label"], weight=F.col("c"), unique=True).where("w_group > 1") \
        .select("feature", "label", "value", "c", F.col("w_group").alias("nc"), F.col("d_before").alias("pos"),
                (others - F.col("c") + 1).alias("need")).persist(StorageLevel.MEMORY_AND_DISK)

    tied = ranked.where("need <= 0").select(
        "feature", "label", "value", "c", "nc", (F.col("c") - 1).alias("k"), F.lit(2).alias("above"), F.lit(0).alias("below"),
        F.col("value").alias("high"), F.col("value").alias("low"))
    d = F.abs(F.col("at") - F.col("value"))
    apart = _neighbours(ranked, k).select(
        "feature", "label", "value", "c", "nc", F.least(F.lit(k), F.col("nc") - 1).alias("k"), F.lit(0).alias("above"),
        F.lit(2).alias("below"), F.when(F.col("at") > F.col("value"), F.col("at")).otherwise(F.col("value") + d).alias("high"),
        F.when(F.col("at") < F.col("value"), F.col("at")).otherwise(F.col("value") - d).alias("low"))
    # Both ends of each value's range are sorted among the data, whose flag is 1: an end with a
    # smaller flag comes before equal values, one with a greater flag after them.
    ends = F.explode(F.array(F.struct(F.col("high").alias("at"), F.col("above").alias("flag"), F.lit(1).alias("sign")),
                             F.struct(F.col("low").alias("at"), F.col("below").alias("flag"), F.lit(-1).alias("sign"))))
    queries = tied.unionByName(apart).select("feature", "label", "value", "c", "nc", "k", ends.alias("end")).select(
        "feature", "label", "value", "c", "nc", "k", "end.*", F.lit(0).cast("bigint").alias("points"))
    data = ranked.groupBy("feature", F.col("value").alias("at")).agg(F.sum("c").alias("points")).withColumns(
        {"flag": F.lit(1), "sign": F.lit(0)})
    counted = running_totals(queries.unionByName(data, allowMissingColumns=True), ["at", "flag"], ["feature"],
                             weight=F.col("points"), unique=True)
    per_value = counted.where("sign <> 0").groupBy("feature", "label", "value", "c", "nc", "k").agg(
        F.sum(F.col("sign") * F.col("w_before")).alias("m"))
    mean = lambda x: F.sum(F.col("c") * digamma(F.col(x))) / F.sum("c")
    score = digamma(F.sum("c")) + mean("k") - mean("nc") - mean("m")
    # One row per feature: materialise it, then release what was persisted.
    rows = per_value.groupBy("feature").agg(F.greatest(score, F.lit(0.0)).alias("mutual_information")).collect()
    ranked.unpersist()
    return long.sparkSession.createDataFrame(rows, "feature string, mutual_information double")


def chi_square_scores(long: DataFrame, feature: str = "feature", value: str = "value",
                      label: str = "label", encode: bool = True) -> DataFrame:
    """``(feature, chi2, p_value)``: observed = per-class sum of the (optionally
    ordinal-encoded) feature, expected = class share times the feature total, with
    ``classes - 1`` degrees of freedom."""
    counts = long.select(F.col(feature).alias("feature"), F.col(value).alias("value"),
                         F.col(label).alias("label")) \
        .groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("n"))
    if encode:
        codes = dense_codes(counts.select("feature", "value"), "value", ["feature"], code_col="x")
        coded = counts.join(codes, on=["feature", "value"], how="left")
    else:
        coded = counts.withColumn("x", F.col("value").cast("double"))
    per_class = coded.groupBy("feature", "label").agg(
        F.sum(F.col("x").cast("double") * F.col("n")).alias("observed"), F.sum("n").alias("nc"))
    n_classes = long.select(label).where(F.col(label).isNotNull()).distinct().count()
    totals = per_class.groupBy("feature").agg(F.sum("observed").alias("total"), F.sum("nc").alias("n"))
    terms = per_class.join(totals, on="feature").withColumn(
        "expected", F.col("nc") / F.col("n") * F.col("total"))
    stat = terms.groupBy("feature").agg(
        F.first("total").alias("total"),
        F.sum(F.when(F.col("expected") > 0,
                     F.pow(F.col("observed") - F.col("expected"), F.lit(2.0)) / F.col("expected")))
        .alias("chi2"))
    stat = stat.withColumn("chi2", F.when(F.col("total") > 0, F.col("chi2")))
    # One row per feature: the p-values are finished on the driver (Spark SQL has no
    # incomplete gamma function).
    dof = float(n_classes - 1)
    rows = [(r["feature"], r["chi2"], chi2_sf_value(r["chi2"], dof))
            for r in stat.select("feature", "chi2").collect()]
    return long.sparkSession.createDataFrame(rows, "feature string, chi2 double, p_value double")
