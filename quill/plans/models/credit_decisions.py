"""Uses of the credit models: reasons for each predicted default probability, and the loss to expect
from snapshots whose outcome is not known yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.plans.credit.credit import CATEGORICAL
from quill.plans.models.credit_models import (KEY, LABEL, FeatureTable, default_features, default_probability_fit,
                                              fit_logistic, fit_loss, persisted, with_probability)
from quill.sources.tables import nan_to_null, read_credit


def default_explanations(spark: SparkSession, root: str) -> DataFrame:
    """What each attribute adds to a snapshot's log-odds of default, compared with the average training
    row, largest first.  An attribute's indicators count together."""
    table, rows, model = default_probability_fit(spark, root)
    means = rows.where(F.col("split") == "train").agg(*[F.avg(c).alias(c) for c in table.columns]).first()
    parts: dict[str, list] = {name: [F.lit(0.0)] for name in ["vantage3_score", "annual_income", *CATEGORICAL]}
    for name, column, weight in zip(table.names, table.columns, model.coefficients.toArray().tolist(), strict=True):
        attribute = next((c for c in CATEGORICAL if name.startswith(f"{c}_")), name)
        parts[attribute].append((F.col(column) - F.lit(means[column])) * F.lit(weight))
    # Sorted by falling contribution, then by name.
    ranked = F.array_sort(F.array(*[F.struct((-sum(terms[1:], terms[0])).alias("less"), F.lit(name).alias("attribute"))
                                    for name, terms in parts.items()]))
    return rows.select(KEY, F.posexplode(ranked).alias("place", "part")).select(
        KEY, "part.attribute", (F.col("place") + 1).alias("rank"), (-F.col("part.less")).alias("contribution"))


def expected_losses(credit: DataFrame) -> DataFrame | None:
    """Default probability, loss at default and their product for every row without an outcome, learned
    from all rows with one; None if those lack either outcome."""
    rows = nan_to_null(credit)
    known, open_rows = rows.where(F.col(LABEL).isin(0.0, 1.0)), rows.where(F.coalesce(LABEL, F.lit(-1.0)) == -1.0)
    found = known.agg(F.avg("vantage3_score").alias("score"), F.count_if(F.col(LABEL) == 1).alias("bad"),
                      F.count("*").alias("n"), F.avg(F.when(F.col(LABEL) == 1, F.col("bad_balance"))).alias("loss")).first()
    if found["bad"] in (0, found["n"]):
        return None
    fill = {"vantage3_score": found["score"] or 0.0, "bad_balance": found["loss"] or 0.0}
    known, open_rows = known.fillna(fill), open_rows.withColumn(LABEL, F.lit(1.0)).fillna(fill)

    learned = default_features(known, with_balance=True, with_label=True)
    with persisted(_without_label(learned).assembled()) as train:
        default = fit_logistic(train)
    with persisted(learned.assembled()) as train:
        loss = fit_loss(train)
    table = default_features(open_rows, with_label=True, fitted_on=known)
    chance = with_probability(default.transform(_without_label(table).assembled())).select(*table.df.columns, "p")
    return loss.transform(table.assembled(chance)).select(
        KEY, F.col("p").alias("probability"), F.col("prediction").alias("loss_at_default"),
        (F.col("p") * F.col("prediction")).alias("expected_loss"))


def _without_label(table: FeatureTable) -> FeatureTable:
    features = [(n, c) for n, c in zip(table.names, table.columns, strict=True) if n != LABEL]
    return FeatureTable(table.df, [n for n, _ in features], [c for _, c in features])


def open_account_losses(spark: SparkSession, root: str) -> DataFrame:
    """The loss to expect from every snapshot whose outcome is missing or not assessable."""
    found = expected_losses(read_credit(spark, root))
    if found is None:
        return spark.createDataFrame([], f"{KEY} bigint, probability double, loss_at_default double, expected_loss double")
    return found
