"""What a minimum score would cost and save, and how far newer snapshots have drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators.ranking import running_totals
from quill.plans.credit.credit import clean, first_test_day
from quill.session import checkpoint_dir
from quill.sources.tables import missing_as_null, nan_to_null, read_credit, read_snapshot_dates

ATTRIBUTES = ["vantage3_score", "annual_income", "all0000", "trades_open", "revolving_util", "inquiries_6m",
              "months_since_delinq", "debt_to_income", "loan_amount", "term_months", "apr"]


def cutoff_table(credit: DataFrame) -> DataFrame:
    """For every distinct score at application as a cutoff: approvals, defaults among them, and what
    rejecting the rest prevents.  Unknown losses count as the defaulters' mean."""
    rows = nan_to_null(credit).where(
        (F.col("snapshot_type") == "origination") & F.col("vantage3_score").isNotNull() & F.col("bad").isin(0.0, 1.0))
    bad = F.col("bad") == 1.0
    scores = rows.groupBy(F.col("vantage3_score").alias("cutoff")).agg(
        F.count("*").alias("n"), F.count_if(bad).alias("bad"),
        F.count_if(bad & F.col("bad_balance").isNull()).alias("unknown"),
        F.coalesce(F.sum(F.when(bad, F.col("bad_balance"))), F.lit(0.0)).alias("loss"))
    t = running_totals(scores, ["cutoff"], unique=True, weight=F.col("n"), extra_sums=["bad", "unknown", "loss"])
    approved = F.col("w_group") - F.col("w_before")
    mean_loss = F.coalesce(F.try_divide("loss_group", F.col("bad_group") - F.col("unknown_group")), F.lit(0.0))
    return t.select(
        "cutoff", (approved / F.col("w_group")).alias("approval_rate"),
        ((F.col("bad_group") - F.col("bad_before")) / approved).alias("approved_default_rate"),
        (F.col("w_before") - F.col("bad_before")).alias("n_good_rejected"),
        (F.col("loss_before") + F.col("unknown_before") * mean_loss).alias("loss_prevented"))


def loss_prevented_by_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Approval rate, default rate and loss prevented for every possible minimum credit score."""
    return cutoff_table(read_credit(spark, root))


def drift(rows: DataFrame, period: str, attributes: list[str]) -> DataFrame:
    """Missing shares and the greatest distance between distribution functions, for each attribute and
    period; rows whose period is NULL are the base.

    Values are counted first.  Between two neighbouring values of a period its distribution function is
    flat and the base's rises, so the greatest distance lies at a value of the period or just below it.
    """
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("value"))
                       for a in attributes])
    counts = (rows.select(F.col(period).alias("period"), F.explode(values).alias("v")).select("period", "v.*")
              .groupBy("attribute", "period", "value").agg(F.count("*").alias("n")).checkpoint())
    totals = counts.groupBy("attribute", "period").agg(
        F.sum("n").alias("n_rows"), (F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
                                     / F.sum("n")).alias("missing_share"))
    base = totals.where("period is null").select("attribute", F.col("missing_share").alias("base_missing_share"))

    # Every value has its place in the base's distribution, whether or not it occurs there.
    in_base = counts.withColumn("n", F.when(F.col("period").isNull(), F.col("n")).otherwise(0))
    below_base = running_totals(in_base, ["value"], ["attribute"], weight=F.col("n")).where("w_group > 0").select(
        "attribute", "value", (F.col("w_before") / F.col("w_group")).alias("base_below"),
        ((F.col("w_before") + F.col("w")) / F.col("w_group")).alias("base_upto"))
    own = running_totals(counts.where("period is not null"), ["value"], ["attribute", "period"], weight=F.col("n"))
    apart = own.join(below_base, ["attribute", "value"]).groupBy("attribute", "period").agg(F.max(F.greatest(
        F.abs(F.col("w_before") / F.col("w_group") - F.col("base_below")),
        F.abs((F.col("w_before") + F.col("w")) / F.col("w_group") - F.col("base_upto")))).alias("distance"))
    return (totals.where("period is not null").join(base, "attribute", "left")
            .join(apart, ["attribute", "period"], "left"))


def credit_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each attribute of the newest snapshots has moved from those before, quarter by quarter.
    The base are the snapshots older than the newest fifth, which the default model is fitted to."""
    checkpoint_dir(spark)
    credit, dates = read_credit(spark, root), read_snapshot_dates(spark, root).where("snapshot_date is not null")
    start = first_test_day(clean(credit).select("snapshot_id").join(dates, "snapshot_id"), 0.2)
    if start is None:  # nothing is dated, so nothing is new
        dates = dates.limit(0)
    rows = nan_to_null(credit).join(dates, "snapshot_id").withColumn("quarter", F.when(
        F.col("snapshot_date") >= F.lit(start), F.trunc("snapshot_date", "quarter")))
    return drift(rows, "quarter", ATTRIBUTES).select(
        "attribute", F.col("period").alias("quarter"), "n_rows", "missing_share", "base_missing_share", "distance")
