"""Global order statistics without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task.  The
helpers here keep the work distributed:

1. rows are assigned to value-range buckets, as many as the session has shuffle partitions,
   whose boundaries come from approximate quantiles of the (distinct) ordering values -- the
   same idea as ``repartitionByRange``;
2. per-bucket totals (one row per group and bucket) are turned into running offsets with a
   window over that small table;
3. a window partitioned by ``(group, bucket)`` finishes the running totals inside each
   bucket, and the offset is added back.

The bucket a row lands in is a pure function of its ordering value, so results are the
same however the input is partitioned and if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
# Relative accuracy (one over it) of the quantiles that bound the buckets, and texts sampled for each.
QUANTILE_ACCURACY = 20_000
SAMPLES_PER_BUCKET = 20


def bucket_of(value: Column, boundaries: list) -> Column:
    """Bucket index = number of boundaries strictly below ``value``, as a balanced tree
    of comparisons (log2(B) deep, fully code-generated)."""
    def build(lo: int, hi: int) -> Column:
        # Boundaries[lo:hi] undecided; the answer lies in [lo, hi].
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > F.lit(boundaries[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))
    if not boundaries:
        return F.lit(0)
    return build(0, len(boundaries))


def range_boundaries(df: DataFrame, col: str) -> list:
    """Sorted boundaries that deal the values of ``col`` evenly to one bucket for each shuffle
    partition.  Numbers and times are cut at approximate quantiles; texts, which have none in
    Spark, at those of a sample.  Only the boundaries or the sample reach the driver."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if isinstance(df.schema[col].dataType, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        shares = [i / buckets for i in range(1, buckets)]
        cuts = df.agg(F.percentile_approx(col, shares, QUANTILE_ACCURACY)).first()[0] if shares else []
    else:
        share = min(1.0, buckets * SAMPLES_PER_BUCKET / max(1, df.count()))
        sample = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).sample(fraction=share, seed=17).collect())
        cuts = [sample[i * len(sample) // buckets] for i in range(1, buckets)] if sample else []
    return sorted(set(cuts or []))


def running_totals(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                   weight: Column | None = None, unique: bool = False,
                   extra_sums: list[str] | None = None) -> DataFrame:
    """For each distinct ``(group, order values)``: its weight and the weights of the
    same group's rows strictly before and strictly after it in ascending order.

    Output columns: group columns, order columns, ``w`` (weight of this value),
    ``w_before``, ``w_after``, ``d_before`` (distinct values before), ``d_after`` and
    ``w_group`` / ``d_group`` (group totals).  Rows with a NULL first ordering column are
    dropped; callers decide how NULL ranks.

    With ``unique=True`` the ordering values are known to be unique within the group, so
    the input is not aggregated and all of its columns are carried through (``w`` = 1
    unless ``weight`` is given).  ``extra_sums`` names further numeric columns of such an
    input whose sums strictly before each row are returned as ``<name>_before`` and whose
    group totals are returned as ``<name>_group``.
    """
    group_cols = list(group_cols or [])
    extra = list(extra_sums or [])
    first = order_cols[0]
    base = df.where(F.col(first).isNotNull())
    if unique:
        agg = base.withColumn("w", F.lit(1).cast("bigint") if weight is None else weight)
    else:
        w = F.count(F.lit(1)) if weight is None else F.sum(weight)
        agg = base.groupBy(*group_cols, *order_cols).agg(
            w.alias("w"), *[F.sum(c).alias(c) for c in extra])
    sums = ["w", *extra]

    agg = agg.withColumn(BUCKET, bucket_of(F.col(first), range_boundaries(agg, first)))

    totals = agg.groupBy(*group_cols, BUCKET).agg(
        F.count(F.lit(1)).alias("_bd"), *[F.sum(c).alias(f"_b_{c}") for c in sums])
    grp = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    ordered = grp.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, BUCKET,
        F.coalesce(F.sum("_bd").over(ordered), F.lit(0)).alias("_off_d"),
        F.sum("_bd").over(grp).alias("d_group"),
        *[F.coalesce(F.sum(f"_b_{c}").over(ordered), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_b_{c}").over(grp).alias(f"{c}_group") for c in sums],
    )
    # ``offsets`` has at most (#groups x #buckets) rows; adaptive execution broadcasts it.
    joined = agg.join(offsets, on=[*group_cols, BUCKET], how="inner")
    within = Window.partitionBy(*group_cols, BUCKET).orderBy(*order_cols)
    prior = within.rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumn("d_before", F.col("_off_d") + F.row_number().over(within) - F.lit(1))
    for c in sums:
        out = out.withColumn(
            f"{c}_before", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(prior), F.lit(0)))
    out = (out
           .withColumn("w_after", F.col("w_group") - F.col("w_before") - F.col("w"))
           .withColumn("d_after", F.col("d_group") - F.col("d_before") - F.lit(1)))
    helper = [BUCKET, "_off_d", *[f"_off_{c}" for c in sums]]
    return out.drop(*helper)


def dense_codes(df: DataFrame, col: str, group_cols: list[str] | None = None,
                code_col: str = "code") -> DataFrame:
    """Zero-based rank of each distinct non-NULL value among the sorted distinct values."""
    group_cols = list(group_cols or [])
    rt = running_totals(df, [col], group_cols)
    return rt.select(*group_cols, col, F.col("d_before").cast("int").alias(code_col))


def running_max_before(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """For each distinct ``order_col`` value: the maximum of ``value_col`` over rows with a
    strictly smaller ordering value (NULL when there is none).

    Same scheme as ``running_totals``: per-value maxima, range buckets, a prefix maximum over the (small) bucket table and a window inside buckets.
    """
    per_value = df.where(F.col(order_col).isNotNull()).groupBy(order_col).agg(
        F.max(value_col).alias("_vmax"))
    keyed = per_value.withColumn(BUCKET, bucket_of(F.col(order_col), range_boundaries(per_value, order_col)))
    buckets = keyed.groupBy(BUCKET).agg(F.max("_vmax").alias("_bmax"))
    prior_buckets = Window.partitionBy(F.lit(0)).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(BUCKET, F.max("_bmax").over(prior_buckets).alias("_off"))
    within = Window.partitionBy(BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = keyed.join(offsets, on=BUCKET).withColumn("_in", F.max("_vmax").over(within))
    best = F.greatest(F.col("_off"), F.col("_in"))
    return out.select(order_col, best.alias("max_before"))
