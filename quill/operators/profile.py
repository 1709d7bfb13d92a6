"""Column profiles: summary records, descriptions and missing-value counts.

Each profile is a single ``agg`` over the input (one pass, partial aggregation on every
partition); the result has one row per described column, so it is reshaped on the
driver, never over data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.operators.ranking import running_totals

DESCRIBE_STATS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
DESCRIBE_SCHEMA = ("column_name string, count bigint, mean double, std double, min double, "
                   "q25 double, q50 double, q75 double, max double")


def summary_record(df: DataFrame, columns: list[str], count_name: str = "count_total") -> DataFrame:
    """``count_total`` plus ``mean_``, ``variance_`` (sample) and ``numNulls_`` of each column."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for c in columns:
        aggs += [F.avg(c).cast("double").alias(f"mean_{c}"),
                 F.var_samp(c).cast("double").alias(f"variance_{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}")]
    return df.agg(*aggs)


def exact_quantiles(long: DataFrame, group: str | list[str], value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``(n - 1) * q``, per group.

    No aggregation buffer holds a group's values: values are counted, the counts turned
    into rank ranges by the distributed running totals, and the two values around each
    target rank picked out with column predicates.  Group columns must not be NULL.
    Output: the group columns plus ``q0, q1, ...`` in the order of ``probs``.
    """
    groups = [group] if isinstance(group, str) else list(group)
    counts = long.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("c"))
    rt = running_totals(counts, [value], groups, weight=F.col("c"), unique=True)
    aggs = []
    for i, q in enumerate(probs):
        pos = (F.col("w_group") - F.lit(1)) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        start, end = F.col("w_before"), F.col("w_before") + F.col("w")
        aggs += [F.max(F.when((start <= lo) & (lo < end), F.col(value))).alias(f"_lo{i}"),
                 F.max(F.when((start <= hi) & (hi < end), F.col(value))).alias(f"_hi{i}"),
                 F.max(pos - lo).alias(f"_f{i}")]
    picked = rt.groupBy(*groups).agg(*aggs)
    return picked.select(*groups, *[
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
        for i in range(len(probs))])


def describe(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max for each column, one row per
    column.  Exact quartiles interpolate linearly at position (n - 1) * q; the approximate
    form returns observed values within ``1 / accuracy`` of the requested rank share.
    """
    spark = df.sparkSession
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
        if not exact:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__qs"))
    moments = df.agg(*aggs).first().asDict()
    if exact:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("r")).select("r.*")
        quartiles = {r["column_name"]: (r["q0"], r["q1"], r["q2"])
                     for r in exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75]).collect()}
    else:
        quartiles = {c: moments[f"{c}__qs"] for c in columns}
    out = [(c, moments[f"{c}__count"], moments[f"{c}__mean"], moments[f"{c}__std"],
            moments[f"{c}__min"], *(quartiles.get(c) or (None, None, None)), moments[f"{c}__max"]) for c in columns]
    return spark.createDataFrame(out, DESCRIBE_SCHEMA)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: table rows, missing values (NULL, plus NaN in floating columns) and share."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"{f.name}__missing"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col("__rows").alias("n_rows"),
                        F.col(f"{f.name}__missing").alias("n_missing"))
               for f in df.schema.fields]
    long = one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return long.withColumn("missing_share",
                           F.when(F.col("n_rows") > 0, F.col("n_missing") / F.col("n_rows")))


def case_counts(df: DataFrame, cases: dict[str, list[tuple[str, Column]]]) -> DataFrame:
    """Count rows per listed ``(column_name, case_name)``; every listed case appears, with 0
    when no row falls into it.  Cases are checked in order; the first match wins."""
    aggs = []
    structs = []
    for col_name, conds in cases.items():
        case_expr = None
        for case_name, cond in conds:
            case_expr = (F.when(cond, F.lit(case_name)) if case_expr is None
                         else case_expr.when(cond, F.lit(case_name)))
        for i, (case_name, _) in enumerate(conds):
            alias = f"{col_name}__{i}"
            aggs.append(F.count_if(case_expr == F.lit(case_name)).alias(alias))
            structs.append(F.struct(F.lit(col_name).alias("column_name"),
                                    F.lit(case_name).alias("case_name"),
                                    F.col(alias).alias("row_count")))
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def round_half_even(c: Column, places: int = 2) -> Column:
    """Half-to-even rounding of the binary value, as NumPy's ``round`` does."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
