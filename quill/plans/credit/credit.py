"""Credit-book jobs: validated ingest, the shared cleaning of the credit models,
indicator encodings, default rates, column profiles, rankings, splits and score ROC.

Statistics that parameterise a transformation (fill values, indicator levels) are
bounded one-row or one-row-per-level aggregates.  Everything that needs a global order
(income rank, ordinal codes, folds, ROC) goes through the range-bucketed running totals
of ``quill.operators.ranking`` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.functions.credit import income_bracket, is_assessed
from quill.operators import encode, metrics, split
from quill.operators.profile import describe as describe_columns
from quill.operators.profile import null_profile
from quill.operators.ranking import dense_codes, running_totals
from quill.session import case_sensitive
from quill.sources.sinks import write_table
from quill.sources.tables import CREDIT_SCHEMA, missing_as_null, nan_to_null, read_credit

CATEGORICAL = ["acquisition_type", "snapshot_type", "channel"]
ALL_CATEGORICAL = ["acquisition_type", "snapshot_type", "channel", "employment_length", "home_ownership"]
KEYS = ["snapshot_id", "account_id"]
NUMERIC = [f.name for f in CREDIT_SCHEMA.fields
           if f.dataType.typeName() in ("double", "long") and f.name not in KEYS]
CLEAN_COLUMNS = ["snapshot_id", "account_id", "acquisition_type", "snapshot_type", "channel",
                 "state_code", "vantage3_score", "annual_income", "bad", "bad_balance"]
VALID_LABELS = [0.0, 1.0, -1.0]


# ---------------------------------------------------------------------------------
# ingest and cleaning
# ---------------------------------------------------------------------------------

def ingest(credit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): NaN unified as NULL; labels must be NULL, 0, 1 or -1."""
    unified = nan_to_null(credit)
    ok = F.col("bad").isNull() | F.col("bad").isin(*VALID_LABELS)
    return unified.where(ok), unified.where(~ok)


def credit_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Schema-checked snapshot table with NaN as NULL and validated labels."""
    accepted, rejected = ingest(read_credit(spark, root))
    if output:
        write_table(rejected, f"{output}/credit_quarantine")
        return write_table(accepted, f"{output}/credit_snapshots")
    return accepted


def cleaning_values(credit: DataFrame) -> dict:
    """Fill values of the shared cleaning, from one aggregation pass over all rows.

    The defaulters' mean balance is taken over rows whose label *after* the median fill
    is 1, so it combines labelled defaulters with unlabelled rows when the median is 1.
    """
    bad = missing_as_null(F.col("bad"))
    balance = missing_as_null(F.col("bad_balance"))
    row = credit.agg(
        F.median(bad).alias("median_bad"),
        F.sum(F.when(bad == 1.0, balance)).alias("s1"), F.count(F.when(bad == 1.0, balance)).alias("n1"),
        F.sum(F.when(bad.isNull(), balance)).alias("s0"), F.count(F.when(bad.isNull(), balance)).alias("n0"),
        F.avg(missing_as_null(F.col("vantage3_score"))).alias("mean_score"),
    ).first()
    median_bad = row["median_bad"]
    s, n = (row["s1"] or 0.0), row["n1"]
    if median_bad == 1.0:
        s, n = s + (row["s0"] or 0.0), n + row["n0"]
    return {"bad": median_bad, "bad_balance": (s / n) if n else None, "vantage3_score": row["mean_score"]}


def clean(credit: DataFrame) -> DataFrame:
    """Median-fill ``bad``, fill every missing ``bad_balance`` with the defaulters' mean,
    mean-fill the score, then drop unassessable (-1) rows.  All columns are kept."""
    v = cleaning_values(credit)
    filled = credit.withColumns({
        c: F.coalesce(missing_as_null(F.col(c)), F.lit(v[c]).cast("double"))
        for c in ("bad", "bad_balance", "vantage3_score")})
    return filled.where(~F.col("bad").eqNullSafe(F.lit(-1.0)))


def credit_clean(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The cleaned snapshots shared by the credit models."""
    result = clean(read_credit(spark, root)).select(*CLEAN_COLUMNS)
    if output:
        result = write_table(result, f"{output}/credit_clean")
    return result


def class_weights_table(labels: DataFrame, label: str = "bad") -> DataFrame:
    """Balanced weights n / (k * n_c) per distinct label value."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per label value: the window spans a handful of rows.
    everything = Window.partitionBy(F.lit(0))
    return counts.withColumn(
        "weight", F.sum("n_rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n_rows")))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the cleaned default label."""
    return class_weights_table(clean(read_credit(spark, root))).select(
        F.col("bad").cast("double"), "n_rows", F.col("weight").cast("double"))


# ---------------------------------------------------------------------------------
# encodings
# ---------------------------------------------------------------------------------

def one_hot_levels(cleaned: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    counts = encode.level_counts(cleaned, columns)
    return counts.select("column_name", "level",
                         F.concat_ws("_", "column_name", "level").alias("feature_name"), "n_rows")


def fitted_indicators(cleaned: DataFrame, columns: list[str] = CATEGORICAL,
                      keep_null: bool = False) -> list[tuple[str, str | None]]:
    return encode.fit_levels(cleaned, columns, keep_null=keep_null)


def credit_one_hot_features(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Indicator levels of the three categorical attributes, fitted on cleaned rows.

    With ``output``, the encoded table is written too.  Levels may differ only in letter case
    (``branch``, ``BRANCH``), so read that table with ``spark.sql.caseSensitive`` on.
    """
    cleaned = clean(read_credit(spark, root))
    levels = one_hot_levels(cleaned)
    if output:
        fitted = fitted_indicators(cleaned)
        names = [encode.feature_name(c, lv) for c, lv in fitted]
        with case_sensitive(spark):
            encoded = encode.indicator_columns(cleaned.select("snapshot_id", *CATEGORICAL), fitted, names)
            write_table(encoded.select("snapshot_id", *[F.col(f"`{n}`") for n in names]),
                        f"{output}/credit_one_hot")
        levels = write_table(levels, f"{output}/credit_one_hot_levels")
    return levels


def label_encoding_state(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal code of each distinct state code in code-point order."""
    return dense_codes(read_credit(spark, root).select("state_code"), "state_code")


# ---------------------------------------------------------------------------------
# rates and profiles
# ---------------------------------------------------------------------------------

def _rate_aggs() -> list:
    bad = F.col("bad")
    return [F.count(F.lit(1)).alias("n_snapshots"),
            F.count_if(is_assessed(bad)).alias("n_assessed"),
            F.count_if(bad == F.lit(1.0)).alias("n_bad")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("default_rate",
                         F.when(F.col("n_assessed") > 0, F.col("n_bad") / F.col("n_assessed")))


def default_rate_by_income_bracket(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per income bracket, labels as stored."""
    credit = read_credit(spark, root)
    g = credit.groupBy(income_bracket(F.col("annual_income")).alias("income_bracket")).agg(*_rate_aggs())
    return _with_rate(g)


def default_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per state code as recorded (NULL its own row)."""
    return _with_rate(read_credit(spark, root).groupBy("state_code").agg(*_rate_aggs()))


def default_rate_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Default rate for every level of each categorical attribute (NULL its own level)."""
    credit = read_credit(spark, root)
    levels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                       for c in ALL_CATEGORICAL])
    long = credit.select(F.explode(levels).alias("l"), "bad").select("l.*", "bad")
    return _with_rate(long.groupBy("column_name", "level").agg(*_rate_aggs()))


def credit_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each numeric attribute."""
    return describe_columns(nan_to_null(read_credit(spark, root)), NUMERIC)


def credit_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per credit column (NULL, plus NaN in floating columns)."""
    return null_profile(read_credit(spark, root))


def income_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Competition rank of cleaned snapshots by annual income, highest first."""
    cleaned = clean(read_credit(spark, root)).select("snapshot_id", "annual_income")
    ranks = running_totals(cleaned, ["annual_income"]).select(
        "annual_income", (F.col("w_after") + F.lit(1)).cast("bigint").alias("income_rank"))
    return cleaned.join(ranks, "annual_income", "left").select(
        "snapshot_id", "annual_income", "income_rank")


SCORE_ACCURACY = 10_000


def score_deciles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score deciles (observed values within 1/10000 of the rank share)."""
    score = missing_as_null(F.col("vantage3_score"))
    qs = read_credit(spark, root).agg(
        F.percentile_approx(score, [i / 10 for i in range(1, 10)], SCORE_ACCURACY).alias("q"))
    return qs.select(F.posexplode("q").alias("pos", "score")).select(
        (F.col("pos") + F.lit(1)).cast("int").alias("decile"), F.col("score").cast("double"))


def default_rate_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per score band, the bands cut at the approximate score deciles
    (band 1 up to the first decile, band 10 above the ninth); missing scores form a NULL band."""
    credit = read_credit(spark, root)
    score = missing_as_null(F.col("vantage3_score"))
    cuts = credit.agg(F.percentile_approx(score, [i / 10 for i in range(1, 10)], SCORE_ACCURACY)).first()[0] or []
    band = F.lit(1)
    for c in cuts:
        band = band + (score > F.lit(float(c))).cast("int")
    band = F.when(score.isNotNull(), band)
    g = credit.groupBy(band.alias("score_band")).agg(
        F.min(score).alias("min_score"), F.max(score).alias("max_score"), *_rate_aggs())
    return _with_rate(g)


def account_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose stated income or home ownership differs between their snapshots
    (both should repeat across an account's snapshots); missing values count as a value."""
    credit = read_credit(spark, root)
    income = F.coalesce(missing_as_null(F.col("annual_income")).cast("string"), F.lit("<missing>"))
    home = F.coalesce(F.col("home_ownership"), F.lit("<missing>"))
    per_account = credit.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_distinct(income).alias("n_incomes"),
        F.count_distinct(home).alias("n_home_ownership"))
    return per_account.where((F.col("n_incomes") > 1) | (F.col("n_home_ownership") > 1))


# ---------------------------------------------------------------------------------
# splits, folds and label bins
# ---------------------------------------------------------------------------------

def split_assignment(cleaned: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return split.exact_split(cleaned, "snapshot_id", test_share, seed)


def first_test_day(dated: DataFrame, share: float):
    """The latest day such that at least ``share`` of all rows are dated that day or later."""
    days = dated.groupBy("snapshot_date").count().collect()  # one row for each day of the calendar
    least, later = share * sum(r["count"] for r in days), 0
    for day, n in sorted(map(tuple, days), reverse=True):
        later += n
        if later >= least:
            return day
    return None


def credit_split_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 80/20 assignment with exactly ceil(0.2 n) test rows."""
    cleaned = clean(read_credit(spark, root)).select("snapshot_id")
    return split_assignment(cleaned).select("snapshot_id", "split")


def all_feature_rows(credit: DataFrame) -> DataFrame:
    """Rows of the all-features model: ``all0000`` and ``bad`` present, ``bad`` not -1."""
    unified = nan_to_null(credit)
    return unified.where(F.col("all0000").isNotNull() & F.col("bad").isNotNull()
                         & (F.col("bad") != F.lit(-1.0)))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Three folds stratified by the default label, in snapshot order within class."""
    rows = all_feature_rows(read_credit(spark, root)).select("snapshot_id", "bad")
    return split.stratified_folds(rows, "snapshot_id", "bad", 3).select("snapshot_id", "bad", "fold")


def histogram_edges(df: DataFrame, col: str, n_bins: int = 10) -> list[float]:
    """``n_bins + 1`` equal-width edges from min to max (widened by 0.5 when constant)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return []
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / n_bins
    return [lo + i * step for i in range(n_bins)] + [hi]


def digitize(c, edges: list[float]):
    """One-based bin: the number of edges at or below the value."""
    expr = F.lit(0)
    for e in edges:
        expr = expr + (c >= F.lit(e)).cast("int")
    return expr


def label_bins(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width histogram bins of the default label and the bin sizes."""
    rows = all_feature_rows(read_credit(spark, root))
    edges = histogram_edges(rows, "bad")
    counts = rows.groupBy(digitize(F.col("bad"), edges).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(i, float(edges[i - 1])) for i in range(1, len(edges) + 1)],
                                 "bin int, lower_edge double")
    return grid.join(counts, on="bin", how="left").select(
        "bin", "lower_edge", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows"))


# ---------------------------------------------------------------------------------
# score ROC
# ---------------------------------------------------------------------------------

def score_rows(credit: DataFrame) -> DataFrame:
    score = missing_as_null(F.col("vantage3_score"))
    bad = missing_as_null(F.col("bad"))
    return credit.where(score.isNotNull() & bad.isin(0.0, 1.0)).select(
        (-score).alias("risk"), bad.alias("bad"))


def vantage_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of the negated bureau score against default."""
    return metrics.roc_auc(score_rows(read_credit(spark, root)), "bad", "risk")


def vantage_score_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the negated score, collinear interior points dropped."""
    return metrics.roc_curve(score_rows(read_credit(spark, root)), "bad", "risk")

