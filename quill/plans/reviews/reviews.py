"""Review jobs: validated ingest, current state per (reviewer, product), exact
de-duplication, reviewer profiles and their descriptions, and delivery monitoring.

Every aggregation here is keyed so that partial (map-side) aggregation collapses the
hot keys before the shuffle: the hot product and the five hot reviewers never become
a single oversized task.  "Latest row wins" is a ``max`` over an ordering struct rather
than a window, for the same reason -- it is an ordinary, partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions import reviews as rv
from quill.operators.profile import describe, round_half_even
from quill.operators.latest import REVIEW_COLUMNS, latest_state
from quill.operators.ranking import running_max_before
from quill.sources.deliveries import current_reviews, merge_delivery, next_delivery
from quill.sources.sinks import write_nested_json, write_table
from quill.sources.tables import read_reviews

PROFILE_COLUMNS = ["number_products_rated", "avg_ratings", "reviewing_since", "helpful_votes", "total_votes"]
LATE_AFTER_SECONDS = 30 * 86400
LATE_AFTER_DAYS = 30


# ---------------------------------------------------------------------------------
# ingest and quarantine
# ---------------------------------------------------------------------------------

def with_validation(reviews: DataFrame) -> DataFrame:
    """Add parsed votes, review year and the first validation rule each row breaks."""
    h = rv.helpful_votes(F.col("helpful"))
    t = rv.total_votes(F.col("helpful"))
    year = rv.review_year(F.col("reviewTime"))
    r = rv.rating(F.col("overall"))
    parsed = reviews.withColumns({"_hv": h, "_tv": t, "_year": year, "_rating": r})
    votes_bad = F.col("_hv").isNull() | F.col("_tv").isNull()
    reason = (F.when(votes_bad, F.lit("bad_helpful"))
              .when(F.col("_hv") > F.col("_tv"), F.lit("helpful_over_total"))
              .when(F.col("_year").isNull(), F.lit("bad_review_time"))
              .when(F.col("_rating").isNotNull() & ~F.col("_rating").isin(1.0, 2.0, 3.0, 4.0, 5.0),
                    F.lit("bad_rating")))
    return parsed.withColumn("reason", reason)


def accepted_reviews(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(
        "reviewerID", "asin", "reviewerName",
        F.col("_hv").alias("helpful_votes"), F.col("_tv").alias("total_votes"),
        "reviewText", F.col("_rating").alias("overall"), "summary",
        rv.epoch_day(F.col("unixReviewTime")).alias("review_date"),
        F.col("_year").alias("review_year"), "loaded_at")


def rejected_reviews(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*REVIEW_COLUMNS, "reason")


def review_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed, validated review rows; rejected rows go to a quarantine table."""
    validated = with_validation(read_reviews(spark, root))
    if output:
        # Validate once, then split the persisted result into the two tables.
        staged = write_table(validated, f"{output}/_review_validation")
        write_table(rejected_reviews(staged), f"{output}/review_quarantine")
        return write_table(accepted_reviews(staged), f"{output}/reviews")
    return accepted_reviews(validated)


def review_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The review rows ingest rejects, with the first rule each breaks."""
    result = rejected_reviews(with_validation(read_reviews(spark, root)))
    return write_table(result, f"{output}/review_quarantine") if output else result


# ---------------------------------------------------------------------------------
# current state and exact copies
# ---------------------------------------------------------------------------------

def review_latest_state(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Current row per reviewer and product, latest delivery winning.

    With ``output``, the rows are merged into the review table kept there: a stored row
    is replaced only when the new row wins, and rows of other keys are kept.
    """
    reviews = read_reviews(spark, root)
    if not output:
        return latest_state(reviews)
    table = f"{output}/review_latest_state"
    merge_delivery(reviews, table, next_delivery(spark, table))
    return current_reviews(spark, table)


def resent_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews delivered more than once in different versions: per (reviewerID, asin),
    the distinct versions, first and last delivery, and whether rating or text changed."""
    reviews = read_reviews(spark, root)
    # A missing rating is a version of its own; texts are compared by hash, so that only
    # short rows are shuffled for the second aggregation.
    distinct = reviews.select(*REVIEW_COLUMNS).distinct().select(
        "reviewerID", "asin", "loaded_at", F.coalesce(rv.rating(F.col("overall")), F.lit(-1.0)).alias("rating"),
        F.sha2(F.coalesce(F.col("reviewText"), F.lit("")), 256).alias("text"))
    per_key = distinct.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        (F.min("rating") != F.max("rating")).alias("rating_changed"),
        (F.min("text") != F.max("text")).alias("text_changed"))
    return per_key.where(F.col("n_versions") > 1)


def review_exact_dedup(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct review rows (all ten columns compared exactly) with their copy counts."""
    result = (read_reviews(spark, root).groupBy(*REVIEW_COLUMNS)
              .agg(F.count(F.lit(1)).alias("n_copies")))
    if output:
        result = write_table(result, f"{output}/review_exact_dedup")
    return result


# ---------------------------------------------------------------------------------
# reviewer profiles
# ---------------------------------------------------------------------------------

def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows, mean rating, first review year, helpful and total votes."""
    votes = rv.votes_parse(F.col("helpful"))
    return reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("number_products_rated"),
        F.avg(rv.rating(F.col("overall"))).alias("avg_ratings"),
        F.min(rv.review_year(F.col("reviewTime"))).alias("reviewing_since"),
        F.coalesce(F.sum(votes.getField("helpful")), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum(votes.getField("total")), F.lit(0)).cast("bigint").alias("total_votes"))


def reviewer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: number of reviews, mean rating, first year and vote totals."""
    return reviewer_profiles(read_reviews(spark, root))


def _describe_long(profiles: DataFrame, exact: bool) -> DataFrame:
    wide = describe(profiles, PROFILE_COLUMNS, exact=exact)
    stats = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
             ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max")]
    structs = F.array(*[F.struct(F.lit(label).alias("statistic"), F.col(src).cast("double").alias("value"))
                        for src, label in stats])
    return wide.select("column_name", F.explode(structs).alias("s")).select(
        "column_name", "s.statistic", "s.value")


def reviewer_profile_describe(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Eight statistics of each profile column, rounded half-to-even to two decimals;
    written as one JSON object ``{column: {statistic: value}}`` when ``output`` is set."""
    long = _describe_long(reviewer_profiles(read_reviews(spark, root)), exact=True)
    result = long.withColumn("value", round_half_even(F.col("value"), 2))
    if output:
        result = write_table(result, f"{output}/reviewer_profile_describe")
        write_nested_json(result, f"{output}/reviewer_profile_describe_json",
                          "column_name", "statistic", "value")
    return result


def reviewer_describe_approx(spark: SparkSession, root: str) -> DataFrame:
    """The profile description with approximate quartiles (observed values within 1/10000
    of the requested rank share), unrounded: one cheap pass for very large tables."""
    return _describe_long(reviewer_profiles(read_reviews(spark, root)), exact=False)


# ---------------------------------------------------------------------------------
# distributions and delivery monitoring
# ---------------------------------------------------------------------------------

def reviews_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Review volume, rating and votes per review year (NULL year its own row)."""
    reviews = read_reviews(spark, root)
    votes = rv.votes_parse(F.col("helpful"))
    r = rv.rating(F.col("overall"))
    return reviews.groupBy(rv.review_year(F.col("reviewTime")).alias("review_year")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count(r).alias("n_rated"),
        F.avg(r).alias("mean_rating"),
        F.coalesce(F.sum(votes.getField("helpful")), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum(votes.getField("total")), F.lit(0)).cast("bigint").alias("total_votes"))


def helpfulness_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """How helpful readers find reviews of each star rating."""
    reviews = read_reviews(spark, root)
    votes = rv.votes_parse(F.col("helpful"))
    agg = reviews.groupBy(rv.rating(F.col("overall")).alias("overall")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(votes.getField("total") > F.lit(0)).alias("n_voted"),
        F.coalesce(F.sum(votes.getField("helpful")), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum(votes.getField("total")), F.lit(0)).cast("bigint").alias("total_votes"))
    return agg.withColumn("helpful_share", F.when(
        F.col("total_votes") > 0, F.col("helpful_votes") / F.col("total_votes")))


def late_review_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load month: records, records delivered more than 30 days after their review
    day, and the greatest delay in days."""
    reviews = read_reviews(spark, root)
    lag = rv.epoch_seconds_ntz(F.col("loaded_at")) - F.col("unixReviewTime").cast("double")
    month = F.trunc(F.to_date(F.col("loaded_at")), "month").alias("load_month")
    return reviews.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag > F.lit(float(LATE_AFTER_SECONDS))).alias("n_late"),
        (F.max(lag) / F.lit(86400.0)).alias("max_lag_days"))


# ---------------------------------------------------------------------------------
# daily counts with the late-delivery rule
# ---------------------------------------------------------------------------------

def lit_ntz(value) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is applied."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def lit_date(value) -> Column:
    return F.lit(None if value is None else value.isoformat()).cast("date")


def daily_partials(kept: DataFrame) -> DataFrame:
    r = rv.rating(F.col("overall"))
    return kept.groupBy("review_date").agg(
        F.count(F.lit(1)).alias("n"), F.count(r).alias("n_rated"), F.sum(r).alias("rating_sum"))


def finish_daily(partials: DataFrame) -> DataFrame:
    return partials.groupBy("review_date").agg(
        F.sum("n").cast("bigint").alias("n_reviews"), F.sum("n_rated").cast("bigint").alias("n_rated"),
        (F.sum("rating_sum") / F.sum("n_rated")).alias("mean_rating"))


def flag_late(rows: DataFrame, carried: dict | None = None, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Add ``review_date`` and ``late``: the event day is more than ``late_days`` before
    the greatest event day among rows delivered strictly earlier.

    ``carried`` summarises earlier batches: the last delivery time seen, the greatest
    event day delivered before it and the greatest event day delivered at it.
    """
    dated = rows.withColumn("review_date", rv.epoch_day(F.col("unixReviewTime")))
    before = running_max_before(dated.select("loaded_at", "review_date"), "loaded_at", "review_date")
    flagged = dated.join(before, on="loaded_at", how="left")
    horizon = F.col("max_before")
    if carried and carried.get("last_loaded") is not None:
        last = lit_ntz(carried["last_loaded"])
        all_earlier = F.greatest(lit_date(carried["max_below"]), lit_date(carried["max_at"]))
        from_earlier = F.when(F.col("loaded_at") > last, all_earlier).otherwise(lit_date(carried["max_below"]))
        horizon = F.greatest(horizon, from_earlier)
    late = F.coalesce(F.datediff(horizon, F.col("review_date")) > F.lit(late_days), F.lit(False))
    return flagged.withColumn("late", late).drop("max_before")



def daily_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per review day, dropping rows whose review day is more than 30 days before
    the latest review day delivered strictly earlier (the batch form of the stream job)."""
    kept = flag_late(read_reviews(spark, root)).where(~F.col("late"))
    return finish_daily(daily_partials(kept))


def product_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Review count and mean rating per product and review year, to spot products whose
    ratings drift over time (NULL years form their own rows)."""
    reviews = read_reviews(spark, root)
    r = rv.rating(F.col("overall"))
    return reviews.groupBy("asin", rv.review_year(F.col("reviewTime")).alias("review_year")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count(r).alias("n_rated"), F.avg(r).alias("mean_rating"))
