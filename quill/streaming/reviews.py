"""Streaming review jobs: keep the review table current by upsert, keep running rating
statistics per product, and count reviews per day while dropping late deliveries.

Every job reads review deliveries with ``readStream`` (explicit schema) from a landing
folder and works on what each micro-batch brings, so its cost does not grow with history.
Structured Streaming's checkpoint records the progress.  Each micro-batch writes one folder
named after its number, and overwrites it when it is repeated after a stop or a failure, so
the result is the same as if nothing had happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions import reviews as rv
from quill.operators.latest import winner_order
from quill.plans.reviews.reviews import (REVIEW_COLUMNS, daily_partials, finish_daily, flag_late, lit_date,
                                         lit_ntz)
from quill.sources.deliveries import current_reviews, merge_delivery, read_deliveries, store_delivery
from quill.sources.tables import REVIEW_SCHEMA

LATE_AFTER_DAYS = 30


def review_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Review deliveries landing as Parquet files, oldest file first.  ``files_per_batch`` bounds a
    micro-batch where a backlog is too large for one."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every available delivery, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler).outputMode("update")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------------------------
# upsert of the review table
# ---------------------------------------------------------------------------------

def merge_reviews(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Upsert every delivery into a table with one current row per (reviewerID, asin);
    the latest delivery wins (see ``latest_state``).  Returns the current table."""
    spark = stream.sparkSession
    _run(stream, lambda batch, number: merge_delivery(batch, table_path, number), checkpoint)
    current = current_reviews(spark, table_path)
    return current if current is not None else spark.createDataFrame([], REVIEW_SCHEMA)


# ---------------------------------------------------------------------------------
# running product ratings
# ---------------------------------------------------------------------------------

RATING_STATS_SCHEMA = "asin string, n_reviews bigint, n_rated bigint, mean_rating double"


def rating_stats(current: DataFrame) -> DataFrame:
    r = rv.rating(F.col("overall"))
    return current.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count(r).alias("n_rated"), F.avg(r).alias("mean_rating"))


def stream_product_ratings(stream: DataFrame, changes_path: str, checkpoint: str) -> DataFrame:
    """Rating statistics per product over the current version of every review: a re-sent review
    replaces its earlier version instead of adding to the totals.

    The engine's keyed state holds each review's current version.  A micro-batch hands on only the
    ratings that it touched, and the last one handed on for a review is what counts.
    """
    spark = stream.sparkSession
    versions = stream.groupBy("reviewerID", "asin").agg(F.max(winner_order()).alias("version"))
    touched = versions.select("reviewerID", "asin", F.col("version.overall").alias("overall"))
    _run(touched, lambda batch, number: store_delivery(batch, changes_path, number), checkpoint)
    changes = read_deliveries(spark, changes_path)
    if changes is None:
        return spark.createDataFrame([], RATING_STATS_SCHEMA)
    last = changes.groupBy("reviewerID", "asin").agg(F.max(F.struct("delivery", "overall")).alias("last"))
    return rating_stats(last.select("asin", "last.overall"))


# ---------------------------------------------------------------------------------
# daily counts with late-delivery rule
# ---------------------------------------------------------------------------------

DAILY_SCHEMA = "review_date date, n_reviews bigint, n_rated bigint, mean_rating double"
STATE_SCHEMA = "last_loaded timestamp_ntz, max_below date, max_at date"


def carry_state(batch: DataFrame, carried: dict | None) -> dict:
    """The late-rule summary after ``batch``."""
    dated = batch.select("loaded_at", rv.epoch_day(F.col("unixReviewTime")).alias("d"))
    top = dated.agg(F.max("loaded_at").alias("L")).first()["L"]
    prev_last = (carried or {}).get("last_loaded")
    new_last = top if prev_last is None or (top is not None and top > prev_last) else prev_last

    def mx(*vals):
        vals = [v for v in vals if v is not None]
        return max(vals) if vals else None

    row = dated.agg(F.max(F.when(F.col("loaded_at") < lit_ntz(new_last), F.col("d"))).alias("below"),
                    F.max(F.when(F.col("loaded_at") == lit_ntz(new_last), F.col("d"))).alias("at")).first()
    if prev_last is None:
        return {"last_loaded": new_last, "max_below": row["below"], "max_at": row["at"]}
    if new_last > prev_last:
        below = mx(carried["max_below"], carried["max_at"], row["below"])
        return {"last_loaded": new_last, "max_below": below, "max_at": row["at"]}
    return {"last_loaded": new_last, "max_below": mx(carried["max_below"], row["below"]),
            "max_at": mx(carried["max_at"], row["at"])}


def stream_daily_counts(stream: DataFrame, out_path: str, checkpoint: str,
                        late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Reviews per review day from deliveries in load order, late rows dropped.

    The late rule only needs a three-value summary of everything delivered before, kept
    for each batch; per-day partial counts of each batch are summed at the end.
    """
    spark = stream.sparkSession
    out = out_path.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        states = read_deliveries(spark, f"{out}/late-rule")
        carried = None
        if states is not None:
            last = states.where(F.col("delivery") < batch_id).orderBy(F.col("delivery").desc()).limit(1).collect()
            if last:
                carried = last[0].asDict()
        rows = batch.select(*REVIEW_COLUMNS)
        kept = flag_late(rows, carried, late_days).where(~F.col("late"))
        store_delivery(daily_partials(kept), f"{out}/counts", batch_id)
        state = carry_state(rows, carried)
        store_delivery(spark.createDataFrame([(state["last_loaded"], state["max_below"], state["max_at"])], STATE_SCHEMA),
                       f"{out}/late-rule", batch_id)

    _run(stream, process, checkpoint)
    partials = read_deliveries(spark, f"{out}/counts")
    if partials is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return finish_daily(partials)
