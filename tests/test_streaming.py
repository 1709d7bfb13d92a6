import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from quill.plans.reviews import reviews as R
from quill.sources import deliveries as D
from quill.streaming import reviews as S


def _stage(spark, reviews, cuts, landing):
    """Append deliveries cut at the given load times, oldest first."""
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") > F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col("loaded_at") <= F.lit(hi).cast("timestamp_ntz"))
        reviews.where(cond).write.mode("append").parquet(landing)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_match_batch_and_survive_restart(spark):
    reviews = spark.read.parquet(f"{data_root('odd')}/user_reviews.parquet")
    work = tempfile.mkdtemp(prefix="quill-stream-")
    landing = f"{work}/landing"
    cut = F.lit("2010-01-01 00:00:00").cast("timestamp_ntz")
    early = reviews.where(F.col("loaded_at") <= cut)
    _stage(spark, early, ["2005-01-01 00:00:00"], landing)
    first = S.merge_reviews(S.review_stream(spark, landing), f"{work}/table", f"{work}/ckpt")
    assert _same(first, R.latest_state(early))
    # More deliveries arrive after a stop; the restarted query resumes from its checkpoint.
    _stage(spark, reviews.where(F.col("loaded_at") > cut), ["2013-06-01 00:00:00"], landing)
    final = S.merge_reviews(S.review_stream(spark, landing), f"{work}/table", f"{work}/ckpt")
    assert _same(final, R.latest_state(reviews))


def test_daily_counts_stream_matches_batch_rule(spark):
    root = data_root("odd")
    reviews = spark.read.parquet(f"{root}/user_reviews.parquet")
    work = tempfile.mkdtemp(prefix="quill-daily-")
    _stage(spark, reviews, ["2008-01-01 00:00:00", "2012-01-01 00:00:00", "2014-01-01 00:00:00"], f"{work}/in")
    streamed = S.stream_daily_counts(S.review_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ckpt")
    assert _same(streamed, R.daily_review_counts(spark, root))


def test_product_ratings_stream_replaces_resent_reviews(spark):
    reviews = spark.read.parquet(f"{data_root('odd')}/user_reviews.parquet")
    work = tempfile.mkdtemp(prefix="quill-ratings-")
    cut = F.lit("2011-01-01 00:00:00").cast("timestamp_ntz")
    for part in (F.col("loaded_at") <= cut, F.col("loaded_at") > cut):  # stops in between, and starts again
        reviews.where(part).write.mode("append").parquet(f"{work}/in")
        got = S.stream_product_ratings(S.review_stream(spark, f"{work}/in"), f"{work}/changes", f"{work}/ckpt")
    assert _same(got, S.rating_stats(R.latest_state(reviews)))


def test_a_repeated_delivery_changes_nothing(spark, tmp_path):
    reviews = spark.read.parquet(f"{data_root('odd')}/user_reviews.parquet")
    old, new = (reviews.where(f"crc32(reviewText) % 2 = {i}") for i in (0, 1))
    for rows, number in ((old, 0), (new, 1), (new, 1), (old, 0)):
        D.merge_delivery(rows, f"{tmp_path}/table", number)
    assert _same(D.current_reviews(spark, f"{tmp_path}/table"), R.latest_state(old.union(new)))
